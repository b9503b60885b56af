"""Column expressions: payload decoding, event time, row keys and number text."""
