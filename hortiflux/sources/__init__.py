"""Readers and writers: input tables, the topic, landing folders and LIBSVM lines."""
