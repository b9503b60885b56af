"""hortiflux: greenhouse sensor analytics on Spark.

Telemetry documents arrive on a topic (or in landing folders), are decoded into
typed readings, scored against the mean and standard deviation of their site
and time window, stored in a table keyed by site and second, and served as
chart series.  Historical climate data feeds a degree-2 polynomial regression.

Subpackages:

- ``sources``: readers and writers for the topic, landing files, the legacy
  wide-column store export, LIBSVM lines and the greenhouse list.
- ``functions``: column expressions (payload decoding, event-time parsing and
  formatting, row keys, number text).
- ``operators``: DataFrame-to-DataFrame building blocks (deduplication,
  window statistics and outlier flags, latest-version resolution, dense
  sequences, series collection, reports).
- ``models``: the polynomial regression, scaling and projection.
- ``streaming``: Structured Streaming jobs built from the same operators.
- ``plans``: the named jobs, each a function ``(spark, tables_dir)`` that
  reads the tables and returns a DataFrame.
"""

METRICS = ("ext_temp", "int_temp", "int_hum")
"""The three scored metrics: outside temperature, inside temperature, inside humidity."""

SENSOR_POSITIONS = {"ext_temp": 0, "int_temp": 3, "int_hum": 4}
"""Position of each metric in a document's ``sensors`` array (0-based)."""

__all__ = ["METRICS", "SENSOR_POSITIONS"]
