"""Named jobs: functions ``(spark, tables_dir) -> DataFrame`` over the input tables."""
