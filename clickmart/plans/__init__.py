"""Batch jobs.  Each module offers DataFrame-level functions (inputs in,
result out) and ``*_from_tables(spark, root)`` functions that read the Parquet
tables under ``root`` and run the same plan."""
