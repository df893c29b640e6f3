"""Readers and writers: Parquet tables, delimited and JSON files, dated
snapshots, message-queue topics and external stores."""
