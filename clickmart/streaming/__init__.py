"""Structured Streaming forms of the sales, routing, matrix and ingest jobs.

Every query checkpoints its progress (and aggregation state) so that a stop
and restart neither loses nor repeats a record.  Table sinks are written per
micro-batch as versioned folders keyed by the batch id: a batch replayed
after a failure rewrites its own version with the same content, which makes
the sinks idempotent."""
