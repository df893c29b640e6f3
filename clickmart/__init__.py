"""clickmart: clickstream and customer analytics on Spark.

The package turns raw browsing logs, shop event topics, client master data and
rating files into ranked domains, client marts, routed event folders, hourly
sales metrics, user x item matrices and per-user feature vectors.  Every job is
a DataFrame plan (or a Structured Streaming query) built from Spark's own
expressions, so Catalyst prunes columns, pushes filters to the scan and
combines aggregates map-side.

Layout:

* ``functions``  column expressions (URL hosts, labels, event time, JSON events)
* ``operators``  DataFrame -> DataFrame building blocks (cleaning, reshaping,
  histograms, top-k, sketches, count vectors)
* ``sources``    readers and writers (tables, TSV/JSON files, Kafka, snapshots,
  external stores)
* ``plans``      the batch jobs composed from the above
* ``streaming``  the continuous forms of the sales, routing and matrix jobs
"""

__version__ = "0.1.0"
