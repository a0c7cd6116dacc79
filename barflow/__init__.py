"""barflow: market price history on Spark.

Turns captured feed messages or raw trades into OHLCV bars at thirteen
intervals, serves history and symbol-search requests for many instruments,
writes a month-partitioned archive and keeps it registered as a catalog table.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
built-in expressions, so plans stay inside the JVM and Catalyst can push
filters and prune columns down to the scans.
"""

__version__ = "0.1.0"
