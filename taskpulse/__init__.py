"""taskpulse: task-failure monitoring for compute clusters on Apache Spark.

The library reads cluster-trace tables and task-event topics, computes
failure metrics over sliding event-time windows, keeps them current in a
keyed store, and answers monitoring questions about them.  Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
same code serves batch backfills and Structured Streaming.
"""

__version__ = "0.1.0"
