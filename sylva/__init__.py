"""sylva: online random forests for fraud detection on Spark.

Transactions arrive as comma-separated lines (files or Kafka), a forest of
Hoeffding trees learns from the training lines, and every test or predict
line gets one accuracy-weighted vote per tree.  The model is a pair of plain
tables (``trees`` and ``nodes``), learning is grouped aggregation over leaf
statistics and scoring is a broadcast lookup, so the same operators serve
batch jobs and Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
