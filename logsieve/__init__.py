"""logsieve: log anomaly detection on Spark.

Parses JSON log records from tables or streams, turns them into TF-IDF and
standardised numeric features, fits an isolation forest as a distributed
Spark job, and uses one saved detector to flag and score records in batch and
in Structured Streaming.
"""

__version__ = "0.1.0"
