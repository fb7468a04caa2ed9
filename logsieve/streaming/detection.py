"""Structured Streaming jobs: score, validate, de-duplicate and count log messages.

Every job is one streaming query with a checkpoint at a caller-given path, so
a stopped or failed run resumes after the last committed micro-batch and a
restarted run neither loses nor repeats sink rows. Scoring is stateless (one
sink row per message); replay removal and windowed counts keep state in the
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.functions.records import LOG_FIELDS, POSITION_COLS, parse_logs, payload_status
from logsieve.operators.detector import DetectorModel
from logsieve.operators.wire import WIRE_KEEP
from logsieve.sources.io import append_stream, hadoop_path, start, upsert, write_table

SCORED_FIELDS = LOG_FIELDS + ["is_anomaly", "anomaly_score"]


def score_messages(wire: DataFrame, model: DetectorModel, keep: list[str] | None = None) -> DataFrame:
    """Decode, parse and score every message (batch or stream); no row is dropped."""
    keep = list(keep or [])
    return model.score(parse_logs(wire, keep=keep)).select(*keep, *SCORED_FIELDS)


def run(query) -> None:
    """Wait for a started query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_detection(
    source: DataFrame,
    model: DetectorModel,
    sink_path: str | None,
    checkpoint: str,
    sink_format: str = "parquet",
    keep: list[str] | None = None,
    trigger: dict | None = None,
    spread: int | None = None,
    **sink_options,
):
    """Score a stream of topic messages and append every record to a sink.

    ``spread`` round-robins each micro-batch over that many tasks before
    scoring, for sources that deliver few, large splits (a Kafka source can
    use its ``minPartitions`` option instead).
    """
    if spread:
        source = source.repartition(spread)
    return append_stream(score_messages(source, model, keep), sink_path, checkpoint, sink_format, trigger, **sink_options)


def start_indexing(source: DataFrame, model: DetectorModel, index: str, checkpoint: str, index_format: str = "parquet", trigger: dict | None = None, **index_options):
    """Score a stream of topic messages into an index with one document for each topic position.

    A message that is read again, be it after a failure or from the topic's
    start because the checkpoint is lost, replaces its document.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(score_messages(batch, model, POSITION_COLS), index, POSITION_COLS, index_format, **index_options)

    return start(source.writeStream.foreachBatch(write), checkpoint, trigger)


def latest_detector(spark: SparkSession, folder: str) -> tuple[int, str] | None:
    """Version and path of the newest detector that is completely saved as ``folder/<version>``."""
    root, fs = hadoop_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    whole = [int(n) for n in names if n.isdigit() and DetectorModel.is_saved(spark, f"{folder}/{n}")]
    return (max(whole), f"{folder}/{max(whole)}") if whole else None


def start_switching_detection(source: DataFrame, detectors: str, sink_path: str, checkpoint: str, sink_format: str = "parquet", trigger: dict | None = None):
    """Score a stream with the newest detector saved as ``detectors/<version>``, looked for at each micro-batch.

    Saving a new version there is all it takes to switch; the stream goes on. Rows
    name the version that scored them in ``detector_version``. A micro-batch that is
    repeated after a failure rewrites its own folder of the sink.
    """
    in_use: dict[int, DetectorModel] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        found = latest_detector(batch.sparkSession, detectors)
        if found is None:
            raise ValueError(f"no detector is saved in {detectors}")
        version, path = found
        if version not in in_use:
            in_use.clear()
            in_use[version] = DetectorModel.load(batch.sparkSession, path)
        scored = score_messages(batch, in_use[version], POSITION_COLS).withColumn("detector_version", F.lit(version))
        write_table(scored, f"{sink_path}/batch={batch_id}", sink_format, "overwrite")

    return start(source.writeStream.foreachBatch(write), checkpoint, trigger)


def start_incidents(scored: DataFrame, table: str, checkpoint: str, gap: str = "5 minutes", key: str = "source", time_col: str = "timestamp", table_format: str = "parquet", trigger: dict | None = None):
    """Join flagged messages of one service into incidents: bursts in which less than ``gap`` lies between two messages.

    The state holds one row for each incident, and no message is dropped as late: one
    that closes the gap between two incidents makes them one. So each micro-batch
    replaces the whole table of incidents, which is small beside the messages.
    """
    time = F.col(time_col)
    # Spark also joins sessions that are exactly the gap apart.
    session = F.session_window(time, f"{gap} -1 microseconds")
    incidents = scored.where("is_anomaly = 1").groupBy(session, key).agg(
        F.min(time).alias("start_time"), F.max(time).alias("end_time"), F.count(F.lit(1)).alias("anomalies"), F.min("anomaly_score").alias("lowest_score")
    )
    incidents = incidents.select(key, "start_time", "end_time", "anomalies", "lowest_score")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_table(batch, table, table_format, "overwrite")

    return start(incidents.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def start_quarantined_detection(
    source: DataFrame,
    model: DetectorModel,
    sink_path: str,
    quarantine_path: str,
    checkpoint: str,
    sink_format: str = "parquet",
    quarantine_format: str = "parquet",
    trigger: dict | None = None,
):
    """Score valid messages into the sink; send the rest raw, with their status, to a quarantine.

    Both writes happen in one micro-batch function over one status column,
    so a message is in exactly one sink. A batch that is replayed after a
    failure rewrites its own output folders (keyed by batch id), so no row is
    written twice.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("status", payload_status(F.col("value"))).persist()
        try:
            good = tagged.filter(F.col("status") == "ok")
            bad = tagged.filter(F.col("status") != "ok").select(*POSITION_COLS, "value", "status")
            write_table(score_messages(good, model, POSITION_COLS), f"{sink_path}/batch={batch_id}", sink_format, "overwrite")
            write_table(bad, f"{quarantine_path}/batch={batch_id}", quarantine_format, "overwrite")
        finally:
            tagged.unpersist()

    return start(source.writeStream.foreachBatch(write), checkpoint, trigger)


def start_dedupe(source: DataFrame, index: str, checkpoint: str, index_format: str = "parquet", trigger: dict | None = None, **index_options):
    """Keep the first message of each distinct non-null payload in an index, and all with a null one.

    First is by broker time, then partition, then offset. The first message of
    each payload so far is streaming state. When an earlier one arrives later
    on, it replaces the one that was passed on, so micro-batches make no
    difference. The index is keyed by ``payload_key``.
    """
    position = F.concat_ws(":", *POSITION_COLS)
    key = F.coalesce(F.sha2("value", 256), position).alias("payload_key")
    firsts = source.groupBy(key).agg(F.min(F.struct("timestamp", "partition", "offset", "topic", "value")).alias("first"))
    kept = firsts.select("payload_key", *[F.col(f"first.{c}").alias(c) for c in WIRE_KEEP])

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, index, ["payload_key"], index_format, **index_options)

    return start(kept.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def start_windowed_counts(
    scored: DataFrame,
    index: str,
    checkpoint: str,
    window: str = "10 minutes",
    key: str = "source",
    time_col: str = "timestamp",
    index_format: str = "parquet",
    trigger: dict | None = None,
    **index_options,
):
    """Messages and anomalies per (broker-time window, key), kept in an index.

    Each micro-batch writes only the counts that it changed. No message is
    dropped as late. The state holds one row per (window, key) pair, which grows
    with time and the number of services, not with the message volume.
    """
    counts = scored.groupBy(F.window(F.col(time_col), window).start.alias("window_start"), F.col(key)).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("is_anomaly") == 1, 1).otherwise(0)).cast("long").alias("anomalies"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, index, ["window_start", key], index_format, **index_options)

    return start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)
