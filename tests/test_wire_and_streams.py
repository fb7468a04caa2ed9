"""Replay removal, quarantine, keyed writes and streaming runs."""

from pyspark.sql import functions as F

from logsieve.functions.records import WIRE_SCHEMA
from logsieve.operators.wire import first_of_each_payload, split_quarantine
from logsieve.plans import jobs
from logsieve.sources import io
from logsieve.streaming import detection


def _wire(spark, rows):
    return spark.createDataFrame(rows, WIRE_SCHEMA)


def test_first_of_each_payload_brute_force(spark):
    import datetime as dt

    t = lambda s: dt.datetime(2026, 5, 4, 0, 0, s)
    # made-up messages: one payload sent three times, one null payload twice
    rows = [
        ("app-logs", 1, 10, t(5), 0, None, b"a"),
        ("app-logs", 0, 11, t(5), 0, None, b"a"),
        ("app-logs", 0, 3, t(9), 0, None, b"a"),
        ("app-logs", 2, 4, t(1), 0, None, b"b"),
        ("app-logs", 2, 5, t(1), 0, None, None),
        ("app-logs", 2, 6, t(2), 0, None, None),
    ]
    got = sorted((r["partition"], r["offset"]) for r in first_of_each_payload(_wire(spark, rows)).collect())
    assert got == [(0, 11), (2, 4), (2, 5), (2, 6)]


def test_quarantine_partitions_messages(spark, small):
    wire = jobs.log_wire(spark, small)
    good, bad = split_quarantine(wire)
    keys = lambda df: {tuple(r) for r in df.select("partition", "offset").collect()}
    assert keys(good) | keys(bad) == keys(wire) and not keys(good) & keys(bad)


def test_upsert_replaces_documents(spark, small, scratch):
    scored = jobs.batch_score_log_table(spark, small)
    out = jobs.batch_index_upsert_by_log_id(spark, small)
    assert out.count() == scored.count() == out.select("log_id").distinct().count()
    path = f"{scratch}/idx"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    io.upsert(df, path, ["k"])
    io.upsert(spark.createDataFrame([(2, "c")], "k long, v string"), path, ["k"])
    got = sorted(map(tuple, io.read_index(spark, path, df.schema).collect()))
    assert got == [(1, "a"), (2, "c")]


def test_stream_equals_batch(spark, small):
    streamed = jobs.stream_detect_to_index(spark, small)
    batch = jobs.batch_score_wire_backlog(spark, small).drop("topic", "partition", "offset")
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_restart_reads_only_new_files(spark, small, scratch):
    model = jobs.training_detector(spark, small)
    wire = jobs.log_wire(spark, small)
    topic, sink, cp = f"{scratch}/topic", f"{scratch}/sink", f"{scratch}/cp"
    first, second = wire.filter(F.col("partition") < 6), wire.filter(F.col("partition") >= 6)
    io.write_table(first, f"{topic}/a", "parquet", "overwrite")
    source = lambda: io.read_stream(spark, topic, WIRE_SCHEMA, "parquet", recursiveFileLookup="true")
    detection.run(detection.start_detection(source(), model, sink, cp, keep=["partition", "offset"]))
    io.write_table(second, f"{topic}/b", "parquet", "overwrite")
    detection.run(detection.start_detection(source(), model, sink, cp, keep=["partition", "offset"]))
    out = spark.read.parquet(sink)
    assert out.count() == wire.count() == out.select("partition", "offset").distinct().count()


def test_windowed_counts_equal_batch(spark, small):
    streamed = jobs.stream_anomaly_counts_windowed(spark, small)
    scored = jobs.batch_score_wire_backlog(spark, small).join(
        jobs.log_wire(spark, small).select("partition", "offset", F.col("timestamp").alias("bt")), ["partition", "offset"]
    )
    batch = scored.groupBy(F.window("bt", "10 minutes").start.alias("window_start"), "source").agg(
        F.count("*").alias("messages"), F.sum(F.when(F.col("is_anomaly") == 1, 1).otherwise(0)).cast("long").alias("anomalies")
    )
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_dedupe_and_publish(spark, small):
    assert jobs.stream_dedupe_replays(spark, small).count() == jobs.dedupe_replayed_payloads(spark, small).count()
    published = jobs.stream_publish_log_table(spark, small)
    assert published.count() == jobs.log_records(spark, small).count()
