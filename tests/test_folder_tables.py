"""Tables stored as folders of part files, streams that start late, and keyed writes that fail halfway."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsieve.functions.records import WIRE_SCHEMA, decode_payload, event_hour, parse_record, payload_status
from logsieve.operators.quantile import exact_quantile
from logsieve.plans import jobs
from logsieve.sources import io
from logsieve.streaming import detection


def same_rows(a, b):
    columns = a.columns
    return a.exceptAll(b.select(columns)).isEmpty() and b.select(columns).exceptAll(a).isEmpty()


@pytest.fixture()
def in_parts(spark, small, scratch):
    """The log tables, each written as a folder of three part files."""
    for name in ("log_wire", "log_records", "training_logs"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_folder_tables(spark, in_parts):
    batch = jobs.batch_score_wire_backlog(spark, in_parts)
    assert same_rows(jobs.stream_detect_to_index(spark, in_parts), batch.drop("topic", "partition", "offset"))
    assert same_rows(jobs.stream_append_sink(spark, in_parts), jobs.json_parse_flatten(spark, in_parts))
    assert same_rows(jobs.stream_score_log_table(spark, in_parts), jobs.batch_score_log_table(spark, in_parts))
    assert same_rows(jobs.stream_dedupe_replays(spark, in_parts), jobs.dedupe_replayed_payloads(spark, in_parts))
    assert same_rows(jobs.stream_publish_log_table(spark, in_parts), jobs.publish_log_table(spark, in_parts))
    valid = jobs.payload_validity(spark, in_parts).where("status = 'ok'")
    assert same_rows(jobs.stream_quarantine_detect(spark, in_parts), batch.join(valid, ["topic", "partition", "offset"], "left_semi"))
    assert jobs.stream_anomaly_counts_windowed(spark, in_parts).agg(F.sum("messages")).first()[0] == batch.count()


@pytest.mark.parametrize("backlog", [0, 3])
def test_start_at_latest_keeps_what_arrives_later(spark, small, scratch, backlog):
    wire = jobs.log_wire(spark, small)
    topic, sink, checkpoint = f"{scratch}/topic", f"{scratch}/sink", f"{scratch}/checkpoint"
    wire.limit(0).write.parquet(topic)
    for k in range(backlog):
        wire.where(F.col("partition") == k).write.mode("append").parquet(topic)

    def run():
        source = io.read_stream(spark, topic, WIRE_SCHEMA, maxFilesPerTrigger="1")
        detection.run(io.append_stream(io.arriving_after_start(source, checkpoint).select("partition", "offset"), sink, checkpoint))

    run()
    later = wire.where("partition > 5")
    later.write.mode("append").parquet(topic)
    run()
    assert same_rows(spark.read.parquet(sink), later.select("partition", "offset"))


def test_earlier_copy_in_a_later_batch_replaces_the_one_passed_on(spark, scratch):
    at = lambda minute: dt.datetime(2026, 5, 4, 0, minute)
    # made-up messages: the second batch brings an earlier copy of b"a" and a later one of b"b"
    batches = [
        [("t", 0, 1, at(9), 0, None, b"a"), ("t", 0, 2, at(2), 0, None, b"b"), ("t", 0, 3, at(2), 0, None, None)],
        [("t", 1, 1, at(1), 0, None, b"a"), ("t", 1, 2, at(5), 0, None, b"b"), ("t", 1, 3, at(2), 0, None, None)],
    ]
    for rows in batches:
        spark.createDataFrame(rows, WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
        detection.run(detection.start_dedupe(io.read_stream(spark, f"{scratch}/topic", WIRE_SCHEMA), f"{scratch}/index", f"{scratch}/checkpoint"))
    kept = io.read_index(spark, f"{scratch}/index", WIRE_SCHEMA).select("partition", "offset").collect()
    assert sorted(map(tuple, kept)) == [(0, 2), (0, 3), (1, 1), (1, 3)]


def test_keyed_write_replaces_only_the_partitions_that_it_touches(spark, scratch):
    index = f"{scratch}/index"
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit("old").alias("v")).union(spark.createDataFrame([(None, "old")], "k long, v string"))
    io.upsert(rows, index, ["k"])
    files = lambda: {r[0] for r in spark.read.parquet(index).select(F.input_file_name()).distinct().collect()}
    before = files()
    io.upsert(spark.createDataFrame([(7, "new"), (None, "new")], "k long, v string"), index, ["k"])
    found = {r.k: r.v for r in io.read_index(spark, index, rows.schema).collect()}
    assert found == {k: "new" if k in (7, None) else "old" for k in [*range(200), None]}
    assert 1 <= len(before - files()) <= 2


def test_rewritten_training_table_is_fitted_again(spark, in_parts):
    folder = f"file://{in_parts}"
    before = jobs.training_detector(spark, folder)
    assert jobs.training_detector(spark, folder) is before
    spark.createDataFrame([(f"made up message {k}", k) for k in range(59)], "message string, request_time_ms long").write.mode("overwrite").parquet(f"{folder}/training_logs.parquet")
    assert jobs.training_detector(spark, folder).n_fitted == 59


@pytest.mark.parametrize("q", [0.0, 0.3, 0.5, 0.77, 1.0])
def test_quantile_ends_whatever_gap_lies_at_the_rank(spark, q):
    values = [k / 7 for k in range(50)] + [1e6 + k for k in range(50)] + [3e6]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert exact_quantile(df, "x", q, max_collect=3, bins=4) == pytest.approx(np.quantile(values, q), rel=1e-12)


def test_payload_must_be_one_whole_object(spark):
    good = '{"message": "m", "request_time_ms": 1}'
    cases = {good: "ok", f" \n{good}\t": "ok", f"{good} junk": "not_object", good * 2: "not_object", f"{good},{good}": "not_object", "{'message': 'x'}": "not_object", f"[{good}]": "not_object", "null": "not_object"}
    rows = spark.createDataFrame([(t,) for t in cases], "text string").select("text", payload_status(F.col("text").cast("binary")).alias("status"), parse_record(decode_payload(F.col("text").cast("binary")))["message"].alias("message"))
    for r in rows.collect():
        assert (r.status, r.message) == (cases[r.text], "m" if cases[r.text] == "ok" else None), r.text


def test_event_hours_ignore_the_session_zone(spark):
    times = ["2026-03-29 02:30:00", "2026-03-29T02:59:59.5+00:00", "2026-03-29 02:30:00\n", "2026-02-30 01:00:00"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        hours = [r[0] for r in spark.createDataFrame([(t,) for t in times], "t string").select(event_hour(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert hours == [dt.datetime(2026, 3, 29, 2)] * 2 + [None] * 2


def test_filter_on_scored_rows_reaches_the_scan(spark, small):
    plan = jobs.batch_score_log_table(spark, small).where("source = 'checkout-api'")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(source,checkout-api)" in plan


def test_explained_anomalies(spark, small):
    rows = jobs.explain_anomalies(spark, small).collect()
    assert len(rows) == jobs.batch_score_log_table(spark, small).where("is_anomaly = 1").count()
    for r in rows:
        effects = {"latency": r.latency_effect, "length": r.length_effect, "words": r.words_effect}
        assert r.main_cause == max(effects, key=effects.get)


def test_retrained_detector_is_compared_on_later_records(spark, small):
    rows = jobs.compare_retrained_detector(spark, small).collect()
    assert rows and all(r.both_anomalies <= min(r.old_anomalies, r.new_anomalies) <= r.records for r in rows)


def test_rows_that_become_many_are_spread_over_more_tasks(spark):
    parts = 2 * spark.sparkContext.defaultParallelism
    rows = spark.range(0, 1000, 1, parts)
    assert io.spread(rows).rdd.getNumPartitions() == parts
    assert io.spread(rows, fan_out=3).rdd.getNumPartitions() == 3 * parts
