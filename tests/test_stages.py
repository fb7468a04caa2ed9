"""Pipeline stages, message patterns, incidents and the change of detectors in a running stream."""

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from logsieve.functions.records import WIRE_SCHEMA
from logsieve.operators.reports import pattern_changes
from logsieve.plans import jobs
from logsieve.sources import io
from logsieve.streaming import detection


def test_groups_of_anomalies(spark, small):
    features = {r.log_id: np.array(r.features) for r in jobs.feature_vectors(spark, small).collect()}
    rows = jobs.anomaly_groups(spark, small).collect()
    assert {r.log_id for r in rows} == {r.log_id for r in jobs.anomaly_labels(spark, small).where("is_anomaly = 1").collect()}
    assert {r.group_id for r in rows} == set(range(20))
    centres = np.array([np.mean([features[r.log_id] for r in rows if r.group_id == k], axis=0) for k in range(20)])
    distances = np.array([np.linalg.norm(centres - features[r.log_id], axis=1) for r in rows])
    own = distances[range(len(rows)), [r.group_id for r in rows]]
    assert np.allclose(own, [r.distance for r in rows])
    assert (distances.min(axis=1) < own - 1e-9).mean() <= 0.01


def test_patterns_against_plain_python(spark):
    at = "2026-05-04T10:00:0{}.5"
    # made-up messages
    logs = [("User 17 LOGGED in", "a", at.format(3)), ("user logged in!", "b", at.format(1)), ("user ٣٤ logged in", None, "bad"), (None, "a", None), ("17 x", "a", None), ("gone_2", "a", at.format(2))]
    training = [("user logged in",), ("only here",), (None,)]
    found = pattern_changes(spark.createDataFrame(logs, "message string, source string, timestamp string"), spark.createDataFrame(training, "message string"))
    pattern = lambda m: None if m is None else " ".join(t for t in re.findall(r"\w{2,}", m.lower()) if not re.search(r"\d", t))
    now, then = Counter(pattern(m) for m, *_ in logs), Counter(pattern(m) for m, in training)
    rows = {r.pattern: r for r in found.collect()}
    assert {p: (r.records, r.training_records) for p, r in rows.items()} == {p: (now[p], then[p]) for p in now | then}
    assert (rows["user logged in"].sources, rows["user logged in"].first_time) == (2, dt.datetime(2026, 5, 4, 10, 0, 1, 500000))


def joined(messages, gap):
    found = []
    for time, score in sorted(messages):
        if found and time - found[-1][1] < gap:
            found[-1] = (found[-1][0], time, found[-1][2] + 1, min(found[-1][3], score))
        else:
            found.append((time, time, 1, score))
    return found


def test_incidents_join_whatever_the_order_of_arrival(spark, scratch):
    start = dt.datetime(2026, 5, 4)
    # made-up flagged messages; the second batch closes gaps that the first one left
    batches = [[("a", 0), ("a", 8), ("a", 20), (None, 1), ("b", 0), ("b", 5)], [("a", 4), ("a", 25), ("b", 9.9), (None, 3), ("a", 100)]]
    rows = [[(s, start + dt.timedelta(minutes=m), 1, -m / 100) for s, m in batch] for batch in batches]
    schema = "source string, timestamp timestamp, is_anomaly int, anomaly_score float"
    for batch in rows:
        spark.createDataFrame([*batch, ("a", start + dt.timedelta(minutes=14), 0, 0.5)], schema).coalesce(1).write.mode("append").parquet(f"{scratch}/scored")
        source = spark.readStream.schema(schema).parquet(f"{scratch}/scored")
        detection.run(detection.start_incidents(source, f"{scratch}/incidents", f"{scratch}/checkpoint"))
    by_source = defaultdict(list)
    for source, time, _, score in sum(rows, []):
        by_source[source].append((time, float(np.float32(score))))
    wanted = [(s, *i) for s, messages in by_source.items() for i in joined(messages, dt.timedelta(minutes=5))]
    assert sorted(map(tuple, io.read_table(spark, f"{scratch}/incidents", jobs.INCIDENT_SCHEMA).collect()), key=str) == sorted(wanted, key=str)


def test_running_stream_takes_over_a_new_detector(spark, small, scratch):
    wire, model = jobs.log_wire(spark, small), jobs.training_detector(spark, small)
    io.write_table(wire.limit(0), f"{scratch}/topic", "parquet", "append")
    model.save(spark, f"{scratch}/detectors/1")
    source = io.read_stream(spark, f"{scratch}/topic", WIRE_SCHEMA)
    query = detection.start_switching_detection(source, f"{scratch}/detectors", f"{scratch}/sink", f"{scratch}/checkpoint", trigger={"processingTime": "0 seconds"})
    try:
        for k in range(3):
            if k == 1:
                # Only half written: not to be used.
                spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/detectors/2/nodes")
            if k == 2:
                model.save(spark, f"{scratch}/detectors/10")
            io.write_table(wire.where(F.col("partition") % 3 == k), f"{scratch}/topic", "parquet", "append")
            query.processAllAvailable()
    finally:
        query.stop()
    found = spark.read.parquet(f"{scratch}/sink")
    assert found.where((F.col("partition") % 3 == 2) != (F.col("detector_version") == 10)).isEmpty()
    wanted = jobs.batch_score_wire_backlog(spark, small)
    assert found.count() == wanted.count() and found.select(wanted.columns).exceptAll(wanted).isEmpty()
