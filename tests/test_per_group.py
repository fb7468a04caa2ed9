"""Detectors of single groups of rows."""

from pyspark.sql import functions as F

from logsieve.operators.detector import fit_detector
from logsieve.operators.per_group import GroupDetectors, store_by_group

SCHEMA = "log_id long, source string, message string, request_time_ms int"
SETTINGS = {"num_trees": 10, "max_samples": 32}


def records(slow_by: int = 0) -> list[tuple]:
    """Made up for the test: two services, blank and null names, a single record, and messages without a term."""
    rows = [("api", f"request {k % 7} served", 20 + k % 9) for k in range(60)] + [("api", "disk failure", 9000)]
    rows += [("Batch", f"job {k % 5} finished", 9000 + slow_by + k % 50) for k in range(40)]
    rows += [(None, f"line {k % 3}", k) for k in range(10)] + [("", f"blank {k % 3}", k) for k in range(10)]
    rows += [("once", "started", 1), ("signs", "...", 1), ("signs", "!!", 2), ("signs", None, 3), ("api", None, 5), ("api", "request 1 served", None)]
    return [(k, *row) for k, row in enumerate(rows)]


def scores(df) -> dict:
    return {r["log_id"]: (r["source"], r["is_anomaly"], r["anomaly_score"]) for r in df.collect()}


def test_each_group_has_its_own_detector(spark, scratch):
    logs = spark.createDataFrame(records(), SCHEMA)
    stored = store_by_group(logs, "source", f"{scratch}/logs")
    detectors = GroupDetectors.fit(stored, f"{scratch}/detectors", **SETTINGS)
    found = scores(detectors.score(stored))
    assert {k: v[0] for k, v in found.items()} == {r[0]: r[1] for r in records()}
    assert len(detectors.models) == 4  # those of "once" and "signs" cannot be fitted
    assert all(v[1:] == (0, 0.0) for v in found.values() if v[0] in ("once", "signs"))
    assert found[60][1] == 1  # 9000 ms is normal for Batch only

    api = logs.where("source = 'api'")
    assert {k: v for k, v in found.items() if v[0] == "api"} == scores(fit_detector(api, **SETTINGS).score(api))
    assert scores(GroupDetectors.load(spark, f"{scratch}/detectors").score(stored)) == found

    changed = store_by_group(spark.createDataFrame(records(slow_by=700), SCHEMA), "source", f"{scratch}/changed")
    again = scores(GroupDetectors.fit(changed, f"{scratch}/again", **SETTINGS).score(changed))
    assert {k: v for k, v in again.items() if v[0] != "Batch"} == {k: v for k, v in found.items() if v[0] != "Batch"}


def test_no_rows(spark, scratch):
    stored = store_by_group(spark.createDataFrame([], SCHEMA), "source", f"{scratch}/logs")
    detectors = GroupDetectors.fit(stored, f"{scratch}/detectors")
    assert detectors.models == {} and detectors.score(stored).count() == 0
    assert GroupDetectors.load(spark, f"{scratch}/detectors").models == {}
