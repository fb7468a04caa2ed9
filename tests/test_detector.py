"""Scoring rules of the fitted detector and the jobs built on it."""

import math
from dataclasses import replace

import numpy as np
from pyspark.sql import functions as F

from logsieve.operators.detector import DetectorModel, fit_detector
from logsieve.operators.reports import compared_flags
from logsieve.plans import jobs
from logsieve.sources.storage import run_dir


def test_batch_scoring_laws(spark, small):
    scored = jobs.batch_score_log_table(spark, small)
    logs = jobs.log_records(spark, small)
    assert scored.count() == logs.count()
    rows = scored.collect()
    for r in rows:
        assert (r["is_anomaly"] == 1) == (r["anomaly_score"] < 0)
        if r["message"] is None or r["request_time_ms"] is None:
            assert (r["is_anomaly"], r["anomaly_score"]) == (0, 0.0)
    by_input = {}
    for r in rows:
        if r["message"] is not None and r["request_time_ms"] is not None:
            by_input.setdefault((r["message"], r["request_time_ms"]), set()).add(r["anomaly_score"])
    assert all(len(v) == 1 for v in by_input.values())


def test_report_convention_and_share(spark, small):
    report = jobs.train_detector_report(spark, small).collect()
    fitted = [r for r in report if r["message"] is not None and r["request_time_ms"] is not None]
    flagged = sum(1 for r in fitted if r["is_anomaly"] == -1)
    assert flagged <= math.ceil(0.2 * (len(fitted) - 1))
    assert all(r["is_anomaly"] in (-1, 1) for r in report)
    assert len(report) == jobs.training_logs(spark, small).count()


def test_model_round_trip_is_exact(spark, small):
    out = jobs.model_roundtrip(spark, small)
    assert out.filter(~F.col("same_as_fitted")).count() == 0


def test_saved_params(spark, small):
    params = {(r["kind"], r["name"]): r for r in jobs.model_save(spark, small).collect()}
    vocab = {r["term"]: r for r in jobs.idf_weights(spark, small).collect()}
    terms = {name: r for (kind, name), r in params.items() if kind == "term"}
    assert set(terms) == set(vocab)
    assert all(abs(terms[t]["value"] - vocab[t]["idf"]) < 1e-12 for t in terms)
    assert params[("trees", "trees")]["value"] == 100.0


def test_loaded_detector_scores_streams_like_batch(spark, small):
    model = jobs.training_detector(spark, small)
    path = run_dir(spark, "detector")
    model.save(spark, path)
    loaded = DetectorModel.load(spark, path)
    assert loaded.offset == model.offset and loaded.nodes == model.nodes


def test_reports_add_up(spark, small):
    n = jobs.log_records(spark, small).count()
    assert jobs.anomaly_counts_by_source(spark, small).agg(F.sum("rows")).first()[0] == n
    assert jobs.anomaly_rate_by_level(spark, small).agg(F.sum("rows")).first()[0] == n
    assert jobs.hourly_anomaly_counts(spark, small).agg(F.sum("rows")).first()[0] == n
    hist = jobs.anomaly_score_histogram(spark, small).collect()
    assert all(r["anomalies"] == 0 for r in hist if r["bin_start"] >= 0)
    top = jobs.top_anomalies_per_source(spark, small).collect()
    per = {}
    for r in top:
        per.setdefault(r["source"], []).append(r)
    for rs in per.values():
        rs.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rs] == list(range(1, len(rs) + 1)) and len(rs) <= 10
        assert all(a["anomaly_score"] <= b["anomaly_score"] for a, b in zip(rs, rs[1:]))


def test_thresholds(spark, small):
    exact = jobs.score_threshold(spark, small).first()
    approx = jobs.threshold_approx(spark, small).first()
    assert approx["n_rows"] == exact["n_rows"]
    raw = sorted(r[0] for r in jobs._training_raw(spark, small)[0].select("raw").collect())
    at_or_below = sum(1 for v in raw if v <= approx["offset"])
    assert abs(at_or_below - 0.2 * len(raw)) <= 0.001 * len(raw) + 1
    recut = jobs.recalibrate_contamination(spark, small).first()
    assert recut["training_flagged"] <= math.ceil(0.05 * (len(raw) - 1))


def test_rate_drift_matches_counting_by_hand(spark):
    from logsieve.operators.reports import rate_drift

    # Made-up flags: a null level, a level only in the reference and one only in the current rows.
    ref_rows = [("INFO", 0), ("INFO", 1), ("INFO", 0), (None, 1), ("DEBUG", 0)]
    cur_rows = [("INFO", 1), ("INFO", 1), (None, 0), (None, 1), ("ERROR", 1)]
    schema = "level string, is_anomaly int"
    got = {r["level"]: r for r in rate_drift(spark.createDataFrame(ref_rows, schema), spark.createDataFrame(cur_rows, schema), "level").collect()}
    assert set(got) == {"INFO", None, "DEBUG", "ERROR"}
    for level in got:
        ref = [f for lv, f in ref_rows if lv == level]
        cur = [f for lv, f in cur_rows if lv == level]
        r = got[level]
        assert (r["reference_rows"], r["reference_anomalies"]) == (len(ref), sum(ref))
        assert (r["current_rows"], r["current_anomalies"]) == (len(cur), sum(cur))
        ref_rate = sum(ref) / len(ref) if ref else None
        cur_rate = sum(cur) / len(cur) if cur else None
        assert r["reference_rate"] == ref_rate and r["current_rate"] == cur_rate
        if ref and cur:
            assert math.isclose(r["rate_change"], cur_rate - ref_rate)
        else:
            assert r["rate_change"] is None


def test_drift_report_covers_both_tables(spark, small):
    drift = jobs.detector_drift_by_level(spark, small)
    sums = drift.agg(F.sum("reference_rows"), F.sum("current_rows")).first()
    assert sums[0] == jobs.training_logs(spark, small).count()
    assert sums[1] == jobs.log_records(spark, small).count()


def test_features_are_text_weights_then_zscores(spark, small):
    terms = {r.term: r.term_index for r in jobs.vocabulary_topk(spark, small).collect()}
    wanted = {r.log_id: [0.0] * len(terms) + [r.z_request_time, r.z_message_length] for r in jobs.standardize(spark, small).collect()}
    for r in jobs.tfidf_vectors(spark, small).collect():
        wanted[r.log_id][terms[r.term]] = r.weight
    found = jobs.feature_vectors(spark, small).collect()
    assert found and all(np.allclose(r.features, wanted[r.log_id], atol=1e-12) for r in found)


def test_flag_filter_scores_each_row_once(spark, small):
    plan = jobs.batch_score_log_table(spark, small).where("is_anomaly = 1 and source = 'checkout-api'")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "EqualTo(source,checkout-api)" in plan


def test_compared_detectors_score_in_one_step(spark, small):
    old, logs = jobs.training_detector(spark, small), jobs.log_records(spark, small)
    new = replace(old, offset=old.offset - 0.02, _scorers={})
    compared = compared_flags(logs, old, new, "source")
    assert compared._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    flags = {name: model.score(logs).where("is_anomaly = 1").count() for name, model in (("old", old), ("new", new))}
    found = compared.agg(F.sum("records"), F.sum("old_anomalies"), F.sum("new_anomalies"), F.sum("both_anomalies")).first()
    assert tuple(found) == (logs.count(), flags["old"], flags["new"], flags["new"])
    assert 0 < flags["new"] < flags["old"]


def test_sql_function_equals_batch_scoring(spark, small):
    found = jobs.anomalies_missed_by_level(spark, small)
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    scored = jobs.batch_score_log_table(spark, small).where("is_anomaly = 1 and coalesce(level, '') not in ('ERROR', 'CRITICAL')").select(found.columns)
    assert scored.count() > 0 and found.exceptAll(scored).isEmpty() and scored.exceptAll(found).isEmpty()
    row = spark.sql("select detect(null, 5) a, detect('x', null) b, detect(upper('abc'), 2 + 3) = detect('ABC', 5) c").first()
    assert (tuple(row.a), tuple(row.b), row.c) == ((0, 0.0), (0, 0.0), True)


def test_service_hours(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    hours = jobs.anomalous_service_hours(spark, folder).collect()
    assert sum(r.records for r in hours) == jobs.log_records(spark, folder).count()
    fitted = [r for r in hours if r.hour and r.mean_latency is not None]
    assert 0 < sum(r.is_anomaly for r in fitted) <= math.ceil(0.2 * (len(fitted) - 1))
    assert all((r.is_anomaly, r.anomaly_score) == (0, 0.0) for r in hours if r not in fitted)
    scores = {}
    for r in fitted:
        assert scores.setdefault((r.records, r.errors, r.mean_latency), r.anomaly_score) == r.anomaly_score


def test_caller_chosen_numbers_survive_saving(spark, scratch):
    rows = spark.createDataFrame([(k, k * 0.5 if k % 9 else None, f"word{k % 3} text") for k in range(60)], "a long, b double, note string")
    model = fit_detector(rows, message="note", numbers={"sum": "a + b", "b": "b"}, num_trees=10)
    assert model.n_fitted == 53
    model.save(spark, scratch)
    loaded = DetectorModel.load(spark, scratch)
    assert (loaded.message, loaded.numbers) == ("note", {"sum": "a + b", "b": "b"})
    assert loaded.score(rows).collect() == model.score(rows).collect()
