import os

import numpy as np
from pyspark.sql import functions as F

from logsieve.llm.mixing import TARGETS, copies, fit_rates, mixed, mixing_rates


def test_targets_are_met_and_classes_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = mixing_rates(spark, folder).collect()
    used = np.array([[r.n_tokens * r.rate * r[f"p_{d}"] for d in TARGETS] for r in rows]).sum(axis=0)
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert np.abs(used / used.sum() - np.array(list(TARGETS.values()))).max() < 0.01
    assert all(0 <= r.rate <= 4 and abs(r.p_good + r.p_poor + r.p_toxic - 1) < 1e-9 for r in rows)
    label = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0").collect()}
    told = [(r.p_poor > r.p_good) == (label[r.doc_id] == 0) for r in rows if r.doc_id in label]
    assert sum(told) > 0.85 * len(told)


def test_rates_of_certain_domains(spark):
    """With certain domains the right rates can be worked out by hand."""
    rows = spark.createDataFrame([(90, [1.0, 0.0]), (10, [0.0, 1.0])], "tokens long, posterior array<double>")
    a, b = (r.rate for r in rows.select(fit_rates(rows, [0.5, 0.5], 0.0, 10.0).alias("rate")).collect())
    assert abs(90 * a - 10 * b) < 0.1
    a, b = (r.rate for r in rows.select(fit_rates(rows, [0.8, 0.2], 1.0, 10.0, 1.125).alias("rate")).collect())
    assert abs(a - 1) < 0.01 and abs(b - 2.25) < 0.01


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, "a b", 1), (3, "a b", 1), (4, "x " * 100_000, 1)], "doc_id long, text string, tokens int")
    labels = spark.createDataFrame([(1, None, None), (None, 1, 0), (3, 1, 0)], "doc_id long, quality int, toxic int")
    assert sorted((r.doc_id, r.tokens) for r in mixed(rows, labels).collect()) == [(1, 0), (2, 0), (3, 2), (3, 2), (4, 100_000)]
    assert mixed(rows, labels.limit(0)).count() == 5
    assert mixed(rows.limit(0), labels).count() == 0


def test_copies(spark):
    drawn = [r.n for r in spark.range(4000).select(copies(F.lit(1.25), F.col("id")).alias("n")).collect()]
    assert set(drawn) == {1, 2} and abs(np.mean(drawn) - 1.25) < 0.03
