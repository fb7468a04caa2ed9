"""Laws of the isolation forest: sampling, growth, path lengths and scores."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from logsieve.operators.detector import fit_detector, training_content
from logsieve.operators.forest import PORTION, Forest, _drawer, _in_portions, _lengths, _tree_grower, average_path, counted_rows, depth_limit, draw_samples
from logsieve.plans import jobs


@pytest.fixture(scope="module")
def model(spark, small):
    return fit_detector(jobs.training_logs(spark, small), num_trees=20)


def drawn(table, **options):
    fitted = jobs.fitted_rows(table)
    return draw_samples(counted_rows(fitted, training_content()), fitted.count(), **options)


def test_samples_are_distinct_rows_and_full(spark, small):
    fitted = jobs.fitted_rows(jobs.training_logs(spark, small))
    sizes = drawn(fitted, num_trees=20, max_samples=64).groupBy("tree_id").agg(F.count("*").alias("n"), F.countDistinct("content", "copy").alias("d")).collect()
    assert len(sizes) == 20 and all(r["n"] == r["d"] == 64 for r in sizes)
    copies = {r.content: r.copies for r in counted_rows(fitted, training_content()).collect()}
    assert all(0 <= r.copy < copies[r.content] for r in drawn(fitted, num_trees=20).collect())


def test_sample_ignores_partitioning(spark, small):
    table = jobs.training_logs(spark, small)
    a = drawn(table, num_trees=5, max_samples=50).collect()
    b = drawn(table.repartition(7).orderBy(F.rand(3)), num_trees=5, max_samples=50).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_detector_ignores_partitioning(spark, small):
    table = jobs.training_logs(spark, small)
    a, b = (fit_detector(t, num_trees=5) for t in (table, table.repartition(7).orderBy(F.rand(3))))
    assert (a.nodes, a.offset, a.scaler, a.text) == (b.nodes, b.offset, b.scaler, b.text)


def test_every_copy_is_equally_likely(spark):
    # One content with 900 copies and 100 single ones: each row should be in a tenth of the samples.
    counted = spark.createDataFrame([(7, 900), *[(1000 + k, 1) for k in range(100)]], "content long, copies long")
    sample = draw_samples(counted, 1000, num_trees=300, max_samples=100).collect()
    of_many = [r.copy for r in sample if r.content == 7]
    assert len(sample) == 30_000 and abs(len(of_many) - 27_000) < 400
    assert np.bincount(of_many, minlength=900).min() > 5 and max(np.bincount(of_many)) < 70


def test_tree_shape(model):
    psi = model.forest.psi
    limit = depth_limit(psi)
    nodes = {(r[0], r[1]): r for r in model.nodes}
    for (tree, node), r in nodes.items():
        assert r[2] <= limit
        if r[3] is None:
            continue
        left, right = nodes[(tree, 2 * node)], nodes[(tree, 2 * node + 1)]
        assert left[5] + right[5] == r[5]
    for tree in range(20):
        leaves = [r for (t, _), r in nodes.items() if t == tree and r[3] is None]
        assert sum(r[5] for r in leaves) == psi


def test_udf_path_lengths_match_local_walk(spark, small, model):
    rows = jobs.fitted_rows(jobs.log_records(spark, small)).limit(300)
    got = rows.select(model.features(spark).alias("x"), model.scorer(spark).path_lengths(*model.inputs()).alias("h")).collect()
    x = np.array([r["x"] for r in got], dtype=np.float64).astype(np.float32)
    want = model.forest.path_lengths(x)
    assert np.allclose(np.array([r["h"] for r in got]), want)
    bound = depth_limit(model.forest.psi) + average_path(model.forest.psi)
    assert (want <= bound + 1e-9).all()


def test_scores_and_cut(spark, small, model):
    raw = model.with_raw_score(jobs.fitted_training(spark, small), out="raw").select("raw").collect()
    values = np.array([r[0] for r in raw])
    assert ((values >= -1) & (values < 0)).all()
    assert model.offset == pytest.approx(np.quantile(values, 0.2), abs=1e-12)
    n = len(values)
    assert (values < model.offset).sum() <= math.ceil(0.2 * (n - 1))


def test_planted_outlier_scores_lowest(spark):
    rng = np.random.default_rng(0)
    # made-up numeric rows: a tight cluster plus one far point
    rows = [("m" * int(rng.integers(10, 12)), int(rng.integers(100, 120))) for _ in range(400)] + [("m" * 200, 90000)]
    df = spark.createDataFrame(rows, "message string, request_time_ms long")
    model = fit_detector(df, message=None, num_trees=50)
    scored = model.score(df).orderBy("anomaly_score").first()
    assert scored["request_time_ms"] == 90000 and scored["is_anomaly"] == 1


def test_too_few_rows_is_an_error(spark):
    df = spark.createDataFrame([("one", 1), (None, 2), ("x", None)], "message string, request_time_ms long")
    with pytest.raises(ValueError):
        fit_detector(df)


def test_empty_vocabulary_is_an_error(spark):
    df = spark.createDataFrame([("a", 1), ("!", 2), ("b c", 3)], "message string, request_time_ms long")
    with pytest.raises(ValueError):
        fit_detector(df)


@pytest.mark.parametrize("psi, width", [(2, 1), (256, 3), (1024, 2), (256, 40)])
def test_looked_up_path_lengths_equal_walked_ones(psi, width):
    rng = np.random.default_rng(psi + width)
    # made-up features: mostly 0 where there are many, as text weights are
    made = lambda n: (np.round(rng.normal(size=(n, width)), 2) * (rng.random((n, width)) < max(0.1, 2 / width))).astype(np.float32)
    trees = [_tree_grower(1, depth_limit(psi))(pd.DataFrame({"tree_id": t, "features": list(made(psi))})) for t in range(9)]
    nodes = pd.concat(trees).astype(object)
    forest = Forest.from_nodes(nodes.where(nodes.notna(), None).to_dict("records"), psi)
    x = made(3000)
    x[:5, 0] = [np.inf, -np.inf, -0.0, 1e30, -1e-40]
    assert np.array_equal(_lengths(x, *forest.masks()), forest.path_lengths(x))


def test_large_batches_are_scored_in_portions():
    sizes = []

    def make(tokens, numbers):
        sizes.append(len(numbers))
        return numbers

    values = pa.array(range(7 * PORTION + 3))
    assert _in_portions(make, values, values).equals(values) and max(sizes) == PORTION
    assert len(_in_portions(make, values[:0], values[:0])) == 0


def test_draw_below_a_cut_is_part_of_the_whole_draw():
    counted = pd.DataFrame({"content": np.arange(500) * 7919, "copies": np.arange(500) % 4 + 1})
    part, whole = (pd.concat(_drawer(20, 3, cut)([counted])) for cut in (0.03, 1.0))
    assert len(whole) == 20 * counted["copies"].sum()
    wanted = whole[whole["x"] < 0.03]
    assert sorted(part.itertuples(index=False, name=None)) == sorted(wanted.itertuples(index=False, name=None))
