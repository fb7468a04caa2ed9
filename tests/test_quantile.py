"""Exact and approximate quantiles against NumPy on made-up values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from logsieve.operators.quantile import approx_quantile, exact_quantile


@pytest.mark.parametrize("decimals", [2, 6])
def test_exact_quantile_matches_numpy(spark, decimals):
    rng = np.random.default_rng(decimals)
    v = np.round(rng.normal(size=3000), decimals)
    df = spark.createDataFrame([(float(x),) for x in v], "x double")
    for q in (0.0, 0.05, 0.2, 0.5, 1.0):
        for max_collect in (50, 200000):
            got = exact_quantile(df, "x", q, max_collect=max_collect, bins=16)
            assert got == pytest.approx(np.quantile(v, q), abs=1e-12)


def test_approx_quantile_rank_error(spark):
    rng = np.random.default_rng(7)
    v = rng.normal(size=5000)
    df = spark.createDataFrame([(float(x),) for x in v], "x double")
    got = approx_quantile(df, "x", 0.2, relative_error=1e-4)
    assert abs((v <= got).sum() - 0.2 * len(v)) <= 0.001 * len(v) + 1


def test_a_costly_column_is_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def score(x):
        computed.add(len(x))
        return x

    rows = spark.range(1000).select(F.arrow_udf(score, "long")("id").alias("x"))
    assert exact_quantile(rows, "x", 0.5) == 499.5
    assert computed.value == 1000
