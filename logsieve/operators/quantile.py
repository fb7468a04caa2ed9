"""Exact quantiles of a numeric column without one task holding every value.

Spark's ``percentile`` is exact but keeps every distinct value of the column
in a single aggregation buffer. Here a mergeable sketch first tells a narrow band
that holds the wanted order statistic, and only values in that band are shuffled.
If they are still many, the band is narrowed with fixed-size histograms (at most
``bins`` rows reach the driver per pass) until it holds few enough distinct values
to collect.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _order_stat(values: DataFrame, k: int, max_collect: int, bins: int) -> tuple[float, int]:
    """The k-th smallest (0-based) of ``values`` (columns x, n), and how many rows are no larger.

    The smallest and largest value left fall into different buckets, so each
    pass narrows the range.
    """
    below, left = 0, values
    while True:
        stats = left.agg(F.count(F.lit(1)).alias("d"), F.min("x").alias("lo"), F.max("x").alias("hi")).first()
        if stats["d"] <= max_collect:
            for r in left.orderBy("x").collect():
                below += int(r["n"])
                if k < below:
                    return float(r["x"]), below
            raise ValueError("rank beyond the number of values")
        lo, hi = float(stats["lo"]), float(stats["hi"])
        # Halved first: the range of two finite numbers may itself not be one.
        share = (F.col("x") / 2 - F.lit(lo / 2)) / F.lit(hi / 2 - lo / 2)
        bucket = F.least(F.floor(share * F.lit(float(bins))), F.lit(bins - 1))
        for r in left.groupBy(bucket.alias("b")).agg(F.sum("n").alias("n"), F.min("x").alias("lo"), F.max("x").alias("hi")).orderBy("b").collect():
            if k < below + int(r["n"]):
                left = values.filter(F.col("x").between(r["lo"], r["hi"]))
                break
            below += int(r["n"])
        else:
            raise ValueError("rank beyond the number of values")


def exact_quantile(df: DataFrame, column: str, q: float, max_collect: int = 200_000, bins: int = 4096, sketch_size: int = 2000) -> float:
    """Linearly interpolated ``q`` quantile of the non-null values of ``column``.

    Uses the order statistics at 0-based position ``q * (n - 1)``, the same
    definition as NumPy's default and DuckDB's ``quantile_cont``. The sketch of
    this size is wrong by about 0.15 % of the ranks; a band that turns out not to
    hold the position is widened.
    """
    # Nulls are left out after storing: a filter below would compute the column a second time, which may be costly.
    stored = df.select(F.col(column).cast("double").alias("x")).persist(StorageLevel.MEMORY_AND_DISK)
    values = stored.where("x is not null")
    try:
        sketch = F.expr(f"kll_sketch_agg_double(x, {sketch_size})")
        n, sketch = values.agg(F.count(F.lit(1)), sketch).first()
        if n == 0:
            raise ValueError("quantile of an empty column")
        pos, margin = q * (n - 1), 0.005
        k = int(math.floor(pos))
        while True:
            ends = [min(1.0, max(0.0, q + side * margin)) for side in (-1, 1)]
            lo, hi = values.sparkSession.range(1).select(*[F.call_function("kll_sketch_get_quantile_double", F.lit(bytes(sketch)), F.lit(e)) for e in ends]).first()
            lo, hi = (-math.inf if ends[0] == 0 else lo), (math.inf if ends[1] == 1 else hi)
            inside = F.col("x").between(lo, hi)
            below, held = values.agg(F.count_if(F.col("x") < lo), F.count_if(inside)).first()
            if below <= k and min(k + 1, n - 1) < below + held:
                break
            margin *= 4
        band = values.where(inside).groupBy("x").agg(F.count(F.lit(1)).alias("n"))
        first, up_to = _order_stat(band, k - below, max_collect, bins)
        if pos == k or k + 1 < below + up_to:
            return first
        second = float(band.where(F.col("x") > first).agg(F.min("x")).first()[0])
        return first + (pos - k) * (second - first)
    finally:
        stored.unpersist()


def approx_quantile(df: DataFrame, column: str, q: float, relative_error: float = 1e-4) -> float:
    """A value of ``column`` whose rank is within ``relative_error * n`` of ``q * n``."""
    accuracy = max(1, int(math.ceil(1.0 / relative_error)))
    return float(df.agg(F.percentile_approx(F.col(column).cast("double"), q, accuracy)).collect()[0][0])
