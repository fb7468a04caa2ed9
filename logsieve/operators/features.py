"""Text and numeric features of log records.

Fitting (vocabulary, inverse document frequency, scaling statistics) is a
handful of aggregations with map-side partial aggregation, whose results are
bounded by the vocabulary size and collected to the driver. Applying the
fitted state is a pure column expression: it needs no join or aggregate, so
the same code serves batch tables and streams.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.text import tokenize

#: The numeric features of log records: name and SQL expression, in the order they follow the text weights.
LOG_NUMBERS = {"request_time_ms": "request_time_ms", "message_length": "length(message)"}
#: Terms that the search for the most frequent ones keeps track of: three quarters of a power of two, which fills its table.
TRACKED_TERMS = 3 << 14
#: The frequent-items sketch miscounts a term by at most this share of all terms, divided by those it tracks.
SKETCH_ERROR = 3.5 * 0.75


def fitted_rows(df: DataFrame, message: str | None = "message", numbers: dict[str, str] = LOG_NUMBERS) -> DataFrame:
    """Rows that a detector fits on: the message, if it is used, and all numeric features are known."""
    known = [F.expr(e).isNotNull() for e in ([message] if message else []) + list(numbers.values())]
    return df.where(reduce(and_, known))


def term_counts(df: DataFrame, text: str = "message") -> DataFrame:
    """(term, count): total occurrences of every term over the rows."""
    return df.select(F.explode(tokenize(F.col(text))).alias("term")).groupBy("term").count()


def vocabulary(df: DataFrame, k: int = 100, text: str = "message") -> DataFrame:
    """(term_index, term, count): the ``k`` most frequent terms, ties by ascending term.

    ``term_index`` numbers the kept terms in ascending term order, the order
    of their feature positions.
    """
    rows = [(i, term, count) for i, (term, count, _) in enumerate(top_terms(df, k, text))]
    return df.sparkSession.createDataFrame(rows, "term_index int, term string, count long")


def idf_table(df: DataFrame, vocab: DataFrame, text: str = "message", n: int | None = None) -> DataFrame:
    """(term, df, idf) for the terms of ``vocab`` over the rows of ``df``.

    ``n`` (counted when not given) includes rows without terms. The
    vocabulary is at most ``k`` rows, so it is broadcast to the exploded terms.
    """
    n = df.count() if n is None else n
    seen = (
        df.select(F.explode(F.array_distinct(tokenize(F.col(text)))).alias("term"))
        .join(F.broadcast(vocab.select("term")), "term")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("df"))
    )
    dfreq = F.coalesce(F.col("df"), F.lit(0)).cast("long")
    return vocab.select("term").join(seen, "term", "left").select(
        "term",
        dfreq.alias("df"),
        (F.log((F.lit(1.0 + n)) / (F.lit(1.0) + dfreq)) + F.lit(1.0)).alias("idf"),
    )


def top_terms(df: DataFrame, k: int = 100, text: str = "message") -> list[tuple[str, int, int]]:
    """(term, total count, rows that hold it) of the ``k`` terms with the highest count, ties by ascending term.

    Returned in ascending term order, which is the order of their feature
    positions. A mergeable sketch finds the terms that may be among the first
    ``k``, and only these are counted: ids in the texts make ever new terms, which
    would all have to be shuffled. Where the sketch's error bound cannot rule out
    that it missed one, as in a text whose terms are all rare, every term is counted.
    """
    terms = df.select(F.explode(tokenize(F.col(text))).alias("term"))
    tracked = F.expr(f"approx_top_k(term, {TRACKED_TERMS}, {TRACKED_TERMS})")
    n, found = terms.agg(F.count(F.lit(1)), tracked).first()
    error = SKETCH_ERROR / TRACKED_TERMS * n
    least = found[k - 1]["count"] - error if found and len(found) >= k else 0
    best = _most_frequent(df, [t["item"] for t in found or [] if t["count"] >= least], k, text)
    # A term that the sketch left out occurs at most twice its error.
    if 2 * error >= (best[-1][1] if len(best) == k else 1):
        counted = term_counts(df, text).orderBy(F.desc("count"), F.asc("term")).limit(k).collect()
        best = _most_frequent(df, [r["term"] for r in counted], k, text)
    return sorted(best)


def _most_frequent(df: DataFrame, terms: list[str], k: int, text: str) -> list[tuple[str, int, int]]:
    """The ``k`` most frequent of ``terms``, most frequent first, with their count and the number of rows that hold them."""
    if not terms:
        return []
    each = df.select(tokenize(F.col(text))).mapInArrow(_tally(terms), "term string, count long, rows long")
    counted = each.groupBy("term").agg(F.sum("count").alias("count"), F.sum("rows").alias("rows"))
    return [tuple(r) for r in counted.orderBy(F.desc("count"), F.asc("term")).limit(k).collect()]


def _tally(terms: list[str]):
    """mapInArrow function: how often each of ``terms`` occurs in a task's arrays of terms, and in how many of them."""

    def tally(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        wanted, size = pa.array(terms, pa.string()), len(terms)
        count, rows = np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            found = pc.fill_null(pc.index_in(pc.list_flatten(batch.column(0)), value_set=wanted), -1).to_numpy(zero_copy_only=False)
            row, known = pc.list_parent_indices(batch.column(0)).to_numpy(zero_copy_only=False), found >= 0
            count += np.bincount(found[known], minlength=size)
            rows += np.bincount(np.unique(row[known].astype(np.int64) * size + found[known]) % size, minlength=size)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([wanted.take(pa.array(held)), pa.array(count[held]), pa.array(rows[held])], ["term", "count", "rows"])

    return tally


def smoothed_idf(n: int, df: int) -> float:
    """ln((1 + n) / (1 + df)) + 1: never below 1, so no known term weighs 0."""
    return math.log((1.0 + n) / (1.0 + df)) + 1.0


@dataclass
class TextModel:
    """Fitted vocabulary (ascending term order) with counts, df and idf."""

    terms: list[str]
    counts: list[int]
    doc_freq: list[int]
    idf: list[float]
    n_docs: int

    def held_weights(self, df: DataFrame, key: str, text: str = "message") -> DataFrame:
        """(key, term, weight): the weights that are not 0, a row for each vocabulary term that a text holds.

        The work for a text grows with the vocabulary terms in it, not with the vocabulary.
        """
        idf = F.create_map(*[F.lit(x) for pair in zip(self.terms, map(float, self.idf)) for x in pair]).cast("map<string,double>")
        known = df.select(key, F.filter(tokenize(F.col(text)), lambda t: t.isin(self.terms)).alias("known"))
        held = known.select(key, "known", F.sort_array(F.array_distinct("known")).alias("held"))
        count = lambda t, k: (F.size(k) - F.size(F.array_remove(k, t))).cast("double")
        raw = held.select(key, "held", F.zip_with("held", F.array_repeat("known", F.size("held")), lambda t, k: count(t, k) * F.element_at(idf, t)).alias("raw"))
        norm = F.sqrt(F.aggregate("raw", F.lit(0.0), lambda total, x: total + x * x))
        each = raw.select(key, norm.alias("norm"), F.explode(F.arrays_zip("held", "raw")).alias("one"))
        return each.select(key, F.col("one.held").alias("term"), (F.col("one.raw") / F.col("norm")).alias("weight"))


def fit_text(df: DataFrame, max_features: int = 100, text: str = "message", n_docs: int | None = None) -> TextModel:
    """Fit the vocabulary and smoothed idf over the rows of ``df``."""
    n = df.count() if n_docs is None else n_docs
    top = top_terms(df, max_features, text)
    return TextModel(
        terms=[t for t, _, _ in top],
        counts=[count for _, count, _ in top],
        doc_freq=[rows for _, _, rows in top],
        idf=[smoothed_idf(n, rows) for _, _, rows in top],
        n_docs=n,
    )


@dataclass
class ScalerModel:
    """Mean and scale (population deviation, 1 when 0) of each numeric feature."""

    names: list[str]
    means: list[float]
    scales: list[float] = field(default_factory=list)

    def zscore(self, name: str, value: Column) -> Column:
        i = self.names.index(name)
        return (value.cast("double") - F.lit(self.means[i])) / F.lit(self.scales[i])


def fit_scaler_and_count(df: DataFrame, numbers: dict[str, str] = LOG_NUMBERS) -> tuple[ScalerModel, int]:
    """Scaling statistics of the numeric features, plus the row count, in one pass.

    Whole numbers have exact sums, which do not depend on how the rows are
    partitioned; for fractions the last digits of the statistics may.
    """
    rows = df.select(*[F.expr(e).alias(name) for name, e in numbers.items()])
    aggs = [F.count(F.lit(1)).alias("_n")]
    for name in numbers:
        if isinstance(rows.schema[name].dataType, T.IntegralType):
            x = F.col(name).cast("decimal(19,0)")
            aggs.append(F.struct(F.count(x).alias("n"), F.sum(x).alias("sum"), F.sum((x * x).cast("decimal(38,0)")).alias("squares")).alias(name))
        else:
            x = F.col(name).cast("double")
            aggs.append(F.struct(F.avg(x).alias("mean"), F.stddev_pop(x).alias("deviation")).alias(name))
    row = rows.agg(*aggs).first()
    means, scales = [], []
    for name in numbers:
        found = row[name].asDict()
        if "squares" in found:
            n, total, squares = (int(found[part] or 0) for part in ("n", "sum", "squares"))
            found = {"mean": total / n if n else 0.0, "deviation": math.sqrt(n * squares - total * total) / n if n else 0.0}
        means.append(found["mean"] or 0.0)
        scales.append(found["deviation"] or 1.0)
    return ScalerModel(list(numbers), means, scales), int(row["_n"])
