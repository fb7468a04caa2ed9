"""Nearest vectors by cosine with an inverted multi-index.

Vectors are scaled to length one and cut into halves. Each half is quantised by
a codebook of its own, so a vector lies in one of K x K cells. A search goes
through the cells in order of the summed distance of both halves, which a heap
gives without sorting them all, until the cells hold the wanted share of all
vectors; every vector in them is compared exactly.

The codebooks, and the share that reaches the wanted recall, are learned from a
bounded sample; the codebooks grow with the table. Every vector is indexed and
every cell can be opened.

Neighbouring cells are packed into groups of a bounded number of vectors, and a
larger cell fills several. A vector is sent to its group once. A query travels to
the groups that hold its cells, with the list of these, and is answered as it
arrives: a task holds one group's vectors and one batch of queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors that codebooks and share are learned from, chosen by a hash of their id.
SAMPLE_ROWS = 10_000
#: Vectors that one cell holds on average, as long as a codebook has no more than the most centroids.
VECTORS_PER_CELL, MOST_CENTROIDS = 10, 128
#: Vectors that one group holds at most, about, and queries that are compared with them at once.
VECTORS_PER_GROUP, QUERIES_AT_ONCE = 2_000, 500
SENT_AT_ONCE = 5_000


def codebook(rows: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """K-means centroids; with fewer rows than centroids, the rows themselves."""
    centres = rows[rng.permutation(len(rows))[:size]].copy()
    for _ in range(rounds):
        nearest = np.argmin(distances(rows, centres), axis=1)
        for k in range(len(centres)):
            if (mine := nearest == k).any():
                centres[k] = rows[mine].mean(axis=0)
    return centres


def distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances."""
    return (rows**2).sum(axis=1)[:, None] - 2 * rows @ centres.T + (centres**2).sum(axis=1)


def pairs_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of indices in order of the sum of their distances."""
    by_first, by_second = np.argsort(first), np.argsort(second)
    heap = [(first[by_first[0]] + second[by_second[0]], 0, 0)]
    while heap:
        _, i, j = heapq.heappop(heap)
        yield int(by_first[i]), int(by_second[j])
        if j + 1 < len(by_second):
            heapq.heappush(heap, (first[by_first[i]] + second[by_second[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(by_first):
            heapq.heappush(heap, (first[by_first[i + 1]] + second[by_second[0]], i + 1, 0))


class MultiIndex:
    """Codebooks of both halves and the share of all vectors that a search looks at."""

    def __init__(self, sample: np.ndarray, nearest: int, recall: float, centroids: int):
        rng = np.random.default_rng(7)
        sample = unit(sample)
        self.cut = max(1, sample.shape[1] // 2)
        self.books = [codebook(half, centroids, rng) for half in self.halves(sample)]
        self.share = self._share(sample, nearest, recall, rng)

    def halves(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows[:, : self.cut], rows[:, self.cut :]

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """The cell of each vector: centroid of the first half times K plus that of the second."""
        first, second = (np.argmin(distances(h, b), axis=1) for h, b in zip(self.halves(unit(rows)), self.books, strict=True))
        return first * len(self.books[1]) + second

    def opened(self, query: np.ndarray, counts: np.ndarray, share: float | None = None) -> list[int]:
        """The cells that a query looks at; ``counts`` has the vectors in each."""
        first, second = (distances(h, b)[0] for h, b in zip(self.halves(unit(query[None])), self.books, strict=True))
        wanted, cells = (share or self.share) * counts.sum(), []
        for i, j in pairs_by_distance(first, second):
            if wanted <= 0:
                break
            if counts[cell := i * len(second) + j]:
                cells.append(cell)
                wanted -= counts[cell]
        return cells

    def _share(self, sample: np.ndarray, nearest: int, recall: float, rng: np.random.Generator) -> float:
        """The share with which searches in the sample find ``recall`` of the true neighbours."""
        cells, asked = self.cells(sample), rng.permutation(len(sample))[:300]
        counts, needed = np.bincount(cells, minlength=len(self.books[0]) * len(self.books[1])), []
        likeness = sample[asked] @ sample.T
        likeness[np.arange(len(asked)), asked] = -np.inf
        for q, row in zip(asked, likeness, strict=True):
            order = self.opened(sample[q], counts, 1.0)
            before = dict(zip(order, np.cumsum(counts[order]), strict=True))
            needed += [before[cells[k]] / len(sample) for k in np.argsort(-row)[: min(nearest, len(sample) - 1)]]
        return float(np.quantile(needed, recall)) if needed else 1.0


def unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; dividing by the largest component first keeps huge and tiny ones finite."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def best_of(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, looked_at: np.ndarray, nearest: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and cosines of its nearest vectors, of those that its row of ``looked_at`` names.

    A matrix product finds the candidates. Their cosines are then summed in one
    fixed order, so that equal vectors get equal scores and ties go by id.
    """
    likeness = np.where(looked_at, unit(queries) @ unit(vectors).T, -np.inf)
    least = np.partition(likeness, -nearest, axis=1)[:, -nearest] if len(vectors) > nearest else np.full(len(queries), -np.inf)
    found = []
    for query, row, bound in zip(queries, likeness, least, strict=True):
        near = np.flatnonzero((row >= bound - 1e-9) & (row > -np.inf))
        cosines = (vectors[near] * query).sum(axis=1) / (np.sqrt((vectors[near] ** 2).sum(axis=1)) * np.sqrt((query**2).sum()))
        first = np.lexsort((ids[near], -cosines))[:nearest]
        found.append((ids[near][first], cosines[first]))
    return found


def answers(queries: pd.DataFrame, vectors: np.ndarray, ids: np.ndarray, cells: np.ndarray, nearest: int) -> Iterator[pd.DataFrame]:
    """``query_id, vec_id, score``: what each query finds in its cells of one group."""
    held, place = np.unique(cells, return_inverse=True)
    for k in range(0, len(queries), QUERIES_AT_ONCE):
        some = queries.iloc[k : k + QUERIES_AT_ONCE]
        own = some["vec_id"].to_numpy()
        opened = np.stack([np.isin(held, c) for c in some["cells"]])
        found = best_of(np.stack(some["vector"]), vectors, ids, opened[:, place] & (ids != own[:, None]), nearest)
        near, scores = (np.concatenate(part) for part in zip(*found, strict=True))
        yield pd.DataFrame({"query_id": np.repeat(own, [len(n) for n, _ in found]), "vec_id": near, "score": scores})


def packed(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first group of each cell and the number of groups that it is spread over, given the vectors in each cell."""
    first, parts = np.zeros(len(counts), np.int64), np.ones(len(counts), np.int64)
    group = held = 0
    for cell, n in enumerate(counts):
        if held and held + n > VECTORS_PER_GROUP:
            group, held = group + 1, 0
        first[cell], parts[cell] = group, max(1, math.ceil(n / VECTORS_PER_GROUP))
        group, held = group + parts[cell] - 1, held + n if parts[cell] == 1 else VECTORS_PER_GROUP
    return first, parts


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, vector`` (doubles) of the rows that have a direction: no null or non-finite component, not all zero."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select("vec_id", vector.alias("vector")).where(finite & F.exists(vector, lambda x: x != 0))


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, nearest: int = 5, recall: float = 0.96) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows of ``embeddings`` found for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Rows without a direction, or whose
    length differs from the sample's most common one, take no part. A query never
    finds rows with its own id; repeated queries are asked once. Ties go to the
    smaller ``vec_id``. With fewer rows than ``nearest``, all are returned.
    """
    spark = embeddings.sparkSession
    vectors = usable_vectors(embeddings)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()["vector"]
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if sample.empty:
        return empty
    size = int(sample.map(len).mode()[0])
    centroids = min(MOST_CENTROIDS, max(1, round(math.sqrt(embeddings.count() / VECTORS_PER_CELL))))
    index = spark.sparkContext.broadcast(MultiIndex(np.stack([v for v in sample if len(v) == size]), nearest, recall, centroids))

    @F.pandas_udf("int")
    def cell(rows: pd.Series) -> pd.Series:
        return pd.Series(index.value.cells(np.stack(rows)) if len(rows) else [], dtype="int32")

    indexed = vectors.where(F.size("vector") == size).withColumn("cell", cell("vector"))
    counts = np.zeros(len(index.value.books[0]) * len(index.value.books[1]), np.int64)
    for r in indexed.groupBy("cell").count().collect():
        counts[r.cell] = r["count"]
    first, parts = packed(counts)
    places = spark.createDataFrame(pd.DataFrame({"cell": np.arange(len(counts), dtype="int32"), "first": first, "parts": parts}))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns, rows = ["group", "vec_id", "vector", "cells"], []
        for batch in batches:
            for query_id, vector in zip(batch["vec_id"], batch["vector"], strict=True):
                by_group: dict[int, list[int]] = {}
                for c in index.value.opened(np.asarray(vector), counts):
                    for group in range(first[c], first[c] + parts[c]):
                        by_group.setdefault(group, []).append(c)
                rows += [(group, query_id, vector, cells) for group, cells in by_group.items()]
                if len(rows) >= SENT_AT_ONCE:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
        yield pd.DataFrame(rows, columns=columns)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, held, ready = None, [], None
        for batch in batches:
            for g, rows in batch.groupby("group"):
                if g != group:
                    group, held, ready = g, [], None
                asks = rows["cells"].notna()
                if not asks.all():
                    held.append(rows[~asks])
                if asks.any() and held:
                    if ready is None:
                        entries = pd.concat(held)
                        ready = np.stack(entries["vector"]), entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
                    yield from answers(rows[asks], *ready, nearest)

    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    entries = indexed.join(F.broadcast(places), "cell").select((F.col("first") + part).alias("group"), "vec_id", "vector", "cell")
    asked = usable_vectors(queries).where(F.size("vector") == size).dropDuplicates(["vec_id"])
    sent = asked.mapInPandas(send, "group long, vec_id long, vector array<double>, cells array<int>")
    # In each group the vectors come before the queries, which have cells.
    dealt = entries.unionByName(sent, allowMissingColumns=True).repartition("group").sortWithinPartitions("group", F.col("cells").isNotNull())
    found = dealt.mapInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, the sample that index quality is watched on."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"))
