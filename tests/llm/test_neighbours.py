import os

import numpy as np

from logsieve.llm import neighbours
from logsieve.llm.neighbours import nearest_embeddings, nearest_vectors, pairs_by_distance


def test_pairs_come_in_order():
    rng = np.random.default_rng(2)
    a, b = rng.random(9), rng.random(6)
    pairs = list(pairs_by_distance(a, b))
    sums = [a[i] + b[j] for i, j in pairs]
    assert sums == sorted(sums) and len(set(pairs)) == 54


def exact(rows, query, nearest=5):
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    q = vectors[ids == query][0]
    cosines = (vectors * q).sum(axis=1) / np.sqrt((vectors**2).sum(axis=1) * (q**2).sum())
    order = [k for k in np.lexsort((ids, -cosines)) if ids[k] != query][:nearest]
    return {int(ids[k]): cosines[k] for k in order}


def test_recall_and_scores(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rows = [r for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r.embedding is not None]
    found = nearest_embeddings(spark, folder).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: r.rank):
        by_query.setdefault(r.query_id, []).append(r)
    assert set(by_query) == {r.vec_id for r in rows if r.vec_id % 50 == 0}
    hits = 0
    for q, mine in by_query.items():
        best = exact(rows, q)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5] and [-r.score for r in mine] == sorted(-r.score for r in mine)
        hits += sum(r.vec_id in best for r in mine)
        assert all(abs(best[r.vec_id] - r.score) < 1e-12 for r in mine if r.vec_id in best)
    assert hits >= 0.9 * 5 * len(by_query)


def test_odd_rows(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [2.0, 2.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [None, 1.0]), (7, [1.0]), (8, [1.0, 1.0]), (50, [1.0, 1.0])]
    embeddings = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, score string")
    found = nearest_vectors(embeddings, embeddings.where("vec_id % 50 = 0"), nearest=3).collect()
    assert {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (0, 50)} == {0: [1, 2, 8], 50: [1, 2, 8]}
    assert nearest_vectors(embeddings.limit(0), embeddings).count() == 0
    assert len(nearest_vectors(embeddings.where("vec_id in (0, 2)"), embeddings.where("vec_id = 0")).collect()) == 1


def test_cells_are_packed_into_groups_of_bounded_size(monkeypatch):
    monkeypatch.setattr(neighbours, "VECTORS_PER_GROUP", 10)
    first, parts = neighbours.packed(np.array([4, 6, 1, 25, 0, 3, 10]))
    assert list(zip(first, parts, strict=True)) == [(0, 1), (0, 1), (1, 1), (2, 3), (4, 1), (5, 1), (6, 1)]


def test_search_opens_few_of_many_grouped_vectors():
    """Made-up vectors around a thousand centres: a tenth of them is enough to find nine of ten neighbours."""
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1000, 32))[rng.integers(0, 1000, 100_000)] + 0.4 * rng.normal(size=(100_000, 32))
    index = neighbours.MultiIndex(vectors[: neighbours.SAMPLE_ROWS], 5, 0.96, 100)
    cells = index.cells(vectors)
    counts, units, hits, looked_at = np.bincount(cells, minlength=100 * 100), neighbours.unit(vectors), 0, 0
    for q in range(0, 100_000, 1000):
        likeness = units @ units[q]
        likeness[q] = -1
        opened = index.opened(vectors[q], counts)
        looked_at += counts[opened].sum()
        hits += np.isin(cells[np.argsort(-likeness)[:5]], opened).sum()
    assert hits >= 0.9 * 500 and looked_at < 0.1 * 100 * len(vectors)


def test_large_cells_are_searched_in_parts(spark, monkeypatch):
    """Made-up copies of one vector, more than a group holds."""
    monkeypatch.setattr(neighbours, "VECTORS_PER_GROUP", 50)
    rows = [(k, [1.0, 2.0] if k % 3 else [float(k), 1.0]) for k in range(600)]
    embeddings = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest_vectors(embeddings, embeddings.where("vec_id in (1, 100)")).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found] == [2, 4, 5, 7, 8, 1, 2, 4, 5, 7]
