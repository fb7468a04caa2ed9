import itertools
import os
import zlib

import numpy as np

from logsieve.llm.sharding import assign_shards, difference, split_evenly


def spread(sizes, part, parts):
    load = np.bincount(part, weights=sizes, minlength=parts)
    return load.max() - load.min()


def test_known_two_way_split():
    """Differencing 8, 7, 6, 5, 4 leaves a difference of 2, which is known for this example."""
    sizes = np.array([8, 7, 6, 5, 4])
    assert spread(sizes, split_evenly(sizes, 2), 2) == 2


def test_close_to_the_best_split():
    rng = np.random.default_rng(3)
    for _ in range(20):
        sizes = rng.integers(1, 100, 8)
        best = min(spread(sizes, np.array(p), 3) for p in itertools.product(range(3), repeat=8))
        assert spread(sizes, split_evenly(sizes, 3), 3) <= best + sizes.max() // 2


def test_every_part_is_placed_once():
    loads = np.random.default_rng(1).integers(0, 1000, (50, 7))
    placed = difference(loads)
    assert (np.sort(placed, axis=1) == np.arange(7)).all()


def check(rows, placed, shards):
    assert sorted(r.doc_id for r in placed) == sorted(r.doc_id for r in rows)
    where = {}
    for r in placed:
        where.setdefault((r.text_crc32, r.size), set()).add(r.shard)
    assert all(len(s) == 1 for s in where.values())
    for s in range(shards):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots)))


def test_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    placed = assign_shards(documents, 8).collect()
    check(documents.select("doc_id").collect(), placed, 8)
    load = np.bincount([r.shard for r in placed], weights=[r.size for r in placed])
    assert load.max() - load.min() < 0.001 * load.mean()


def test_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, 0), (1, None, 0), (2, "", 0), (3, "ä", 0), (4, "x" * 100_000, 0), (5, "ä", 1)], "doc_id long, text string, size int")
    placed = assign_shards(rows, 3).collect()
    check(rows.collect(), placed, 3)
    assert {(r.doc_id, r.size, r.text_crc32) for r in placed if r.doc_id < 4} == {(1, 8, 0), (2, 8, 0), (3, 10, zlib.crc32("ä".encode()))}
    assert assign_shards(rows.limit(0), 3).count() == 0
