"""Components against all pairs compared directly."""

import os
import random
import re
from collections import defaultdict

import pytest

from logsieve.llm import near_duplicates
from logsieve.llm.near_duplicates import components, near_duplicate_groups, star_links


def expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = frozenset(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders = defaultdict(list)
    for i, s in sets.items():
        for shingle in s:
            holders[shingle].append(i)
    for a in sets:
        shared = defaultdict(int)
        for shingle in sets[a]:
            for b in holders[shingle]:
                shared[b] += b < a
        for b, n in shared.items():
            if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def found(documents):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents).collect()}


def test_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    assert found(documents) == expected([(r.doc_id, r.text) for r in documents.collect()])


@pytest.mark.parametrize("part", [2000, 7])
def test_chains_and_copies(spark, monkeypatch, part):
    """Made-up chains, in which neighbours are alike but ends are not, and edited copies of one text."""
    monkeypatch.setattr(near_duplicates, "PART", part)
    rng, texts = random.Random(4), []
    for _ in range(4):
        words = [str(rng.random()) for _ in range(80)]
        for k in range(12):
            texts.append(" ".join(words))
            words[k * 6 % 80] = str(rng.random())
            texts.append(" ".join(words[: -rng.randrange(1, 9)]))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert found(spark.createDataFrame(rows, "doc_id long, text string")) == expected(rows)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (4, "A b"), (5, "a\tB"), (6, "a b c d e f"), (7, "word " * 100_000), (8, "word word word word word"), (9, "É"), (10, "é")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, keys string")
    assert found(documents) == expected(rows)
    assert found(documents.limit(0)) == {}
    assert near_duplicate_groups(documents.union(documents)).count() == 2 * len(rows)


def test_large_groups_need_few_links(spark):
    # 200 documents that share buckets with the same 30 firsts
    found = spark.createDataFrame([(k, list(range(30)), 0) for k in range(30, 230)], "doc_id long, firsts array<long>, least long")
    links = star_links(found)
    assert links.count() == 200 + 29
    assert {r.component for r in components(links).collect()} == {0}
