"""The index against plain search, and removal against a table of all windows."""

import os
import random
import re

import numpy as np

from logsieve.llm import repeated_passages
from logsieve.llm.fm_index import FMIndex
from logsieve.llm.repeated_passages import without_repeats


def test_index_finds_all_places():
    rng = np.random.default_rng(0)
    text = np.append(rng.integers(1, 5, 700), 0)
    index = FMIndex(text, 5, 6)
    for _ in range(200):
        at, n = rng.integers(0, 690), rng.integers(1, 7)
        pattern = text[at : at + n] if rng.random() < 0.8 else rng.integers(1, 5, n)
        low, high = np.array([0]), np.array([len(text)])
        for symbol in pattern[::-1]:
            low, high = index.extend(np.array([symbol]), low, high)
        places = [k for k in range(len(text) - n + 1) if (text[k : k + n] == pattern).all()]
        assert sorted(index.order[low[0] : high[0]]) == places


def expected(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][k : k + window]), (i, k))
    out = {}
    for i, w in words.items():
        gone = set()
        for k in range(len(w) - window + 1):
            if first[tuple(w[k : k + window])] < (i, k):
                gone |= set(range(k, k + window))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def found(documents, window=20):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_repeats(documents, window).collect()}


def test_documents(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    assert found(documents) == expected([(r.doc_id, r.text) for r in documents.collect()], 20)


def test_few_words_and_split_shards(spark, monkeypatch):
    """Made-up texts of few different words, whose windows repeat in all ways, over many small shards."""
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", 7)
    rng = random.Random(1)
    line = [rng.choice("abcdefgh") for _ in range(30)]
    rows = [(k, " ".join(rng.choice("ab") for _ in range(rng.randrange(60)))) for k in range(40)]
    rows += [(100 + k, " ".join([*rng.choices("abcdefgh", k=9), *line, *rng.choices("abcdefgh", k=9)])) for k in range(40)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string"), 9) == expected(rows, 9)


def test_odd_rows(spark):
    text = " ".join(map(str, range(30)))
    rows = [(5, text), (3, f"x y \t{text}\n"), (1, None), (2, ""), (4, "word " * 50_000), (7, text.replace(" ", "　"))]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int")
    assert found(documents) == expected(rows, 20)
    assert found(documents.limit(0)) == {}


def test_rest_of_a_text_keeps_its_lines(spark):
    passage = " ".join(map(str, range(30)))
    rows = [(1, passage), (2, f"a\tb\n\n{passage}\nc  d\n{passage} {passage}\n"), (3, "e\n\tf  g ")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.rest for r in without_repeats(documents).collect()} == {1: passage, 2: "a\tb\n\n\nc  d\n\n", 3: "e\n\tf  g "}
    assert found(documents) == expected(rows, 20)


def test_passages_know_whether_a_shingle_occurs_twice_in_them():
    rng = np.random.default_rng(3)
    words = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    for start in range(100, 2900, 300):
        words[start + 15 : start + 27] = words[start : start + 12]
    lengths = np.array([1000, 10, 1990])
    found = repeated_passages.split_passages(words, lengths, 20)
    begins = np.cumsum(lengths) - lengths
    for row in found.itertuples():
        own = words[begins[row.document] + row.start : begins[row.document] + row.end]
        shingles = [tuple(own[k : k + 8]) for k in range(len(own) - 7)]
        assert row.inner == (len(set(shingles)) < len(shingles))
    assert 0 < found["inner"].sum() < len(found)
