import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logsieve.operators import features


def expected(texts, k):
    words = [re.findall(r"\w\w+", t.lower()) for t in texts if t is not None]
    counts = Counter(w for ws in words for w in ws)
    rows = Counter(w for ws in words for w in set(ws))
    return sorted((w, counts[w], rows[w]) for w in sorted(counts, key=lambda w: (-counts[w], w))[:k])


@pytest.mark.parametrize("tracked", [3 << 14, 3 << 6])
@pytest.mark.parametrize("rare", [2, 3000], ids=["few words", "mostly new ids"])
def test_top_terms_with_and_without_room_for_all(spark, monkeypatch, tracked, rare):
    monkeypatch.setattr(features, "TRACKED_TERMS", tracked)
    texts = [None, "", "?", *[f"user{k % rare} opened page{k % 7} page{k % 3} after login{k % 11}" for k in range(6000)]]
    df = spark.createDataFrame([(t,) for t in texts], "message string").repartition(5)
    for k in (1, 5, 20, 60):
        assert features.top_terms(df, k) == expected(texts, k)


def test_frequent_terms_are_found_without_counting_all(spark, monkeypatch):
    monkeypatch.setattr(features, "term_counts", None)
    texts = [f"id{k} opened page{k % 7}" for k in range(60_000)]
    df = spark.createDataFrame([(t,) for t in texts], "message string").repartition(5)
    assert features.top_terms(df, 8) == expected(texts, 8)


def test_no_terms(spark):
    assert features.top_terms(spark.range(3).select(F.lit(None).cast("string").alias("message"))) == []
