import hashlib
import os
import re

from pyspark.sql import functions as F

from logsieve.llm import fingerprints
from logsieve.llm.fingerprints import as_text, document_fingerprints, fingerprint, likeness, with_next


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def jaccard(a, b):
    a, b = shingles(a), shingles(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "SLICE_ROWS", 30)
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    order = sorted(texts, reverse=True)
    after = dict(zip(order, order[1:] + order[:1], strict=True))
    rows = document_fingerprints(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    off = []
    for r in rows:
        text, other = texts[r.doc_id], texts[after[r.doc_id]]
        third = len(text) // 3
        edited = text[: len(text) - third] + other[:third]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        off += [abs(r.near_edited - jaccard(text, edited)), abs(r.near_next - jaccard(text, other))]
    assert max(off) < 0.2 and sum(off) / len(off) < 0.03


def test_odd_rows(spark):
    # Made up for the test.
    texts = [None, "", " \n", "a", "a b c d", "a b c d e f", "größer  \t als", "word " * 50_000, " ".join(map(str, range(100_000)))]
    rows = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, print int")
    prints = {r.doc_id: r.p for r in rows.select("doc_id", as_text(fingerprint(F.col("text"))).alias("p")).collect()}
    assert all(len(p) == 512 for p in prints.values())
    assert prints[0] == prints[1] == prints[2] == "0" * 512 and len(set(prints.values())) == len(texts) - 2
    alike = rows.select(likeness(fingerprint(F.col("text")), fingerprint(F.col("text"))).alias("x")).collect()
    assert all(r.x == 1 for r in alike)


def test_next_row(spark):
    rows = spark.createDataFrame([(k * k,) for k in range(100)], "n long")
    assert {(r.n, r.next_n) for r in with_next(rows, "n", ["n"]).collect()} == {(k * k, ((k - 1) % 100) ** 2) for k in range(100)}
    assert with_next(rows.where("n = 4"), "n", ["n"]).collect() == [(4, 4)]
    assert with_next(rows.limit(0), "n", ["n"]).count() == 0


def test_borders_below_a_value(spark):
    for borders in ([], [5], [-3, 0, 4], list(range(0, 200, 7))):
        rows = spark.range(-10, 210).select("id", fingerprints.borders_below(F.col("id"), borders).alias("n")).collect()
        assert [r.n for r in rows] == [sum(b < r.id for b in borders) for r in rows]
