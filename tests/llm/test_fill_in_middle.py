"""Rearranged documents against a plain Python version, and rebuilt texts against the first ones."""

import hashlib

import pytest

from logsieve.llm import fill_in_middle as fim


def plain(doc_id, text):
    """Form, cuts and output by the rules, written without Spark."""
    text, n = text or "", len(text or "")
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


TEXTS = ["", None, "a", "ab", "über 😀 den\r\nWolken\x00", "has <P> in it", "<M", "<<S", "x" * 70_000 + "é" * 70_000, "same", "same"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i % 7 else None, TEXTS[i % len(TEXTS)], "no", 3) for i in range(150)] + [(5, "ü" * 9, "no", 3)] * 3
    return spark.createDataFrame(rows, "doc_id long, text string, form string, row int")


def test_digests_cuts_and_forms_follow_the_rules(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    wanted = []
    for doc_id, text, *_ in documents.collect():
        form, a, m, output = plain(doc_id, text)
        wanted.append((doc_id, len(text or ""), form, a, m, sha(output), sha(text or "")))
    found = [tuple(r) for r in fim.rearranged_digests(spark, scratch).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    assert {f[2] for f in found} == {"plain", "psm", "spm"}


def test_pieces_join_to_the_rearranged_and_the_first_text(documents):
    pieces = fim.rearranged(documents)
    outputs = sorted(r.text for r in fim.joined(pieces).collect())
    assert outputs == sorted(plain(r.doc_id, r.text)[3] for r in documents.collect())
    assert max(len(r.piece) for r in pieces.collect()) <= fim.PIECE
    assert sorted(r.text for r in fim.joined(fim.restored(pieces)).collect()) == sorted(r.text or "" for r in documents.collect())


def test_an_empty_table_gives_no_pieces(documents):
    assert fim.restored(fim.rearranged(documents.limit(0))).count() == 0
