"""Made-up texts and labels, and accuracy on held-out labels. The insults are there for the test only."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logsieve.llm import toxicity
from logsieve.llm.toxicity import Lexicon, MisspellingFinder, learn_model, toxicity_scores, with_toxicity

TERMS = ["idiot", "moron", "worthless", "ababa"]
FINDER = MisspellingFinder(TERMS)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(st.sampled_from(TERMS), st.lists(st.tuples(st.integers(0, 9), st.sampled_from(["", "a", "b", "o", "xx", "é"]), st.booleans()), max_size=3))
def test_finds_what_is_one_edit_away(word, edits):
    for at, put, keep in edits:
        word = word[:at] + put + word[at + (not keep) :]
    found = FINDER.find(word)
    assert (found is not None) == any(distance(word, t) <= 1 for t in TERMS)
    assert found is None or distance(word, found) <= 1


def test_a_full_automaton_starts_anew(monkeypatch):
    monkeypatch.setattr(toxicity, "STATES", 5)
    finder = MisspellingFinder(TERMS)
    assert [finder.find(w) for w in ("idoit", "idiott", "morn", "wrthless", "calm") * 3] == [None, "idiot", "moron", "worthless", None] * 3
    assert len(finder.states) < 40


@pytest.mark.parametrize(
    ("text", "quoted"),
    [
        ('"Hello" she waved, you idiot, and "bye"', False),
        ('the note "you idiot" was found', True),
        ('a sign, "idiot", hung there', True),
        ("« pauvre idiot » fut lu", True),
        ('"never closed, you idiot', False),
        ('you idiot" is all', False),
        ('"one" idiot "two"', False),
        ("he said idiot", True),
        ("you idiot", False),
    ],
)
def test_only_words_inside_an_open_quotation_are_quoted(text, quoted):
    assert [hit[-1] for hit in Lexicon(TERMS).hits(text)] == [quoted]


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity_scores(spark, folder).join(labels, "doc_id").where("held_out").select("toxic", "predicted").collect()
    right = sum(r.toxic == r.predicted for r in rows)
    assert right >= 0.97 * len(rows)
    assert sum(r.toxic and r.predicted for r in rows) >= 0.9 * sum(r.toxic for r in rows)


def test_odd_rows_quotation_and_no_labels(spark):
    rows = [(1, None), (2, ""), (3, "you are an idiot"), (4, "you are an idi0t"), (5, 'the report said "idiot" was used'), (6, "a calm text " * 20_000), (3, "you are an idiot")]
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    score = {r.doc_id: r.toxicity for r in with_toxicity(documents, learn_model(documents, labels)).collect()}
    assert score[1] == score[2] == score[6] == 0
    assert score[3] > score[4] >= 0.5 > score[5] > 0
    assert with_toxicity(documents.limit(0), learn_model(documents.limit(0), labels)).count() == 0
