"""Spelling variants against a comparison of every two words."""

import random

import numpy as np
import pytest

from logsieve.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def compared(counts):
    found = {}
    for word, n in counts.items():
        near = [(-m, w) for w, m in counts.items() if one_edit(word, w)]
        best = min(near, default=(0, None))
        form = best[1] if near and -best[0] >= 10 * n else None
        found[word] = [form, None, n, len(near), -best[0] if form else None]
    for word, row in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        row[1] = root
    return sorted((w, *row) for w, row in found.items())


def made_up_words(draw, letters, sizes, n):
    """Random words, and others that one to three edits make of them."""
    words = {"".join(draw.choices(letters, k=draw.choice(sizes))) for _ in range(n)}
    for _ in range(3):
        for w in list(words):
            k = draw.randrange(len(w) + 1)
            words.add(w[:k] + draw.choice(["", draw.choice(letters)]) + w[k + draw.choice([0, 1]) :])
    return sorted(w for w in words if len(w) >= 7)


@pytest.mark.parametrize("letters", ["ab", "abcdeé×", "abcdefghijklmnopqrstuvwxyzß"])
def test_forms_and_roots_equal_those_of_all_comparisons(spark, letters):
    draw = random.Random(letters)
    counts = {w: 2 * 10 ** draw.randrange(5) + draw.randrange(2) for w in made_up_words(draw, letters, range(7, 12), 120)}
    found = spelling.with_forms(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == compared(counts)


@pytest.mark.parametrize("filled", [0.0, 0.3, 0.8, 1.0])
def test_words_at_one_edit_share_a_list_however_full_the_dictionary_is(filled):
    draw = random.Random(3)
    words = made_up_words(draw, "abcd", range(7, 11), 60)
    grams = np.random.default_rng(1).random(spelling.BUCKETS)
    common = grams < filled
    # A longer gram is never more common than a shorter one inside it only in a real dictionary; nothing relies on it.
    keys = {w: set(spelling.index_keys(w, common)) for w in words}
    assert all(keys[a] & keys[b] for a in words for b in words if one_edit(a, b))


def test_words_are_whole_runs_with_ascii_capitals_lowered(spark):
    texts = [(1, "ÉTRANGERS Strasse-strassen strasse", 5), (1, None, 5), (None, "strassen STRASSEN étrangers 日本", 5), (2, "", 5), (3, "ÉTRANGERS short short", 5)]
    found = spelling.spelling_variants(spark.createDataFrame(texts, "doc_id long, text string, n long")).collect()
    assert sorted((r.word, r.form, r.root, r.n, r.n_near) for r in found) == [("strasse", None, "strasse", 2, 1), ("strassen", None, "strassen", 3, 1), ("Étrangers", None, "Étrangers", 2, 0)]


def test_an_empty_table_gives_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
