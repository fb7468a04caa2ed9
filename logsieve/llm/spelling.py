"""Grouping the spelling variants of a corpus: words that differ by one inserted, deleted or replaced letter.

Words are indexed by grams of variable length. A dictionary tells which grams are
common, that is, shared by more than ``LIST`` words; each word is cut into the
shortest gram at its start and the shortest at its end that are not common, so
every list of the index stays short. One edit leaves at least one of both grams as
it is unless they overlap at the edit. For a word whose grams can both be affected,
the lists of what the edit leaves on its two sides are merged instead: the word is
also indexed by its letters without the edited one, for just those places. Words
that share a list are then compared.

The dictionary is a table of ``BUCKETS`` hashed grams, whatever the corpus. When it
fills up, more grams count as common and more lists are merged; no pair is lost.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.llm.stages import stored

#: Letters of Latin script; runs of them that are long enough are words.
LETTERS = r"[A-Za-zÀ-ÿ]"
LEAST_LETTERS, LEAST_COUNT = 7, 2
#: A common gram has more words than this. Grams of fewer letters than ``LEAST_GRAM`` always count as common.
LIST, LEAST_GRAM = 24, 3
BUCKETS = 1 << 22
#: A form occurs at least this many times as often as its variant.
FORM_RATIO = 10
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def runs(text: Column) -> Column:
    """All whole runs of at least ``LEAST_LETTERS`` letters in a text, as written; none in a null one."""
    return F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{LEAST_LETTERS},}}"), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """A word with A to Z in lower case and other letters as they are."""
    return F.translate(word, CAPITALS, SMALL)


def word_counts(words: DataFrame) -> DataFrame:
    """``word, n`` of the words in column ``word`` that are long and frequent enough; a null is no word."""
    counted = words.where(F.length("word") >= LEAST_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
    return counted.where(F.col("n") >= LEAST_COUNT)


def _bucket(gram: str) -> int:
    return zlib.crc32(gram.encode()) % BUCKETS


def common_grams(words: DataFrame) -> np.ndarray:
    """For each bucket, whether more than ``LIST`` words have a gram at their start or end that falls into it."""

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [_bucket(gram) for w in batch["word"] for k in range(LEAST_GRAM, len(w) + 1) for gram in (f"^{w[:k]}", f"{w[-k:]}$")]
            buckets, n = np.unique(np.array(grams, np.int64), return_counts=True)
            yield pd.DataFrame({"bucket": buckets, "n": n})

    counted = words.select("word").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    common = np.zeros(BUCKETS, bool)
    common[counted.where(F.col("n") > LIST).select("bucket").toArrow()["bucket"].to_numpy()] = True
    return common


def index_keys(word: str, common: np.ndarray) -> list[str]:
    """The lists of the index that a word stands in. Two words at one edit share one at least."""
    size = len(word)
    first = next((k for k in range(LEAST_GRAM, size + 1) if not common[_bucket(f"^{word[:k]}")]), size + 1)
    last = next((k for k in range(LEAST_GRAM, size + 1) if not common[_bucket(f"{word[-k:]}$")]), size + 1)
    keys = [f"^{word[:first]}"] * (first <= size) + [f"{word[-last:]}$"] * (last <= size)
    # Edits at these letters affect both grams, and so do letters put in between two of them.
    keys += {word[:k] + word[k + 1 :] for k in range(max(0, size - last), min(size, first))}
    return keys + [word] * (max(0, size - last + 1) <= min(size, first - 1))


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for every two of the given ``word, n`` that one edit turns into each other, in both directions."""
    shared = words.sparkSession.sparkContext.broadcast(np.packbits(common_grams(words)))

    def index(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            rows = [(key, word, n) for word, n in zip(batch["word"], batch["n"], strict=True) for key in index_keys(word, common)]
            yield pd.DataFrame(rows, columns=["key", "word", "n"])

    lists = words.select("word", "n").mapInPandas(index, "key string, word string, n long").groupBy("key").agg(F.collect_list(F.struct("word", "n")).alias("words"))
    pairs = lists.where(F.size("words") > 1).select("words", F.explode("words").alias("a")).select("a", F.explode("words").alias("b"))
    near = pairs.where(F.levenshtein("a.word", "b.word", 1) == 1).select("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n"))
    return near.repartition("word").distinct()


def with_forms(counts: DataFrame) -> DataFrame:
    """Add to each ``word, n`` its usual spelling.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it
    is ``FORM_RATIO`` times as frequent, with its count ``form_n``; ``root`` is where
    following the forms ends, the word itself if it has none; ``n_near`` counts near words.
    """
    counts = stored(counts, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    nearest = counts.join(near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best), "word", "left")
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = nearest.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n")
    )
    found = stored(found, "forms")
    forms = found.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    followed = found.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is so much more frequent than the last one that the largest count limits the steps.
    for _ in range(int(math.log(max(found.agg(F.max("n")).first()[0] or 1, 1), FORM_RATIO))):
        followed = followed.join(forms, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return found.join(followed, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Words of all texts with their usual spellings (see ``with_forms``). Repeated rows count each time; null texts have no words."""
    return with_forms(word_counts(documents.select(F.explode(runs(F.col("text"))).alias("run")).select(lower_ascii(F.col("run")).alias("word"))))
