"""Removing passages that stand in several documents, all but the first time.

A window is a run of ``window`` words. Words go if they lie in a window that also
starts earlier in the corpus.

Windows of equal words must meet in one place without moving the whole corpus:

1. Each window is named by the smallest hash of its eight-word shingles. Neighbours
   mostly share it, so a document falls into passages of windows with one name.
2. Only passages whose name occurs again can hold repeated windows. Of equal
   passages the first stays, and the others go whole.
3. What is left are different passages of one name. They are dealt over shards by
   name. Each shard builds a compressed FM-index of its passages, and streams them
   through it by backward search: a window's interval lists all its places, and the
   window is reported if the earliest is not its own.

A name with very many different passages is split over several shards: each
indexes a part of them and searches for all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.fm_index import FMIndex
from logsieve.llm.stages import stored

WINDOW = 20
SHINGLE = 8
#: Passages that one shard indexes, about.
SHARD_PASSAGES = 10_000
PASSAGES = "name long, passage long, doc_id long, start int, end int, inner boolean"

_RNG = np.random.default_rng(11)
_FOR_WORDS = _RNG.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_UNMIX = np.uint64(pow(int(_MIX), -1, 1 << 64))


def words_of(text: str | None) -> list[bytes]:
    """Words between blanks, tabs and line ends; other space characters belong to words."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def without_words(text: str, stretches: list[tuple[int, int]]) -> tuple[str, int]:
    """A text without the given stretches of words, all else as it was, and how many words went."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"\S+", data)]
    left, at, n_removed, done = [], 0, 0, 0
    for start, end in sorted(stretches):
        start = max(start, done)
        if start < end <= len(places):
            # Stretches that touch go as one, with the space between them.
            if start > done or not n_removed:
                left.append(data[at : places[start][0]])
            at, done, n_removed = places[end - 1][1], end, n_removed + end - start
    return b"".join([*left, data[at:]]).decode("utf-8", "surrogatepass"), n_removed


def hashes_of(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def split_passages(words: np.ndarray, lengths: np.ndarray, window: int) -> pd.DataFrame:
    """Passages of several documents, whose hashed words follow each other in ``words``.

    A row has the document's place in ``lengths``, the passage's name, a hash of
    its words, its first word and the one after its last, and whether a shingle
    occurs twice in it.
    """
    begins = np.cumsum(lengths) - lengths
    document = np.repeat(np.arange(len(lengths)), lengths)
    n = len(words) - SHINGLE + 1
    shingles = sum((words[k : k + n] * _FOR_WORDS[k] for k in range(SHINGLE)), np.zeros(n, np.uint64))
    shingles = (shingles ^ (shingles >> np.uint64(31))) * _MIX
    shingles ^= shingles >> np.uint64(29)
    names, width, wanted = shingles, 1, window - SHINGLE + 1
    while width < wanted:
        step = min(width, wanted - width)
        names = np.minimum(names[: len(names) - step], names[step:])
        width += step
    # Windows that run into the next document do not count, and end a passage.
    whole = document[: len(names)] == document[window - 1 :]
    new = np.concatenate([[True], (names[1:] != names[:-1]) | (whole[1:] != whole[:-1])])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(names)) + window - 1
    starts, ends = starts[whole[starts]], ends[whole[starts]]
    # A polynomial hash of any stretch comes from two prefix sums; odd factors can be divided out.
    powers = np.cumprod(np.full(len(words), _MIX, np.uint64))
    inverse = np.cumprod(np.full(len(words), _UNMIX, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers)])
    content = (sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64)
    # Few shingles occur twice. Sorting values is much cheaper than sorting places, so only places that may be of such shingles are sorted.
    ordered = np.sort(shingles)
    twice = np.zeros(1 << 16, bool)
    twice[ordered[1:][ordered[1:] == ordered[:-1]] & np.uint64(0xFFFF)] = True
    order = np.flatnonzero(twice[shingles & np.uint64(0xFFFF)])
    order = order[np.argsort(shingles[order], kind="stable")]
    last_place = np.full(n + 1, -1)
    same = shingles[order[1:]] == shingles[order[:-1]]
    last_place[order[1:][same]] = order[:-1][same]
    ranges = np.stack([starts, ends - SHINGLE + 1], axis=1).reshape(-1)
    inner = np.maximum.reduceat(last_place, ranges)[::2] >= starts if len(starts) else np.zeros(0, bool)
    own = document[starts]
    return pd.DataFrame({"document": own, "name": names[starts].view(np.int64), "passage": content.view(np.int64), "start": starts - begins[own], "end": ends - begins[own], "inner": inner})


def in_portions(batch: pd.DataFrame, words: int = 100_000) -> Iterator[pd.DataFrame]:
    """Rows of a batch, so many at a time that their texts have about ``words`` words."""
    portion = batch["text"].str.len().fillna(0).cumsum() // (6 * words)
    yield from (rows for _, rows in batch.groupby(portion, sort=True))


def passages_of(documents: DataFrame, window: int) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for portion in (p for batch in batches for p in in_portions(batch)):
            words = [hashes_of(words_of(t)) for t in portion["text"]]
            if max(map(len, words)) >= window:
                found = split_passages(np.concatenate(words), np.array([len(w) for w in words]), window)
                yield found.assign(doc_id=portion["doc_id"].to_numpy()[found.pop("document")])

    return documents.mapInPandas(rows, PASSAGES)


def repeated_windows(shard: pd.DataFrame, window: int) -> pd.DataFrame:
    """Windows of a shard's passages that start earlier too: ``doc_id, start, end`` of stretches of words.

    Rows marked ``indexed`` make up the index; all rows are searched for.
    """
    lengths = shard["words"].map(len).to_numpy() // 8
    symbols = np.unique(np.frombuffer(b"".join(shard["words"]), np.uint64), return_inverse=True)[1] + 1
    kinds = int(symbols.max()) + 1
    first = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    row = np.repeat(np.arange(len(shard)), lengths)
    at = np.arange(len(symbols)) - first[row]
    doc, place = shard["doc_id"].to_numpy()[row], shard["start"].to_numpy()[row] + at

    indexed = shard["indexed"].to_numpy()[row]
    # A 0 after each passage keeps patterns from running into the next one.
    gaps = np.cumsum(at[indexed] == 0) - 1
    spots = np.arange(int(indexed.sum())) + gaps
    text = np.zeros(len(spots) + int(shard["indexed"].sum()), np.int64)
    text[spots] = symbols[indexed]
    source = np.full(len(text), -1)
    source[spots] = np.flatnonzero(indexed)
    index = FMIndex(text, kinds, window)

    asked = np.flatnonzero(at <= lengths[row] - window)
    low, high = np.zeros(len(asked), np.int64), np.full(len(asked), len(text), np.int64)
    for k in range(window - 1, -1, -1):
        low, high = index.extend(symbols[asked + k], low, high)
        # A pattern found only in its own place, or nowhere, will not be found elsewhere when longer.
        more = high - low > indexed[asked]
        asked, low, high = asked[more], low[more], high[more]
    if len(asked) == 0:
        return pd.DataFrame({"doc_id": [], "start": [], "end": []})
    order = np.empty(len(symbols), np.int64)
    by_place = np.lexsort((place, doc))
    new = np.concatenate([[True], (np.diff(doc[by_place]) != 0) | (np.diff(place[by_place]) != 0)])
    order[by_place] = np.cumsum(new)
    intervals, which = np.unique(np.stack([low, high], axis=1), axis=0, return_inverse=True)
    places = np.append(order[source[index.order]], 0)
    earliest = np.minimum.reduceat(places, intervals.reshape(-1))[::2]
    late = asked[earliest[which.reshape(-1)] < order[asked]]
    return pd.DataFrame({"doc_id": doc[late], "start": place[late], "end": place[late] + window})


def repeated_stretches(documents: DataFrame, window: int) -> DataFrame:
    """``doc_id, start, end``: stretches of words to remove; they may overlap."""
    texts = documents.select("doc_id", "text")
    # Most names occur once. Texts are split twice, so that only passages whose name occurs again are ever stored.
    named = passages_of(texts, window).groupBy("name").agg(F.count("*").alias("n"), F.bool_or("inner").alias("inner"))
    again = stored(named.where("n > 1 or inner").select("name"), "names")
    shared = stored(passages_of(texts, window).join(again, "name"), "passages")
    distinct = stored(shared.groupBy("name", "passage").agg(F.min(F.struct("doc_id", "start", "end")).alias("first"), F.bool_or("inner").alias("inner")), "distinct")
    copies = (
        shared.join(distinct.select("name", "passage", "first"), ["name", "passage"])
        .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start")))
        .select("doc_id", "start", "end")
    )

    different = distinct.groupBy("name").agg(F.count("*").alias("n"), F.bool_or("inner").alias("inner")).where("n > 1 or inner").select("name", "n")
    wanted = distinct.join(different, "name").select("first.*", "name", "passage", "n")
    by_document = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("name", "passage", "n", "start", "end")).alias("wanted"))
    shards = max(1, -(-wanted.count() // SHARD_PASSAGES))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for portion in (p for batch in batches for p in in_portions(batch)):
            rows = []
            for doc_id, text, passages in portion[["doc_id", "text", "wanted"]].itertuples(index=False):
                words = hashes_of(words_of(text))
                rows += [(doc_id, p["name"], p["passage"], p["n"], p["start"], words[p["start"] : p["end"]].tobytes()) for p in passages]
            yield pd.DataFrame(rows, columns=["doc_id", "name", "passage", "n", "start", "words"])

    read = texts.join(by_document, "doc_id").mapInPandas(cut, "doc_id long, name long, passage long, n long, start int, words binary")
    parts = F.ceil(F.col("n") / SHARD_PASSAGES).cast("int")
    own = F.pmod(F.xxhash64("passage"), parts).cast("int")
    dealt = read.dropDuplicates(["name", "passage"]).select("*", own.alias("own"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    dealt = dealt.withColumns({"indexed": F.col("own") == F.col("part"), "shard": F.pmod(F.xxhash64("name", "part"), F.lit(shards)).cast("int")})
    dealt = dealt.withColumn("split", F.when(F.col("n") > SHARD_PASSAGES, F.xxhash64("name", "part")).otherwise(0))
    searched = dealt.groupBy("shard", "split").applyInPandas(lambda rows: repeated_windows(rows, window), "doc_id long, start int, end int")
    return copies.union(searched)


def without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, rest, kept`` for every row of ``documents``.

    ``rest`` is the text with only the repeated stretches cut out, ``kept`` its
    words joined by one blank. Null texts have no words. Rows that repeat a
    ``doc_id`` count as one document.
    """
    stretches = repeated_stretches(documents, window).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("stretches"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, stretches in batch[["doc_id", "text", "stretches"]].itertuples(index=False):
                found = [(s["start"], s["end"]) for s in stretches] if stretches is not None else []
                rest, n_removed = without_words(text, found) if text and found else (text or "", 0)
                out.append((doc_id, len(words_of(text)), n_removed, rest))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "rest"])

    found = documents.select("doc_id", "text").join(stretches, "doc_id", "left").mapInPandas(cut, "doc_id long, n_words long, n_removed long, rest string")
    return found.withColumn("kept", F.array_join(F.array_remove(F.split("rest", r"[ \t-\r]+"), ""), " "))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take passages of 20 words and more that repeat over the corpus out of every document but the first."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
