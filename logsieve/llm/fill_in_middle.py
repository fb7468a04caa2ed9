"""Rearranging documents so that a language model learns to fill in their middle.

A document is cut at two places that its id decides. Its parts are written as
prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``), each after a
mark; some documents stay plain. No task ever holds a whole rearranged text: texts
travel as pieces keyed by document and position in the output, a shuffle that also
sorts brings them into order, and readers take them one after the other. Sorting
the same partitions by each piece's old place gives the first text again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The marks before prefix, middle and suffix, in the order of the first text.
MARKS = ["<P>", "<M>", "<S>"]
#: Which part follows which in each form, as positions in ``MARKS``.
ORDERS = {"psm": [0, 2, 1], "spm": [2, 0, 1]}
#: Characters in a piece at most, and in a batch of pieces that a task hands on.
PIECE, BATCH = 1 << 16, 1 << 22
#: Of 100 documents, those that are rearranged, and of 100 rearranged ones, those written suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
#: The row that opens a document has this position; it carries ``ABOUT`` and no text.
OPENING = -1
ABOUT = "doc_id long, n long, form string, prefix_chars long, middle_chars long"
PIECES = f"row long, position long, piece string, {ABOUT}"


def planned(documents: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, text, n, form, prefix_chars, middle_chars``: how each document is to be cut.

    A null text counts as empty and a null id as an empty one. Empty texts and those
    that hold a mark stay plain and have no cuts.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("n", F.length("text").cast("long"))
    marked = F.lit(False)
    for mark in MARKS:
        marked |= F.contains("text", F.lit(mark))
    form = F.when((F.col("n") == 0) | marked | (draw[2] % 100 >= REARRANGED), "plain").when(draw[3] % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    cuts = [draw[k] % (F.col("n") + 1) for k in range(2)]
    cut = F.col("form") != "plain"
    return texts.withColumn("form", form).select(
        "*", F.when(cut, F.least(*cuts)).alias("prefix_chars"), F.when(cut, F.greatest(*cuts) - F.least(*cuts)).alias("middle_chars")
    )


def _batches(rows: Iterable[tuple], schema: pa.Schema, text_at: int) -> Iterator[pa.RecordBatch]:
    """Rows in batches whose texts have a bounded size."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_at] or "") + 64
        if size >= BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)], schema=schema)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)


_PIECES = pa.schema([("row", pa.int64()), ("position", pa.int64()), ("piece", pa.string()), ("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64())])
_DIGESTED = _PIECES.append(pa.field("output_sha256", pa.string()))
_NOTHING = (None,) * 5


def _cut_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        for place, row, text, *about in _rows(batches):
            yield place, row, OPENING, "", *about
            n, form, first, middle = about[1:]
            parts = [(None, 0, n)]
            if form in ORDERS:
                bounds = [(0, first), (first, first + middle), (first + middle, n)]
                parts = [(MARKS[k], *bounds[k]) for k in ORDERS[form]]
            position = 0
            for mark, start, end in parts:
                pieces = [text[k : min(k + PIECE, end)] for k in range(start, end, PIECE)]
                for piece in [mark, *pieces] if mark else pieces:
                    yield place, row, position, piece, *_NOTHING
                    position += 1

    return _batches(rows(), pa.schema([("place", pa.int64()), *_PIECES]), 3)


def rearranged(documents: DataFrame, seed: int = 1) -> DataFrame:
    """The rearranged texts as pieces: within each partition, documents one after the other, each in output order.

    ``row`` tells documents apart, repeated rows and ids too. Each document opens with
    a row of position -1 that has its ``doc_id``, length, form and cuts. The shuffle goes
    by id and text, so that repeating a lost task sends every piece to the same place.
    """
    plans = planned(documents, seed)
    keyed = plans.select(F.xxhash64("doc_id", "text").alias("place"), F.monotonically_increasing_id().alias("row"), "text", "doc_id", "n", "form", "prefix_chars", "middle_chars")
    return keyed.mapInArrow(_cut_up, f"place long, {PIECES}").repartition("place").drop("place").sortWithinPartitions("row", "position")


def _output_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each output while its pieces pass; give every piece the place that the marks before it and the form say it came from."""

    def rows():
        about, sha, part = None, None, 0
        for row, position, piece, *rest in _rows(batches):
            if position == OPENING:
                if about:
                    yield *about, sha.hexdigest()
                about, sha, part = (row, OPENING, "", *rest), hashlib.sha256(), 0
                continue
            sha.update(piece.encode())
            if about[5] in ORDERS and piece in MARKS:
                part = MARKS.index(piece)
            else:
                yield row, (part << 40) + position, piece, *_NOTHING, None
        if about:
            yield *about, sha.hexdigest()

    return _batches(rows(), _DIGESTED, 2)


def _restored_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows():
        about, sha = None, None
        for _, position, piece, *rest in _rows(batches):
            if position == OPENING:
                if about:
                    yield *about, sha.hexdigest()
                about, sha = rest, hashlib.sha256()
            else:
                sha.update(piece.encode())
        if about:
            yield *about, sha.hexdigest()

    return _batches(rows(), pa.schema([*list(_DIGESTED)[3:], ("restored_sha256", pa.string())]), 2)


def restored(pieces: DataFrame) -> DataFrame:
    """Pieces of ``rearranged`` back in the order of the first texts, without marks; the opening rows gain ``output_sha256``.

    No second shuffle: all pieces of a document already lie in one partition.
    """
    return pieces.mapInArrow(_output_digests, f"{PIECES}, output_sha256 string").sortWithinPartitions("row", "position")


def joined(pieces: DataFrame, *keep: str | Column) -> DataFrame:
    """``row`` and whole ``text`` of each document from its pieces, for texts that fit into a task's memory."""
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "piece"))), lambda p: p.piece), "")
    return pieces.groupBy("row").agg(text.alias("text"), *[F.max(c).alias(c) for c in keep])


def rearranged_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's rearranged text and of the text rebuilt from it.

    Equal digests of the first and the rebuilt text show that nothing is lost. Repeated
    rows each give a row; an empty table gives none.
    """
    pieces = restored(rearranged(spark.read.parquet(f"{data_dir}/documents.parquet")))
    return pieces.mapInArrow(_restored_digests, f"{ABOUT}, output_sha256 string, restored_sha256 string")
