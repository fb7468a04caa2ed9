"""Short fingerprints of texts, from which the likeness of two texts can be told.

One-permutation MinHash: every five-word shingle is hashed once. The top bits of
its hash choose one of 256 bins, and each bin keeps its smallest hash. An empty
bin borrows from another, chosen by hashing its number and the count of tries
until a filled bin comes up (optimal densification), so like texts borrow alike.
Eight low-order bits of each bin are stored, 256 bytes in all. Two unlike bins
agree in eight bits once in 256 times, which the likeness is corrected for.

All of it is one expression over the text.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SHINGLE = 5
BINS = 256
BIN_SHIFT = 56
IN_BIN = (1 << BIN_SHIFT) - 1
#: Tries for an empty bin before it takes the filled bin that a hash of both ranks first.
TRIES = 8
LOW_BITS = 8
WORDS = 64 // LOW_BITS
#: Documents that are put in order together, about.
SLICE_ROWS = 2_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def shingle_hashes(text: Column) -> Column:
    """Hashes of a text's five-word shingles; with fewer words, of the whole sequence; without words, none."""
    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.when(F.size(h) == 0, F.array().cast("array<bigint>"))
        .when(F.size(h) < SHINGLE, F.array(F.xxhash64(h)))
        .otherwise(F.transform(F.sequence(F.lit(0), F.size(h) - SHINGLE), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(SHINGLE)]))),
    )


def bin_of(value: Column) -> Column:
    """Bins in signed order: the smallest hashes are in bin 0."""
    return F.shiftright(value, BIN_SHIFT) + BINS // 2


def smallest_by_bin(hashes: Column) -> Column:
    """One value for each bin in order. The bin's largest possible value marks it as empty."""
    marks = F.lit([((b - BINS // 2) << BIN_SHIFT) | IN_BIN for b in range(BINS)]).cast("array<bigint>")
    return let(F.sort_array(F.concat(hashes, marks)), lambda all_: F.filter(all_, lambda x, i: (i == 0) | (F.shiftright(x, BIN_SHIFT) != F.shiftright(F.get(all_, i - 1), BIN_SHIFT))))


def is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(IN_BIN)) == IN_BIN


def filled(bins: Column) -> Column:
    """Bins with the empty ones filled from others; if all are empty, all are 0."""

    def borrowed(b: Column) -> Column:
        tries = [let(F.get(bins, F.pmod(F.xxhash64(b, F.lit(t)), F.lit(BINS)).cast("int")), lambda v: F.when(~is_empty(v), v)) for t in range(TRIES)]
        ranked = F.array_min(F.transform(F.filter(bins, lambda v: ~is_empty(v)), lambda v: F.struct(F.xxhash64(b, bin_of(v)).alias("rank"), v.alias("value"))))
        return F.coalesce(*tries, ranked["value"], F.lit(0))

    return F.transform(bins, lambda v, b: F.when(is_empty(v), borrowed(b)).otherwise(v))


def packed(bins: Column) -> Column:
    """The low-order bits of all bins, eight bins to a 64-bit number."""
    low = lambda v: v.bitwiseAND(F.lit((1 << LOW_BITS) - 1))
    return F.transform(
        F.sequence(F.lit(0), F.lit(BINS // WORDS - 1)),
        lambda w: F.aggregate(F.slice(bins, w * WORDS + 1, WORDS), F.lit(0).cast("bigint"), lambda all_, v: F.shiftleft(all_, LOW_BITS).bitwiseOR(low(v))),
    )


def fingerprint(text: Column) -> Column:
    """A text's fingerprint as an array of 64-bit numbers; null counts as the empty text."""
    return let(smallest_by_bin(shingle_hashes(F.coalesce(text, F.lit("")))), lambda bins: let(filled(bins), packed))


def as_text(print_: Column) -> Column:
    """A fingerprint as 512 hexadecimal digits."""
    return F.array_join(F.transform(print_, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two texts have in common, 0 to 1; 1 for equal fingerprints."""
    # Folding each byte onto its lowest bit leaves a 1 where two bins differ.
    fold = lambda x, n: x.bitwiseOR(F.shiftrightunsigned(x, n))
    unlike = lambda x: F.bit_count(fold(fold(fold(x, 4), 2), 1).bitwiseAND(F.lit(0x0101010101010101)))
    different = F.aggregate(F.zip_with(a, b, lambda x, y: unlike(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    chance = 2.0**-LOW_BITS
    return F.greatest(F.lit(0.0), (1 - different / BINS - chance) / (1 - chance))


def borders_below(value: Column, borders: list[int]) -> Column:
    """How many of the sorted ``borders`` are smaller than ``value``.

    Looks at every k-th border first and then between two of them, k being the root of
    their number, so that tables of many slices are not held against all borders.
    """
    k = math.isqrt(len(borders)) + 1
    fine = [borders[i : i + k] for i in range(0, len(borders), k)]
    smaller = lambda among: F.size(F.filter(among, lambda b: b < value))
    numbers = lambda found, kind: F.lit(found).cast(kind)
    inside = lambda part: (part - 1) * k + smaller(F.get(numbers(fine, "array<array<bigint>>"), part - 1))
    return let(smaller(numbers([f[0] for f in fine], "array<bigint>")), lambda part: F.when(part == 0, 0).otherwise(inside(part))) if borders else F.lit(0)


def with_next(documents: DataFrame, order: str, columns: list[str]) -> DataFrame:
    """Add ``next_`` columns: those of the row with the next smaller ``order``, and for the smallest that of the largest.

    Rows are cut into slices by ``order``, and each is put in order by itself.
    The largest row of each slice also travels to the slice above as its last, so
    only slice borders (one value for each) are known to all tasks. Repeated
    values follow each other in any order.
    """
    n = documents.count()
    slices = max(1, n // SLICE_ROWS)
    cuts = documents.stat.approxQuantile(order, [k / slices for k in range(1, slices)], 0.1 / slices) if slices > 1 else []
    rows = documents.withColumn("slice", borders_below(F.col(order), sorted({int(c) for c in cuts})))
    largest = sorted((r.slice, r.top) for r in rows.groupBy("slice").agg(F.max(order).alias("top")).collect())
    if not largest:
        return rows.drop("slice").select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    above: list[int | None] = [None] * (largest[-1][0] + 1)
    for k, (s, _) in enumerate(largest):
        above[s] = largest[(k + 1) % len(largest)][0]
    guests = rows.where(F.col(order).isin([top for _, top in largest])).dropDuplicates([order])
    moved = F.get(F.lit(above).cast("array<int>"), F.col("slice"))
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumns({"slice": moved, "guest": F.lit(True)}))
    after = Window.partitionBy("slice").orderBy("guest", F.desc(order))
    return both.withColumns({f"next_{c}": F.lead(c).over(after) for c in columns}).where("not guest").drop("slice", "guest")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and a copy whose last third comes from the next document.

    The likeness to that copy and to the next document shows how well
    fingerprints tell edited texts from unrelated ones.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    printed = documents.withColumn("print", fingerprint(F.col("text")))
    n, third = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third))
    rows = with_next(printed, "doc_id", ["text", "print"]).select("doc_id", n.cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    rows = rows.select("doc_id", "n_chars", "print", "next_print", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("edited")).alias("edited_print"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
