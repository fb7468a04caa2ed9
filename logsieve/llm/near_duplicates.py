"""Groups of documents whose sets of word shingles are alike (n-gram Jaccard join).

Two documents are linked if their sets' Jaccard likeness reaches a threshold;
what is wanted is each document's connected component, not all links. Documents
with equal sets count as one.

1. MinHash bands put documents that may be alike into buckets. At the threshold
   itself a pair misses all buckets once in a billion times, above it less often.
   Documents that buckets connect form a cluster.
2. A cluster is searched with a token-group matrix. Its documents are partitioned
   into groups of linked ones, and the matrix keeps the union of each group's
   tokens. A document's overlap with the union bounds its overlap with every
   member, so most groups are ruled out whole, and only the others are opened. One
   link to a group is enough to join it, so its other members are not compared.
3. Large clusters are searched in parts, each with the cluster's first document
   among its own. Then the documents that are not yet linked with the largest group
   are held against all parts. So every link that joins two groups is found.

The matrix has hashed columns: a row is a bitmap in which each token sets one bit.
A bit of the document that the group lacks proves a token that the group lacks, so
the bound holds whatever tokens share a bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.stages import forget, stored

SHINGLE = 5
BANDS, BAND_ROWS = 40, 4
BITS = 4096
#: Documents of a cluster that are searched together, about.
PART = 2_000
REMEMBERED = 200_000

_ODD = np.random.default_rng(5).integers(1, 1 << 63, SHINGLE + 1 + BANDS * BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOR_WORDS, _MIX, _FOR_BANDS = _ODD[:SHINGLE], _ODD[SHINGLE], _ODD[SHINGLE + 1 :]


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of a text's different five-word shingles, A-Z in lower case; of fewer words, one for all; of none, none."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    sums = np.zeros(max(1, n), np.uint64)
    for k in range(min(SHINGLE, len(words))):
        sums += values[k : k + max(1, n)] * _FOR_WORDS[k]
    sums = (sums ^ (sums >> np.uint64(32))) * _MIX
    return np.unique(sums ^ (sums >> np.uint64(29)))


def band_keys(tokens: np.ndarray) -> list[int]:
    """One key for each band of MinHash values."""
    smallest = np.full(len(_FOR_BANDS), np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(tokens), 2048):
        np.minimum(smallest, (tokens[k : k + 2048] * _FOR_BANDS[:, None]).min(axis=1), out=smallest)
    rows = smallest.reshape(BANDS, BAND_ROWS)
    return [xxhash.xxh64_intdigest(r.tobytes(), seed=k) - (1 << 63) for k, r in enumerate(rows)]


def bitmap(tokens: np.ndarray) -> np.ndarray:
    bits = np.zeros(BITS, bool)
    bits[(tokens >> np.uint64(20)) % np.uint64(BITS)] = True
    return np.packbits(bits).view(np.uint64)


def lacking(bits: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """For each row, the bits that ``bits`` has and the row lacks: at least so many tokens are missing."""
    return np.bitwise_count(bits & ~rows).sum(axis=1, dtype=np.int64)


def joining_links(part: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links ``a, b`` that connect a part's documents just as all its links would.

    ``part`` has ``doc_id`` and packed ``tokens``. If it has marked documents
    (``open``), links between two unmarked ones are known already and left out.
    """
    part = part.sort_values(["open", "doc_id"])
    ids, sets = part["doc_id"].to_numpy(), [np.frombuffer(t, np.uint64) for t in part["tokens"]]
    known = part["component"].to_numpy()
    sizes, bits = np.array([len(s) for s in sets]), np.stack([bitmap(s) for s in sets])
    unions, members, links = np.zeros((len(sets), BITS // 64), np.uint64), [], []
    group_of: dict[int, int] = {}
    for k, tokens in enumerate(sets):
        joined = group_of.get(known[k])
        if part["open"].iat[k] or joined is None:
            for g in np.flatnonzero(100 * (sizes[k] - lacking(bits[k], unions[: len(members)])) >= percent * sizes[k]):
                if g == joined or not part["open"].iat[k]:
                    continue
                inside = np.array(members[g])
                missing = lacking(bits[k], bits[inside])
                most = np.minimum(sizes[k] - missing, sizes[inside] - np.bitwise_count(bits[inside] & ~bits[k]).sum(axis=1, dtype=np.int64))
                near = np.flatnonzero((100 + percent) * most >= percent * (sizes[k] + sizes[inside]))
                for m in inside[near[np.argsort(missing[near], kind="stable")]]:
                    shared = len(np.intersect1d(tokens, sets[m], assume_unique=True))
                    if (100 + percent) * shared >= percent * (sizes[k] + sizes[m]):
                        links.append((ids[k], ids[m]))
                        joined = g if joined is None else joined
                        break
        if joined is None:
            joined = len(members)
            members.append([])
        group_of.setdefault(known[k], joined)
        members[joined].append(k)
        unions[joined] |= bits[k]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def describe(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, digest, keys``: what candidates are found by."""

    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            # Texts are taken out of the batch one by one, so that a task never holds them twice.
            sets = (shingle_set(text.as_py(), hashes) for text in batch.column("text"))
            found = [(len(s), xxhash.xxh128_digest(s.tobytes()), band_keys(s) if len(s) else []) for s in sets]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, zip(*found), schema.types[1:])], schema=schema)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, "doc_id long, n_shingles long, digest binary, keys array<long>")


def sets_of(documents: DataFrame) -> DataFrame:
    """``doc_id, tokens``: whole shingle sets, packed."""

    def tokens(texts: pa.Array) -> pa.Array:
        hashes = WordHashes()
        return pa.array((shingle_set(t.as_py(), hashes).tobytes() for t in texts), pa.binary())

    return documents.select("doc_id", F.arrow_udf(tokens, "binary")("text").alias("tokens"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component``: the smallest id that each linked document reaches.

    Each document takes the smallest component of its neighbours, then that
    document's own component, until nothing changes.
    """
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    found = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "doc_id"), "components")
    while True:
        last = found
        near = both.join(found, F.col("b") == F.col("doc_id")).groupBy("a").agg(F.min("component").alias("near"))
        nearer = found.join(near, F.col("doc_id") == F.col("a")).select("doc_id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = found.select(F.col("doc_id").alias("component"), F.col("component").alias("further"))
        moved = stored(nearer.join(jump, "component").select("doc_id", "old", F.least("component", "further").alias("component")), "components")
        ended = moved.where("old != component").isEmpty()
        forget(last)
        found = moved.select("doc_id", "component")
        found.stored_at = moved.stored_at
        if ended:
            forget(both)
            return found


def star_links(found: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect each document with all of its ``firsts``, through the ``least`` of them.

    Documents of a large group share most of their firsts, so links between these are
    few, and each document adds just one of its own.
    """
    ends = F.array_union(F.array("doc_id"), F.array_remove("firsts", F.col("least")))
    return found.select(F.explode(ends).alias("a"), F.col("least").alias("b")).distinct()


def links_in_clusters(clusters: DataFrame, percent: int) -> DataFrame:
    """Links that join the documents of each cluster; rows have ``cluster, doc_id, tokens``.

    A cluster may hold a third of all documents, so rows are never brought together
    by cluster alone. What is known of whole clusters is broadcast: only those of
    several parts have such a row, which is at most one for ``PART`` documents.
    """
    search = lambda rows: rows.groupBy("cluster", "part", "other").applyInPandas(lambda part: joining_links(part, percent), "a long, b long")
    parts = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")).where("parts > 1")
    rows = clusters.join(F.broadcast(parts), "cluster", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    everywhere = F.when(F.col("doc_id") == F.col("cluster"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    alone = rows.withColumns({"part": F.explode(everywhere), "other": F.lit(0), "open": F.lit(True), "component": F.col("doc_id")})
    links = stored(search(alone), "links")

    # Only clusters of several parts can still have links between documents that no part held together.
    found = components(links).withColumnRenamed("doc_id", "linked")
    large = rows.where("parts > 1").join(found, F.col("doc_id") == F.col("linked"), "left").withColumn("component", F.coalesce("component", "doc_id")).drop("linked")
    largest = large.groupBy("cluster", "component").count().groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    rest = large.join(F.broadcast(largest), "cluster").withColumn("open", F.col("component") != F.col("largest"))
    others = rest.where("open").groupBy("cluster").agg(F.ceil(F.count("*") / PART).cast("int").alias("others"))
    rest = rest.join(F.broadcast(others), "cluster")
    own = F.pmod(F.xxhash64("doc_id", F.lit("other")), "others").cast("int")
    held = rest.select("*", F.explode(F.sequence(F.lit(0), F.col("others") - 1)).alias("other")).where(~F.col("open") | (F.col("other") != own))
    asking = rest.where("open").withColumn("other", own).select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("to")).withColumn("part", F.col("to")).drop("to")
    columns = ["cluster", "part", "other", "doc_id", "tokens", "component", "open"]
    return links.union(search(held.select(columns).union(asking.select(columns))))


def near_duplicate_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` that links reach. Texts without
    words are linked with nothing, not even each other. Rows that repeat a
    ``doc_id`` with other text are described each for itself.
    """
    described = stored(describe(documents), "shingles")
    classes = described.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = described.join(classes, "digest").where("doc_id = first_id").dropDuplicates(["doc_id"])
    keys = firsts.select("doc_id", F.explode("keys").alias("key"))
    buckets = keys.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    firsts_of = keys.join(buckets, "key").where("doc_id != first").groupBy("doc_id").agg(F.collect_set("first").alias("firsts"), F.min("first").alias("least"))
    clusters = components(star_links(firsts_of)).withColumnRenamed("component", "cluster")
    sets = stored(sets_of(documents.join(clusters, "doc_id", "left_semi")).dropDuplicates(["doc_id"]).join(clusters, "doc_id"), "clusters")
    found = components(links_in_clusters(sets, percent)).withColumnRenamed("doc_id", "first_id")
    forget(sets)
    of_class = classes.join(found, "first_id", "left").select("digest", F.coalesce("component", "first_id").alias("component_id"))
    return described.join(of_class, "digest", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, to keep one of each."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
