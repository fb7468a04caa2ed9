"""Spreading documents over a fixed number of shards of nearly equal bytes.

Equal texts stay together, so the things to place are groups of one size each.
They are placed by Karmarkar-Karp differencing: of all partial partitions the
two with the largest spread are joined, the fullest part of one with the
emptiest of the other, until one partition is left.

Groups are dealt over blocks by a hash. Each block is differenced by a task of
its own and leaves one partial partition; these (one row of part sizes for each
block) are differenced in the same way on the driver. No task ever holds the
rows of a group, only its key and total size.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsieve.sources.storage import shared_dir

#: Blocks there are in any case, and groups for which each further one is added.
BLOCKS, GROUPS_PER_BLOCK = 256, 1_000_000
#: Rows of a shard are numbered in this many slices.
SLICES = 256


def difference(loads: np.ndarray) -> np.ndarray:
    """Join partial partitions into one: for each row of part sizes, the final part that each part goes to.

    ``loads`` has a row for each partial partition and a column for each part.
    """
    n, parts = loads.shape
    order = np.argsort(-loads, axis=1, kind="stable")
    sizes = list(np.take_along_axis(loads, order, axis=1))
    heap = [(int(s[-1] - s[0]), k) for k, s in enumerate(sizes)]
    heapq.heapify(heap)
    joined: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[1], heapq.heappop(heap)[1]
        total = sizes[a] + sizes[b][::-1]
        by_size = np.argsort(-total, kind="stable")
        joined.append((a, b, by_size))
        total = total[by_size]
        sizes.append(total)
        sizes[a] = sizes[b] = None
        heapq.heappush(heap, (int(total[-1] - total[0]), len(sizes) - 1))
    place = np.empty((n + len(joined), parts), np.int32)
    place[-1:] = np.arange(parts)
    for k in range(len(joined) - 1, -1, -1):
        a, b, by_size = joined[k]
        place[a, by_size] = place[n + k]
        place[b, parts - 1 - by_size] = place[n + k]
    final = np.empty((n, parts), np.int32)
    np.put_along_axis(final, order, place[:n], axis=1)
    return final


def split_evenly(sizes: np.ndarray, parts: int) -> np.ndarray:
    """The part of each thing, by differencing.

    While parts are still empty, differencing puts the next largest thing into
    an empty one. So it begins with rows of ``parts`` things in order of size.
    """
    order = np.argsort(-sizes, kind="stable")
    rows = np.zeros(-(-len(sizes) // parts) * parts, np.int64)
    rows[: len(sizes)] = sizes[order]
    part = np.empty(len(sizes), np.int32)
    part[order] = difference(rows.reshape(-1, parts)).reshape(-1)[: len(sizes)]
    return part


def assign_shards(documents: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``documents``.

    ``size`` is the text's UTF-8 bytes plus 8 for the row itself. Rows with
    equal texts share a shard; null counts as the empty text. ``slot`` numbers a
    shard's rows from 0 without gaps, repeated rows each with their own. If one
    text alone outweighs an even share, its shard is as large as that text's
    rows. No rows give no rows.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    key = ["text_hash", "text_crc32"]
    groups = rows.groupBy(*key).agg(F.sum("size").alias("bytes")).checkpoint()
    blocks = BLOCKS + groups.count() // GROUPS_PER_BLOCK

    def place(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(key)
        return block.assign(part=split_evenly(block["bytes"].to_numpy(), shards))

    placed = (
        groups.withColumn("block", F.pmod(F.xxhash64(*key), F.lit(blocks)).cast("int"))
        .groupBy("block")
        .applyInPandas(place, "text_hash long, text_crc32 long, bytes long, block int, part int")
        .checkpoint()
    )
    loads = np.zeros((blocks, shards), np.int64)
    for r in placed.groupBy("block", "part").agg(F.sum("bytes").alias("bytes")).collect():
        loads[r.block, r.part] = r.bytes
    shard_of = F.broadcast(
        documents.sparkSession.createDataFrame(
            [(b, p, int(s)) for b, row in enumerate(difference(loads)) for p, s in enumerate(row)], "block int, part int, shard int"
        )
    )
    in_shards = rows.join(placed.drop("bytes"), key).join(shard_of, ["block", "part"]).select("doc_id", "size", "text_crc32", "shard")
    return numbered(in_shards.checkpoint(), "shard", "doc_id")


def numbered(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Add ``slot``, which numbers the rows of a group from 0, without one task holding the group.

    Slices of a group are numbered apart; each begins where the ones before it end.
    """
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(order), F.lit(SLICES)).cast("int"))
    counts = sliced.groupBy(group, "slice").count()
    before = Window.partitionBy(group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(group, "slice").orderBy(order)
    return (
        sliced.join(F.broadcast(starts), [group, "slice"])
        .withColumn("slot", F.col("start") + F.row_number().over(within) - 1)
        .drop("slice", "start")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes, for training jobs that read one shard each."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
