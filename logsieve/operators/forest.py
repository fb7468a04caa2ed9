"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) as Spark jobs.

* Sampling counts equal rows first, then draws each tree's rows with a hash
  keyed by seed, tree and content, so the draw depends only on the rows, never on
  partitioning or order. Only rows below a cut are emitted, about
  ``num_trees * psi``, from which the lowest psi of each tree are kept.
* Growing joins the bounded sample to the features (broadcast of the sample)
  and grows one tree per group with ``applyInPandas``.
* Scoring ships the forest once per executor as a broadcast variable, so it is a
  narrow map with no shuffle. No tree is walked: every threshold that a row
  exceeds rules out the leaves on its left, which one bit mask says for many trees
  at once, and the first leaf left in each tree is the row's. Few text weights of
  a message are above 0, so few masks are needed. Rows are taken in small portions,
  so a task's memory does not depend on the size of the Arrow batches.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER_GAMMA = 0.5772156649015329
#: Rows that are scored together.
PORTION = 1_000
#: Size of the masks that are looked up together, about; they should fit into a processor's cache.
MASK_BYTES = 2 << 20

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree_id", T.IntegerType(), False),
        T.StructField("node_id", T.LongType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("feature", T.IntegerType(), True),
        T.StructField("threshold", T.DoubleType(), True),
        T.StructField("size", T.LongType(), False),
    ]
)


def average_path(m: int) -> float:
    """c(m): average path length of an unsuccessful search in a tree of m rows."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def depth_limit(psi: int) -> int:
    """Height limit of a tree grown on psi rows: ceil(log2(max(psi, 2)))."""
    return int(math.ceil(math.log2(max(psi, 2))))


def counted_rows(df: DataFrame, content: list[str | Column]) -> DataFrame:
    """``content, copies``: a 64-bit hash of each distinct row and how many rows are equal to it.

    Equal rows are counted before the shuffle, so one that fills a third of the
    table costs no more than any other.
    """
    return df.groupBy(F.xxhash64(*content).alias("content")).agg(F.count(F.lit(1)).alias("copies"))


def _drawer(num_trees: int, seed: int, cut: float):
    """mapInPandas function: for each tree, the copies of each content whose random number lies below ``cut``.

    The numbers of ``m`` equal rows are drawn in ascending order: after a number x,
    the next of the k rows left is ``1 - (1 - x) (1 - u) ** (1 / k)`` for a uniform u.
    So a row with many copies takes as many steps as it gives samples.
    """

    def draw(batches):
        import numpy as np
        import pandas as pd

        def mixed(keys, *salts):
            """64-bit keys mixed with each salt (the finishing steps of SplitMix64)."""
            with np.errstate(over="ignore"):
                for salt in salts:
                    keys = keys + np.uint64(0x9E3779B97F4A7C15) * np.uint64((salt + 1) % (1 << 64))
                    keys ^= keys >> np.uint64(30)
                    keys *= np.uint64(0xBF58476D1CE4E5B9)
                    keys ^= keys >> np.uint64(27)
                    keys *= np.uint64(0x94D049BB133111EB)
                    keys ^= keys >> np.uint64(31)
            return keys

        def uniform(keys, *salts):
            """Uniform numbers in [0, 1) from 64-bit keys."""
            return (mixed(keys, *salts) >> np.uint64(11)) / float(1 << 53)

        for batch in batches:
            content, copies = batch["content"].to_numpy(), batch["copies"].to_numpy()
            keys, found = content.astype(np.uint64), []
            seeded = mixed(keys, seed)
            # A row's first number is below the cut if its uniform number is below this; the margin is for rounding.
            likely = -np.expm1(copies * np.log1p(-cut)) * (1 + 1e-9) + 1e-12 if cut < 1 else np.full(len(batch), 2.0)
            likely = np.ceil(np.minimum(likely, 1.0) * float(1 << 53)).astype(np.uint64)
            for tree in range(num_trees):
                rows = np.flatnonzero(mixed(seeded, tree, 0) >> np.uint64(11) <= likely)
                x, step = np.zeros(rows.size), 0
                while rows.size:
                    x = 1 - (1 - x) * (1 - uniform(keys[rows], seed, tree, step)) ** (1 / (copies[rows] - step))
                    rows, x = rows[x < cut], x[x < cut]
                    if rows.size:
                        # Any copy will do; starting at a random one makes all equally likely.
                        first = (uniform(keys[rows], seed, tree, -1) * copies[rows]).astype(np.int64)
                        found.append((np.full(rows.size, tree, np.int32), content[rows], (first + step) % copies[rows], x))
                    step += 1
                    more = copies[rows] > step
                    rows, x = rows[more], x[more]
            if found:
                yield pd.DataFrame(dict(zip(["tree_id", "content", "copy", "x"], map(np.concatenate, zip(*found)), strict=True)))

    return draw


def draw_samples(counted: DataFrame, n: int, num_trees: int = 100, max_samples: int = 256, seed: int = 42) -> DataFrame:
    """``tree_id, content, copy``: psi = min(max_samples, n) different rows per tree, of the n that ``counted`` stands for.

    Each tree keeps the psi rows with the lowest random numbers, a uniform draw
    without replacement, independent between trees. Numbers above a cut that
    leaves a wide margin over psi are never made; if any tree still has fewer than
    psi candidates, the draw is repeated with twice the cut, so it is always exact.
    """
    psi = min(max_samples, n)
    cut = min(1.0, (psi + 12.0 * math.sqrt(psi) + 32.0) / max(n, 1))
    lowest = Window.partitionBy("tree_id").orderBy("x", "content", "copy")
    while True:
        drawn = counted.mapInPandas(_drawer(num_trees, seed, cut), "tree_id int, content long, copy long, x double")
        sample = drawn.withColumn("_k", F.row_number().over(lowest)).where(F.col("_k") <= psi).select("tree_id", "content", "copy").persist(StorageLevel.MEMORY_AND_DISK)
        if cut >= 1.0 or sample.count() == psi * num_trees:
            return sample
        sample.unpersist()
        cut = min(1.0, 2 * cut)


def _tree_grower(seed: int, limit: int):
    """applyInPandas function growing one tree from its sample rows.

    Self-contained so that Python workers need nothing but NumPy, pandas and
    xxhash. Node randomness is keyed by (seed, tree, node), so the tree does
    not depend on the order its rows arrive in.
    """

    def grow(pdf):
        import numpy as np
        import pandas as pd
        import xxhash

        def unit(key: str) -> float:
            return (xxhash.xxh64_intdigest(key.encode()) & ((1 << 53) - 1)) / float(1 << 53)

        tree = int(pdf["tree_id"].iloc[0])
        x = np.stack([np.asarray(v, dtype=np.float32) for v in pdf["features"]])
        out = []
        stack = [(1, 0, np.arange(x.shape[0]))]
        while stack:
            node, depth, idx = stack.pop()
            sub = x[idx]
            lo = sub.min(axis=0)
            hi = sub.max(axis=0)
            varying = np.nonzero(hi > lo)[0]
            if depth >= limit or idx.size <= 1 or varying.size == 0:
                out.append((tree, node, depth, None, None, int(idx.size)))
                continue
            pick = int(unit(f"{seed}:feature:{tree}:{node}") * varying.size)
            f = int(varying[min(pick, varying.size - 1)])
            a, b = float(lo[f]), float(hi[f])
            thr = a + unit(f"{seed}:cut:{tree}:{node}") * (b - a)
            if thr >= b:
                thr = float(np.nextafter(b, -np.inf))
            left = sub[:, f].astype(np.float64) <= thr
            out.append((tree, node, depth, f, thr, int(idx.size)))
            stack.append((2 * node, depth + 1, idx[left]))
            stack.append((2 * node + 1, depth + 1, idx[~left]))
        return pd.DataFrame(out, columns=["tree_id", "node_id", "depth", "feature", "threshold", "size"]).astype(
            {"tree_id": "int32", "node_id": "int64", "depth": "int32", "feature": "Int32", "threshold": "float64", "size": "int64"}
        )

    return grow


def grow_trees(sample_features: DataFrame, psi: int, seed: int = 42) -> DataFrame:
    """Node table of one tree per ``tree_id`` of (tree_id, features) rows."""
    return sample_features.groupBy("tree_id").applyInPandas(_tree_grower(seed, depth_limit(psi)), NODE_SCHEMA)


@dataclass
class Forest:
    """A fitted forest as dense heap-ordered node arrays."""

    psi: int
    limit: int
    feature: np.ndarray  # (trees, 2^(limit+1)) int32, -1 at leaves and unused slots
    threshold: np.ndarray  # (trees, slots) float64
    leaf_value: np.ndarray  # (trees, slots) float64: depth + c(size) at leaves

    @property
    def num_trees(self) -> int:
        return int(self.feature.shape[0])

    @classmethod
    def from_nodes(cls, rows, psi: int) -> "Forest":
        limit = depth_limit(psi)
        slots = 1 << (limit + 1)
        trees = sorted({int(r["tree_id"]) for r in rows})
        pos = {t: i for i, t in enumerate(trees)}
        feat = np.full((len(trees), slots), -1, dtype=np.int32)
        thr = np.zeros((len(trees), slots), dtype=np.float64)
        leaf = np.zeros((len(trees), slots), dtype=np.float64)
        for r in rows:
            t, k = pos[int(r["tree_id"])], int(r["node_id"])
            if r["feature"] is None:
                leaf[t, k] = int(r["depth"]) + average_path(int(r["size"]))
            else:
                feat[t, k] = int(r["feature"])
                thr[t, k] = float(r["threshold"])
        return cls(psi, limit, feat, thr, leaf)

    def path_lengths(self, x: np.ndarray) -> np.ndarray:
        """(rows, trees) path lengths of float32 feature rows, found by walking each tree (local helper for tests)."""
        rows, trees = np.arange(len(x))[:, None], np.arange(self.num_trees)
        node = np.ones((len(x), self.num_trees), np.int64)
        for _ in range(self.limit):
            feature = self.feature[trees, node]
            right = x[rows, np.maximum(feature, 0)].astype(np.float64) > self.threshold[trees, node]
            node = np.where(feature >= 0, 2 * node + right, node)
        return self.leaf_value[trees, node]

    def masks(self) -> tuple[np.ndarray, list[tuple]]:
        """What ``_lengths`` looks up: each feature's lowest threshold, then the leaves that thresholds rule out, for blocks of trees.

        A block has the sorted keys of its thresholds, a row of masks for each key, the
        64-bit words of a tree's mask, and the path lengths of its leaves. A row rules
        out what its threshold and all lower ones of the feature do; row 0 nothing.
        """
        inner = self.feature >= 0
        lowest = np.full(int(self.feature.max()) + 1, np.inf)
        np.minimum.at(lowest, self.feature[inner], self.threshold[inner])
        leaves = int(inner.sum(axis=1).max()) + 1
        at_once = max(1, math.isqrt(MASK_BYTES // (leaves * 8 * -(-leaves // 64))))
        return lowest, [self._block(slice(k, k + at_once)) for k in range(0, self.num_trees, at_once)]

    def _block(self, trees: slice) -> tuple:
        feature, threshold, leaf_value = self.feature[trees], self.threshold[trees], self.leaf_value[trees]
        inner, (n, slots) = feature >= 0, feature.shape
        used = np.zeros((n, slots), bool)
        used[:, 1] = True
        for k in range(1, slots // 2):
            used[:, 2 * k] = used[:, 2 * k + 1] = used[:, k] & inner[:, k]
        # Leaves below each node, and the number of the first of them, counted from the left.
        size, first = (used & ~inner).astype(np.int64), np.zeros((n, slots), np.int64)
        for k in range(slots // 2 - 1, 0, -1):
            size[:, k] += size[:, 2 * k] + size[:, 2 * k + 1]
        for k in range(1, slots // 2):
            first[:, 2 * k], first[:, 2 * k + 1] = first[:, k], first[:, k] + size[:, 2 * k]
        words = -(-int(size[:, 1].max()) // 64)
        lengths = np.zeros((n, 64 * words))
        tree, node = np.nonzero(used & ~inner)
        lengths[tree, first[tree, node]] = leaf_value[tree, node]

        tree, node = np.nonzero(inner)
        # A 32-bit number exceeds a threshold just if it exceeds the next 32-bit number that is not above it.
        exact = threshold[tree, node]
        cut = exact.astype(np.float32)
        cut = np.where(cut > exact, np.nextafter(cut, np.float32(-np.inf)), cut)
        keys = _threshold_keys(feature[tree, node], cut)
        order = np.argsort(keys, kind="stable")
        tree, node, keys = tree[order], node[order], keys[order]
        leaf = np.arange(64 * words)
        left = (leaf >= first[tree, 2 * node][:, None]) & (leaf < first[tree, 2 * node + 1][:, None])
        masks = np.full((len(keys) + 1, n, words), ~np.uint64(0))
        masks[np.arange(len(keys)) + 1, tree] = ~np.packbits(left, axis=1, bitorder="little").view("<u8")
        bounds = np.flatnonzero(np.diff(keys >> np.uint64(32), prepend=np.uint64(1 << 32), append=np.uint64(1 << 32)))
        for a, b in zip(bounds[:-1], bounds[1:]):
            masks[a + 1 : b + 1] = np.bitwise_and.accumulate(masks[a + 1 : b + 1], axis=0)
        return keys, masks.reshape(len(masks), -1), words, lengths


def _kernels():
    """The NumPy functions behind the Arrow UDFs, built inside a function so that
    they travel to Python workers by value, with no import of this package."""

    import pyarrow.compute as pc

    def _threshold_keys(feature, value):
        """64-bit keys in the order of feature, then 32-bit value."""
        bits = (value + np.float32(0)).view(np.uint32)
        return feature.astype(np.uint64) << np.uint64(32) | np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)

    def _lengths(x, lowest, blocks):
        """(rows, trees) path lengths of float32 feature rows."""
        above = x[:, : len(lowest)] > lowest
        count = above.sum(axis=1)
        # Rows that exceed thresholds of most features come first, so that the k-th mask of all rows that have one is applied to a slice.
        order = np.argsort(-count, kind="stable")
        x, above, count = x[order, : len(lowest)], above[order], count[order]
        feature = np.nonzero(above)[1]
        keys, starts = _threshold_keys(feature, x[above]), np.cumsum(count) - count
        ends = np.searchsorted(-count, -np.arange(count.max(initial=0)))
        out = []
        for known, masks, words, lengths in blocks:
            place = np.searchsorted(known, keys, side="left")
            # Where the next lower threshold is another feature's, the value exceeds none of its own.
            place[known[place - 1] >> np.uint64(32) != feature.astype(np.uint64)] = 0
            left = np.full((len(x), masks.shape[1]), ~np.uint64(0))
            for k, end in enumerate(ends):
                left[:end] &= masks.take(place[starts[:end] + k], axis=0)
            left = left.reshape(len(x), len(lengths), words)
            leaf = np.zeros(left.shape[:2], np.int64)
            for word in reversed(range(words)):
                bits = left[:, :, word]
                leaf = np.where(bits != 0, np.bitwise_count(~bits & (bits - np.uint64(1))) + np.int64(64 * word), leaf)
            out.append(lengths.take(leaf + np.arange(len(lengths)) * (64 * words)))
        found = np.empty((len(x), sum(len(b[3]) for b in blocks)))
        found[order] = np.hstack(out)
        return found

    def _encode(spec, tokens, numbers):
        """Model input rows from Arrow arrays of terms and numeric features, and which rows are complete.

        Counts of vocabulary terms times idf, divided by the row's L2 norm, then the
        z-scores. The vocabulary lookup is one hash lookup per term over the whole
        batch (``index_in``) and the counting one ``bincount``.
        """
        vocab, idf, means, scales = spec
        m, size = len(numbers), len(vocab)
        inputs = np.empty((m, size + len(means)))
        if size:
            flat = pc.list_flatten(tokens)
            idx = pc.fill_null(pc.index_in(flat, value_set=pa.array(vocab, pa.string())), -1).to_numpy(zero_copy_only=False)
            counts_per_row = pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False)
            known = np.flatnonzero(idx >= 0)
            row = np.repeat(np.arange(0, m * size, size), counts_per_row)
            weights = np.bincount(row[known] + idx[known], minlength=m * size).reshape(m, size) * idf
            norm = np.sqrt((weights * weights).sum(axis=1))
            np.divide(weights, np.where(norm > 0, norm, 1.0)[:, None], out=inputs[:, :size])
        values = pc.list_flatten(numbers).to_numpy(zero_copy_only=False).astype(np.float64).reshape(m, len(means))
        complete = ~np.isnan(values).any(axis=1) & pc.is_valid(tokens).to_numpy(zero_copy_only=False)
        inputs[:, size:] = (np.nan_to_num(values) - np.array(means)) / np.array(scales)
        return inputs, complete

    def _as_lists(values: np.ndarray, complete: np.ndarray):
        m, width = values.shape
        return pa.ListArray.from_arrays(pa.array(np.arange(0, (m + 1) * width, width, dtype=np.int32)), pa.array(values.reshape(-1)), mask=pa.array(~complete))

    def _in_portions(make, tokens, numbers):
        """``make`` applied to so many rows at a time that its arrays stay small."""
        parts = [make(tokens.slice(k, PORTION), numbers.slice(k, PORTION)) for k in range(0, max(1, len(numbers)), PORTION)]
        return parts[0] if len(parts) == 1 else pa.concat_arrays(parts)

    return _threshold_keys, _lengths, _encode, _as_lists, _in_portions


_threshold_keys, _lengths, _encode, _as_lists, _in_portions = _kernels()


class InputEncoder:
    """Builds the model input inside Arrow UDFs from a broadcast vocabulary and scaling."""

    def __init__(self, spark, terms: list[str], idf: list[float], means: list[float], scales: list[float]):
        spec = (list(terms), np.asarray(idf, dtype=np.float64), [float(v) for v in means], [float(v) for v in scales])
        self.bc = shared = spark.sparkContext.broadcast(spec)

        def features(tokens, numbers):
            return _in_portions(lambda t, n: _as_lists(*_encode(shared.value, t, n)), tokens, numbers)

        self._features = F.arrow_udf(features, T.ArrayType(T.DoubleType()))

    def features(self, tokens: Column, numbers: Column) -> Column:
        """array<double> model input of each row; null where the terms or a number are."""
        return self._features(tokens, numbers)


class ForestScorer:
    """Column functions scoring terms and numeric features with a broadcast forest and encoder."""

    def __init__(self, spark, forest: Forest, encoder: InputEncoder):
        spec = encoder.bc
        shared = spark.sparkContext.broadcast((*forest.masks(), average_path(forest.psi)))

        def lengths(tokens, numbers):
            x, complete = _encode(spec.value, tokens, numbers)
            return _lengths(x.astype(np.float32), *shared.value[:2]), complete

        def raw_scores(tokens, numbers):
            found, complete = lengths(tokens, numbers)
            return pa.array(-np.power(2.0, -found.mean(axis=1) / shared.value[2]), mask=~complete)

        def raw(tokens, numbers):
            return _in_portions(raw_scores, tokens, numbers)

        def paths(tokens, numbers):
            return _in_portions(lambda t, n: _as_lists(*lengths(t, n)), tokens, numbers)

        self.raw_udf = F.arrow_udf(raw, T.DoubleType())
        self._paths = F.arrow_udf(paths, T.ArrayType(T.DoubleType()))

    def raw_score(self, tokens: Column, numbers: Column) -> Column:
        """-2^(-mean path / c(psi)) of each row, null where the terms or a number are.

        Use it as a top-level projection, not inside a conditional, so that
        Spark runs it as one Arrow evaluation node.
        """
        return self.raw_udf(tokens, numbers)

    def path_lengths(self, tokens: Column, numbers: Column) -> Column:
        """array<double> of one path length per tree, null where the terms or a number are."""
        return self._paths(tokens, numbers)
