"""A detector for each group of rows, so that rows are judged by what is normal in their group.

The table is first written partitioned by group. Fitting and scoring a group
then read that group's files alone, a group of any size is spread over tasks as
a table of its own, and no group's rows influence another's detector. Groups are
fitted by several threads at a time, which keeps the cluster busy while small
groups wait for their many short steps.

There are as many jobs as groups, so this suits dozens or hundreds of groups, such
as the services that write a log, not one for each user.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.operators.detector import DetectorModel, NothingToFit, fit_detector
from logsieve.sources.io import hadoop_path

#: Column that names a row's group in paths.
GROUP = "group_key"


def group_key(group: Column) -> Column:
    """A group's name in paths: a digest, as values may be long, differ in case only, or be blank or null."""
    return F.coalesce(F.md5(group.cast("string").cast("binary")), F.lit("null"))


def store_by_group(df: DataFrame, group: str, path: str) -> DataFrame:
    """Write ``df`` to ``path``, partitioned by its column ``group``, and read it back with ``group_key`` added.

    Rows of one group are brought together, but Spark splits large groups over several tasks.
    """
    keyed = df.withColumn(GROUP, group_key(F.col(group)))
    keyed.hint("rebalance", GROUP).write.partitionBy(GROUP).parquet(path)
    return df.sparkSession.read.schema(T.StructType([*df.schema.fields, T.StructField(GROUP, T.StringType())])).parquet(path)


@dataclass
class GroupDetectors:
    """Detectors by ``group_key``."""

    models: dict[str, DetectorModel]

    @classmethod
    def fit(cls, stored: DataFrame, folder: str, at_once: int = 8, **settings) -> "GroupDetectors":
        """Fit a detector for each group of a table from ``store_by_group`` and save it as ``folder/<group_key>``.

        ``settings`` are those of ``fit_detector``. A group with fewer than two complete
        rows, or whose messages hold no terms, gets no detector; any other error ends
        the job.
        """
        spark = stored.sparkSession

        def fit_one(key: str) -> DetectorModel | None:
            try:
                model = fit_detector(stored.where(F.col(GROUP) == key), **settings)
            except NothingToFit:
                return None
            model.save(spark, f"{folder}/{key}")
            return model

        keys = sorted(r[0] for r in stored.select(GROUP).distinct().collect())
        with ThreadPoolExecutor(at_once) as threads:
            started = [threads.submit(inheritable_thread_target(spark)(fit_one), key) for key in keys]
            models = dict(zip(keys, [s.result() for s in started], strict=True))
        return cls({key: model for key, model in models.items() if model})

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "GroupDetectors":
        """The detectors that are completely saved in ``folder``."""
        root, files = hadoop_path(spark, folder)
        keys = sorted(s.getPath().getName() for s in files.listStatus(root)) if files.exists(root) else []
        return cls({key: DetectorModel.load(spark, f"{folder}/{key}") for key in keys if DetectorModel.is_saved(spark, f"{folder}/{key}")})

    def score(self, stored: DataFrame) -> DataFrame:
        """Add ``is_anomaly`` and ``anomaly_score`` by each row's own detector; rows of groups without one get 0 and 0.0.

        Takes a table from ``store_by_group``, of which each detector reads its group only.
        """
        without = stored.where(~F.col(GROUP).isin(list(self.models))) if self.models else stored
        default = without.select("*", F.lit(0).alias("is_anomaly"), F.lit(0.0).cast("float").alias("anomaly_score"))
        scored = [model.score(stored.where(F.col(GROUP) == key)) for key, model in self.models.items()]
        return reduce(DataFrame.unionByName, scored, default)
