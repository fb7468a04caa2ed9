"""Writing a step's rows once, for steps that read them several times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsieve.sources.io import hadoop_path
from logsieve.sources.storage import run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, written to the shared checkpoint folder and read back.

    Like a checkpoint it cuts the lineage and survives lost executors. Unlike one
    it is compressed, and later joins are planned by the size that the rows have,
    not by an estimate that grows with every step of a loop.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    table = rows.sparkSession.read.schema(rows.schema).parquet(path)
    table.stored_at = path
    return table


def forget(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned, once nothing reads them any more."""
    for table in tables:
        path, fs = hadoop_path(table.sparkSession, table.stored_at)
        fs.delete(path, True)


def with_row_ids(rows: DataFrame, *order: Column) -> DataFrame:
    """Add ``row_id``, a number that no other row has and that is never null; it grows with ``order``, if given.

    The rows are written, as numbers given anew at each reading could differ.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(rows.withColumn("row_id", F.monotonically_increasing_id()), "numbered")
