"""Reading and writing log tables, topics and indexes through Spark's data source API.

Every function takes a ``format`` and pass-through ``options`` so the same
call reaches a Kafka topic, an Elasticsearch index or a folder of files:

* ``format="kafka"`` with ``kafka.bootstrap.servers`` and ``topic`` /
  ``subscribe`` options;
* ``format="org.elasticsearch.spark.sql"`` (or ``"es"``) with the ``es.*``
  connection options;
* any file format (``parquet``, ``json``, ``text``) with a folder path.

Keyed writes ("upserts") use the index's own document id when the target is
an index. A folder has no document ids, so there a keyed write rewrites the
parts of the folder that its keys fall into.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from logsieve.sources.storage import run_dir

ES_FORMATS = {"es", "org.elasticsearch.spark.sql"}
DOC_ID = "_doc_id"
#: Partitions of a folder that keyed writes go to.
BUCKET, BUCKETS = "_bucket", 32


def read_table(spark: SparkSession, path: str | list[str], schema: T.StructType, format: str = "parquet", **options) -> DataFrame:
    """Bounded scan with a declared schema: no inference, columns in schema order."""
    return spark.read.schema(schema).format(format).options(**options).load(path).select(*schema.fieldNames())


def spread(df: DataFrame, fan_out: int = 1) -> DataFrame:
    """Spread a scan that yields fewer partitions than the cluster has cores.

    A table stored as one large file with one row group is read by a single
    task; a round-robin repartition lets every core work on the expensive
    steps that follow. A scan that is already split at least that finely
    (any table of many files) is returned unchanged, with no shuffle.

    Where each row becomes many, ``fan_out`` makes so many tasks out of each one of
    the scan, so that a task's work stays bounded however large the table is.
    """
    cores, parts = df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    if fan_out == 1 and parts >= cores:
        return df
    return df.repartition(max(cores, fan_out * parts))


def read_stream(spark: SparkSession, path: str | None, schema: T.StructType | None, format: str = "parquet", **options) -> DataFrame:
    """Unbounded source: a topic (``kafka``) or new files of a folder.

    File sources need the declared ``schema``; a topic has its own fixed one.
    """
    reader = spark.readStream.format(format).options(**options)
    if schema is not None and format != "kafka":
        reader = reader.schema(schema)
    return reader.load(path) if path is not None else reader.load()


def write_table(df: DataFrame, path: str | None, format: str = "parquet", mode: str = "overwrite", **options) -> None:
    """Batch write of every row; ``mode="overwrite"`` fully replaces the target."""
    writer = df.write.format(format).mode(mode).options(**options)
    writer.save(path) if path is not None else writer.save()


def publish(df: DataFrame, path: str | None, format: str = "text", **options) -> None:
    """Write ``key``/``value`` messages: a topic takes both, a folder the value text.

    A Kafka sink receives the binary key and value; a folder receives one text
    line (or file record) per message.
    """
    if format == "kafka":
        write_table(df.select("key", "value"), path, "kafka", "append", **options)
    else:
        write_table(df.select(F.col("value").cast("string").alias("value")), path, format, "append", **options)


def _with_doc_id(df: DataFrame, id_cols: list[str]) -> DataFrame:
    return df.withColumn(DOC_ID, F.concat_ws(":", *[F.col(c).cast("string") for c in id_cols]))


def hadoop_path(spark: SparkSession, path: str):
    """The path and the file system that it is in, which may be any that Spark reads."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_version(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Number and bytes of a table's files and the change time of its folder; another version gives other values."""
    root, fs = hadoop_path(spark, path)
    content = fs.getContentSummary(root)
    return content.getFileCount(), content.getLength(), fs.getFileStatus(root).getModificationTime()


def read_table_stream(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet", **options) -> DataFrame:
    """A stored table as a stream of its files, whether it is a folder or a single file."""
    table, fs = hadoop_path(spark, path)
    if fs.getFileStatus(table).isDirectory():
        return read_stream(spark, path, schema, format, **options)
    return read_stream(spark, table.getParent().toString(), schema, format, pathGlobFilter=table.getName(), **options)


def arriving_after_start(files: DataFrame, checkpoint: str) -> DataFrame:
    """Of a stream of files, those that came after the stream with this checkpoint first started.

    The start is the time of a marker in the checkpoint folder. A restarted
    stream finds the marker and leaves nothing out that came while it was down.
    A topic needs no marker: there ``startingOffsets=latest`` does the same.
    """
    marker, fs = hadoop_path(files.sparkSession, f"{checkpoint.rstrip('/')}/started")
    if not fs.exists(marker):
        fs.create(marker, False).close()
    started = fs.getFileStatus(marker).getModificationTime()
    return files.where(F.col("_metadata.file_modification_time") >= F.timestamp_millis(F.lit(started)))


def upsert(df: DataFrame, path: str, id_cols: list[str], format: str = "parquet", **options) -> None:
    """Keyed write: a row replaces the document with the same id, never adds a copy.

    For an index, the id is ``id_cols`` joined with ``:`` and passed as
    ``es.mapping.id`` with the ``upsert`` write operation. A folder is partitioned
    by a hash of the id: the new rows are joined with the partitions that they fall
    into, the result is stored in the shared folder, and Spark overwrites just these
    partitions. Should a write fail halfway, run it again; what it was about to write
    is still in the shared folder. Within one call the ids must be unique; null is an
    id like any other.
    """
    if format in ES_FORMATS:
        keyed = _with_doc_id(df, id_cols)
        opts = {"es.mapping.id": DOC_ID, "es.write.operation": "upsert", "es.mapping.exclude": DOC_ID, **options}
        write_table(keyed, path, format, "append", **opts)
        return
    spark = df.sparkSession
    rows = df.withColumn(BUCKET, F.pmod(F.xxhash64(*id_cols), F.lit(BUCKETS)).cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        merged = rows
        if exists(spark, path):
            touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
            old = spark.read.format(format).schema(rows.schema).load(path).where(F.col(BUCKET).isin(touched))
            new = rows.select(*[F.col(c).alias(f"_new_{c}") for c in id_cols])
            same = [F.col(c).eqNullSafe(F.col(f"_new_{c}")) for c in id_cols]
            stored = run_dir(spark, "merged")
            old.join(new, same, "left_anti").unionByName(rows).write.parquet(stored)
            merged = spark.read.schema(rows.schema).parquet(stored)
        writer = merged.hint("rebalance", F.col(BUCKET)).write.format(format).options(**options).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).save(path)
    finally:
        rows.unpersist()


def exists(spark: SparkSession, path: str) -> bool:
    folder, fs = hadoop_path(spark, path)
    return fs.exists(folder)


def read_index(spark: SparkSession, path: str, schema: T.StructType, format: str = "parquet", **options) -> DataFrame:
    """Current contents of a keyed target written with ``upsert``; none if nothing was written yet."""
    if format in ES_FORMATS:
        return spark.read.format(format).options(**options).load(path).select(*schema.fieldNames())
    return read_table(spark, path, schema, format, **options) if exists(spark, path) else spark.createDataFrame([], schema)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None, path: str | None = None) -> StreamingQuery:
    """Start a streaming write. ``trigger`` None ends it with what is there now; ``{}`` lets it run until it is stopped."""
    writer = writer.option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if trigger is None else trigger
    writer = writer.trigger(**trigger) if trigger else writer
    return writer.start(path) if path is not None else writer.start()


def append_stream(df: DataFrame, path: str | None, checkpoint: str, format: str = "parquet", trigger: dict | None = None, **options) -> StreamingQuery:
    """Start an append-mode streaming write; every input row becomes one sink row."""
    return start(df.writeStream.format(format).outputMode("append").options(**options), checkpoint, trigger, path)
