"""Operators over topic messages: validity, quarantine, replay removal, offsets.

All of them are declarative DataFrame plans. Replay removal groups by the
payload bytes; a payload re-sent many times is pre-aggregated map-side
(``min`` of a struct is an ordinary partial aggregate), so even a payload
that makes up a third of the topic never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsieve.functions.records import LOG_FIELDS, POSITION_COLS, payload_status

WIRE_KEEP = ["topic", "partition", "offset", "timestamp", "value"]


def with_status(wire: DataFrame) -> DataFrame:
    """Add ``status``: whether a message yields a complete, scorable record."""
    return wire.withColumn("status", payload_status(F.col("value")))


def payload_validity(wire: DataFrame) -> DataFrame:
    """(topic, partition, offset, status) for every message."""
    return wire.select(*POSITION_COLS, payload_status(F.col("value")).alias("status"))


def split_quarantine(wire: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, bad): messages with status ``ok`` and all the others.

    ``bad`` keeps the position, the raw ``value`` bytes and the status, so a
    rejected message can be inspected or replayed as it arrived. Both come
    from one status column, so every message lands in exactly one of them.
    """
    tagged = with_status(wire)
    good = tagged.filter(F.col("status") == "ok").drop("status")
    bad = tagged.filter(F.col("status") != "ok").select(*POSITION_COLS, "value", "status")
    return good, bad


def first_of_each_payload(wire: DataFrame) -> DataFrame:
    """Keep one message per distinct non-null ``value``: the earliest by (timestamp, partition, offset).

    Messages with a null value are all kept. The earliest message per value
    is found with a ``min`` over a struct, which Spark aggregates partially
    before the shuffle.
    """
    order = F.struct("timestamp", "partition", "offset", "topic")
    firsts = (
        wire.filter(F.col("value").isNotNull())
        .groupBy("value")
        .agg(F.min(order).alias("first"))
        .select(
            F.col("first.topic").alias("topic"),
            F.col("first.partition").alias("partition"),
            F.col("first.offset").alias("offset"),
            F.col("first.timestamp").alias("timestamp"),
            "value",
        )
    )
    nulls = wire.filter(F.col("value").isNull()).select(*WIRE_KEEP)
    return firsts.unionByName(nulls)


def partition_offset_ranges(wire: DataFrame) -> DataFrame:
    """Per (topic, partition): message count, offset range and broker-time range."""
    return wire.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


__all__ = ["LOG_FIELDS", "first_of_each_payload", "partition_offset_ranges", "payload_validity", "split_quarantine", "with_status"]
