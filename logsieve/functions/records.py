"""Column-level functions over log records and their wire form.

Everything here is a pure Spark expression: it runs inside whole-stage code
generation, works the same on batch and streaming DataFrames and never
shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five fields of one log record as the producer writes it.
LOG_FIELDS = ["timestamp", "level", "source", "message", "request_time_ms"]

LOG_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.StringType(), True),
        T.StructField("level", T.StringType(), True),
        T.StructField("source", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("request_time_ms", T.IntegerType(), True),
    ]
)

# The stored log table: an ingest id plus the five fields.
LOG_TABLE_SCHEMA = T.StructType(
    [T.StructField("log_id", T.LongType(), False)] + list(LOG_SCHEMA.fields)
)

# The curated training table.
TRAINING_SCHEMA = T.StructType(
    [
        T.StructField("level", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
        T.StructField("request_time_ms", T.LongType(), True),
    ]
)

# Messages of a log topic, as a stream source delivers them.
WIRE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

POSITION_COLS = ["topic", "partition", "offset"]

# Payload quality classes, in the order they are tested.
PAYLOAD_STATUSES = ["empty", "invalid_utf8", "not_object", "missing_message", "bad_latency", "ok"]


def decode_payload(value: Column) -> Column:
    """UTF-8 text of a binary payload; each invalid sequence becomes U+FFFD.

    A plain cast keeps invalid bytes as they are; ``make_valid_utf8`` replaces
    each maximal invalid subpart, so no row fails and valid text is unchanged.
    """
    return F.make_valid_utf8(value.cast("string"))


def checked_records(value: Column) -> Column:
    """An array of one struct: the quality ``status`` of a raw payload, then its five log fields.

    The payload is parsed once. Spark's JSON functions stop reading after the first
    value, so the text is put into a list that ends with a mark of the text's own
    hash. Only if exactly one object and then the mark come back is the text one
    JSON object; otherwise all fields are null. A field of the wrong JSON type
    nulls only that field.
    """
    mark = F.xxhash64(decode_payload(value))
    listed = F.concat(F.lit("["), decode_payload(value), F.lit(',{"_mark":'), mark.cast("string"), F.lit("}]"))
    schema = T.ArrayType(T.StructType([*LOG_SCHEMA.fields, T.StructField("_mark", T.LongType())]))
    parsed = F.from_json(listed, schema, {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    def checked(p: Column) -> Column:
        first = F.get(p.parsed, F.lit(0))
        whole = F.coalesce((F.size(p.parsed) == 2) & first.isNotNull() & (F.get(p.parsed, F.lit(1))["_mark"] == p.mark), F.lit(False))
        status = (
            F.when(p.value.isNull() | (F.octet_length(p.value) == 0), "empty")
            .when(~F.is_valid_utf8(p.value), "invalid_utf8")
            .when(~whole, "not_object")
            .when(first["message"].isNull(), "missing_message")
            .when(first["request_time_ms"].isNull(), "bad_latency")
            .otherwise("ok")
        )
        return F.struct(status.alias("status"), *[F.when(whole, first[f]).alias(f) for f in LOG_FIELDS])

    return F.transform(F.array(F.struct(value.alias("value"), mark.alias("mark"), parsed.alias("parsed"))), checked)


def parse_record(text: Column) -> Column:
    """Struct of the five log fields of a JSON text."""
    return F.get(checked_records(text.cast("binary")), F.lit(0)).dropFields("status")


def with_records(wire: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep``, then the ``status`` and the log fields of each message's ``value``; no row is dropped."""
    return wire.select(*(keep or []), F.inline(checked_records(F.col("value"))))


def parse_logs(wire: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode and parse the ``value`` column into the five log fields.

    ``keep`` lists input columns carried in front of the parsed fields
    (for example the topic position). No row is dropped.
    """
    return with_records(wire, keep).select(*(keep or []), *LOG_FIELDS)


def encode_record(cols: list[str] | None = None) -> Column:
    """JSON object text of the five log fields, null fields written as null."""
    cols = cols or LOG_FIELDS
    return F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})


def encode_logs(df: DataFrame) -> DataFrame:
    """Keyless wire messages (``key`` null, ``value`` UTF-8 JSON bytes)."""
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        encode_record().cast("binary").alias("value"),
    )


def message_length(message: Column) -> Column:
    """Characters (code points) of a message; null stays null."""
    return F.length(message)


def payload_status(value: Column) -> Column:
    """Quality class of one raw payload, the first of PAYLOAD_STATUSES that applies."""
    return F.get(checked_records(value), F.lit(0))["status"]


def event_time(ts: Column) -> Column:
    """Local event time of a producer timestamp text, or null when malformed.

    Accepts ``yyyy-MM-dd``, then ``T`` or one blank, then ``HH:mm:ss``, an
    optional fraction of 1 to 6 digits and an optional ``+00:00`` that is
    ignored.
    """
    ok = ts.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?\z")
    return F.when(ok, F.substring_index(ts, "+", 1).try_cast("timestamp_ntz"))


def event_hour(ts: Column) -> Column:
    """The hour that ``event_time`` lies in. Made from text, as Spark truncates times only in the session's zone."""
    return F.concat(F.substring(event_time(ts).cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
