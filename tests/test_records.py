"""Payload decoding, parsing, validity classes and JSON encoding."""

import json

from pyspark.sql import functions as F

from logsieve.functions.records import LOG_FIELDS, decode_payload, encode_record, event_time, parse_logs, payload_status
from logsieve.functions.text import tokenize

# Made-up payloads, each a kind of damage a topic can deliver.
PAYLOADS = [
    (b'{"timestamp":"2026-05-04T10:00:00","level":"INFO","source":"a","message":"ok","request_time_ms":12}', "ok"),
    (b'{"message": 42, "request_time_ms": 5}', "ok"),
    (b'{"message": {"k": 1}, "request_time_ms": 5}', "ok"),
    (b'{"message":"x","request_time_ms":"123"}', "bad_latency"),
    (b'{"message":"x","request_time_ms":12.5}', "bad_latency"),
    (b'{"message":"x","request_time_ms":3000000000}', "bad_latency"),
    (b'{"Message":"x","request_time_ms":1}', "missing_message"),
    (b"{}", "missing_message"),
    (b'[{"message":"x","request_time_ms":1}]', "not_object"),
    (b"null", "not_object"),
    (b'{"message":"x"', "not_object"),
    (b"plain text line", "not_object"),
    (b'{"message":"x","request_time_ms":1}]', "not_object"),
    (b'{"message":"x","request_time_ms":1}] junk', "not_object"),
    (b'{"message":"x","request_time_ms":1}] [', "not_object"),
    (b'{"message":"x","request_time_ms":1},{"_mark":1}] [', "not_object"),
    (b'{"message":"x","request_time_ms":NaN}', "not_object"),
    (b'{"message":"x","request_time_ms":1},', "not_object"),
    (b'{"message":"\xff\xfe","request_time_ms":1}', "invalid_utf8"),
    (b"", "empty"),
    (None, "empty"),
]


def test_status_and_parse(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(PAYLOADS)], "i int, value binary")
    got = {r["i"]: r for r in parse_logs(df, keep=["i"]).join(df.select("i", payload_status(F.col("value")).alias("s")), "i").collect()}
    for i, (_, status) in enumerate(PAYLOADS):
        assert got[i]["s"] == status, (PAYLOADS[i], got[i]["s"])
    assert got[1]["message"] == "42"
    assert got[2]["message"] == '{"k":1}'
    assert got[3]["message"] == "x" and got[3]["request_time_ms"] is None
    for i, (_, status) in enumerate(PAYLOADS):
        assert status not in ("not_object", "empty") or all(got[i][f] is None for f in LOG_FIELDS)
    assert len(got) == len(PAYLOADS)


def test_each_payload_is_parsed_once(spark):
    df = spark.createDataFrame(PAYLOADS, "value binary, status string")
    plan = parse_logs(df, keep=["value"]).where("level = 'INFO'")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"a\xffb",), ("ü日".encode(),), (b"",), (None,)], "value binary")
    out = [r[0] for r in df.select(decode_payload(F.col("value"))).collect()]
    assert out == ["a�b", "ü日", "", None]


def test_encode_round_trip_keeps_nulls_and_text(spark):
    rows = [("2026-05-04T10:00:00", None, "svc", "tab\there\nnew line ü 日本 ", 7), (None, "INFO", None, "", None)]
    df = spark.createDataFrame(rows, "timestamp string, level string, source string, message string, request_time_ms int")
    payloads = [r[0] for r in df.select(encode_record().alias("p")).collect()]
    for p, row in zip(payloads, rows):
        obj = json.loads(p)
        assert list(obj) == LOG_FIELDS
        assert tuple(obj.values()) == row
    back = parse_logs(df.select(encode_record().cast("binary").alias("value"))).collect()
    assert sorted(map(tuple, back), key=str) == sorted(rows, key=str)


def test_tokenize_unicode_and_case(spark):
    df = spark.createDataFrame([("Fehler: Größe_1 überschritten, a b 日本語 ID=0xFF",), (None,)], "m string")
    terms = [r[0] for r in df.select(tokenize(F.col("m"))).collect()]
    assert terms[0] == ["fehler", "größe_1", "überschritten", "日本語", "id", "0xff"]
    assert terms[1] == []


def test_event_time_forms(spark):
    df = spark.createDataFrame(
        [("2026-05-04T10:11:12.5",), ("2026-05-04 10:11:12",), ("2026-05-04T10:11:12.123456+00:00",), ("bad",), (None,)], "t string"
    )
    hours = [r[0] for r in df.select(F.date_trunc("hour", event_time(F.col("t")))).collect()]
    assert [h.hour if h else None for h in hours] == [10, 10, 10, None, None]


def test_event_time_fractions_and_impossible_times(spark):
    times = {
        "2026-05-08 00:00:00.5": "2026-05-08 00:00:00.5", "2026-05-08T01:02:03+00:00": "2026-05-08 01:02:03", "2026-05-08T00:00:00.1234567": None,
        "2026-13-08T00:00:00": None, "2026-05-08T24:00:00": None, "2026-05-08T00:00:00\n": None, "2026-05-08": None, "2026-05-08T00:00:00.+00:00": None,
    }
    df = spark.createDataFrame([(t,) for t in times], "t string")
    assert {r.t: r.time for r in df.select("t", event_time(F.col("t")).cast("string").alias("time")).collect()} == times


def test_event_time_matches_a_text_once(spark):
    plan = spark.createDataFrame([("bad",)], "t string").select(event_time(F.col("t")).alias("time"))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("rlike") == 1 and "regexp_extract" not in plan
