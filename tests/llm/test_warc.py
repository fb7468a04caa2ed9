import gzip
import hashlib
import io
import os
import random

import pytest

from logsieve.llm.warc import BLANK, archived_pages, gzip_member, read_archives, record_bytes, salvage, write_archives


def record(n, payload=None):
    payload = payload if payload is not None else (f"page {n} " * 300).encode()
    return record_bytes(n, f"http://example.org/{n}", payload, hashlib.sha1(payload).hexdigest(), "2026-01-01T00:00:00Z", None)


def read(data):
    rows = list(salvage(io.BufferedReader(io.BytesIO(data)), len(data)))
    assert sum({r["offset"]: r["length"] for r in rows}.values()) == len(data)
    return [r["record_id"].rpartition(":")[2] if r["gap"] is None else "gap" for r in rows]


@pytest.mark.parametrize("pack", [gzip_member, bytes], ids=["gzip", "plain"])
def test_salvage(pack):
    """Archives damaged on purpose: records before and after the damage are found."""
    parts = [pack(record(n)) for n in range(5)]
    assert read(b"".join(parts)) == list("01234")
    broken = bytearray(parts[2])
    broken[len(broken) // 2] ^= 255
    assert read(b"".join([*parts[:2], bytes(broken), *parts[3:]])) == ["0", "1", "gap", "3", "4"]
    assert read(b"junk" + b"".join(parts)) == ["gap", *"01234"]
    assert read(b"".join(parts)[:-10]) == [*"0123", "gap"]
    assert read(parts[0] + parts[1][:50] + parts[2]) == ["0", "gap", "2"]
    assert read(parts[0] + b"\x1f\x8b\x08WARC" * 20_000 + parts[2]) == ["0", "gap", "2"]
    assert read(b"") == []


def test_several_records_in_one_member_and_blank_lines_in_payload():
    assert read(gzip.compress(record(1) + record(2))) == ["1", "2"]
    assert read(record(1, BLANK * 3 + b"WARC/1.1") + record(2, b"")) == ["1", "2"]


def test_damage_within_a_member_costs_only_the_records_that_it_hits():
    """Archives packed as a whole and damaged on purpose."""
    parts = [record(n, random.Random(n).randbytes(50_000)) for n in range(6)]
    wrong = bytearray(parts[2])
    wrong[30_000] ^= 255
    assert read(gzip_member(b"".join([*parts[:2], bytes(wrong), *parts[3:]]))) == ["0", "1", "gap", "3", "4", "5"]
    whole = gzip_member(b"".join(parts))
    assert read(whole[: len(whole) * 3 // 4]) == ["0", "1", "2", "3", "gap"]
    assert read(whole[: len(whole) * 3 // 4] + gzip_member(record(7))) == ["0", "1", "2", "3", "gap", "7"]
    flipped = bytearray(whole)
    flipped[len(whole) * 5 // 12] ^= 255
    assert read(bytes(flipped))[:2] == ["0", "1"] and "2" not in read(bytes(flipped))


def expected(pages):
    """Plain statement of what the archives hold."""
    payload = {p.page_id: (p.html or "").encode() for p in pages}
    last = {}
    for i in sorted(payload):
        last[payload[i]] = i
    out = []
    for i, b in payload.items():
        other = last[b] if len(b) >= 1000 and last[b] != i else None
        out.append((i, len(b), hashlib.sha1(b).hexdigest(), "revisit" if other is not None else "response", other))
    return sorted(out)


def test_pages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert sorted(map(tuple, archived_pages(spark, folder).collect())) == expected(pages)


def test_odd_rows(spark, scratch):
    rows = [(1, None, None, "x"), (2, "http://a/\r\nä b", "", "x"), (3, "u", "é" * 500, "x"), (4, "u", "é" * 500, "x"), (5, "u", "é" * 499, "x"), (6, "u", "é" * 499, "x"), (2**60 + 1, "u", "é" * 500, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    found = read_archives(write_archives(pages, f"file://{scratch}/archives")).collect()
    assert {(r.record_id, r.refers_to) for r in found} == {(f"urn:page:{i}", f"urn:page:{2**60 + 1}" if i in (3, 4) else None) for i, *_ in rows}
    assert {bytes(r.payload).decode() for r in found if r.payload is not None} == {"", "é" * 500, "é" * 499}
    assert read_archives(write_archives(pages.limit(0), f"file://{scratch}/none")).count() == 0
