"""Writing web pages to WARC archives and reading archives back, damaged ones included.

Archives are written by the tasks that hold the pages, one gzip member a record.
A payload that occurs again is stored once; the other records point to it.

The reader checks each record: the member's checksum, the header, the lengths
and the payload's digest. Where a check fails it looks for the next gzip member
or version line that begins a record, goes on from there, and reports the bytes
between as a gap. So one broken record costs that record, not the rest of the
archive. That also holds within a member of many records: of one that is damaged or
cut short, all that can still be unpacked is searched.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.sources.io import hadoop_path
from logsieve.sources.storage import run_dir

#: Payloads of fewer bytes are always stored themselves.
SHARED_FROM = 1000
ARCHIVE_BYTES = 256 << 20
READ_AT_ONCE = 1 << 16
GZIP, VERSION, BLANK = b"\x1f\x8b\x08", b"WARC/1.", b"\r\n\r\n"
PAGE = "urn:page:"

RECORDS = "archive string, offset long, length long, record_type string, record_id string, refers_to string, target_uri string, payload_digest string, payload_bytes long, payload binary, gap string"


class Damaged(ValueError):
    """A record or member failed a check; ``data`` is what could be unpacked before."""

    def __init__(self, reason: str, data: bytes = b""):
        super().__init__(reason)
        self.data = data


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, date: str, refers_to: int | None) -> bytes:
    """One record: a response with its payload, or a revisit that names the record which holds it.

    ``digest`` is the payload's SHA-1 in hexadecimal.
    """
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PAGE}{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or f'{PAGE}{page_id}', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is None:
        block += payload
    else:
        head += [f"WARC-Refers-To: <{PAGE}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode() + BLANK + block + BLANK


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html); return the archives' paths.

    Of the pages with equal payloads of at least ``SHARED_FROM`` bytes, that
    with the largest ``page_id`` is stored and the others revisit it; a row that
    repeats it whole, id included, is stored too. Null html is an empty payload.
    A task that runs again writes new archives, and only those of the run that
    counts are returned.
    """
    # A path without a scheme is in Spark's default file system, which tasks that write files themselves do not know.
    path, files = hadoop_path(pages.sparkSession, folder)
    folder = files.makeQualified(path).toString()
    html = F.coalesce("html", F.lit(""))
    payloads = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    stored = payloads.where(F.octet_length("html") >= SHARED_FROM).groupBy("digest").agg(F.max("page_id").alias("stored_id"))
    refers_to = F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out = None
        for batch in batches:
            for page_id, url, text, digest, other in batch.itertuples(index=False):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(gzip_member(record_bytes(page_id, url, text.encode(), digest, date, None if pd.isna(other) else int(other))))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [f"{folder}/{name}"]})

    # Ids that refer to others travel as text: pandas would turn a column of integers and nulls into doubles.
    records = payloads.join(stored, "digest", "left").select("page_id", "url", "html", "digest", refers_to.cast("string").alias("refers_to"))
    return records.mapInPandas(write, "archive string").checkpoint()


def parse_records(data: bytes, at: int = 0, proven: bool = False) -> Iterator[tuple[int, dict]]:
    """The records in a run of bytes from ``at`` on, each with the offset at which it ends; ``proven`` ones must hold a payload and its digest."""
    while at < len(data):
        head_end = data.find(BLANK, at)
        if not data.startswith(VERSION, at) or head_end < 0:
            raise Damaged("no record header")
        lines = re.findall(r"([^:\r\n]+):[ \t]*([^\r\n]*)", data[at:head_end].decode("utf-8", "replace").partition("\r\n")[2])
        fields = {k.lower(): v for k, v in lines}
        if len(fields) < sum(k.lower() != "warc-concurrent-to" for k, _ in lines):
            raise Damaged("two headers in one")
        if not fields.get("content-length", "").isdecimal():
            raise Damaged("no length")
        start, end = head_end + 4, head_end + 4 + int(fields["content-length"])
        if data[end : end + 4] != BLANK:
            raise Damaged("wrong length")
        if proven and (fields.get("warc-type") == "revisit" or not fields.get("warc-payload-digest", "").startswith("sha1:")):
            raise Damaged("nothing to prove it by")
        yield end + 4, read_block(fields, data[start:end])
        at = end + 4


def read_block(fields: dict[str, str], block: bytes) -> dict:
    """Columns of one record; the payload is checked against its digest."""
    payload, length = block, len(block)
    if "application/http" in fields.get("content-type", ""):
        head, _, payload = block.partition(BLANK)
        stated = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head)
        length = int(stated[1]) if stated and fields.get("warc-type") == "revisit" else len(payload)
    kind, _, stated_digest = fields.get("warc-payload-digest", "").partition(":")
    try:
        digest = base64.b32decode(stated_digest).hex() if kind == "sha1" else None
    except ValueError:
        raise Damaged("unreadable digest") from None
    if fields.get("warc-type") == "revisit":
        payload = None
    else:
        found = hashlib.sha1(payload).hexdigest()
        if digest not in (None, found):
            raise Damaged("payload differs from its digest")
        digest = found
    ids = {k: fields[f].strip("<>") if f in fields else None for k, f in (("record_id", "warc-record-id"), ("refers_to", "warc-refers-to"))}
    return {"record_type": fields.get("warc-type"), **ids, "target_uri": fields.get("warc-target-uri"), "payload_digest": digest, "payload_bytes": length, "payload": payload}


def inflate(file: io.BufferedReader, at: int, most: int | None = None) -> tuple[bytes, int]:
    """A gzip member's content (``most`` bytes at most) and the offset after it."""
    file.seek(at)
    unpacker, out = zlib.decompressobj(31), []
    while not unpacker.eof:
        packed = file.read(READ_AT_ONCE)
        if not packed:
            raise Damaged("cut short", b"".join(out))
        before = unpacker.copy()
        try:
            out.append(unpacker.decompress(packed, most or 0))
        except zlib.error as e:
            raise Damaged(f"gzip: {e}", b"" if most else b"".join([*out, *until_damage(before, packed)])) from None
        if most:
            break
    return b"".join(out), file.tell() - len(unpacker.unused_data)


def until_damage(unpacker, packed: bytes) -> Iterator[bytes]:
    """What comes out of damaged bytes before the damage shows."""
    for k in range(len(packed)):
        try:
            yield unpacker.decompress(packed[k : k + 1])
        except zlib.error:
            return


def plain_record(file: io.BufferedReader, at: int) -> tuple[bytes, int]:
    """An uncompressed record's bytes, as long as its header says, and the offset after it."""
    file.seek(at)
    data = b""
    while BLANK not in data:
        more = file.read(READ_AT_ONCE)
        if not more or len(data) > 1 << 20:
            raise Damaged("no record header")
        data += more
    head = data.partition(BLANK)[0]
    length = re.search(rb"(?im)^content-length:[ \t]*(\d+)", head)
    if not length:
        raise Damaged("no length")
    whole = len(head) + 8 + int(length[1])
    data += file.read(max(0, whole - len(data)))
    return data[:whole], at + whole


def next_start(file: io.BufferedReader, at: int) -> int | None:
    """The first offset from ``at`` on where a member that holds a record, or a version line, begins."""
    overlap = len(VERSION) - 1
    while True:
        file.seek(at)
        data = file.read(READ_AT_ONCE)
        for m in re.finditer(re.escape(GZIP) + b"|" + re.escape(VERSION), data):
            if m[0] == VERSION:
                return at + m.start()
            try:
                if inflate(file, at + m.start(), len(VERSION))[0] == VERSION:
                    return at + m.start()
            except Damaged:
                continue
        if len(data) <= overlap:
            return None
        at += len(data) - overlap


def member_records(data: bytes, fault: str | None) -> Iterator[dict]:
    """The records of an unpacked member, and a row with ``gap`` for each run of bytes between that fails a check.

    ``fault`` says why the member is not whole, if it is not. Its bytes may then be
    wrong anywhere, so a record counts only if its payload agrees with its digest.
    """
    at, gap = 0, None
    while 0 <= at < len(data):
        try:
            for at, record in parse_records(data, at, proven=fault is not None):
                if gap:
                    yield {"gap": gap}
                gap = None
                yield {"gap": None, **record}
        except Damaged as reason:
            gap = gap or fault or str(reason)
            at = data.find(VERSION, at + 1)
    if gap or fault:
        yield {"gap": gap or fault}


def salvage(file: io.BufferedReader, size: int) -> Iterator[dict]:
    """Every record that passes its checks, and a row with ``gap`` (the reason) for each run of bytes between.

    Rows from one gzip member all have the member's ``offset`` and ``length``.
    """
    at = 0
    while at < size:
        try:
            file.seek(at)
            packed = file.read(3) == GZIP
            data, end = inflate(file, at) if packed else plain_record(file, at)
            rows = member_records(data, None) if packed else [{"gap": None, **record} for _, record in parse_records(data)]
        except Damaged as reason:
            start = next_start(file, at + 1)
            end = size if start is None else start
            rows = member_records(reason.data, str(reason))
        for row in rows:
            yield {"offset": at, "length": end - at, **row}
        at = end


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records and gaps of the archives whose paths stand in column ``archive``.

    A gap has only ``archive``, ``offset``, ``length`` and ``gap``, the failed
    check. An empty archive has neither. ``with_payload=False`` leaves the
    payloads out after they are checked.
    """
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["archive"]):
            files, inner = pyarrow.fs.FileSystem.from_uri(path)
            size = files.get_file_info(inner).size
            rows, held = [], 0
            with files.open_input_file(inner) as raw:
                for row in salvage(io.BufferedReader(raw, 1 << 20), size):
                    held += len(row.get("payload") or b"") if with_payload else 0
                    rows.append(row | {"archive": path} | ({} if with_payload else {"payload": None}))
                    if len(rows) >= 5000 or held >= 32 << 20:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows, held = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return archives.select("archive").mapInPandas(read, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold: each page's payload, or the page whose payload it shares."""
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), run_dir(spark, "archives"))
    records = read_archives(archives.repartition(max(1, archives.count())), with_payload=False).where("gap is null")
    page = lambda c: F.substring_index(c, ":", -1).cast("long")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
