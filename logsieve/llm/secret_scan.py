"""Finding secrets in whole texts: known forms by pattern, unknown ones by how badly a tokenizer packs them.

A byte-pair vocabulary packs words of many languages into few tokens, but needs a
token for every one or two characters of a random string. Long runs without blanks
whose characters per token stay under a threshold are therefore reported as
``random``, unless they are digests, identifiers or embedded data, which are as
random and no secret.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Known forms, in the order that spans with the same start are listed in: pattern, the group that must be long enough, its least length.
KNOWN = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}
KINDS = [*KNOWN, "random"]
#: How the tokenizers that share this vocabulary split a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Shorter runs say too little: words of a few letters may need a token for every two as well.
RUN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
#: Characters per token up to which a run counts as random. Random letters and digits have 1.2 to 2, ordinary words in Latin script 2.4 and more.
RANDOM_UP_TO = 2.0
#: Lengths of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 digests in hexadecimal digits.
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}
HEX = re.compile("[0-9a-f]+|[0-9A-F]+")
#: A UUID, a digest that names its algorithm, a number, and a single word.
IDENTIFIER = re.compile(r"(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})|(?i:sha(1|256|384|512)[-_=].+)|[0-9+/_=-]+|[a-z]+|[A-Z][a-z]*|[A-Z]+")
EMBEDDED = ";base64,"
SPAN = "array<struct<kind:string,start:int,end:int>>"
_SPAN = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("secrets", pat_str=PIECES, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def is_identifier(run: str, before: str) -> bool:
    """Whether a run is a digest, an identifier or data embedded in a document; ``before`` is the text that it follows."""
    return len(run) in DIGEST_LENGTHS and HEX.fullmatch(run) is not None or IDENTIFIER.fullmatch(run) is not None or before.endswith(EMBEDDED)


def spans(text: str, encoding: tiktoken.Encoding) -> list[tuple[int, int, int]]:
    """(start, position in ``KINDS``, end) of every secret, in order. A random run inside a known form is not listed again."""
    found = []
    for kind, (pattern, group, least) in enumerate(KNOWN.values()):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    known = sorted(found)
    for m in RUN.finditer(text):
        if is_identifier(m.group(), text[max(0, m.start() - len(EMBEDDED)) : m.start()]) or any(a < m.end() and m.start() < b for a, _, b in known):
            continue
        if len(m.group()) <= RANDOM_UP_TO * len(encoding.encode_ordinary(m.group())):
            found.append((m.start(), len(KNOWN), m.end()))
    return sorted(found)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def secrets_in(spark: SparkSession, text: Column, ranks_file: str | None = None) -> Column:
    """Kind, start and end (in characters, end exclusive) of the secrets in a text, by start; null and empty texts have none.

    The vocabulary (under a megabyte) is read once on the driver and broadcast.
    """
    with open(ranks_file or default_ranks(), "rb") as f:
        shared = spark.sparkContext.broadcast(f.read())

    def find(texts: pa.Array) -> pa.Array:
        encoding = _encoding(shared.value)
        each = (spans(t.as_py() or "", encoding) for t in texts)
        return pa.array([[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found] for found in each], _SPAN)

    return F.arrow_udf(find, SPAN)(text)


def listed(found: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts and a digest of the known forms, and the places of all.

    Repeated rows each give a row; an empty table gives none.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = documents.select("doc_id", secrets_in(spark, F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = listed(F.filter("found", lambda s: s.kind != "random"))
    return found.select("doc_id", *map(count, KNOWN), F.sha2(base, 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
