"""Byte-pair encoding and decoding of whole documents.

Encoding walks a piece of text from left to right and takes the longest
vocabulary token at each position (an Aho-Corasick search). A token may follow
another only if merging the joined text would leave the border between them
alone, which a table of compatible pairs answers; where nothing fits, the walk
backs up one token. Each position is given up at most once, so the work is
linear in the text and the ids equal those of running the merges in order.

Short pieces often end as earlier ones did. There, the walk takes one token and
looks up what follows it; the table of pairs tells whether both may be joined.

Decoding gathers the bytes of all tokens from one buffer through a table of
offsets.

Ids are stored as little-endian unsigned 32-bit integers in a binary column,
which is four bytes an id in every shuffle and file.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Entries that a worker remembers for text between blanks, and for single pieces.
REMEMBERED = 400_000
#: Longer texts are encoded without being remembered.
LONG = 64
#: In pieces up to this length, what follows the first token is remembered too.
SHORT = 24
SPACE_BEFORE_WORD = re.compile(r" (?=\S)")
#: Letters up to here are letters to every version of Unicode, so a word of them is one piece.
LATIN_UP_TO = "\u024f"
#: After a word, these make a piece of their own.
MARKS = ".,;:!?"


class _Remembered(dict):
    """Results of ``make`` by key. When full, the older half goes, so its size has a bound."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= LONG:
            if len(self) >= REMEMBERED:
                for old in list(islice(self, REMEMBERED // 2)):
                    del self[old]
            self[key] = value
        return value


class BytePairCodec:
    """Encoder and decoder for a byte-level vocabulary file of the tokenizers library (its JSON text)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.splitter = Tokenizer.from_str(definition).pre_tokenizer
        ids = model["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.text_of = {i: t for t, i in ids.items()}
        self.merge_rank: dict[tuple[int, int], int] = {}
        self.made_from: dict[int, tuple[int, tuple[int, int]]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            halves = (ids[left], ids[right])
            self.merge_rank[halves] = rank
            self.made_from.setdefault(ids[left + right], (rank, halves))
        self.tokens = ahocorasick.Automaton()
        self.whole = {token: i for token, i in ids.items() if len(token) == 1 or i in self.made_from}
        for token, i in self.whole.items():
            self.tokens.add_word(token, i)
        self.tokens.make_automaton()
        self.length = [len(self.text_of.get(i, "")) for i in range(max(self.text_of) + 1)]
        self._edges: dict[tuple[int, int], list[tuple[int, float]]] = {}
        self._compatible: dict[tuple[int, int], bool] = {}
        self._shorter: dict[int, int | None] = {}
        self._longest: dict[str, int | None] = {}
        self._packed = [struct.pack("<I", i) for i in range(len(self.length))]
        self._pieces = _Remembered(self._encode_piece)
        self._words = _Remembered(self._encode_word)
        self._starts = _Remembered(self._encode_start)
        self._set_up_decoding(ids)
        self._line_end = self._encode_plain("\n")

    def _set_up_decoding(self, ids: dict[str, int]) -> None:
        shown = byte_characters()
        self.blank = next(character for character, byte in shown.items() if byte == 0x20)
        self.shown = {byte: character for character, byte in shown.items()}
        spelled = {i: bytes(shown[c] for c in t) for t, i in ids.items()}
        spelled |= {i: t.encode() for t, i in self.special.items()}
        tokens = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.buffer = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The pieces at one side (0 left, 1 right) of a token while it is being merged, each with the rank of the merge that takes it in."""
        key = (token, side)
        if key not in self._edges:
            pieces, taken_in = [], float("inf")
            piece = token
            while True:
                pieces.append((piece, taken_in))
                if piece not in self.made_from:
                    break
                taken_in, halves = self.made_from[piece]
                piece = halves[side]
            self._edges[key] = pieces
        return self._edges[key]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of both tokens gives exactly these two tokens.

        It does unless two pieces that lie at the border at the same time have
        a merge that comes before the merges that take them in. Of equal
        merges the leftmost comes first.
        """
        key = (left, right)
        known = self._compatible.get(key)
        if known is None:
            known = not any(
                (rank := self.merge_rank.get((a, b))) is not None and rank < a_until and rank <= b_until
                for a, a_until in self._edge(left, 1)
                for b, b_until in self._edge(right, 0)
            )
            if len(self._compatible) >= 4 * REMEMBERED:
                self._compatible.clear()
            self._compatible[key] = known
        return known

    def _next_shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of a token."""
        if token not in self._shorter:
            self._shorter[token] = self._longest_in(self.text_of[token][:-1])
        return self._shorter[token]

    def _longest_in(self, text: str) -> int | None:
        """The longest token that a text starts with."""
        return next((self.whole[text[:n]] for n in range(len(text), 0, -1) if text[:n] in self.whole), None)

    def _first_longest(self, piece: str) -> int | None:
        """As ``_longest_in``, remembered for each start of a token."""
        start = piece[: self.tokens.longest_prefix(piece)]
        if start not in self._longest:
            self._longest[start] = self._longest_in(start)
        return self._longest[start]

    def merge(self, text: str) -> list[int]:
        """Ids of one piece of text, in which each byte stands as its printable character."""
        if text in self.whole:
            return [self.whole[text]]
        length, known, size = self.length, self._compatible, len(text)
        # Of tokens with the same start, the longest is found last.
        longest = {end + 1 - length[token]: token for end, token in self.tokens.iter(text)}
        found: list[int] = []
        at, dead_ends, last = 0, set(), None
        token: int | None = longest[0] if text else None
        while at < size:
            while token is not None:
                if at + length[token] not in dead_ends:
                    fits = last is None or known.get((last, token))
                    if fits or fits is None and self.compatible(last, token):
                        break
                token = self._next_shorter(token)
            if token is None:
                dead_ends.add(at)
                token = found.pop()
                at -= length[token]
                last = found[-1] if found else None
                token = self._next_shorter(token)
            else:
                found.append(token)
                at, last = at + length[token], token
                token = longest[at] if at < size else None
        return found

    def _encode_piece(self, piece: str) -> bytes:
        token = self.whole.get(piece)
        if token is not None:
            return self._packed[token]
        if len(piece) <= SHORT:
            token = self._first_longest(piece)
            while token is not None:
                rest = self._pieces[piece[self.length[token] :]]
                follower = int.from_bytes(rest[:4], "little")
                fits = self._compatible.get((token, follower))
                if fits or fits is None and self.compatible(token, follower):
                    return self._packed[token] + rest
                token = self._next_shorter(token)
        ids = self.merge(piece)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _encode_word(self, word: str) -> bytes:
        """A word with the blank before it."""
        if word.isalpha():
            if word.isascii():
                return self._encode_piece(self.blank + word)
            if max(word) <= LATIN_UP_TO:
                return self._encode_piece(self.blank + word.encode().decode("latin-1").translate(self.shown))
        letters = word.rstrip(MARKS)
        if letters != word and letters.isalpha():
            return self._words[letters] + self._pieces[word[len(letters) :]]
        head, line_end, tail = word.partition("\n")
        if line_end and head and tail and not head[-1].isspace() and not tail[0].isspace():
            return self._words[head] + self._line_end + self._starts[tail]
        return self._encode_plain(" " + word)

    def _encode_start(self, word: str) -> bytes:
        """A word with no blank before it."""
        return self._encode_piece(word) if word.isalpha() and word.isascii() else self._encode_plain(word)

    def _encode_plain(self, text: str) -> bytes:
        return b"".join([self._pieces[piece] for piece, _ in self.splitter.pre_tokenize_str(text)])

    def _encode_segment(self, text: str) -> bytes:
        """Text without special tokens. A blank before a word always starts a new piece, so what lies between such blanks is looked up whole."""
        first, *words = text.split(" ")
        if not all(words) or any(map(str.isspace, {w[0] for w in words})):
            first, *words = SPACE_BEFORE_WORD.split(text)
        return self._encode_plain(first) + b"".join(map(self._words.__getitem__, words))

    def encode(self, text: str) -> bytes:
        if not self.special_pattern or not self.special_pattern.search(text):
            return self._encode_segment(text)
        parts = self.special_pattern.split(text)
        return b"".join(np.array([self.special[p]], "<u4").tobytes() if k % 2 else self._encode_segment(p) for k, p in enumerate(parts))

    def decode(self, ids: bytes, at_once: int = 1 << 20) -> str:
        numbers, out = np.frombuffer(ids, "<u4"), []
        for k in range(0, len(numbers), at_once):
            part = numbers[k : k + at_once]
            starts = self.offsets[part]
            lengths = self.offsets[part + 1] - starts
            ends = np.cumsum(lengths)
            out.append(self.buffer[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(out).decode("utf-8", "replace")


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes stand for themselves; the others take the characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


class BytePairColumns:
    """Column expressions that encode and decode with one vocabulary file.

    The file (about a megabyte) is read once on the driver and broadcast, so
    executors need no copy of it.
    """

    def __init__(self, spark: SparkSession, vocabulary_file: str):
        with open(vocabulary_file, encoding="utf-8") as f:
            shared = spark.sparkContext.broadcast(f.read())

        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(shared.value)
            return pa.array((codec.encode(t.as_py() or "") for t in texts), pa.binary())

        def decode(ids: pa.Array) -> pa.Array:
            codec = _codec(shared.value)
            return pa.array((codec.decode(i.as_py() or b"") for i in ids), pa.string())

        self._encode, self._decode = F.arrow_udf(encode, "binary"), F.arrow_udf(decode, "string")

    def encode(self, text: Column) -> Column:
        """Ids of a text as packed unsigned 32-bit integers; a null text has none."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The text of packed ids; bytes that are not UTF-8 become U+FFFD."""
        return self._decode(ids)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encoded_documents(documents: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Each document's ``doc_id``, packed ``token_ids`` and the ``decoded`` text.

    Null and empty texts have no ids and decode to the empty text. Repeated
    rows are encoded each for itself; other columns are ignored.
    """
    codec = BytePairColumns(documents.sparkSession, vocabulary_file or default_vocabulary())
    encoded = documents.select("doc_id", codec.encode(F.col("text")).alias("token_ids"))
    return encoded.select("doc_id", "token_ids", codec.decode(F.col("token_ids")).alias("decoded"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document.

    Digests let two encoders be compared over a corpus without moving its ids.
    """
    encoded = encoded_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return encoded.select(
        "doc_id",
        F.expr("cast(octet_length(token_ids) div 4 as bigint)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
