"""The encoder against the tokenizers library, and exact round trips."""

import os
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logsieve.llm.byte_pair import BytePairCodec, default_vocabulary, encoded_documents

# Made up for the test: blanks of all kinds, special tokens as text, repeats, several scripts.
ODD_TEXTS = [
    "", " ", "  ", "a", "a  b", "a \n b", " \n", "word <|endoftext|> word", "<|endoftext|><|endoftext|>", "a\x1c \x1db \x85 c  d　",
    "aaaaaaaaaaaaaaaaaaaaaaa", "don't we'll I'M", "größer été niño 東京 🙂🙂 \U0003fc3b", "tab\tand\r\nline", "x" * 5000, " " * 500 + "x", "1234567890" * 40, "\x00\x01\x7f",
]


@pytest.fixture(scope="module")
def codec():
    with open(default_vocabulary(), encoding="utf-8") as f:
        return BytePairCodec(f.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_vocabulary())


def same(codec, library, text):
    ids = codec.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == text


@pytest.mark.parametrize("text", ODD_TEXTS, ids=range(len(ODD_TEXTS)))
def test_odd_texts(codec, library, text):
    same(codec, library, text)


def test_words_with_letters_of_many_scripts_and_marks(codec, library):
    same(codec, library, " größer, niño. ÆØÅ! ŉ ȿ ɀbc ﬁn, 東京, word.word word?! a,b; ª º µm; ŀl")


def test_known_endings_are_not_merged_again(codec, library, monkeypatch):
    # Made-up words: every start before every ending.
    words = [a + b for a in ("un", "over", "zq", "th", "xylo") for b in ("blenderation", "ghtlingen", "qwrtzness")]
    merged = []
    monkeypatch.setattr(codec, "merge", lambda piece, merge=codec.merge: merged.append(piece) or merge(piece))
    same(codec, library, " " + " ".join(words))
    assert not merged


def test_time_grows_with_the_length_of_a_piece(codec):
    def seconds(letters):
        start = time.process_time()
        codec.encode("ab" * (letters // 2))
        return time.process_time() - start

    seconds(1000)
    assert seconds(256_000) < 16 * max(seconds(64_000), 0.05)


def test_every_token_text(codec, library):
    for token in range(0, 50256, 7):
        same(codec, library, codec.decode(np.array([token], "<u4").tobytes()))


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from("aeinorst '\n\t.,1"), st.characters(exclude_categories=["Cs"])), max_size=80))
def test_any_text(codec, library, text):
    same(codec, library, text)


def test_documents(spark, library):
    texts = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    for row in encoded_documents(texts).join(texts, "doc_id").collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == (row.text or "")


def test_null_repeated_and_extra(spark):
    rows = spark.createDataFrame([(1, None, 1), (1, None, 1), (2, "", 2)], "doc_id long, text string, token_ids int")
    assert sorted((r.doc_id, bytes(r.token_ids), r.decoded) for r in encoded_documents(rows).collect()) == [(1, b"", ""), (1, b"", ""), (2, b"", "")]
    assert encoded_documents(rows.limit(0)).count() == 0
