"""Secrets in texts. All credentials here are made up for the tests."""

import hashlib
import random
import re

import pytest

from logsieve.llm import secret_scan as scan

RANDOM = "q7Xz0LpVw93KfTb2NyRs8Hd4Gm1C"


def by_the_rules(text):
    """The known forms, found without the operator's code: each pattern is matched first and short matches are dropped."""
    patterns = {
        "assign": r"""((?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?)([A-Za-z0-9+/_.=-]+)""",
        "access": "()(AKIA[A-Z0-9]+)",
        "hex": "()([0-9a-f]+)",
    }
    least = {"assign": 8, "access": 16, "hex": 32}
    found = [(m.start(), k, m.end(), kind) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, text) if len(m.group(2)) >= least[kind]]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(7)
    parts = ["token", "Secret", "api_key", "apikey", "PASSWD", " ", "=", ":", '"', "'", "abc", "deadbeef" * 5, "AKIA", "ABCDEFGH1234", "ſecret=12345678", "é😀", "\n", "x" * 9, "a=", "toKen=secret:abcdefgh9"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(25))) for _ in range(300)]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, "", *texts, texts[5]])], "doc_id long, text string, found string")


def test_known_forms_follow_the_rules(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in scan.secret_spans(spark, scratch).collect()}
    assert len(found) == documents.count()
    for doc_id, text, _ in documents.collect():
        known = by_the_rules(text or "")
        row = found[doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in known) for k in ("assign", "access", "hex")]
        assert row.base_sha256 == hashlib.sha256(",".join(known).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == known


@pytest.mark.parametrize(
    ("text", "random_runs"),
    [
        (f"the key is {RANDOM} they said", [RANDOM]),
        ("the internationalisation of Donaudampfschifffahrtsgesellschaft", []),
        ("commit 2fd4e1c67a2d28fced849ee1bb76e7391b93eb12", []),
        ("id 3F2504E0-4F89-41D3-9A0C-0305E82C3301", []),
        (f"<img src=data:image/png;base64,{RANDOM}>", []),
        ("card 4929348385146306492934838514", []),
        (f"token={RANDOM}", []),
        ("see docs/reference/configuration_options/advanced", []),
    ],
)
def test_random_strings_stand_out_from_words_digests_and_identifiers(text, random_runs):
    with open(scan.default_ranks(), "rb") as f:
        found = scan.spans(text, scan._encoding(f.read()))
    assert [text[a:b] for a, kind, b in found if scan.KINDS[kind] == "random"] == random_runs


def test_an_empty_table_gives_no_rows(spark, documents):
    assert documents.limit(0).select(scan.secrets_in(spark, documents.text)).count() == 0
