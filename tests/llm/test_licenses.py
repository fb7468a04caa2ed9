import os
import re

from logsieve.llm.licenses import BLOCK, CONTAINED, NOTICES, PHRASES, license_scan, scan_licenses


def names_condition(words, k):
    """Whether the nc or sa at ``k`` belongs to a licence name."""
    start, end = k, k + 1
    while start and words[start - 1] in ("nc", "nd", "sa"):
        start -= 1
    while end < len(words) and words[end] in ("nc", "nd", "sa"):
        end += 1
    before = words[max(0, start - 2) : start]
    version = end < len(words) and words[end][0] in "0123456789"
    return before[-1:] == ["cc"] or before[-1:] == ["by"] and (version or before[0] in ("cc", "commons", "under"))


def expected(text):
    """The same, word by word."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    starts, base, labels, score = [], set(), set(), 0.0
    for phrase, label in PHRASES.items():
        p = phrase.split()
        at = [k for k in range(len(words)) if words[k : k + len(p)] == p]
        starts += at
        base |= {label} if at else set()
    counted = [w if w not in ("nc", "sa") or names_condition(words, k) else "" for k, w in enumerate(words)]
    for label, notice in NOTICES.items():
        template = set(notice.split())
        blocks = (set(counted[max(0, k) : k + BLOCK]) for k in range(-BLOCK // 2, len(words), BLOCK // 2))
        held = max((len(template & block) / len(template) for block in blocks if template & {"nc", "sa"} <= block), default=0)
        if held >= CONTAINED:
            labels.add(label)
            score = max(score, held)
    join = lambda s: ",".join(sorted(s))
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), join(base), join(base | labels), 1.0 if starts else score


def test_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = {r.doc_id: tuple(r)[1:] for r in license_scan(spark, folder).collect()}
    assert found == {i: expected(t) for i, t in texts.items()}


def test_odd_rows(spark):
    filler = "word " * 1000
    texts = [
        None, "", "CC BY", "cc by cc by", "The MIT-License. mit license", "xmit license", "größe apache\nlicense", "apache licenses",
        filler + NOTICES["bsd"].upper().replace(" ", "\n * ") + filler, " ".join(NOTICES["bsd"].split()[:12]), filler * 20 + NOTICES["mpl"],
    ]
    rows = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, label string")
    assert {r.doc_id: tuple(r)[1:] for r in scan_licenses(rows).collect()} == {k: expected(t) for k, t in enumerate(texts)}
    assert scan_licenses(rows.limit(0)).count() == 0
    assert scan_licenses(rows.union(rows)).count() == 2 * len(texts)


def test_creative_commons_notices_are_told_apart(spark):
    # Invented notices.
    labels = {
        "Licensed under CC BY 4.0.": "cc-by",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
        "Licensed under CC BY-SA 4.0.": "cc-by,cc-by-sa",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by,cc-by-nc,cc-by-sa",
        "Licensed under CC BY-ND 4.0.": "cc-by",
        "This text is CC-BY-SA 4.0 licensed.": "cc-by,cc-by-sa",
        "Licensed under a Creative Commons licence, BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY 4.0. NC residents may ask for a print.": "cc-by",
        "Photos by SA Tourism. Licensed under CC BY 4.0.": "cc-by",
    }
    rows = spark.createDataFrame(list(enumerate(labels)), "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(rows).collect()}
    assert [found[k].labels for k in range(len(labels))] == list(labels.values())
    assert {k: tuple(r)[1:] for k, r in found.items()} == {k: expected(t) for k, t in enumerate(labels)}
