"""Stages on documents whose ids are null or repeated, and on other odd tables. All texts are made up."""

import os

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, drop_toxic, keep_one_of_near_duplicates, mix_domains, remove_repeated_passages


def words(name, n=30):
    return " ".join(f"{name}{k}" for k in range(n))


@pytest.fixture()
def run(spark, scratch):
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    def run(stage, rows):
        documents = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars int")
        found = stage(spark, documents, scratch).collect()
        assert all(r.n_chars == len(r.text) for r in found)
        return sorted(((r.doc_id, r.text) for r in found), key=str)

    return run


def test_one_row_of_each_group_of_near_duplicates(run):
    rows = [(None, words("a")), (None, words("b")), (None, words("c")), (7, words("c")), (3, words("c")), (1, words("d")), (1, words("d")), (2, words("e")), (2, words("f"))]
    kept = [(None, words("a")), (None, words("b")), (3, words("c")), (1, words("d")), (2, words("e")), (2, words("f"))]
    assert run(keep_one_of_near_duplicates, rows) == sorted(kept, key=str)


def test_passages_are_cut_from_their_own_row_only(run):
    shared = words("s")
    rows = [(2, f"x\n\tz\n{shared}"), (2, words("e")), (1, shared), (None, f"{shared} y"), (None, words("f")), (4, words("g")), (4, words("g"))]
    kept = [(2, "x\n\tz"), (2, words("e")), (1, shared), (None, "y"), (None, words("f")), (4, words("g")), (4, "")]
    found = [(i, t.strip()) for i, t in run(remove_repeated_passages, rows)]
    assert sorted(found, key=str) == sorted(kept, key=str)


def test_mixing_drops_no_row(run):
    rows = [(None, words("a")), (1, words("b")), (2, words("c")), (2, words("d")), (3, words("e")), (3, words("e"))]
    found = run(mix_domains, rows)
    assert set(found) == set(rows)
    assert all(found.count(r) >= rows.count(r) for r in rows)


def test_toxic_text_is_dropped_and_odd_text_kept(run):
    rows = [(9, "you worthless idiot, you stupid moron"), (2, words("b")), (None, words("c")), (2, words("b")), (4, "")]
    assert run(drop_toxic, rows) == sorted(rows[1:], key=str)


@pytest.mark.parametrize("stage", [f for _, f in STAGES], ids=[n for n, _ in STAGES])
def test_null_texts_empty_tables_and_clashing_columns(spark, scratch, stage):
    spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    own = ["rest", "row_id", "document", "toxicity", "component_id", "rate", "token_ids", "col"]
    rows = [(1, None, None, None, None, *own), (2, "", "en", "web", 0, *own), (3, words("s"), "en", "web", 100, *own), (4, words("s") + " and more", "en", None, 109, *own)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in own))
    found = stage(spark, documents, scratch)
    assert stage(spark, documents.limit(0), scratch).count() == 0
    kept = found.collect()
    assert {1, 2, 3} <= {r.doc_id for r in kept}
    if stage is not STAGES[-1][1]:
        assert found.schema.simpleString() == documents.schema.simpleString()
        assert all([r[c] for c in own] == own for r in kept) and next(r for r in kept if r.doc_id == 1).text is None
    else:
        assert all(r.decodes for r in kept)


def test_mixing_does_not_repeat_toxic_text_more_than_good(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet").join(labels.where("toxic = 1 or quality = 1").select("doc_id"), "doc_id", "left_semi")
    times = mix_domains(spark, documents, folder).groupBy("doc_id").count().join(labels, "doc_id")
    mean = {r.toxic: r.times for r in times.groupBy("toxic").agg(F.avg("count").alias("times")).collect()}
    assert mean[1] <= mean[0]
