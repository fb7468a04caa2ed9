"""Jobs whose result SQL can state, checked against DuckDB on the same tables."""

import os

import pytest

from logsieve.plans import jobs, oracles

from .compare import duck, same

CASES = {
    "log_table_scan": (jobs.log_table_scan, oracles.LOG_TABLE_AS_STORED),
    "message_length": (jobs.message_length_job, oracles.MESSAGE_CODE_POINTS),
    "tokenize": (jobs.tokenize_job, oracles.MESSAGE_TERMS),
    "tokenize_documents": (jobs.tokenize_documents, oracles.DOCUMENT_TERMS),
    "vocabulary_topk": (jobs.vocabulary_topk, oracles.TRAINING_VOCABULARY),
    "vocabulary_topk_documents": (jobs.vocabulary_topk_documents, oracles.DOCUMENT_VOCABULARY),
    "idf_weights": (jobs.idf_weights, oracles.TRAINING_IDF),
    "idf_weights_documents": (jobs.idf_weights_documents, oracles.DOCUMENT_IDF),
    "tfidf_vectors": (jobs.tfidf_vectors, oracles.MESSAGE_TFIDF),
    "tfidf_vectors_documents": (jobs.tfidf_vectors_documents, oracles.DOCUMENT_TFIDF),
    "scaler_stats": (jobs.scaler_stats, oracles.TRAINING_SCALER),
    "standardize": (jobs.standardize, oracles.LOG_ZSCORES),
    "training_input_validation": (jobs.training_input_validation, oracles.TRAINING_FIT_REASONS),
    "isolation_scores_given_forest": (jobs.isolation_scores_given_forest, oracles.FIXED_FOREST_SCORES),
    "partition_offset_ranges": (jobs.partition_offset_ranges, oracles.PARTITION_RANGES),
    "dedupe_replayed_payloads": (jobs.dedupe_replayed_payloads, oracles.FIRST_OF_EACH_PAYLOAD),
    "stream_dedupe_replays": (jobs.stream_dedupe_replays, oracles.FIRST_OF_EACH_PAYLOAD),
    "overwrite_index": (jobs.overwrite_index, oracles.ERROR_ROWS),
}


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, name):
    job, sql = CASES[name]
    for folder in folders(data_dir):
        got = job(spark, folder).toPandas()
        want = duck(folder, sql)[list(got.columns)]
        ok, why = same(got, want)
        assert ok, f"{name} on {folder}: {why}"
