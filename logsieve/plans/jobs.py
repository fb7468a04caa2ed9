"""The library's jobs, each a function of (spark, data folder) returning a DataFrame.

A data folder holds the three log tables as Parquet: ``log_records`` (the
log table at rest), ``log_wire`` (messages of the log topic as a stream
source delivers them) and ``training_logs`` (curated history to fit the
detector on); the document jobs also read ``documents``. Jobs that write
(publishing, indexes, streams, model artefacts) put their output in a fresh
folder under the session's shared checkpoint folder and return it read back.

Fitting the detector is the expensive step most jobs share, so a session
fits it once per training table and reuses it (``detector_for``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.records import (
    LOG_SCHEMA,
    LOG_TABLE_SCHEMA,
    POSITION_COLS,
    TRAINING_SCHEMA,
    WIRE_SCHEMA,
    decode_payload,
    encode_logs,
    encode_record,
    event_time,
    message_length,
    parse_logs,
)
from logsieve.functions.text import tokenize
from logsieve.operators import reports, wire
from logsieve.operators.detector import DetectorModel, fit_detector, training_content
from logsieve.operators.features import fit_scaler_and_count, fit_text, fitted_rows, idf_table, vocabulary
from logsieve.operators.forest import NODE_SCHEMA, average_path, counted_rows, draw_samples
from logsieve.operators.per_group import GroupDetectors, store_by_group
from logsieve.operators.quantile import exact_quantile
from logsieve.operators.stages import LogDetectorModel, SimilarGroups
from logsieve.sources import io
from logsieve.sources.storage import run_dir
from logsieve.streaming import detection

#: Local event time up to which the log table counts as recent history when a detector is refitted.
RETRAINED_UNTIL = "2026-05-08 00:00:00"
DOCUMENT_SCHEMA = T.StructType([T.StructField("doc_id", T.LongType(), False), T.StructField("text", T.StringType(), True)])
SCORED_TABLE_SCHEMA = T.StructType(
    list(LOG_TABLE_SCHEMA.fields) + [T.StructField("is_anomaly", T.IntegerType()), T.StructField("anomaly_score", T.FloatType())]
)
SCORED_WIRE_SCHEMA = T.StructType(
    [WIRE_SCHEMA["topic"], WIRE_SCHEMA["partition"], WIRE_SCHEMA["offset"]]
    + list(LOG_SCHEMA.fields)
    + [T.StructField("is_anomaly", T.IntegerType()), T.StructField("anomaly_score", T.FloatType())]
)
SCORED_RECORD_SCHEMA = T.StructType(
    list(LOG_SCHEMA.fields) + [T.StructField("is_anomaly", T.IntegerType()), T.StructField("anomaly_score", T.FloatType())]
)
INCIDENT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("anomalies", T.LongType()),
        T.StructField("lowest_score", T.FloatType()),
    ]
)
WINDOW_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("anomalies", T.LongType()),
    ]
)


# --- tables -----------------------------------------------------------------


def _table(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema: T.StructType, spread: bool) -> DataFrame:
    df = io.read_table(spark, path, schema)
    return io.spread(df) if spread else df


def log_records(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    """The log table; ``spread`` for jobs whose per-row work outweighs a scan."""
    return _read(spark, _table(folder, "log_records"), LOG_TABLE_SCHEMA, spread)


def log_wire(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    return _read(spark, _table(folder, "log_wire"), WIRE_SCHEMA, spread)


def training_logs(spark: SparkSession, folder: str, spread: bool = False) -> DataFrame:
    return _read(spark, _table(folder, "training_logs"), TRAINING_SCHEMA, spread)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return io.read_table(spark, _table(folder, "documents"), DOCUMENT_SCHEMA)


def wire_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """``log_wire`` read as a stream of files (the same columns a Kafka source gives)."""
    return io.read_table_stream(spark, _table(folder, "log_wire"), WIRE_SCHEMA, **options)


# --- the shared detector ------------------------------------------------------

_DETECTORS: dict = {}


def detector_for(spark: SparkSession, table: DataFrame, key: str, **params) -> DetectorModel:
    """The detector fitted on ``table``, fitted once per session, version of the table and parameters."""
    memo = (id(spark.sparkContext), key, io.table_version(spark, key), tuple(sorted(params.items())))
    if memo not in _DETECTORS:
        _DETECTORS[memo] = fit_detector(table, **params)
    return _DETECTORS[memo]


def training_detector(spark: SparkSession, folder: str, **params) -> DetectorModel:
    return detector_for(spark, training_logs(spark, folder, spread=True), _table(folder, "training_logs"), **params)


def saved_training_detector(spark: SparkSession, folder: str, **params) -> DetectorModel:
    """The training detector saved to a fresh artefact folder and loaded back."""
    path = run_dir(spark, "detector")
    training_detector(spark, folder, **params).save(spark, path)
    return DetectorModel.load(spark, path)


def fitted_training(spark: SparkSession, folder: str) -> DataFrame:
    return fitted_rows(training_logs(spark, folder))


# --- records and wire ----------------------------------------------------------


def log_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log table with its declared schema, exactly as stored."""
    return log_records(spark, folder)


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic message's bytes as UTF-8 text; invalid bytes become U+FFFD."""
    return log_wire(spark, folder).select(*POSITION_COLS, decode_payload(F.col("value")).alias("text"))


def json_parse_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Each message parsed with the five-field schema; unparsable ones give null fields."""
    return parse_logs(log_wire(spark, folder), keep=POSITION_COLS)


def message_length_job(spark: SparkSession, folder: str) -> DataFrame:
    """Characters (code points) of each log message."""
    return log_records(spark, folder).select("log_id", message_length(F.col("message")).alias("message_length"))


def json_encode(spark: SparkSession, folder: str) -> DataFrame:
    """The wire JSON of each stored row, null fields kept."""
    return log_records(spark, folder).select("log_id", encode_record().alias("payload"))


def payload_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Quality class of every topic message."""
    return wire.payload_validity(log_wire(spark, folder))


def quarantine_bad_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Scorable messages, parsed; the rest are written raw with their status to a quarantine table."""
    good, bad = wire.split_quarantine(log_wire(spark, folder))
    io.write_table(bad, run_dir(spark, "quarantine"), "parquet", "overwrite")
    return parse_logs(good, keep=POSITION_COLS)


def dedupe_replayed_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One message per distinct payload, the earliest by broker time; null payloads all kept."""
    return wire.first_of_each_payload(log_wire(spark, folder))


def partition_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Message count and offset and broker-time ranges per topic partition."""
    return wire.partition_offset_ranges(log_wire(spark, folder))


# --- text features -------------------------------------------------------------


def _tokens(df: DataFrame, key: str, text: str) -> DataFrame:
    return df.select(key, F.posexplode(tokenize(F.col(text))).alias("position", "term")).select(
        key, F.col("position").cast("int").alias("position"), "term"
    )


def _tfidf_rows(df: DataFrame, key: str, text: str, fitted: DataFrame, fitted_text: str, n: int, k: int = 100) -> DataFrame:
    return fit_text(fitted, k, fitted_text, n_docs=n).held_weights(df, key, text)


def tokenize_job(spark: SparkSession, folder: str) -> DataFrame:
    """(log_id, position, term) for every term of every message."""
    return _tokens(log_records(spark, folder), "log_id", "message")


def vocabulary_topk(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent terms of the fitted training messages."""
    return vocabulary(fitted_training(spark, folder), 100, "message")


def idf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Smoothed idf of each vocabulary term over the fitted training messages."""
    fitted = fitted_training(spark, folder)
    return idf_table(fitted, vocabulary(fitted, 100, "message"), "message")


def tfidf_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Unit-length TF-IDF weights of each log message over the training vocabulary."""
    fitted = fitted_training(spark, folder)
    return _tfidf_rows(log_records(spark, folder, spread=True), "log_id", "message", fitted, "message", fitted.count())


def tokenize_documents(spark: SparkSession, folder: str) -> DataFrame:
    return _tokens(documents(spark, folder), "doc_id", "text")


def vocabulary_topk_documents(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary(documents(spark, folder), 100, "text")


def idf_weights_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    return idf_table(docs, vocabulary(docs, 100, "text"), "text")


def tfidf_vectors_documents(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    return _tfidf_rows(docs, "doc_id", "text", docs, "text", docs.count())


# --- numeric features ------------------------------------------------------------


def scaler_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation (1 when 0) of latency and message length."""
    fitted = fitted_training(spark, folder)
    x = {"request_time_ms": F.col("request_time_ms").cast("double"), "message_length": message_length(F.col("message")).cast("double")}
    parts = []
    for name, col in x.items():
        sd = F.stddev_pop(col)
        parts.append(
            fitted.agg(F.avg(col).alias("mean"), F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale")).select(
                F.lit(name).alias("feature"), "mean", "scale"
            )
        )
    return parts[0].unionByName(parts[1])


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of latency and length with the frozen training statistics."""
    scaler, _ = fit_scaler_and_count(fitted_training(spark, folder))
    return log_records(spark, folder).select(
        "log_id",
        scaler.zscore("request_time_ms", F.col("request_time_ms")).alias("z_request_time"),
        scaler.zscore("message_length", message_length(F.col("message"))).alias("z_message_length"),
    )


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The model input of each log row with both inputs: text weights, then two z-scores."""
    model = training_detector(spark, folder)
    return fitted_rows(log_records(spark, folder)).select("log_id", model.features(spark).alias("features"))


# --- the forest --------------------------------------------------------------------


def tree_samples(spark: SparkSession, folder: str) -> DataFrame:
    """(tree_id, row_ref): 256 fitted training rows per tree, for 100 trees."""
    fitted = fitted_training(spark, folder)
    sample = draw_samples(counted_rows(fitted, training_content()), fitted.count())
    return sample.select("tree_id", F.xxhash64("content", "copy").alias("row_ref"))


def forest_fit_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Every node of the 100 isolation trees grown on the training features."""
    model = training_detector(spark, folder)
    return spark.createDataFrame(model.nodes, NODE_SCHEMA)


def tree_path_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """(log_id, tree_id, path_length) for every log row with both inputs."""
    model = training_detector(spark, folder)
    scorer = model.scorer(spark)
    rows = io.spread(fitted_rows(log_records(spark, folder)).select("log_id", "message", "request_time_ms"), fan_out=8)
    return (
        rows.select("log_id", scorer.path_lengths(*model.inputs()).alias("h"))
        .select("log_id", F.posexplode("h").alias("tree_id", "path_length"))
        .select("log_id", F.col("tree_id").cast("int").alias("tree_id"), "path_length")
    )


def isolation_raw_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Raw isolation score of every log row with both inputs."""
    model = training_detector(spark, folder)
    return model.with_raw_score(fitted_rows(log_records(spark, folder, spread=True)).select("log_id", "message", "request_time_ms")).select(
        "log_id", "raw_score"
    )


# A fixed forest over unscaled latency: (threshold, left leaf, right leaf) with
# leaves as (depth, size). Tree B splits at 5000 first, then at 100.
GIVEN_PSI = 256


def isolation_scores_given_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Raw scores of log latencies under a fixed two-tree forest (no fitting)."""
    c = average_path
    x = F.col("request_time_ms")
    h_a = F.when(x <= 500, F.lit(1 + c(200))).otherwise(F.lit(1 + c(56)))
    h_b = F.when(x > 5000, F.lit(1 + c(6))).when(x <= 100, F.lit(2 + c(90))).otherwise(F.lit(2 + c(160)))
    raw = -F.pow(F.lit(2.0), -((h_a + h_b) / F.lit(2.0)) / F.lit(c(GIVEN_PSI)))
    return log_records(spark, folder).filter(x.isNotNull()).select("log_id", raw.alias("raw_score"))


def _training_raw(spark: SparkSession, folder: str) -> tuple[DataFrame, DetectorModel]:
    model = training_detector(spark, folder)
    return model.with_raw_score(fitted_training(spark, folder), out="raw"), model


def score_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The calibrated cut, the fitted rows strictly below it and the fitted row count."""
    raw, model = _training_raw(spark, folder)
    return raw.agg(
        F.lit(model.offset).alias("offset"),
        F.sum(F.when(F.col("raw") < F.lit(model.offset), 1).otherwise(0)).cast("long").alias("rows_below"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def threshold_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The cut as an approximate quantile, rank error well within 0.1% of n."""
    model = training_detector(spark, folder, relative_error=1e-4)
    return spark.range(1).select(F.lit(model.offset).alias("offset"), F.lit(model.n_fitted).cast("long").alias("n_rows"))


def recalibrate_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Re-cut the fitted forest at 5% and count the flagged training and log rows."""
    raw, model = _training_raw(spark, folder)
    raw = raw.persist()
    try:
        offset = exact_quantile(raw, "raw", 0.05)
        training_flagged = raw.filter(F.col("raw") < F.lit(offset)).count()
    finally:
        raw.unpersist()
    logs = model.with_raw_score(fitted_rows(log_records(spark, folder, spread=True)).select("message", "request_time_ms"), out="raw")
    log_flagged = logs.agg(F.sum(F.when(F.col("raw") < F.lit(offset), 1).otherwise(0)).cast("long").alias("n"))
    return log_flagged.select(
        F.lit(0.05).alias("contamination"),
        F.lit(offset).alias("offset"),
        F.lit(training_flagged).cast("long").alias("training_flagged"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("log_flagged"),
    )


# --- scoring ------------------------------------------------------------------------


def batch_score_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored log row with its anomaly flag (1 = anomaly) and score."""
    return training_detector(spark, folder).score(log_records(spark, folder, spread=True))


def anomaly_labels(spark: SparkSession, folder: str) -> DataFrame:
    return batch_score_log_table(spark, folder).select("log_id", "is_anomaly", "anomaly_score")


def score_fail_open(spark: SparkSession, folder: str) -> DataFrame:
    scored = batch_score_log_table(spark, folder)
    ok = F.col("message").isNotNull() & F.col("request_time_ms").isNotNull()
    return scored.select("log_id", ok.alias("input_ok"), "is_anomaly", "anomaly_score")


def fit_numeric_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Log rows scored by a detector on latency and length alone."""
    model = training_detector(spark, folder, message=None)
    return model.score(log_records(spark, folder, spread=True)).select("log_id", "is_anomaly", "anomaly_score")


def anomalous_service_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a service as a whole was unusual by its volume, errors and latency.

    A detector on these three numbers is fitted on the hours themselves. Records
    without a readable time form an hour of their own, which is never flagged, nor
    are hours without any latency.
    """
    hours = reports.service_hours(log_records(spark, folder)).persist()
    try:
        model = fit_detector(hours.where("hour is not null"), message=None, numbers=reports.HOUR_NUMBERS)
    finally:
        hours.unpersist()
    return model.score(hours)


def detector_per_service(spark: SparkSession, folder: str) -> DataFrame:
    """Every log record judged by a detector of its own service, for services whose normal latency or wording differs.

    Each service's detector is saved to a folder of its own.
    """
    path = run_dir(spark, "detector-per-service")
    logs = log_records(spark, folder).select("log_id", "source", "message", "request_time_ms")
    by_service = store_by_group(logs, "source", f"{path}/logs")
    detectors = GroupDetectors.fit(by_service, f"{path}/detectors")
    return detectors.score(by_service).select("log_id", "source", "is_anomaly", "anomaly_score")


def anomalies_missed_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged records whose level reports no error, found by an SQL statement that calls the saved detector."""
    saved_training_detector(spark, folder).register(spark, "detect")
    return spark.sql(reports.ANOMALIES_WITHOUT_ERROR_LEVEL, logs=log_records(spark, folder, spread=True))


def anomaly_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged records in 20 groups of similar ones, by a saved pipeline of the detector and the grouping."""
    logs = log_records(spark, folder, spread=True)
    detector = LogDetectorModel(training_detector(spark, folder), featuresCol="features")
    flagged = SQLTransformer(statement="SELECT * FROM __THIS__ WHERE is_anomaly = 1")
    path = run_dir(spark, "anomaly-groups")
    Pipeline(stages=[detector, flagged, SimilarGroups(k=20)]).fit(logs).save(path)
    return PipelineModel.load(path).transform(logs).select("log_id", "message", "request_time_ms", "group_id", "distance")


def message_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Recurring message patterns of the log table, with those that are new or gone since training."""
    return reports.pattern_changes(log_records(spark, folder), training_logs(spark, folder))


def explain_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Every flagged log record with what its latency, its length and its words add to its anomaly."""
    model = training_detector(spark, folder)
    flagged = model.score(log_records(spark, folder, spread=True)).where("is_anomaly = 1")
    return reports.explained(flagged, model).select("log_id", "message", "request_time_ms", "anomaly_score", *reports.EFFECTS, "main_cause")


def retrained_detector(spark: SparkSession, folder: str) -> DetectorModel:
    """The detector fitted on the log table's records before ``RETRAINED_UNTIL``."""
    return fit_detector(log_records(spark, folder, spread=True).where(event_time(F.col("timestamp")) < F.lit(RETRAINED_UNTIL).cast("timestamp_ntz")))


def compare_retrained_detector(spark: SparkSession, folder: str) -> DataFrame:
    """Flags of the detector in use and of one refitted on recent logs, on the records after those, per service.

    The new detector is saved to a folder of its own, to switch to if it does better.
    """
    logs, switch = log_records(spark, folder, spread=True), F.lit(RETRAINED_UNTIL).cast("timestamp_ntz")
    retrained = retrained_detector(spark, folder)
    retrained.save(spark, run_dir(spark, "detector-retrained"))
    later = logs.where(event_time(F.col("timestamp")) >= switch)
    return reports.compared_flags(later, training_detector(spark, folder), retrained, "source")


def _report(df: DataFrame, model: DetectorModel, keep: list[str]) -> DataFrame:
    scored = model.score(df, report=True)
    return scored.select(
        *keep,
        "message",
        message_length(F.col("message")).alias("message_length"),
        "request_time_ms",
        "is_anomaly",
        F.col("anomaly_score").cast("double").alias("anomaly_score"),
    )


def train_detector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training table, save the detector, report every training row (-1 = anomaly)."""
    model = training_detector(spark, folder)
    model.save(spark, run_dir(spark, "detector"))
    return _report(training_logs(spark, folder), model, [])


def train_detector_on_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the whole stored log table, save it, and report each of its rows."""
    table = log_records(spark, folder, spread=True)
    model = detector_for(spark, table, _table(folder, "log_records"))
    model.save(spark, run_dir(spark, "detector"))
    return _report(table, model, ["log_id"])


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """The saved detector artefact read back as (kind, name, position, value) rows."""
    from logsieve.operators.detector import PARAM_SCHEMA

    path = run_dir(spark, "detector")
    training_detector(spark, folder).save(spark, path)
    params = spark.read.schema(PARAM_SCHEMA).parquet(f"{path}/params")
    return params.filter(F.col("kind").isin("term", "mean", "scale", "offset", "trees"))


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Scores from a saved and reloaded detector, checked against the fitted one.

    Both detectors score each row in the same projection, so the check needs
    no join and no second pass over the table.
    """
    fitted = training_detector(spark, folder)
    path = run_dir(spark, "detector")
    fitted.save(spark, path)
    loaded = DetectorModel.load(spark, path)
    logs = log_records(spark, folder, spread=True).select("log_id", "message", "request_time_ms")
    both = fitted.score(loaded.score(logs).withColumnsRenamed({"is_anomaly": "flag", "anomaly_score": "score"}))
    same = (F.col("flag") == F.col("is_anomaly")) & (F.col("score") == F.col("anomaly_score"))
    return both.select("log_id", F.col("flag").alias("is_anomaly"), F.col("score").alias("anomaly_score"), same.alias("same_as_fitted"))


def training_input_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How many training rows are fitted, and why the others are left out."""
    return reports.fit_reasons(training_logs(spark, folder))


# --- reports --------------------------------------------------------------------------


def anomaly_counts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return reports.anomaly_counts(batch_score_log_table(spark, folder), "source")


def anomaly_rate_by_level(spark: SparkSession, folder: str) -> DataFrame:
    return reports.anomaly_counts(batch_score_log_table(spark, folder), "level")


def hourly_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_counts(batch_score_log_table(spark, folder))


def top_anomalies_per_source(spark: SparkSession, folder: str) -> DataFrame:
    top = reports.top_anomalies(batch_score_log_table(spark, folder), "source", 10, "log_id")
    return top.select("source", F.col("rank").cast("int").alias("rank"), "log_id", "message", "request_time_ms", "anomaly_score")


def detector_drift_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Anomaly share per log level on the training table against the log table.

    The training table carries no service column, so level is the finest key both
    tables share. A level whose share moved far from its training share is where
    the fitted detector no longer describes the traffic.
    """
    model = training_detector(spark, folder)
    training = model.score(training_logs(spark, folder, spread=True))
    return reports.rate_drift(training, batch_score_log_table(spark, folder), "level")


def anomaly_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    scored = fitted_rows(batch_score_log_table(spark, folder))
    return reports.score_histogram(scored, 0.05)


# --- wire scoring and indexes ------------------------------------------------------------


def batch_score_wire_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic message, from the earliest, parsed and scored with the saved detector."""
    model = saved_training_detector(spark, folder)
    return detection.score_messages(log_wire(spark, folder, spread=True), model, POSITION_COLS)


def score_deduped_wire(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent messages dropped, the rest parsed and scored once."""
    model = training_detector(spark, folder)
    return detection.score_messages(wire.first_of_each_payload(log_wire(spark, folder)), model, POSITION_COLS)


def batch_index_upsert_by_log_id(spark: SparkSession, folder: str) -> DataFrame:
    """Scored rows upserted by log_id; even ids rewritten once more; the index read back."""
    path = run_dir(spark, "index")
    scored = batch_score_log_table(spark, folder)
    io.upsert(scored, path, ["log_id"])
    io.upsert(scored.filter(F.col("log_id") % 2 == 0), path, ["log_id"])
    return io.read_index(spark, path, SCORED_TABLE_SCHEMA)


def index_upsert_by_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Scored messages upserted by topic position; partition 0 replayed; the index read back."""
    path = run_dir(spark, "index")
    scored = batch_score_wire_backlog(spark, folder)
    io.upsert(scored, path, POSITION_COLS)
    io.upsert(scored.filter(F.col("partition") == 0), path, POSITION_COLS)
    return io.read_index(spark, path, SCORED_WIRE_SCHEMA)


def overwrite_index(spark: SparkSession, folder: str) -> DataFrame:
    """A target overwritten with all rows, then with the ERROR rows only; read back."""
    path = run_dir(spark, "target")
    logs = log_records(spark, folder)
    io.write_table(logs, path, "parquet", "overwrite")
    io.write_table(logs.filter(F.col("level") == "ERROR"), path, "parquet", "overwrite")
    return io.read_table(spark, path, LOG_TABLE_SCHEMA)


def publish_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row published as a keyless JSON message to a folder, read back."""
    path = run_dir(spark, "topic")
    io.publish(encode_logs(log_records(spark, folder)), path, "text")
    return spark.read.text(path).select(F.col("value"))


# --- streams -------------------------------------------------------------------------------


def _stream_paths(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def stream_append_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Every parsed message appended by a stream, with its position; the sink read back."""
    sink, cp = _stream_paths(spark, "append")
    parsed = parse_logs(wire_stream(spark, folder), keep=POSITION_COLS)
    detection.run(io.append_stream(parsed, sink, cp, "parquet"))
    schema = T.StructType([WIRE_SCHEMA["topic"], WIRE_SCHEMA["partition"], WIRE_SCHEMA["offset"]] + list(LOG_SCHEMA.fields))
    return io.read_table(spark, sink, schema)


def stream_detect_to_index(spark: SparkSession, folder: str) -> DataFrame:
    """The topic streamed through the saved detector into an append sink; read back."""
    model = saved_training_detector(spark, folder)
    sink, cp = _stream_paths(spark, "detect")
    cores = spark.sparkContext.defaultParallelism
    detection.run(detection.start_detection(wire_stream(spark, folder), model, sink, cp, spread=cores))
    return io.read_table(spark, sink, SCORED_RECORD_SCHEMA)


def stream_score_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log table read as a stream of files and scored; the sink read back."""
    model = saved_training_detector(spark, folder)
    sink, cp = _stream_paths(spark, "score")
    source = io.read_table_stream(spark, _table(folder, "log_records"), LOG_TABLE_SCHEMA)
    detection.run(io.append_stream(model.score(source), sink, cp, "parquet"))
    return io.read_table(spark, sink, SCORED_TABLE_SCHEMA)


def stream_publish_log_table(spark: SparkSession, folder: str) -> DataFrame:
    """The stored log table, as a stream, published as keyless JSON lines; read back."""
    sink, cp = _stream_paths(spark, "publish")
    source = io.read_table_stream(spark, _table(folder, "log_records"), LOG_TABLE_SCHEMA)
    messages = encode_logs(source).select(F.col("value").cast("string").alias("value"))
    detection.run(io.append_stream(messages, sink, cp, "text"))
    return spark.read.text(sink).select("value")


def stream_dedupe_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Re-sent messages dropped from the stream; the passed-on messages read back."""
    sink, cp = _stream_paths(spark, "dedupe")
    detection.run(detection.start_dedupe(wire_stream(spark, folder), sink, cp))
    return io.read_index(spark, sink, T.StructType([WIRE_SCHEMA[c] for c in wire.WIRE_KEEP]))


def stream_anomaly_counts_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and anomalies per 10-minute broker-time window and service, as stream state."""
    model = saved_training_detector(spark, folder)
    sink, cp = _stream_paths(spark, "windows")
    source = wire_stream(spark, folder)
    parsed = parse_logs(source.withColumnRenamed("timestamp", "broker_time"), keep=["broker_time"])
    scored = model.score(parsed)
    detection.run(detection.start_windowed_counts(scored, sink, cp, "10 minutes", "source", "broker_time"))
    return io.read_index(spark, sink, WINDOW_COUNTS_SCHEMA)


def stream_anomaly_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged messages of each service joined into incidents as they stream in; the table of incidents read back."""
    model = saved_training_detector(spark, folder)
    table, cp = _stream_paths(spark, "incidents")
    messages = parse_logs(wire_stream(spark, folder).withColumnRenamed("timestamp", "broker_time"), keep=["broker_time"])
    detection.run(detection.start_incidents(model.score(messages), table, cp, time_col="broker_time"))
    return io.read_table(spark, table, INCIDENT_SCHEMA)


def stream_quarantine_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages scored into the sink, the rest raw to a quarantine; the sink read back."""
    model = saved_training_detector(spark, folder)
    base = run_dir(spark, "quarantined")
    sink, quarantine, cp = f"{base}/sink", f"{base}/quarantine", f"{base}/checkpoint"
    detection.run(detection.start_quarantined_detection(wire_stream(spark, folder), model, sink, quarantine, cp))
    return io.read_table(spark, sink, SCORED_WIRE_SCHEMA)


