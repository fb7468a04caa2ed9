"""Summaries of scored logs: the numbers a monitoring dashboard shows.

Each is one aggregation over scored rows. Group keys are taken as stored
(null is one group), counts use map-side partial aggregation, and the top-k
report keeps k rows per group with a window limit, never a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsieve.functions.records import event_hour, event_time
from logsieve.functions.text import tokenize
from logsieve.operators.detector import DetectorModel, predicted


#: Levels that report an error, as written by producers.
ERROR_LEVELS = ["ERROR", "CRITICAL"]


def anomaly_counts(scored: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: rows, anomalies (flag 1) and their share."""
    return (
        scored.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("is_anomaly") == 1, 1).otherwise(0)).cast("long").alias("anomalies"))
        .withColumn("anomaly_rate", F.col("anomalies") / F.col("rows"))
    )


def rate_drift(reference: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: anomaly share in ``reference`` and ``current`` and how far it moved.

    Both inputs carry a 0/1 ``is_anomaly`` flag. Each side is counted on its own
    first, so only one row per key value reaches the join; keys are matched
    null-safely and a value missing on one side keeps zero counts there.
    """
    def counted(df: DataFrame, prefix: str) -> DataFrame:
        return anomaly_counts(df, key).select(
            F.col(key).alias(f"{prefix}_{key}"),
            F.col("rows").alias(f"{prefix}_rows"),
            F.col("anomalies").alias(f"{prefix}_anomalies"),
        )

    ref, cur = counted(reference, "reference"), counted(current, "current")
    joined = ref.join(cur, ref[f"reference_{key}"].eqNullSafe(cur[f"current_{key}"]), "full_outer")
    both = F.coalesce(F.col(f"reference_{key}"), F.col(f"current_{key}"))
    cols = {c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in ["reference_rows", "reference_anomalies", "current_rows", "current_anomalies"]}
    ref_rate = F.when(cols["reference_rows"] > 0, cols["reference_anomalies"] / cols["reference_rows"])
    cur_rate = F.when(cols["current_rows"] > 0, cols["current_anomalies"] / cols["current_rows"])
    return joined.select(
        both.alias(key),
        *[c.alias(n) for n, c in cols.items()],
        ref_rate.alias("reference_rate"),
        cur_rate.alias("current_rate"),
        (cur_rate - ref_rate).alias("rate_change"),
    )


def hourly_counts(scored: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Rows and anomalies per hour of event time (local time); unreadable times form one null hour."""
    return scored.groupBy(event_hour(F.col(ts)).alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("is_anomaly") == 1, 1).otherwise(0)).cast("long").alias("anomalies"),
    )


def top_anomalies(scored: DataFrame, key: str = "source", k: int = 10, tiebreak: str = "log_id") -> DataFrame:
    """The ``k`` flagged rows with the lowest score per ``key``, ranked from 1.

    Spark plans the rank filter as a per-partition group limit before the
    shuffle, so a hot group contributes at most ``k`` rows per task.
    """
    w = Window.partitionBy(key).orderBy(F.col("anomaly_score").asc(), F.col(tiebreak).asc())
    return (
        scored.filter(F.col("is_anomaly") == 1)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )


def score_histogram(scored: DataFrame, width: float = 0.05) -> DataFrame:
    """Rows and anomalies per fixed-width bin of ``anomaly_score``: [bin_start, bin_start + width)."""
    b = (F.floor(F.col("anomaly_score").cast("double") / F.lit(width)) * F.lit(width)).alias("bin_start")
    return scored.groupBy(b).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("is_anomaly") == 1, 1).otherwise(0)).cast("long").alias("anomalies"),
    )


def fit_reasons(df: DataFrame, message: str = "message", latency: str = "request_time_ms") -> DataFrame:
    """Rows per reason a training row is fitted or left out."""
    reason = (
        F.when(F.col(message).isNull(), F.lit("null_message"))
        .when(F.col(latency).isNull(), F.lit("null_latency"))
        .otherwise(F.lit("fitted"))
    )
    return df.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("rows"))


#: What an hour of a service is judged by. Hours without a time have no volume to compare.
HOUR_NUMBERS = {"records": "if(hour is null, null, records)", "errors": "errors", "mean_latency": "mean_latency"}


def service_hours(logs: DataFrame) -> DataFrame:
    """Records, errors and mean latency of each service and hour of event time; null is a service and an hour like any other."""
    return logs.groupBy("source", event_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("level").isin(ERROR_LEVELS)).alias("errors"),
        F.avg("request_time_ms").alias("mean_latency"),
    )


def message_pattern(message: Column) -> Column:
    """The terms of a message without those that hold a digit of any script, joined by blanks; null stays null."""
    words = F.filter(tokenize(message), lambda term: ~term.rlike(r"\p{N}"))
    return F.when(message.isNotNull(), F.array_join(words, " "))


def pattern_changes(logs: DataFrame, training: DataFrame) -> DataFrame:
    """Per message pattern: its rows in both tables, and its services and first event time in the logs.

    A pattern without training rows is new since training, one without records is gone.
    """
    pattern = message_pattern(F.col("message")).alias("pattern")
    now = logs.select(pattern, F.lit(True).alias("now"), "source", event_time(F.col("timestamp")).alias("time"))
    then = training.select(pattern, F.lit(False).alias("now"))
    return now.unionByName(then, allowMissingColumns=True).groupBy("pattern").agg(
        F.count_if("now").alias("records"), F.count_if(~F.col("now")).alias("training_records"), F.count_distinct("source").alias("sources"), F.min("time").alias("first_time")
    )


#: Records of ``{logs}`` that the function ``detect`` flags though their level reports no error.
ANOMALIES_WITHOUT_ERROR_LEVEL = """
SELECT log_id, source, level, message, request_time_ms, anomaly_score
FROM (SELECT *, detect(message, request_time_ms) AS found FROM {logs}) LATERAL VIEW inline(array(found)) scores
WHERE is_anomaly = 1 AND (level IS NULL OR level NOT IN ('ERROR', 'CRITICAL'))
"""


#: What ``explained`` adds, in the order that ties go to.
EFFECTS = ["latency_effect", "length_effect", "words_effect"]


def explained(scored: DataFrame, model: DetectorModel) -> DataFrame:
    """Add what latency, length and words each contribute to the anomaly of scored rows.

    An effect is how much the score rises when that part alone is made ordinary:
    latency or length at the training mean, or no known words. ``main_cause``
    names the part with the largest.
    """
    scorer, means = model.scorer(scored.sparkSession), dict(zip(model.scaler.names, model.scaler.means, strict=True))
    scores = {
        "own": model.inputs(),
        "latency_effect": model.inputs(request_time_ms=means["request_time_ms"]),
        "length_effect": model.inputs(message_length=means["message_length"]),
        "words_effect": (F.array().cast("array<string>"), model.inputs()[1]),
    }
    ordinary = scored.select("*", *[scorer.raw_score(*inputs).alias(f"_{name}") for name, inputs in scores.items()])
    effects = ordinary.withColumns({e: F.col(f"_{e}") - F.col("_own") for e in EFFECTS}).drop(*[f"_{name}" for name in scores])
    largest = F.greatest(*EFFECTS)
    cause = F.coalesce(*[F.when(F.col(e) == largest, F.lit(e.removesuffix("_effect"))) for e in EFFECTS])
    return effects.withColumn("main_cause", cause)


def compared_flags(df: DataFrame, old: DetectorModel, new: DetectorModel, key: str) -> DataFrame:
    """Per ``key``: rows, those that each of two detectors flags, and those that both flag.

    Both detectors score a row in the same projection, so its terms are found once.
    """
    scored = new.with_raw_score(old.with_raw_score(df.select(key, "message", "request_time_ms"), "_old"), "_new")
    count = lambda condition: F.count_if(condition).cast("long")
    by_old, by_new = [F.expr(predicted(raw, model.offset))["is_anomaly"] == 1 for raw, model in (("_old", old), ("_new", new))]
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("records"), count(by_old).alias("old_anomalies"), count(by_new).alias("new_anomalies"), count(by_old & by_new).alias("both_anomalies")
    )
