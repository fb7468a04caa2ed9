"""The log anomaly detector: fit, score, save and load.

A detector is TF-IDF weights of the message over a fitted vocabulary, then
z-scores of latency and message length, fed to an isolation forest whose cut
is calibrated so that a chosen share of the training rows scores below it.

Fitting is a few distributed passes over the training rows; every fitted
piece is bounded (at most ``max_features`` terms, ``num_trees`` trees of at
most ``2 * psi`` nodes) and is collected to the driver. Scoring applies that
state with column expressions and one Arrow UDF, so it is a narrow map that
works unchanged on batch tables and streams.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsieve.functions.text import TERM_PATTERN
from logsieve.operators.features import LOG_NUMBERS, ScalerModel, TextModel, fit_scaler_and_count, fit_text, fitted_rows
from logsieve.operators.forest import NODE_SCHEMA, Forest, ForestScorer, InputEncoder, counted_rows, draw_samples, grow_trees
from logsieve.operators.quantile import approx_quantile, exact_quantile
from logsieve.sources.io import exists

PARAM_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("position", T.IntegerType(), True),
        T.StructField("value", T.DoubleType(), True),
    ]
)


class NothingToFit(ValueError):
    """The rows are too few or too empty for a detector."""


def predicted(raw: str, cut: float, report: bool = False) -> str:
    """SQL for the flag and score of a raw score, which is given as SQL too."""
    flag = f"if({raw} < {cut!r}D, -1, 1)" if report else f"if({raw} < {cut!r}D, 1, 0)"
    return f"named_struct('is_anomaly', {flag}, 'anomaly_score', cast(coalesce({raw} - {cut!r}D, 0) as {'double' if report else 'float'}))"


@dataclass
class DetectorModel:
    """Fitted detector state; small and free of executable code.

    ``message`` is the SQL expression of the text that is read, or None without
    text features; ``numbers`` has the name and the SQL expression of each numeric
    feature.
    """

    text: TextModel | None
    scaler: ScalerModel
    forest: Forest
    nodes: list[tuple]
    offset: float
    contamination: float
    seed: int
    n_fitted: int
    message: str | None = "message"
    numbers: dict[str, str] = field(default_factory=lambda: dict(LOG_NUMBERS))
    _scorers: dict = field(default_factory=dict, repr=False, compare=False)

    @property
    def width(self) -> int:
        return (len(self.text.terms) if self.text else 0) + len(self.scaler.names)

    def encoder(self, spark: SparkSession) -> InputEncoder:
        """The model input builder, broadcast once per Spark context."""
        return _encoder(self._scorers, spark, self.text, self.scaler)

    def scorer(self, spark: SparkSession) -> ForestScorer:
        """The forest scorer, broadcast once per Spark context."""
        key = ("scorer", id(spark.sparkContext))
        if key not in self._scorers:
            self._scorers[key] = ForestScorer(spark, self.forest, self.encoder(spark))
        return self._scorers[key]

    def inputs(self, **replaced: float) -> tuple[Column, Column]:
        """Columns of terms and of numeric features that the Arrow UDFs read; ``replaced`` sets features to a value."""
        terms, numbers = _inputs(self.message if self.text else None, self.numbers | {name: f"{value!r}D" for name, value in replaced.items()})
        return F.expr(terms), F.expr(numbers)

    def features(self, spark: SparkSession) -> Column:
        """array<double> model input: text weights, then z-scores; null when the message or a number is null."""
        return self.encoder(spark).features(*self.inputs())

    def with_raw_score(self, df: DataFrame, out: str = "raw_score") -> DataFrame:
        """Add the raw isolation score (null for rows lacking an input)."""
        return df.withColumn(out, self.scorer(df.sparkSession).raw_score(*self.inputs()))

    def score(self, df: DataFrame, offset: float | None = None, report: bool = False) -> DataFrame:
        """Add ``is_anomaly`` and ``anomaly_score``; keeps every input row and column.

        anomaly_score = raw score - cut, so negative means anomalous. The flag
        is 1 for anomalies and 0 otherwise, or -1 / +1 when ``report`` is set.
        Rows lacking the message or a number get the default (0 or +1, 0.0)
        instead of failing the job.

        Both columns come out of one generator, so a filter on them does not
        score any row again, while filters on other columns still reach the scan.
        """
        prediction = predicted("_raw_score", self.offset if offset is None else offset, report)
        return self.with_raw_score(df, "_raw_score").select(*[df[c] for c in df.columns], F.inline(F.array(F.expr(prediction))))

    def register(self, spark: SparkSession, name: str = "detect", arguments: str = "message STRING, request_time_ms DOUBLE") -> None:
        """Offer the detector to SQL statements as a function that gives ``is_anomaly`` and ``anomaly_score`` as a struct.

        ``arguments`` declares the columns that the detector's features are made of.
        The function takes any expressions of these types. To filter on its result
        without scoring rows twice, select it as ``found`` in a subquery and read it by
        ``LATERAL VIEW inline(array(found)) scores``.
        """
        spark.udf.register(f"{name}_raw_score", self.scorer(spark).raw_udf)
        raw = f"{name}_raw_score({', '.join(_inputs(self.message if self.text else None, self.numbers))})"
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS STRUCT<is_anomaly: INT, anomaly_score: FLOAT> RETURN {predicted(raw, self.offset)}")

    # --- persistence ------------------------------------------------------

    def param_rows(self) -> list[tuple]:
        rows: list[tuple] = []
        if self.text:
            for i, (t, v) in enumerate(zip(self.text.terms, self.text.idf)):
                rows.append(("term", t, i, float(v)))
            for i, (t, c, d) in enumerate(zip(self.text.terms, self.text.counts, self.text.doc_freq)):
                rows.append(("term_count", t, i, float(c)))
                rows.append(("term_df", t, i, float(d)))
        for i, name in enumerate(self.scaler.names):
            rows.append(("mean", name, i, float(self.scaler.means[i])))
            rows.append(("scale", name, i, float(self.scaler.scales[i])))
        rows += [("input", expression, i, None) for i, expression in enumerate([self.message or "", *self.numbers.values()])]
        rows.append(("offset", "offset", None, float(self.offset)))
        rows.append(("trees", "trees", None, float(self.forest.num_trees)))
        rows.append(("setting", "psi", None, float(self.forest.psi)))
        rows.append(("setting", "contamination", None, float(self.contamination)))
        rows.append(("setting", "seed", None, float(self.seed)))
        rows.append(("setting", "n_fitted", None, float(self.n_fitted)))
        rows.append(("setting", "text", None, 1.0 if self.text else 0.0))
        return rows

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the detector to ``path`` as two Parquet tables, replacing an older one."""
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/nodes")
        spark.createDataFrame(self.param_rows(), PARAM_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{path}/params")

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        """Whether a detector is completely written to ``path``; the parameters are written last."""
        return exists(spark, f"{path}/params/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DetectorModel":
        params = spark.read.schema(PARAM_SCHEMA).parquet(f"{path}/params").collect()
        nodes = [tuple(r) for r in spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes").collect()]
        by = {}
        for r in params:
            by.setdefault(r["kind"], []).append(r)
        setting = {r["name"]: r["value"] for r in by.get("setting", [])}
        text = None
        if setting.get("text", 0.0) == 1.0:
            terms = sorted(by.get("term", []), key=lambda r: r["position"])
            count = {r["name"]: int(r["value"]) for r in by.get("term_count", [])}
            dfreq = {r["name"]: int(r["value"]) for r in by.get("term_df", [])}
            text = TextModel(
                terms=[r["name"] for r in terms],
                counts=[count.get(r["name"], 0) for r in terms],
                doc_freq=[dfreq.get(r["name"], 0) for r in terms],
                idf=[float(r["value"]) for r in terms],
                n_docs=int(setting["n_fitted"]),
            )
        means = sorted(by["mean"], key=lambda r: r["position"])
        scales = {r["name"]: r["value"] for r in by["scale"]}
        scaler = ScalerModel([r["name"] for r in means], [float(r["value"]) for r in means], [float(scales[r["name"]]) for r in means])
        message, *numbers = [r["name"] for r in sorted(by["input"], key=lambda r: r["position"])]
        psi = int(setting["psi"])
        node_rows = [dict(zip(["tree_id", "node_id", "depth", "feature", "threshold", "size"], n)) for n in nodes]
        return cls(
            text=text,
            scaler=scaler,
            forest=Forest.from_nodes(node_rows, psi),
            nodes=sorted(nodes),
            offset=float(by["offset"][0]["value"]),
            contamination=float(setting["contamination"]),
            seed=int(setting["seed"]),
            n_fitted=int(setting["n_fitted"]),
            message=message or None,
            numbers=dict(zip(scaler.names, numbers, strict=True)),
        )


def _inputs(message: str | None, numbers: dict[str, str]) -> tuple[str, str]:
    """SQL for the terms of a message, null if it is null, and for the array of numeric features."""
    terms = f"regexp_extract_all(lower({message}), r'{TERM_PATTERN}', 0)" if message else "cast(array() as array<string>)"
    return terms, f"array({', '.join(f'cast({e} as double)' for e in numbers.values())})"


def _encoder(cache: dict, spark: SparkSession, text: TextModel | None, scaler: ScalerModel) -> InputEncoder:
    key = ("encoder", id(spark.sparkContext))
    if key not in cache:
        terms = text.terms if text else []
        idf = text.idf if text else []
        cache[key] = InputEncoder(spark, terms, idf, scaler.means, scaler.scales)
    return cache[key]


def fit_detector(
    df: DataFrame,
    *,
    message: str | None = "message",
    numbers: dict[str, str] | None = None,
    max_features: int = 100,
    num_trees: int = 100,
    max_samples: int = 256,
    contamination: float = 0.2,
    seed: int = 42,
    relative_error: float | None = None,
) -> DetectorModel:
    """Fit every stage of the detector on the rows of ``df`` whose inputs are all known.

    ``message`` is the column or SQL expression of the text, None for a detector
    without text features. ``numbers`` names the numeric features and gives their SQL
    expressions; without it they are latency and message length. With
    ``relative_error`` the cut is an approximate quantile within that rank error
    instead of the exact interpolated one.

    The inputs are cached while the detector is fitted; nothing is sorted.
    """
    spark, numbers = df.sparkSession, dict(LOG_NUMBERS if numbers is None else numbers)
    content = training_content(message, numbers)
    held = {name: f"_{i}" for i, name in enumerate(numbers)}
    read = (["text"] if message else []) + list(held.values())
    fitted = fitted_rows(df, message, numbers).select(*[c.alias(name) for c, name in zip(content, read, strict=True)]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler, n = fit_scaler_and_count(fitted, held)
        scaler.names = list(numbers)
        if n < 2:
            raise NothingToFit(f"a detector needs at least two rows with all inputs, got {n}")
        text = fit_text(fitted, max_features, "text", n_docs=n) if message else None
        if message and not text.terms:
            raise NothingToFit("empty vocabulary: no training message has a term")
        inputs = [F.expr(e) for e in _inputs("text" if message else None, held)]
        cache: dict = {}
        encoder, psi = _encoder(cache, spark, text, scaler), min(max_samples, n)
        sample = draw_samples(counted_rows(fitted, read), n, num_trees, max_samples, seed)
        # The sample holds at most num_trees * psi rows whatever the table size, so
        # broadcasting it is bounded. Of equal rows, one is enough.
        chosen = fitted.withColumn("content", F.xxhash64(*read)).join(F.broadcast(sample.select("content").distinct()), "content", "left_semi").dropDuplicates(["content"])
        features = chosen.select("content", encoder.features(*inputs).alias("features"))
        grown = grow_trees(sample.join(features, "content").select("tree_id", "features"), psi, seed).collect()
        sample.unpersist()
        forest = Forest.from_nodes([r.asDict() for r in grown], psi)
        model = DetectorModel(text, scaler, forest, sorted(tuple(r) for r in grown), 0.0, contamination, seed, n, message, numbers, cache)
        raw = fitted.select(model.scorer(spark).raw_score(*inputs).alias("raw"))
        model.offset = exact_quantile(raw, "raw", contamination) if relative_error is None else approx_quantile(raw, "raw", contamination, relative_error)
        return model
    finally:
        fitted.unpersist()


def training_content(message: str | None = "message", numbers: dict[str, str] = LOG_NUMBERS) -> list[Column]:
    """What tells training rows apart: rows with the same inputs are equal to a detector."""
    return [F.expr(e) for e in ([message] if message else []) + list(numbers.values())]
