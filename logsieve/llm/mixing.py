"""Mixing documents so that domains reach target shares of all tokens.

A document need not belong to one domain. A naive Bayes classifier, learned from
a labelled table, gives the probability of each domain from a few measures of
the text. Each document then gets a rate, how often it is to be used, such that
the expected tokens of each domain match the targets. Rates are fitted by
projected gradient descent on the squared misses. One step sums each document's
expected tokens over the whole table (one number for each domain) and moves all
rates against the misses, within their bounds.

A rate depends only on the document's probabilities and the misses so far, so
nothing but the misses is kept between steps.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.toxicity import KNOWN_TERMS
from logsieve.sources.storage import shared_dir

#: Ranges that each measure is cut into, at quantiles of the labelled rows.
RANGES = 12
STEPS = 60
#: Steps end when no domain's share is further than this from its target.
CLOSE = 1e-4
#: Shares of tokens wanted by default: domains are the classes of the labels table.
TARGETS = {"good": 0.85, "poor": 0.1, "toxic": 0.05}


def words_of(text: Column) -> Column:
    """Words between blanks, in lower case. Blanks at the text's ends leave an empty word there."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+")


def tokens_of(words: Column) -> Column:
    """Words that are not empty, which token counts are in proportion to."""
    return F.size(F.array_remove(words, "")).cast("long")


def signs_of(text: Column) -> Column:
    """The capitals, digits and punctuation marks of ASCII in a text: a small part of most, which is quicker to count through."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[^!-`{-~]+", "")


def measures(text: Column, words: Column, signs: Column) -> Column:
    """What the classifier looks at: length, shares taken by kinds of characters, by blanks and by different words, and insults."""
    text = F.coalesce(text, F.lit(""))
    n = F.length(text) + 1.0
    # Whole words are only looked for in texts that have the letters of one.
    lower = F.lower(text)
    insulting = reduce(or_, [F.contains(lower, F.lit(term)) for term in KNOWN_TERMS])
    without = lambda pattern: F.length(F.regexp_replace(signs, pattern, ""))
    share = lambda count: (count + 1.0) / n
    return F.array(
        F.log(n),
        share(F.length(signs) - without("[A-Z]+")),
        share(F.length(signs) - without("[0-9]+")),
        share(without("[A-Z0-9]+")),
        F.size(words) / n,
        (F.octet_length(text) - F.length(text)) / n,
        F.size(F.array_distinct(words)) / F.size(words),
        F.when(insulting, F.regexp_count(lower, F.lit(rf"(?U)\b(?:{'|'.join(KNOWN_TERMS)})\b"))).otherwise(0).cast("double"),
    )


def domain_of(labels: DataFrame) -> DataFrame:
    """``doc_id, domain`` of the labelled rows: toxic, else good or poor. Rows without a usable label are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return labels.select("doc_id", domain.alias("domain")).where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))


def learn_posterior(measured: DataFrame, labelled: DataFrame, domains: list[str]) -> Column:
    """Probabilities of ``domains`` given column ``measures``. Without labelled rows, all are equally likely."""
    rows = measured.select("doc_id", "measures").join(labelled.where(F.col("domain").isin(domains)), "doc_id").select("domain", F.posexplode("measures").alias("measure", "value"))
    at = [k / RANGES for k in range(1, RANGES)]
    cuts = {r.measure: r.cuts for r in rows.groupBy("measure").agg(F.percentile_approx("value", at, 1000).alias("cuts")).collect()}
    if not cuts:
        return F.array(*[F.lit(1.0 / len(domains))] * len(domains))
    all_cuts = F.lit([cuts[k] for k in range(len(cuts))])
    range_of = lambda value, k: F.size(F.filter(F.get(all_cuts, k), lambda c: c < value))
    counts = np.ones((len(domains), len(cuts), RANGES))
    for r in rows.select("domain", "measure", range_of(F.col("value"), F.col("measure")).alias("range")).groupBy("domain", "measure", "range").count().collect():
        counts[domains.index(r.domain), r.measure, r.range] += r["count"]
    totals = counts.sum(axis=2, keepdims=True)
    # Measures overlap, so their evidence together counts as that of half as many.
    evidence = 0.5 * np.log(counts / totals)
    prior = np.log(totals[:, 0, 0] / totals[:, 0, 0].sum())
    ranges = F.transform("measures", range_of)
    scores = [
        F.aggregate(F.zip_with(F.lit(evidence[d].tolist()), ranges, F.get), F.lit(float(prior[d])), lambda a, b: a + b) for d in range(len(domains))
    ]
    powers = F.transform(F.array(F.array(*scores)), lambda s: F.transform(s, lambda x: F.exp(x - F.array_max(s))))[0]
    return F.transform(F.array(powers), lambda p: F.transform(p, lambda x: x / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))[0]


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def fit_rates(documents: DataFrame, targets: list[float], least: float, most: float, budget: float = 1.0) -> Column:
    """The rate of each row, from ``tokens`` and ``posterior``: between ``least`` and ``most``, starting at 1.

    Each domain is to get its share of ``budget`` times the tokens there are.
    Targets that the bounds rule out are met as nearly as the bounds allow.
    """
    k = len(targets)
    pairs = [F.sum(F.col("tokens") * F.get("posterior", F.lit(i)) * F.get("posterior", F.lit(j))) for i in range(k) for j in range(k)]
    total, *products = documents.agg(F.sum("tokens"), *pairs).first()
    if not total:
        return F.lit(1.0)
    wanted = budget * np.array(targets) / sum(targets)
    # Misses are weighted by the inverse of the domains' products: so the curvature is 1 in all
    # directions, a full step never overshoots, and rare domains come as fast as common ones.
    values, vectors = np.linalg.eigh(np.array(products).reshape(k, k) / total)
    weights = vectors @ np.diag(1 / np.maximum(values, 1e-6 * values[-1])) @ vectors.T
    moves: list[list[float]] = []

    def rate() -> Column:
        start = F.lit(float(min(max(1.0, least), most)))
        step = lambda r, m: F.least(F.lit(float(most)), F.greatest(F.lit(float(least)), r - dot(m, F.col("posterior"))))
        return F.aggregate(F.lit(moves), start, step) if moves else start

    last = math.inf
    for _ in range(STEPS):
        used = documents.select((F.col("tokens") * rate()).alias("used"), "posterior")
        miss = np.array(used.agg(*[F.sum(F.col("used") * F.get("posterior", F.lit(d))) for d in range(k)]).first(), float) / total - wanted
        cost = float(miss @ weights @ miss)
        if np.abs(miss).max() < CLOSE or cost > 0.999 * last:
            break
        last = cost
        moves.append((weights @ miss).tolist())
    return rate()


def mixed(documents: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS, least: float = 0.0, most: float = 4.0, budget: float = 1.0) -> DataFrame:
    """``doc_id, tokens, posterior, rate`` for every row of ``documents``.

    ``posterior`` has a probability for each domain of ``targets``, in its
    order. Null and empty texts have no tokens; they are classified by their
    length and get a rate like others. Repeated rows get equal rates.
    """
    shared_dir(documents.sparkSession)
    domains = list(targets)
    split = documents.select("doc_id", "text", words_of(F.col("text")).alias("words"), signs_of(F.col("text")).alias("signs"))
    measured = split.select("doc_id", tokens_of(F.col("words")).alias("tokens"), measures(F.col("text"), F.col("words"), F.col("signs")).alias("measures")).checkpoint()
    classified = measured.select("doc_id", "tokens", learn_posterior(measured, domain_of(labels), domains).alias("posterior")).checkpoint()
    return classified.withColumn("rate", fit_rates(classified, [targets[d] for d in domains], least, most, budget))


def copies(rate: Column, key: Column) -> Column:
    """Whole copies for a rate: the part after the point is the chance of one more, drawn by a hash of ``key``."""
    drawn = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return (F.floor(rate) + (drawn < rate - F.floor(rate)).cast("int")).cast("int")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text reach their target shares of the tokens."""
    found = mixed(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet"))
    posterior = [F.get("posterior", F.lit(k)).alias(f"p_{d}") for k, d in enumerate(TARGETS)]
    return found.select("doc_id", F.col("tokens").alias("n_tokens"), *posterior, "rate", copies(F.col("rate"), F.col("doc_id")).alias("copies"))
