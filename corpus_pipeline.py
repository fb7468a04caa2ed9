"""From raw documents to token ids for training a language model.

Each stage takes the documents that the one before it kept. All but the last
return the columns of ``documents``. Ids may be null or repeated: stages that join
give each row a number of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsieve.llm.byte_pair import BytePairColumns, default_vocabulary
from logsieve.llm.mixing import copies, mixed
from logsieve.llm.near_duplicates import near_duplicate_groups
from logsieve.llm.repeated_passages import without_repeats
from logsieve.llm.stages import stored, with_row_ids
from logsieve.llm.toxicity import learn_model, with_toxicity


#: Shares of tokens that the mixing stage aims at. As no document is dropped, poor ones are just not repeated, and neither
#: is toxic text that earlier stages missed, which looks poor.
WANTED = {"good": 1.0, "poor": 0.0}
#: Tokens of good text wanted, as a share of all tokens before mixing.
GOOD_TOKENS = 1.1


def numbered(documents: DataFrame, *order: Column) -> DataFrame:
    """``document``, the whole row, and ``row_id``, a number of its own. Inside ``document``, no column can clash with those that a stage adds.

    The number is the document's id. Only where ids are null or repeated are rows
    numbered anew, which takes a copy of the table.
    """
    rows = documents.select(F.struct("*").alias("document"))
    n, ids = documents.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return rows.withColumn("row_id", F.col("document.doc_id").cast("long")) if n == ids else with_row_ids(rows, *order)


def drop_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not, by a model learned from ``labels``. Null and empty texts stay."""
    model = learn_model(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    rows = documents.select(F.struct("*").alias("document"), "text")
    return with_toxicity(rows, model).where("toxicity < 0.5").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, one without an id only if none has one.

    Texts without words are no duplicates of each other, so all of them stay.
    """
    rows = numbered(documents)
    groups = near_duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "document.text")).select(F.col("doc_id").alias("row_id"), "component_id")
    by_id = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")
    first = rows.select("row_id", "document.doc_id").join(groups, "row_id").groupBy("component_id").agg(F.min_by("row_id", by_id).alias("row_id"))
    return rows.join(first, "row_id", "left_semi").select("document.*")


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages out that an earlier document has too. The rest of each text stays as it is; a text may end up empty."""
    rows = numbered(documents, F.col("document.doc_id").asc_nulls_last(), F.xxhash64("document.text").asc())
    found = without_repeats(rows.select(F.col("row_id").alias("doc_id"), "document.text"))
    cut = found.where("n_removed > 0").select(F.col("doc_id").alias("row_id"), "rest")
    length = F.length("rest").cast(documents.schema["n_chars"].dataType)
    shorter = F.col("document").withField("text", F.col("rest")).withField("n_chars", length)
    return rows.join(cut, "row_id", "left").select(F.when(F.col("rest").isNull(), F.col("document")).otherwise(shorter).alias("document")).select("document.*")


def mix_domains(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of domains that fall short of their share of tokens. None is dropped, null and empty texts neither."""
    rows = numbered(documents)
    ids = rows.select("document.doc_id", "row_id")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").join(ids, "doc_id").drop("doc_id").withColumnRenamed("row_id", "doc_id")
    found = mixed(rows.select(F.col("row_id").alias("doc_id"), "document.text"), labels, WANTED, least=1.0, most=4.0, budget=GOOD_TOKENS)
    wanted = found.select(F.col("doc_id").alias("row_id"), "rate")
    n_copies = copies(F.col("rate"), F.coalesce("document.doc_id", "row_id"))
    return rows.join(wanted, "row_id").select("document", F.explode(F.sequence(F.lit(1), n_copies))).select("document.*")


def encode(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, packed as unsigned 32-bit integers, and whether they decode to the text again. Null texts have none."""
    codec = BytePairColumns(spark, default_vocabulary())
    encoded = documents.select("doc_id", "lang", "source", "text", codec.encode(F.col("text")).alias("token_ids"))
    n_tokens = F.expr("cast(octet_length(token_ids) div 4 as bigint)")
    exact = codec.decode(F.col("token_ids")) == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "lang", "source", n_tokens.alias("n_tokens"), "token_ids", exact.alias("decodes"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("mixing", mix_domains),
    ("byte pairs", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each writes its rows once for the next."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return documents
