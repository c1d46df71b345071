"""Corpus preparation: from raw documents to a mixed training set.

Each stage takes (spark, docs, warehouse) and works on everything the stage before it kept. ``docs`` has
the columns of the ``documents`` table; all stages but the last return the same columns. Empty tables
pass through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignflow.llm import decontamination, language, mixing, secrets, simhash
from campaignflow.llm.storage import read_corpus_table, staged
from campaignflow.operators.joins import checked_broadcast
from campaignflow.sources.tables import table_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``dropped``; rows with a null id stay."""
    ids = staged(dropped.select("doc_id").where("doc_id is not null").distinct(), "dropped")
    return docs.join(checked_broadcast(ids), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without letters.

    Where no document is marked with a language, all that have letters stay.
    """
    model = language.train_languages(docs)
    if not model.classes:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    texts = docs.select("doc_id", "text", F.lit(None).cast("string").alias("declared"), F.col("source").alias("host"))
    found = language.identify_languages(texts, model)
    return _without(docs, found.where("not accepted"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies.

    Of a row that was delivered several times, one is kept. Documents without an id stay.
    """
    found = staged(simhash.near_duplicates(docs).select("doc_id", "component_id"), "near_copies")
    kept = _without(docs, found.where("component_id <> doc_id"))
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    repeated = checked_broadcast(staged(repeated, "repeated"))
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates()
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def drop_contaminated(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    items = read_corpus_table(spark, warehouse, "benchmark", "item_id bigint, text string")
    return _without(docs, decontamination.flag_contaminated(docs, items).where("contaminated"))


def mask_secrets(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Replace credentials in the texts by a mask; every document stays."""
    found = secrets.find_secrets(docs, into="found_secrets")
    masked = found.withColumn("text", secrets.redact(F.col("text"), F.col("found_secrets")))
    size = F.when(F.size("found_secrets") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return masked.withColumn("n_chars", size).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, warehouse: str) -> DataFrame:
    """Add each document's rate and number of copies; documents with no copy in the mix are left out."""
    whole = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    mixed = mixing.mix(whole, mixing.read_domains(spark, warehouse), mixing.TARGETS).where("copies > 0")
    own = (F.col("row")[c].alias(c) for c in docs.columns if c not in ("rate", "copies"))
    return mixed.select(*own, "rate", "copies")


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("mixing to target weights", mix_domains),
]


def run(spark: SparkSession, warehouse: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read back."""
    docs = spark.read.parquet(table_path(warehouse, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, warehouse), name.replace(" ", "_"))
    return docs
