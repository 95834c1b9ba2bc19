"""Stages that turn raw documents into mixed and encoded training data.

Each stage takes (spark, docs, tables_dir) and returns what it keeps of docs.
All but the last return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.encoding import with_token_ids
from refundlens.llm.exact_duplicates import drop_exact_duplicates
from refundlens.llm.mixing import mix_sources
from refundlens.llm.near_duplicates import near_duplicates
from refundlens.llm.queries import held_out
from refundlens.llm.tables import free_name, written
from refundlens.llm.toxicity import TOXIC_SCORE, fit_toxicity
from refundlens.llm.vocabulary import model_path, read_vocabulary


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops the documents that the toxicity classifier rejects."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.where(~held_out()))
    return docs.where(model.score(F.col("text")) < TOXIC_SCORE)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies.

    Rows that share an id but not their text are documents of their own.
    """
    digest = F.xxhash64("text")
    name = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", digest.alias("digest")))
    copies = near_duplicates(docs.select(name.alias("name"), "text"), "name").where(~F.col("kept"))
    id, same_text = free_name(docs, "dropped_id"), free_name(docs, "dropped_digest")
    dropped = written(copies.select(F.col("name.doc_id").alias(id), F.col("name.digest").alias(same_text)).distinct())
    same = (F.col("doc_id") == F.col(id)) & (digest == F.col(same_text))
    return docs.join(dropped.hint("merge"), same, "left_anti")


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or thins the documents so that the sources reach their target shares."""
    return mix_sources(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds token_ids, the pieces of each text."""
    return with_token_ids(docs, read_vocabulary(model_path()))
