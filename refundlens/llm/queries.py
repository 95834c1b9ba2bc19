"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.llm.archives import read_archives, write_archives
from refundlens.llm.chat import repaired_chats
from refundlens.llm.encoding import SharedVocabulary, decode, with_token_ids
from refundlens.llm.exact_duplicates import exact_duplicates
from refundlens.llm.filter_audit import filter_audit
from refundlens.llm.fingerprints import edited_fingerprints
from refundlens.llm.licenses import fit_licences, licence_notices
from refundlens.llm.mixing import mixture
from refundlens.llm.near_duplicates import near_duplicates
from refundlens.llm.personal_data import personal_data, span_summary
from refundlens.llm.tables import new_path, written
from refundlens.llm.token_counts import token_count
from refundlens.llm.toxicity import ToxicityModel, fit_toxicity, toxicity
from refundlens.llm.vocabulary import model_path, read_vocabulary


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's near-duplicate group, on four-word shingles and 80% overlap."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=4)


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and the row of it that stays."""
    return exact_duplicates(documents(spark, tables_dir))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixture(documents(spark, tables_dir))


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the personal data in every document."""
    return span_summary(personal_data(documents(spark, tables_dir)))


def held_out() -> Column:
    """The third of the documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel:
    """The toxicity classifier, fitted on labels that are not held out."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return fit_toxicity(documents(spark, tables_dir), labels.where(~held_out()))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict of every document."""
    scored = toxicity(documents(spark, tables_dir), toxicity_model(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a half-replaced copy, with their likeness."""
    return edited_fingerprints(documents(spark, tables_dir))


def licences_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    docs = documents(spark, tables_dir)
    return licence_notices(docs, fit_licences(docs))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of tokens of every document, with the model file's pieces read as a unigram vocabulary."""
    shared = SharedVocabulary(spark, read_vocabulary(model_path()))
    return documents(spark, tables_dir).select("doc_id", token_count(F.col("text"), shared).alias("n_tokens"))


def formatted_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation repaired and rendered turn by turn."""
    return repaired_chats(spark.read.parquet(f"{tables_dir}/conversations.parquet"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's piece ids and the text that they decode to."""
    vocabulary = read_vocabulary(model_path())
    encoded = written(with_token_ids(documents(spark, tables_dir).select("doc_id", "text"), vocabulary).drop("text"))
    return encoded.withColumn("decoded", decode(F.col("token_ids"), SharedVocabulary(spark, vocabulary)))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each text filter removes at every step of every order, per source."""
    return filter_audit(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to web archives, reads these back and describes each page's record."""
    path = new_path(spark, "archives")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path, date="2025-01-01T00:00:00Z")
    return read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
        "bundle",
        "frame",
        "offset",
    )
