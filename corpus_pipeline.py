"""The training-data pipeline over the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from refundlens.llm import pipeline
from refundlens.llm.tables import written

STAGES = [
    ("toxicity", pipeline.without_toxic),
    ("exact_duplicates", pipeline.without_copies),
    ("near_duplicates", pipeline.without_near_copies),
    ("mixing", pipeline.mixed),
    ("encoding", pipeline.encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages in order; each reads the written result of the one before."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
