"""Intermediate tables in the folder that the driver and all executors share.

A written table cuts the lineage, so a lost executor costs a re-read and not a
recomputation, and its size on disk is known, so Spark broadcasts it only when
it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.session import checkpoint_root


def new_path(spark: SparkSession, kind: str) -> str:
    """A folder name below the shared one that nothing uses yet."""
    return f"{checkpoint_root(spark)}/{kind}/{uuid.uuid4().hex}"


def written(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet to a new folder below the shared one and read back."""
    path = new_path(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, stem: str) -> str:
    """A column name that df does not use yet, whatever its case."""
    used = {c.lower() for c in df.columns}
    name = f"_{stem}"
    while name.lower() in used:
        name = f"_{name}"
    return name


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and every other character as it is; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
