"""Shared pieces of the streaming jobs: sources, change logs and run control.

Results that change over time are kept as change logs: every micro-batch
writes its changed rows into its own batch partition, overwriting only that
partition, so a replayed batch (after a restart) rewrites the same files
instead of appending twice. The current table is the newest row per key
across batches, read back with one aggregation.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.plans import outputs
from refundlens.session import shared_dir

BATCH = "batch_id"


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a folder, a glob or a single file.

    A single file is turned into a glob that matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, ddl: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files below path as a stream, oldest first."""
    reader = spark.readStream.schema(ddl).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


# Bumped whenever a job's state or output layout changes, so a new version
# starts from fresh state instead of resuming an incompatible checkpoint.
STATE_VERSION = "3"


def default_stream_root(spark: SparkSession, job: str, source: str) -> str:
    """Output and checkpoint folder of a streaming job, one per source and state version."""
    key = hashlib.sha1(f"{STATE_VERSION}:{source}".encode("utf-8")).hexdigest()[:12]
    return shared_dir(spark, "refundlens-streams", job, key)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Writes one micro-batch's rows into its own partition, replacing a replay."""
    df.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(BATCH).parquet(path)


def read_batches(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """All batch partitions of a change log (empty with the given schema if none)."""
    if not outputs.path_exists(spark, path):
        return spark.createDataFrame([], f"{ddl}, {BATCH} bigint")
    return spark.read.parquet(path)


def latest_per_key(changes: DataFrame, keys, columns) -> DataFrame:
    """The newest row per key across batch partitions of a change log."""
    newest = F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(BATCH)).alias("_row")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in columns])


def run_available(writer, checkpoint: str):
    """Runs a streaming query over everything available now, then stops."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
