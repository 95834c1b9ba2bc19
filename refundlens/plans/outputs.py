"""Writing job outputs so that readers never see a half-finished run.

Each run writes every output below its own version folder and, only after
all of them succeeded, adds a small commit marker. Readers resolve the
newest committed version, so a failed run leaves the previous outputs
readable and unchanged. Paths go through Hadoop's FileSystem API, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from refundlens.session import shared_dir

COMMIT_DIR = "_commits"


def default_output_root(spark: SparkSession, job: str) -> str:
    """Default output folder of a job, below the shared checkpoint folder."""
    return shared_dir(spark, "refundlens-output", job)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def new_run_id() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def version_path(root: str, run_id: str, name: str) -> str:
    return f"{root.rstrip('/')}/runs/{run_id}/{name}"


def commit(spark: SparkSession, root: str, run_id: str) -> None:
    """Marks a run complete by creating an empty marker file."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{COMMIT_DIR}/{run_id}")
    fs.create(p, False).close()


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The newest committed run id below root, or None."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{COMMIT_DIR}")
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p))
    return names[-1] if names else None


def read_run(spark: SparkSession, root: str, run_id: str, name: str) -> DataFrame:
    """Output `name` of one committed run: later runs do not change what it holds."""
    return spark.read.parquet(version_path(root, run_id, name))


def read_published(spark: SparkSession, root: str, name: str, fmt: str = "parquet", **options) -> DataFrame:
    """Reads output `name` of the newest committed run below root."""
    run_id = latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run below {root}")
    return spark.read.format(fmt).options(**options).load(version_path(root, run_id, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Overwrites one output folder."""
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below path (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str) -> None:
    """Creates an empty marker file (overwriting an existing one)."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()
