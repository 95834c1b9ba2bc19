"""Spark session settings and the shared working folder of a job.

Jobs cut long lineages and keep streaming state in the folder the cluster
names in ``spark.checkpoint.dir``. A private temporary folder is made only
when that setting is absent in a local-mode session (tests, a laptop); a
cluster session without it is an error, since a folder on one machine is not
visible to the executors and is lost with that machine.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app: str = "refundlens", conf: dict | None = None) -> SparkSession:
    """Get or create a session with adaptive execution and UTC day boundaries."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up privately only when unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder shared by all executors "
                "(for example on HDFS or an object store)"
            )
        configured = tempfile.mkdtemp(prefix="refundlens-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def written(df: DataFrame) -> DataFrame:
    """The same rows, written as Parquet to a new folder below the shared one and read back.

    This cuts the lineage, so a lost executor costs a re-read, and tells Spark
    the table's size, so it broadcasts the table only where that is safe.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A path for job outputs and state that later applications find again.

    Spark keeps an application's checkpoints in a folder of its own below the
    configured one, so job paths start at the configured folder itself. Without
    the setting they last as long as the session's private folder.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    root = root.rstrip("/") + "/refundlens" if root else checkpoint_root(spark)
    return "/".join([root, *[p.strip("/") for p in parts]])
