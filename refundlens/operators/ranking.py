"""Global ranking of a large table without moving it into one task.

Rows are range-partitioned by the sort key (a hot value range is split
across partitions by sampling), sorted within partitions and written to the
shared checkpoint folder so that every later pass sees the same partitions.
Per-partition row counts (one small row per partition) give each
partition's offset; a row's rank is its partition's offset plus its
position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.session import checkpoint_root


def global_rank(df: DataFrame, order_cols, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Adds a 1-based rank column in the order of order_cols (which must be a total order)."""
    checkpoint_root(df.sparkSession)
    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism)
    sorted_df = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = sorted_df.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.col("_offset") + (F.col("_mid") - F.col("_first")) + 1).cast("long")
    )
    return ranked.drop("_pid", "_mid", "_first", "_offset")


def top_k_ranked(df: DataFrame, order_cols, k: int, name: str = "rank") -> DataFrame:
    """The first k rows in the given order with their 1-based rank."""
    top = df.orderBy(*order_cols).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order_cols)).cast("long"))


def _join_on(left: DataFrame, right: DataFrame, cols, how: str = "inner") -> DataFrame:
    """Equi-join on cols treating null keys as equal (a null group is still a group)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    return joined if how in ("left_semi", "left_anti") else joined.drop(*[f"_r_{c}" for c in cols])


def exact_quantiles(df: DataFrame, keys, value: str, probs, names=None) -> DataFrame:
    """Exact quantiles of `value` per group, linearly interpolated between order statistics.

    For n values of a group and probability p the position is p * (n - 1);
    the result interpolates the values at the two ranks around it, as
    Spark's `percentile` does. Unlike `percentile`, no task holds a whole
    group: rows are range-partitioned by (keys, value), so a large group is
    split over many partitions; per (partition, group) counts give every row
    its rank, and only the rows at the needed ranks are kept and joined to
    the small table of wanted positions. Null values are ignored; the result
    has one row per group and one column per probability.
    """
    keys = list(keys)
    names = list(names or [f"p{int(round(p * 100))}" for p in probs])
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = max(1, spark.sparkContext.defaultParallelism)
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    ordered = (
        vals.repartitionByRange(n_parts, *keys, "_v")
        .sortWithinPartitions(*keys, "_v")
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    cells = ordered.groupBy(*keys, "_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cells.withColumn("_offset", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))
    sizes = cells.groupBy(*keys).agg(F.sum("_c").alias("_n"))
    wanted = sizes.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("q"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("pos"))
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("w"),
    ).select(*keys, "w.q", "w.pos", F.floor("w.pos").cast("long").alias("lo"), F.ceil("w.pos").cast("long").alias("hi"))
    needed = wanted.select(*keys, F.explode(F.array_distinct(F.array("lo", "hi"))).alias("_rank")).distinct()
    ranked = _join_on(ordered, offsets, [*keys, "_pid"]).select(
        *keys, "_v", (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("_rank")
    )
    picked = _join_on(ranked, needed, [*keys, "_rank"], "left_semi")
    lo_v = picked.select(*keys, F.col("_rank").alias("lo"), F.col("_v").alias("v_lo"))
    hi_v = picked.select(*keys, F.col("_rank").alias("hi"), F.col("_v").alias("v_hi"))
    interp = (
        _join_on(_join_on(wanted, lo_v, [*keys, "lo"]), hi_v, [*keys, "hi"])
        .select(
            *keys,
            "q",
            F.when(F.col("lo") == F.col("hi"), F.col("v_lo"))
            .otherwise((F.col("hi") - F.col("pos")) * F.col("v_lo") + (F.col("pos") - F.col("lo")) * F.col("v_hi"))
            .alias("x"),
        )
    )
    return interp.groupBy(*keys).agg(
        *[F.max(F.when(F.col("q") == i, F.col("x"))).alias(name) for i, name in enumerate(names)]
    )
