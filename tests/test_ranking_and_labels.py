"""Global ranking against a brute-force ranking, and synthetic labels."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from refundlens.config import LabelConfig
from refundlens.operators.labelling import synthesize_refund_labels
from refundlens.operators.ranking import global_rank


def test_global_rank_matches_row_number(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"), (F.col("id") % 17).cast("double").alias("v"))
    order = [F.col("v").desc(), F.col("k").asc()]
    ours = {r["k"]: r["rank"] for r in global_rank(df, order, partitions=5).collect()}
    brute = {r["k"]: r["rank"] for r in df.withColumn("rank", F.row_number().over(Window.orderBy(*order))).collect()}
    assert ours == brute


def test_labels_do_not_depend_on_partitioning(spark):
    orders = spark.range(0, 20000).select(F.format_string("0x%x", "id").alias("ID"))
    a = synthesize_refund_labels(orders.repartition(1), keep_segment=True)
    b = synthesize_refund_labels(orders.repartition(8), keep_segment=True)
    assert sorted(a.collect()) == sorted(b.collect())


def test_labels_follow_segment_probabilities(spark):
    cfg = LabelConfig()
    orders = spark.range(0, 200000).select(F.format_string("0x%x", "id").alias("ID"))
    labelled = synthesize_refund_labels(orders, cfg, keep_segment=True)
    stats = {
        r["Segment"]: r
        for r in labelled.groupBy("Segment").agg(
            F.avg(F.col("Refund_Requested").cast("double")).alias("rate"),
            F.min(F.when(F.col("Refund_Requested"), F.col("Refund_Amount"))).alias("lo"),
            F.max("Refund_Amount").alias("hi"),
            F.count_distinct("Customer_ID").alias("customers"),
        ).collect()
    }
    for name, _share, p, lo, hi in cfg.segments:
        assert abs(stats[name]["rate"] - p) < 0.02
        assert lo <= stats[name]["lo"] and stats[name]["hi"] <= hi
    assert sum(s["customers"] for s in stats.values()) == cfg.customers
    no_refund = labelled.where(~F.col("Refund_Requested"))
    assert no_refund.where(F.col("Refund_Reason").isNotNull() | (F.col("Refund_Amount") != 0)).count() == 0
    abusers = labelled.where((F.col("Segment") == "High") & F.col("Refund_Requested"))
    assert {r[0] for r in abusers.select("Refund_Reason").distinct().collect()} == {"Item Not Received", "Wrong Item"}


def test_exact_quantiles_match_percentile_with_a_hot_group(spark):
    from refundlens.operators.ranking import exact_quantiles

    # One hot group holds most rows; one group has a null key and one a single value.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).when(F.col("id") % 10 == 8, F.lit(None)).otherwise(F.lit("cold")).alias("g"),
        ((F.col("id") * 7919) % 1000 / 7.0).alias("v"),
    ).union(spark.createDataFrame([("single", 3.5)], "g string, v double"))
    ours = {r["g"]: (r["p50"], r["p90"]) for r in exact_quantiles(df, ["g"], "v", [0.5, 0.9]).collect()}
    ref = {r["g"]: (r["a"], r["b"]) for r in df.groupBy("g").agg(F.percentile("v", 0.5).alias("a"), F.percentile("v", 0.9).alias("b")).collect()}
    assert ours.keys() == ref.keys()
    for g in ref:
        assert all(abs(x - y) <= 1e-9 * max(1.0, abs(y)) for x, y in zip(ours[g], ref[g])), g
