"""Risk scoring of flagged customers.

Flagged customers (at least five orders, rounded refund rate above 30%) get
four signals min-max scaled to 0-100 among themselves and combined with
fixed weights. The scaling bounds are one aggregated row joined back by a
broadcast nested-loop join, whose size is one row whatever the data size;
no unpartitioned window moves the customers into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.config import DEFAULT_RISK, RiskConfig
from refundlens.functions.expressions import percent, round_even, score_tier
from refundlens.operators.customers import rounded_flag
from refundlens.operators.signals import customer_reason_rollup, latest_city, with_signals
from refundlens.session import checkpoint_root

SUSPECT_COLUMNS = (
    "Customer_ID",
    "Total_Orders",
    "Total_Refunds",
    "Total_Refund_Amount",
    "Refund_Rate",
    "Reason_Repetition_Rate",
    "Avg_Reason_Length",
    "Days_Span",
    "Refunds_Per_Day",
    "Fraud_Risk_Score",
)
RISK_TABLE_COLUMNS = SUSPECT_COLUMNS + ("Risk_Tier", "Last_Order_Date", "City")


def minmax_scale(df: DataFrame, columns, lo: float = 0.0, hi: float = 100.0, prefix: str = "Scaled_") -> DataFrame:
    """Adds prefix+column scaled to [lo, hi] by the column's min and max over df.

    x * s + (lo - min * s) with s = (hi - lo) / range; a constant column scales
    to lo. The bounds are one row, broadcast to every partition.
    """
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    bounds = df.agg(*aggs)
    joined = df.crossJoin(F.broadcast(bounds))
    out = []
    for c in columns:
        rng = F.col(f"_max_{c}") - F.col(f"_min_{c}")
        scale = F.lit(hi - lo) / F.when(rng == 0, F.lit(1.0)).otherwise(rng)
        out.append((F.col(c) * scale + (F.lit(lo) - F.col(f"_min_{c}") * scale)).alias(prefix + c))
    return joined.select(*df.columns, *out)


def weighted_score(weights, prefix: str = "Scaled_"):
    """Weighted sum of scaled signals, added in the configured order, 2 dp."""
    total = None
    for c, w in weights:
        term = F.col(prefix + c) * F.lit(float(w))
        total = term if total is None else total + term
    return round_even(total, 2)


def flagged_rollup(orders: DataFrame, config: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """Flagged customers with the raw ingredients of their signals, checkpointed.

    This is the one aggregation of the orders behind every scored output.
    The table (one row per flagged customer) is checkpointed to the shared
    checkpoint folder: the scaling bounds, the scored rows, the city lookup
    and both report variants read it, and each would otherwise prune columns
    differently and rescan and re-aggregate the orders. The checkpoint also
    cuts the lineage, so a lost executor does not replay the order aggregation.
    """
    checkpoint_root(orders.sparkSession)
    rollup = customer_reason_rollup(orders).withColumn(
        "Refund_Rate", round_even(percent("Total_Refunds", "Total_Orders"), 2)
    )
    return rollup.filter(rounded_flag(min_orders=config.min_orders, min_rate=config.min_rate)).checkpoint(eager=True)


def flagged_signals(orders: DataFrame, config: RiskConfig = DEFAULT_RISK, length_digits: int | None = None, rollup: DataFrame | None = None) -> DataFrame:
    """Flagged customers with their four signals, missing signals set to 0."""
    rollup = rollup if rollup is not None else flagged_rollup(orders, config)
    return with_signals(rollup, length_digits).fillna(0, subset=[c for c, _ in config.weights])


def scored_suspects(orders: DataFrame, config: RiskConfig = DEFAULT_RISK, length_digits: int | None = None, flagged: DataFrame | None = None) -> DataFrame:
    """Flagged customers with their signals, score and score tier (unsorted)."""
    signals = [c for c, _ in config.weights]
    flagged = flagged if flagged is not None else flagged_signals(orders, config, length_digits)
    scaled = minmax_scale(flagged, signals)
    score = weighted_score(config.weights)
    return scaled.select(
        *[c for c in SUSPECT_COLUMNS if c != "Fraud_Risk_Score"],
        "Last_Order_Date",
        score.alias("Fraud_Risk_Score"),
    ).withColumn("Risk_Tier", score_tier("Fraud_Risk_Score", config.score_tiers))


def fraud_suspects(orders: DataFrame, config: RiskConfig = DEFAULT_RISK, rollup: DataFrame | None = None) -> DataFrame:
    """The ten-column suspects report, reason length rounded to 2 dp before scaling.

    `rollup`, when given, is a flagged_rollup of the same orders and config.
    """
    flagged = flagged_signals(orders, config, length_digits=2, rollup=rollup)
    s = scored_suspects(orders, config, flagged=flagged)
    return s.select(*SUSPECT_COLUMNS).orderBy(F.col("Fraud_Risk_Score").desc(), F.col("Customer_ID").asc())


def customer_risk_table(orders: DataFrame, config: RiskConfig = DEFAULT_RISK, rollup: DataFrame | None = None) -> DataFrame:
    """Flagged customers scored 0-100 and tiered, with last order date and city.

    The latest city is computed only over orders of flagged customers.
    `rollup`, when given, is a flagged_rollup of the same orders and config.
    """
    flagged = flagged_signals(orders, config, length_digits=None, rollup=rollup)
    s = scored_suspects(orders, config, flagged=flagged)
    city = latest_city(orders, flagged.select("Customer_ID"))
    return (
        s.join(city, "Customer_ID", "left")
        .select(*RISK_TABLE_COLUMNS)
        .orderBy(F.col("Fraud_Risk_Score").desc(), F.col("Customer_ID").asc())
    )
