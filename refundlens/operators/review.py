"""Analyst review views over a scored customer risk table.

The risk table holds one row per flagged customer, so these views work on
a table that is small next to the orders. Filters apply after scoring and
never change a score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.config import DEFAULT_RISK, SIGNAL_LABELS
from refundlens.functions.expressions import MONEY, money_sum, score_tier

REVIEW_COLUMNS = (
    "Customer_ID",
    "City",
    "Risk_Tier",
    "Fraud_Risk_Score",
    "Total_Orders",
    "Total_Refunds",
    "Refund_Rate",
    "Reason_Repetition_Rate",
    "Total_Refund_Amount",
    "Last_Order_Date",
)
DEFAULT_TIERS = tuple(label for label, _, _ in DEFAULT_RISK.score_tiers)


def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_suspects(risk: DataFrame, cities=None, tiers=None, start=None, end=None) -> DataFrame:
    """Suspects whose city and tier are selected and whose last order is in range.

    cities=None selects every non-null city; an empty list selects nothing and
    a customer without a city never matches. The date range applies only when
    both ends are given and is inclusive.
    """
    tiers = DEFAULT_TIERS if tiers is None else tuple(tiers)
    cond = F.col("City").isNotNull()
    if cities is not None:
        cond = cond & F.col("City").isin(list(cities)) if cities else F.lit(False)
    cond = cond & (F.col("Risk_Tier").isin(list(tiers)) if tiers else F.lit(False))
    if start is not None and end is not None:
        cond = cond & F.col("Last_Order_Date").between(F.lit(_as_date(start)), F.lit(_as_date(end)))
    return risk.filter(cond)


def review_queue(risk: DataFrame, cities=None, tiers=None, start=None, end=None) -> DataFrame:
    """The ranked ten-column analyst list for the chosen filters."""
    return (
        filter_suspects(risk, cities, tiers, start, end)
        .select(*REVIEW_COLUMNS)
        .orderBy(F.col("Fraud_Risk_Score").desc(), F.col("Customer_ID").asc())
    )


def explain_flags(risk: DataFrame, customer_id: str | None = None, weights=None) -> DataFrame:
    """Four rows per suspect: each unscaled signal with its weight as a percentage."""
    weights = dict(DEFAULT_RISK.weights if weights is None else weights)
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("Signal"),
                F.col(c).cast("double").alias("Value"),
                F.lit(f"{weights[c]:.0%}").alias("Weight"),
            )
            for c, label in SIGNAL_LABELS
        ]
    )
    src = risk if customer_id is None else risk.filter(F.col("Customer_ID") == F.lit(customer_id))
    return src.select("Customer_ID", F.inline(rows))


def suspect_kpis(queue: DataFrame) -> DataFrame:
    """Accounts, refund exposure (0 when empty), mean score and High-tier count."""
    return queue.agg(
        F.count(F.lit(1)).alias("accounts"),
        F.coalesce(money_sum("Total_Refund_Amount"), F.lit(0).cast(MONEY)).cast(MONEY).alias("refund_exposure"),
        F.avg("Fraud_Risk_Score").alias("avg_score"),
        F.count_if(F.col("Risk_Tier") == "High").alias("high_accounts"),
    )


def review_filter_options(risk: DataFrame) -> DataFrame:
    """Distinct suspect cities with the overall range of last order dates."""
    bounds = risk.agg(
        F.min("Last_Order_Date").alias("min_last_order"), F.max("Last_Order_Date").alias("max_last_order")
    )
    cities = risk.select("City").where(F.col("City").isNotNull()).distinct()
    return cities.crossJoin(F.broadcast(bounds)).orderBy("City")


def top_suspects(risk: DataFrame, k: int = 20) -> DataFrame:
    """The k highest-scoring suspects, ties broken by Customer_ID."""
    return (
        risk.select("Customer_ID", "Fraud_Risk_Score", "Refund_Rate", "Total_Refunds", "Risk_Tier")
        .orderBy(F.col("Fraud_Risk_Score").desc(), F.col("Customer_ID").asc())
        .limit(k)
    )


def score_tier_counts(risk: DataFrame, tiers=None) -> DataFrame:
    """Suspects and refund exposure per score tier."""
    tiers = DEFAULT_RISK.score_tiers if tiers is None else tiers
    return (
        risk.select(score_tier("Fraud_Risk_Score", tiers).alias("Risk_Tier"), "Total_Refund_Amount")
        .where(F.col("Risk_Tier").isNotNull())
        .groupBy("Risk_Tier")
        .agg(F.count(F.lit(1)).alias("customers"), money_sum("Total_Refund_Amount").alias("refund_exposure"))
    )


def suspects_by_city(risk: DataFrame) -> DataFrame:
    """Suspects, mean score, High-tier count and exposure per city (null city kept)."""
    return risk.groupBy("City").agg(
        F.count(F.lit(1)).alias("suspects"),
        F.avg("Fraud_Risk_Score").alias("avg_score"),
        F.count_if(F.col("Risk_Tier") == "High").alias("high_suspects"),
        money_sum("Total_Refund_Amount").alias("refund_exposure"),
    )


SUMMARY_SIGNALS = ("Refund_Rate", "Reason_Repetition_Rate", "Avg_Reason_Length", "Refunds_Per_Day", "Days_Span")


def signal_summary(risk: DataFrame, signals=SUMMARY_SIGNALS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each signal.

    The table is unpivoted to (signal, value) and aggregated per signal.
    The exact percentile keeps a value->count map per group, whose size is
    bounded by the distinct signal values; the signals are rounded rates
    and day counts, so that map stays small however many customers there are.
    """
    long = risk.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("v")) for s in signals])
        ).alias("x")
    ).select("x.signal", "x.v")
    return long.groupBy("signal").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.percentile("v", 0.25).alias("p25"),
        F.percentile("v", 0.5).alias("p50"),
        F.percentile("v", 0.75).alias("p75"),
        F.max("v").alias("max"),
    )
