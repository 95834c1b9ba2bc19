"""Per-customer order and refund statistics, flag rules and rate tiers.

All statistics count each order once (copies of an order are dropped) and
aggregate with partial aggregation before the shuffle, so a very active
account such as a shared corporate customer is reduced to one row per task
before it reaches the reducer that owns its key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.config import DEFAULT_RISK, RATE_TIER_DEFAULT
from refundlens.functions.expressions import (
    MONEY,
    money_sum,
    money_times,
    percent,
    rate_tier,
    round_even,
)
from refundlens.sources.tables import distinct_orders


def customer_stats(orders: DataFrame) -> DataFrame:
    """Orders, refunds, refunded money and rounded refund rate per customer.

    Refund_Rate is refunds / orders * 100 rounded half-to-even to 2 places.
    """
    o = distinct_orders(orders, "Customer_ID", "Refund_Requested", "Refund_Amount")
    stats = o.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("Total_Orders"),
        F.count_if(F.col("Refund_Requested")).alias("Total_Refunds"),
        money_sum("Refund_Amount").alias("Total_Refund_Amount"),
    )
    return stats.withColumn("Refund_Rate", round_even(percent("Total_Refunds", "Total_Orders"), 2))


def rounded_flag(total_orders="Total_Orders", refund_rate="Refund_Rate", min_orders=None, min_rate=None):
    """Dashboard flag rule on the rounded rate: enough orders and rate above the cut."""
    min_orders = DEFAULT_RISK.min_orders if min_orders is None else min_orders
    min_rate = DEFAULT_RISK.min_rate if min_rate is None else min_rate
    return (F.col(total_orders) >= F.lit(min_orders)) & (F.col(refund_rate) > F.lit(float(min_rate)))


def exact_flag(total_orders="Total_Orders", total_refunds="Total_Refunds", min_orders=None, min_rate=None):
    """SQL flag rule on the exact rate: refunds * 100 > min_rate * orders."""
    min_orders = DEFAULT_RISK.min_orders if min_orders is None else min_orders
    min_rate = DEFAULT_RISK.min_rate if min_rate is None else min_rate
    rate = F.lit(Decimal(str(min_rate)))
    return (F.col(total_orders) >= F.lit(min_orders)) & (
        F.col(total_refunds).cast("decimal(38,0)") * 100 > rate * F.col(total_orders).cast("decimal(38,0)")
    )


def flagged_customers(orders: DataFrame, min_orders: int | None = None, min_rate: float | None = None) -> DataFrame:
    """Customers with at least min_orders orders and a rounded rate strictly above min_rate."""
    return customer_stats(orders).filter(rounded_flag(min_orders=min_orders, min_rate=min_rate))


def active_customers(orders: DataFrame, min_orders: int | None = None) -> DataFrame:
    """Customers with at least min_orders orders, with their refund statistics."""
    min_orders = DEFAULT_RISK.min_orders if min_orders is None else min_orders
    return customer_stats(orders).filter(F.col("Total_Orders") >= F.lit(min_orders))


def with_rate_tier(stats: DataFrame) -> DataFrame:
    """Adds Risk_Tier from the rounded refund rate (High / Medium / Low Risk)."""
    return stats.withColumn("Risk_Tier", rate_tier("Refund_Rate"))


def rate_tier_counts(orders: DataFrame, min_orders: int | None = None) -> DataFrame:
    """Customers per rate tier, for all customers and for active customers.

    Each customer is expanded to the populations it belongs to and counted in
    one aggregation, so the statistics are computed once.
    """
    min_orders = DEFAULT_RISK.min_orders if min_orders is None else min_orders
    tiers = with_rate_tier(customer_stats(orders))
    pops = F.when(F.col("Total_Orders") >= F.lit(min_orders), F.array(F.lit("all"), F.lit("active"))).otherwise(
        F.array(F.lit("all"))
    )
    return (
        tiers.select(F.explode(pops).alias("population"), "Risk_Tier")
        .groupBy("population", "Risk_Tier")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def high_risk_accounts(orders: DataFrame, k: int = 10, min_orders: int | None = None) -> DataFrame:
    """Active customers in the High Risk tier, top k by rate, then Customer_ID."""
    min_orders = DEFAULT_RISK.min_orders if min_orders is None else min_orders
    tiers = with_rate_tier(customer_stats(orders))
    kept = tiers.filter((F.col("Total_Orders") >= F.lit(min_orders)) & (F.col("Risk_Tier") == "High Risk"))
    return (
        kept.select("Customer_ID", "Total_Orders", "Total_Refunds", "Refund_Rate", "Risk_Tier")
        .orderBy(F.col("Refund_Rate").desc(), F.col("Customer_ID").asc())
        .limit(k)
    )


def top_refund_rate_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the highest rounded refund rate, any order count."""
    return (
        customer_stats(orders)
        .select("Customer_ID", "Total_Orders", "Total_Refunds", "Refund_Rate")
        .orderBy(F.col("Refund_Rate").desc(), F.col("Customer_ID").asc())
        .limit(k)
    )


def business_impact(orders: DataFrame, recovery_share=None, min_orders: int | None = None) -> DataFrame:
    """Refund money of High Risk accounts and what stopping them would recover.

    One aggregation over the customer statistics: the grand total, the total
    of flagged accounts, their share in percent and their count.
    """
    share = DEFAULT_RISK.recovery_share if recovery_share is None else recovery_share
    min_orders = DEFAULT_RISK.min_orders if min_orders is None else min_orders
    tiers = with_rate_tier(customer_stats(orders))
    flagged = (F.col("Total_Orders") >= F.lit(min_orders)) & (F.col("Risk_Tier") == "High Risk")
    totals = tiers.agg(
        F.coalesce(F.sum("Total_Refund_Amount"), F.lit(0)).cast(MONEY).alias("total_refund_amount"),
        F.coalesce(F.sum(F.when(flagged, F.col("Total_Refund_Amount"))), F.lit(0)).cast(MONEY).alias(
            "flagged_refund_amount"
        ),
        F.count_if(flagged).alias("flagged_accounts"),
    )
    return totals.select(
        "total_refund_amount",
        "flagged_refund_amount",
        percent("flagged_refund_amount", "total_refund_amount").alias("flagged_share_percent"),
        "flagged_accounts",
        money_times("flagged_refund_amount", share).alias("recoverable_amount"),
    )


def flag_rule_disagreements(orders: DataFrame, min_orders: int | None = None, min_rate: float | None = None) -> DataFrame:
    """Active customers where the rounded-rate rule and the exact-rate rule disagree."""
    min_orders = DEFAULT_RISK.min_orders if min_orders is None else min_orders
    stats = customer_stats(orders).filter(F.col("Total_Orders") >= F.lit(min_orders))
    both = stats.select(
        "Customer_ID",
        F.col("Total_Orders").alias("orders"),
        F.col("Total_Refunds").alias("refunds"),
        rounded_flag(min_orders=min_orders, min_rate=min_rate).alias("rounded_rule"),
        exact_flag(min_orders=min_orders, min_rate=min_rate).alias("exact_rule"),
    )
    return both.filter(F.col("rounded_rule") != F.col("exact_rule"))


__all__ = [
    "RATE_TIER_DEFAULT",
    "active_customers",
    "business_impact",
    "customer_stats",
    "exact_flag",
    "flag_rule_disagreements",
    "flagged_customers",
    "high_risk_accounts",
    "rate_tier_counts",
    "rounded_flag",
    "top_refund_rate_customers",
    "with_rate_tier",
]
