"""The five business reports that analysts run as SQL over the order table.

They differ from the dashboard statistics on purpose: percentages round half
away from zero (as SQL ROUND on a numeric does), the flag rule compares the
exact rate (refunds * 100 > 30 * orders), null group keys are kept, and
COUNT(*) counts rows. Rates and averages are computed on whole numbers
(counts and paise) so the rounding is exact at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.config import DEFAULT_RISK
from refundlens.functions.expressions import (
    MONEY,
    canonical_reason,
    cents,
    city_key,
    half_up_int,
    half_up_ratio,
    money_sum,
    money_times,
)
from refundlens.operators.customers import exact_flag
from refundlens.sources.tables import distinct_orders


def _measures():
    return (
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("Refund_Requested")).alias("total_refunds"),
        money_sum("Refund_Amount").alias("total_refund_amount"),
    )


def _rate_percent():
    return half_up_ratio(F.col("total_refunds") * 100, F.col("total_orders"), 2).alias("refund_rate_percent")


def exact_flagged(orders: DataFrame, min_orders=None, min_rate=None) -> DataFrame:
    """Customers flagged by the exact rule, with their order measures."""
    o = distinct_orders(orders, "Customer_ID", "Refund_Requested", "Refund_Amount")
    per = o.groupBy("Customer_ID").agg(*_measures())
    return per.filter(
        exact_flag("total_orders", "total_refunds", min_orders=min_orders, min_rate=min_rate)
    )


def report_overall(orders: DataFrame) -> DataFrame:
    """One row: orders, refunds, refund rate in percent and refunded money."""
    o = distinct_orders(orders, "Refund_Requested", "Refund_Amount")
    return o.agg(*_measures()).select("total_orders", "total_refunds", _rate_percent(), "total_refund_amount")


def report_top_suspects(orders: DataFrame, k: int = 20, min_orders=None, min_rate=None) -> DataFrame:
    """Top k exactly flagged customers by rate, then money, then Customer_ID."""
    flagged = exact_flagged(orders, min_orders, min_rate)
    return (
        flagged.select("Customer_ID", "total_orders", "total_refunds", _rate_percent(), "total_refund_amount")
        .orderBy(
            F.col("refund_rate_percent").desc_nulls_first(),
            F.col("total_refund_amount").desc_nulls_first(),
            F.col("Customer_ID").asc(),
        )
        .limit(k)
    )


def flagged_refunds(orders: DataFrame, min_orders=None, min_rate=None) -> DataFrame:
    """Every refund order of an exactly flagged customer, values as stored.

    The flagged set is one row per flagged customer; adaptive execution
    broadcasts it into the semi join when it is small and falls back to a
    shuffled join when it is not.
    """
    flagged = exact_flagged(orders, min_orders, min_rate).select("Customer_ID")
    refunds = distinct_orders(
        orders, "Customer_ID", "Order_Date", "City", "Refund_Reason", "Refund_Amount", "Complaint_Text", "Refund_Requested"
    ).filter(F.col("Refund_Requested"))
    return refunds.join(flagged, "Customer_ID", "left_semi").select(
        "ID", "Customer_ID", "Order_Date", "City", "Refund_Reason", "Refund_Amount", "Complaint_Text"
    )


def reason_shares(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Refunds per (customer, canonical reason) and their share of the customer's refunds.

    The share divides by a window sum over the customer's grouped rows, at
    most seven per customer, so the window never holds a large partition.
    """
    o = distinct_orders(orders, "Customer_ID", "Refund_Requested", "Refund_Reason").filter(F.col("Refund_Requested"))
    if customers is not None:
        o = o.join(customers.select("Customer_ID"), "Customer_ID", "left_semi")
    grouped = o.groupBy("Customer_ID", canonical_reason("Refund_Reason").alias("Refund_Reason")).agg(
        F.count(F.lit(1)).alias("reason_count")
    )
    total = F.sum("reason_count").over(Window.partitionBy("Customer_ID"))
    return grouped.select(
        "Customer_ID",
        "Refund_Reason",
        "reason_count",
        half_up_ratio(F.col("reason_count") * 100, total, 2).alias("reason_percentage"),
    )


def report_repeated_reasons(orders: DataFrame, k: int = 20, min_orders=None, min_rate=None) -> DataFrame:
    """Reason counts and shares of exactly flagged customers, first k rows.

    Every reason is listed, not only repeated ones, and the limit may cut a
    customer's reasons short, as the report always has.
    """
    flagged = exact_flagged(orders, min_orders, min_rate)
    return (
        reason_shares(orders, flagged)
        .orderBy(
            F.col("Customer_ID").asc(), F.col("reason_count").desc(), F.col("Refund_Reason").asc_nulls_last()
        )
        .limit(k)
    )


def report_city_impact(orders: DataFrame) -> DataFrame:
    """Refund volume, rate and money per city, largest refunded amount first.

    avg_refund_amount averages over all orders of the city, zero amounts
    included, computed in paise and rounded half away from zero.
    """
    o = distinct_orders(orders, "City", "Refund_Requested", "Refund_Amount")
    per = o.groupBy(city_key("City").alias("City")).agg(
        *_measures(), F.sum(cents("Refund_Amount")).alias("_cents")
    )
    return per.select(
        "City",
        "total_orders",
        "total_refunds",
        _rate_percent(),
        "total_refund_amount",
        (half_up_int("_cents", "total_orders").cast("double") / F.lit(100.0)).alias("avg_refund_amount"),
    ).orderBy(F.col("total_refund_amount").desc_nulls_first(), F.col("City").asc_nulls_last())


def report_executive(orders: DataFrame, recovery_share=None, min_orders=None, min_rate=None) -> DataFrame:
    """One row: flagged accounts, their exposure, recoverable money and mean rate.

    avg_fraud_rate is the unweighted mean of each account's rate rounded to
    2 dp, then rounded again; both roundings are exact on hundredths.
    """
    share = DEFAULT_RISK.recovery_share if recovery_share is None else recovery_share
    flagged = exact_flagged(orders, min_orders, min_rate).select(
        "total_refund_amount",
        half_up_int(F.col("total_refunds") * 10000, F.col("total_orders")).alias("_rate_h"),
    )
    agg = flagged.agg(
        F.count(F.lit(1)).alias("high_risk_accounts"),
        F.sum("total_refund_amount").cast(MONEY).alias("fraud_exposure"),
        F.sum("_rate_h").alias("_rate_sum"),
    )
    return agg.select(
        "high_risk_accounts",
        "fraud_exposure",
        money_times("fraud_exposure", share).alias("potential_recovery"),
        (half_up_int("_rate_sum", "high_risk_accounts").cast("double") / F.lit(100.0)).alias("avg_fraud_rate"),
    )
