"""Behavioural refund signals per customer.

The signals come from one two-level rollup of the orders instead of one
group-by per signal plus joins:

1. group the distinct orders by (Customer_ID, canonical reason): orders,
   refunds, refunded money, first and last refund date, last order date;
2. group that small table by Customer_ID: totals, the refund count of the
   commonest reason, the reason-length sum, the refund date range.

Both levels use partial aggregation, so a hot customer is pre-reduced on
every map task, and the second level reads at most seven rows per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.functions.expressions import (
    MONEY,
    canonical_reason,
    money_sum,
    parse_dayfirst,
    percent,
    round_even,
    trimmed_or_null,
)
from refundlens.sources.tables import distinct_orders


def canonical_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders with parsed date, refund flag and canonical reason."""
    return canonical_columns(distinct_orders(orders, "Customer_ID", "Order_Date", "Refund_Requested", "Refund_Amount", "Refund_Reason"))


def canonical_columns(distinct: DataFrame) -> DataFrame:
    """Parsed date, refund flag and canonical reason of orders without copies."""
    return distinct.select(
        "ID",
        "Customer_ID",
        parse_dayfirst("Order_Date").alias("Order_Day"),
        F.coalesce(F.col("Refund_Requested"), F.lit(False)).alias("Refund_Requested"),
        "Refund_Amount",
        canonical_reason("Refund_Reason").alias("Reason"),
    )


def reason_cells(orders: DataFrame, *keys: str) -> DataFrame:
    """Orders, refunds, money and dates per customer, canonical reason and the given keys."""
    refund = F.col("Refund_Requested")
    return orders.groupBy(*keys, "Customer_ID", "Reason").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(refund).alias("k"),
        money_sum("Refund_Amount").alias("amount"),
        F.min(F.when(refund, F.col("Order_Day"))).alias("first_refund"),
        F.max(F.when(refund, F.col("Order_Day"))).alias("last_refund"),
        F.max("Order_Day").alias("last_order"),
    )


def combined_reasons(by_reason: DataFrame, *keys: str) -> DataFrame:
    """The raw ingredients of the four signals per customer and the given keys, from cells of `reason_cells`.

    With keys, several cells of one reason may count towards the same key.
    """
    if keys:
        by_reason = by_reason.groupBy(*keys, "Customer_ID", "Reason").agg(
            *[F.sum(c).alias(c) for c in ("n", "k", "amount")], F.min("first_refund").alias("first_refund"), *[F.max(c).alias(c) for c in ("last_refund", "last_order")]
        )
    has_reason = F.col("Reason").isNotNull()
    return by_reason.groupBy(*keys, "Customer_ID").agg(
        F.sum("n").alias("Total_Orders"),
        F.sum("k").alias("Total_Refunds"),
        F.sum("amount").cast(MONEY).alias("Total_Refund_Amount"),
        F.max(F.when(has_reason, F.col("k"))).alias("top_reason_refunds"),
        F.sum(F.when(has_reason, F.col("k"))).alias("reasoned_refunds"),
        F.sum(F.when(has_reason, F.col("k") * F.length("Reason"))).alias("reason_chars"),
        F.min("first_refund").alias("First_Refund"),
        F.max("last_refund").alias("Last_Refund"),
        F.max("last_order").alias("Last_Order_Date"),
    )


def customer_reason_rollup(orders: DataFrame) -> DataFrame:
    """One row per customer with every raw ingredient of the four signals."""
    return combined_reasons(reason_cells(canonical_orders(orders)))


def repetition_rate():
    """Refunds of the commonest non-null reason / all refunds * 100, 2 dp; 0 if none."""
    top = F.coalesce(F.col("top_reason_refunds"), F.lit(0))
    return round_even(percent(top, "Total_Refunds"), 2)


def mean_reason_length(digits: int | None = None):
    """Mean character count of the canonical labels of non-null reasons."""
    mean = F.try_divide(F.col("reason_chars").cast("double"), F.col("reasoned_refunds").cast("double"))
    return mean if digits is None else round_even(mean, digits)


def days_span():
    return F.datediff("Last_Refund", "First_Refund").cast("long")


def refunds_per_day():
    """Refunds / (days from first to last refund + 1), 4 dp half-to-even."""
    return round_even(F.col("Total_Refunds").cast("double") / (days_span() + F.lit(1)).cast("double"), 4)


def with_signals(rollup: DataFrame, length_digits: int | None = None) -> DataFrame:
    """Adds the four signals and the refund span to a customer rollup."""
    return rollup.select(
        "*",
        repetition_rate().alias("Reason_Repetition_Rate"),
        mean_reason_length(length_digits).alias("Avg_Reason_Length"),
        days_span().alias("Days_Span"),
        refunds_per_day().alias("Refunds_Per_Day"),
    )


def _refunding(orders: DataFrame) -> DataFrame:
    return customer_reason_rollup(orders.filter("Refund_Requested")).filter(F.col("Total_Refunds") > 0)


def reason_repetition(orders: DataFrame) -> DataFrame:
    """Share of a customer's refunds carrying their single commonest reason."""
    return _refunding(orders).select("Customer_ID", repetition_rate().alias("Reason_Repetition_Rate"))


def avg_reason_length(orders: DataFrame, digits: int | None = None) -> DataFrame:
    """Mean reason length per refunding customer; null when every reason is null."""
    return _refunding(orders).select("Customer_ID", mean_reason_length(digits).alias("Avg_Reason_Length"))


def refund_timeline(orders: DataFrame) -> DataFrame:
    """First and last refund date, refund count, span and refunds per day."""
    return _refunding(orders).select(
        "Customer_ID",
        "First_Refund",
        "Last_Refund",
        F.col("Total_Refunds").alias("Refund_Count"),
        days_span().alias("Days_Span"),
        refunds_per_day().alias("Refunds_Per_Day"),
    )


def latest_city_expr():
    """Trimmed city of the latest order that has one; ties go to the greater trimmed ID.

    Orders without a usable city get a null ordering key, which max_by skips.
    Undated orders rank before every dated one.
    """
    city = trimmed_or_null("City")
    key = F.when(city.isNotNull(), F.struct(parse_dayfirst("Order_Date").alias("d"), F.trim("ID").alias("i")))
    return F.max_by(city, key)


def last_order_context(orders: DataFrame) -> DataFrame:
    """Latest order date and latest known delivery city per customer.

    Both are maxima, which copies of an order cannot change, so no
    de-duplication shuffle is needed.
    """
    return orders.groupBy("Customer_ID").agg(
        F.max(parse_dayfirst("Order_Date")).alias("Last_Order_Date"),
        latest_city_expr().alias("City"),
    )


def latest_city(orders: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Latest known city per customer, optionally only for the given customers.

    Restricting first (a left semi join, broadcast by adaptive execution when
    the customer set is small) keeps the sort-based max_by off most orders.
    """
    rows = orders.select("Customer_ID", "ID", "Order_Date", "City").filter(trimmed_or_null("City").isNotNull())
    if customers is not None:
        rows = rows.join(customers.select("Customer_ID"), "Customer_ID", "left_semi")
    return rows.groupBy("Customer_ID").agg(latest_city_expr().alias("City"))


def overall_reason_length(orders: DataFrame) -> DataFrame:
    """Mean canonical reason length over all refund rows that have a reason."""
    o = canonical_orders(orders).filter(F.col("Refund_Requested") & F.col("Reason").isNotNull())
    return o.agg(
        F.avg(F.length("Reason").cast("double")).alias("avg_reason_length"),
        F.count(F.lit(1)).alias("refund_rows"),
    )
