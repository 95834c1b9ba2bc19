"""Cleaning and rule validation of the order table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.functions.expressions import canonical_reason, parse_dayfirst
from refundlens.sources.tables import FOOD_ORDER_COLUMNS, distinct_rows

CLEAN_COLUMNS = tuple(name for name, _ in FOOD_ORDER_COLUMNS)


def clean_orders(orders: DataFrame) -> DataFrame:
    """One row per order with a parsed date and filled courier fields.

    Order_Date is parsed day-first and unparseable text fails the job.
    Missing courier ages take the exact median of the known ages over distinct
    orders; every age is then truncated to a whole number. Missing
    multi-delivery counts become 0. Other columns keep their values.
    The median is one aggregated row broadcast to every task.
    """
    distinct = distinct_rows(orders.select(*CLEAN_COLUMNS), orders.count(), "ID")
    median = distinct.agg(F.median("Delivery_person_Age").alias("_age_median"))
    filled = distinct.crossJoin(F.broadcast(median))
    return filled.select(
        F.trim("ID").alias("ID"),
        parse_dayfirst("Order_Date", strict=True).alias("Order_Date"),
        "Customer_ID",
        "City",
        F.coalesce("Delivery_person_Age", "_age_median").cast("long").alias("Delivery_person_Age"),
        F.coalesce("multiple_deliveries", F.lit(0.0)).cast("long").alias("multiple_deliveries"),
        "Restaurant_ID",
        "Order_Value",
        "Time_taken_min",
        "Customer_Rating",
        "Refund_Requested",
        "Refund_Reason",
        "Refund_Amount",
        "Complaint_Text",
        "Ingested_At",
    )


# Rule name -> what the rule rejects.
ORDER_RULES = (
    ("date", "Order_Date is not a real day-first date"),
    ("reason_without_refund", "a refund reason on an order without a refund"),
    ("refund_without_reason", "a refund without one of the six reasons"),
    ("amount", "negative amount, money without a refund or a refund without money"),
    ("age", "courier age outside 15-70"),
    ("rating", "customer rating outside 1-5"),
)


def broken_rules():
    """Array of the names of the rules an order row breaks, in rule order (empty if none)."""
    refund = F.coalesce(F.col("Refund_Requested"), F.lit(False))
    reason = canonical_reason("Refund_Reason")
    amount = F.col("Refund_Amount")
    checks = {
        "date": parse_dayfirst("Order_Date").isNull(),
        "reason_without_refund": reason.isNotNull() & ~refund,
        "refund_without_reason": refund & reason.isNull(),
        "amount": (amount < 0) | (~refund & (amount != 0)) | (refund & (amount == 0)),
        "age": (F.col("Delivery_person_Age") < 15) | (F.col("Delivery_person_Age") > 70),
        "rating": (F.col("Customer_Rating") < 1) | (F.col("Customer_Rating") > 5),
    }
    return F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
        lambda x: x.isNotNull(),
    )


def rule_violations(orders: DataFrame) -> DataFrame:
    """Distinct orders with an array of the rules each one breaks."""
    o = orders.select(
        "ID", "Order_Date", "Refund_Requested", "Refund_Reason", "Refund_Amount", "Delivery_person_Age", "Customer_Rating"
    ).distinct()
    return o.select("ID", broken_rules().alias("rules"))


def validate_orders(orders: DataFrame) -> DataFrame:
    """One row per (order ID as stored, rule it breaks)."""
    return rule_violations(orders).select("ID", F.explode("rules").alias("rule"))


def _checked_rows(orders: DataFrame) -> DataFrame:
    # Rules depend only on a row's own values and copies of an order are
    # identical, so they are checked before de-duplication: each row is then
    # de-duplicated in exactly one of the two branches below.
    return orders.select(*CLEAN_COLUMNS, broken_rules().alias("rules"))


def passing_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders that break no rule, all columns as stored."""
    good = _checked_rows(orders).where(F.size("rules") == 0).drop("rules")
    return distinct_rows(good, orders.count(), "ID")


def quarantined_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders that break at least one rule, with the sorted names of those rules."""
    bad = _checked_rows(orders).where(F.size("rules") > 0)
    return distinct_rows(bad.withColumn("rules", F.array_sort("rules")), orders.count(), "ID")
