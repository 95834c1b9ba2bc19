"""Cohorts of refunding customers and how long they stay flagged.

A customer's cohort is the calendar month of their first refund. At the end
of every month the flag rule (enough orders, rounded refund rate above the
cut) is applied to the customer's orders so far; the report counts, per
cohort and later month, how many of the cohort are flagged then. This shows
whether abusers keep abusing or drop below the threshold once caught.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.config import DEFAULT_RISK, RiskConfig
from refundlens.functions.expressions import parse_dayfirst, percent, round_even
from refundlens.operators.customers import rounded_flag
from refundlens.sources.tables import distinct_orders


def monthly_flag_changes(orders: DataFrame, config: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """One row per (customer, month with orders): cohort month and flag change.

    Cumulative orders and refunds run over a customer's active months only,
    a window bounded by the calendar (a very active customer has at most one
    row per month). `change` is +1 when the customer becomes flagged that
    month, -1 when they stop being flagged and 0 otherwise. Orders without a
    customer or a readable date are left out; customers who never asked for
    a refund have no cohort and are dropped.
    """
    o = distinct_orders(orders, "Customer_ID", "Order_Date", "Refund_Requested")
    monthly = (
        o.select(
            "Customer_ID",
            F.trunc(parse_dayfirst("Order_Date"), "month").alias("month"),
            F.coalesce(F.col("Refund_Requested"), F.lit(False)).alias("refund"),
        )
        .where(F.col("Customer_ID").isNotNull() & F.col("month").isNotNull())
        .groupBy("Customer_ID", "month")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("refund")).alias("k"))
    )
    history = Window.partitionBy("Customer_ID").orderBy("month")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = monthly.select(
        "Customer_ID",
        "month",
        F.sum("n").over(so_far).alias("Total_Orders"),
        F.sum("k").over(so_far).alias("Total_Refunds"),
        F.min(F.when(F.col("k") > 0, F.col("month"))).over(Window.partitionBy("Customer_ID")).alias("cohort_month"),
    ).withColumn("Refund_Rate", round_even(percent("Total_Refunds", "Total_Orders"), 2))
    flagged = cum.withColumn(
        "flagged", rounded_flag(min_orders=config.min_orders, min_rate=config.min_rate).cast("int")
    )
    return flagged.where(F.col("cohort_month").isNotNull()).select(
        "Customer_ID",
        "cohort_month",
        "month",
        (F.col("flagged") - F.coalesce(F.lag("flagged").over(history), F.lit(0))).alias("change"),
    )


def repeat_offender_cohorts(orders: DataFrame, config: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """Per cohort month and each month from it to the last month with orders.

    cohort_customers is the number of customers whose first refund fell in
    the cohort month; flagged_customers how many of them are flagged by
    their orders up to the end of the month; flagged_share that number as a
    percentage of the cohort. Flag changes and cohort entries are summed per
    (cohort, month) in one aggregation. A calendar of (cohort, month) pairs,
    made from the first and last order month (a table bounded by the number
    of months), is joined to it, and cohort sizes and flagged counts come
    from windows over each cohort's months. The customer pipeline is thus
    evaluated once, and no customer is paired with months it has no orders in.
    """
    per = monthly_flag_changes(orders, config).groupBy("cohort_month", "month").agg(
        F.sum("change").alias("change"),
        F.count_if(F.col("month") == F.col("cohort_month")).alias("joined"),
    )
    # Minimum and maximum are the same with or without copies of an order: no de-duplication needed.
    order_month = F.trunc(parse_dayfirst("Order_Date"), "month")
    bounds = orders.agg(F.min(order_month).alias("first_month"), F.max(order_month).alias("last_month"))
    one_month = F.expr("INTERVAL 1 MONTH")
    calendar = bounds.select(
        F.explode(F.sequence("first_month", "last_month", one_month)).alias("cohort_month"), "last_month"
    ).select("cohort_month", F.explode(F.sequence("cohort_month", "last_month", one_month)).alias("month"))
    cohort = Window.partitionBy("cohort_month")
    running = cohort.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = calendar.join(per, ["cohort_month", "month"], "left").select(
        "cohort_month",
        "month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since_cohort"),
        F.sum(F.coalesce(F.col("joined"), F.lit(0))).over(cohort).cast("long").alias("cohort_customers"),
        F.sum(F.coalesce(F.col("change"), F.lit(0))).over(running).cast("long").alias("flagged_customers"),
    )
    return counted.where(F.col("cohort_customers") > 0).withColumn(
        "flagged_share", percent("flagged_customers", "cohort_customers")
    )
