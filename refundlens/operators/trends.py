"""Refund trends over time, restaurants, delivery times and cities.

Time series are first reduced to one row per day or week (per city) and
only then compared across time, so windows and self joins run over a table
whose size is bounded by the calendar, not by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.functions.expressions import (
    canonical_reason,
    city_key,
    money_sum,
    parse_dayfirst,
    percent,
)
from refundlens.sources.tables import distinct_orders


def weekly_refund_trend(orders: DataFrame) -> DataFrame:
    """Orders, refunds, rate and money per Monday-start week, with week-on-week change."""
    o = distinct_orders(orders, "Order_Date", "Refund_Requested", "Refund_Amount")
    weekly = (
        o.select(
            F.date_trunc("week", parse_dayfirst("Order_Date")).cast("date").alias("week_start"),
            "Refund_Requested",
            "Refund_Amount",
        )
        .where(F.col("week_start").isNotNull())
        .groupBy("week_start")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("Refund_Requested")).alias("refunds"),
            money_sum("Refund_Amount").alias("refund_amount"),
        )
        .withColumn("refund_rate", percent("refunds", "orders"))
    )
    prev = weekly.select(F.date_add("week_start", 7).alias("week_start"), F.col("refund_rate").alias("_prev_rate"))
    return weekly.join(prev, "week_start", "left").select(
        "week_start",
        "orders",
        "refunds",
        "refund_rate",
        "refund_amount",
        (F.col("refund_rate") - F.col("_prev_rate")).alias("rate_change"),
    )


def rolling_city_refund_rate(orders: DataFrame, days: int = 7) -> DataFrame:
    """Refund rate per city over the `days` days ending on each day the city has orders.

    Orders are reduced to (city, day) counts first; the range window then
    runs over at most one row per calendar day of a city.
    """
    o = distinct_orders(orders, "City", "Order_Date", "Refund_Requested")
    daily = (
        o.select(city_key("City").alias("City"), parse_dayfirst("Order_Date").alias("day"), "Refund_Requested")
        .where(F.col("City").isNotNull() & F.col("day").isNotNull())
        .groupBy("City", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("Refund_Requested")).alias("k"))
    )
    w = Window.partitionBy("City").orderBy(F.unix_date("day")).rangeBetween(-(days - 1), 0)
    rolled = daily.select(
        "City", "day", F.sum("n").over(w).alias("orders_7d"), F.sum("k").over(w).alias("refunds_7d")
    )
    return rolled.withColumn("refund_rate_7d", percent("refunds_7d", "orders_7d"))


def restaurant_refund_rates(orders: DataFrame, min_orders: int = 20) -> DataFrame:
    """Orders, refunds, rate, money and commonest refund reason per restaurant.

    Orders are rolled up by (restaurant, reason) first; the commonest reason
    is then picked among at most seven rows per restaurant, ties going to the
    alphabetically first label.
    """
    o = distinct_orders(orders, "Restaurant_ID", "Refund_Requested", "Refund_Amount", "Refund_Reason")
    by_reason = o.groupBy("Restaurant_ID", canonical_reason("Refund_Reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("Refund_Requested")).alias("k"),
        money_sum("Refund_Amount").alias("amount"),
        F.count_if(F.col("Refund_Requested") & F.col("Refund_Reason").isNotNull()).alias("kr"),
    )
    counted = F.col("reason").isNotNull() & (F.col("kr") > 0)
    per = by_reason.groupBy("Restaurant_ID").agg(
        F.sum("n").alias("orders"),
        F.sum("k").alias("refunds"),
        F.sum("amount").cast("decimal(18,2)").alias("refund_amount"),
        F.min_by(F.col("reason"), F.when(counted, F.struct((-F.col("kr")).alias("c"), F.col("reason").alias("r")))).alias(
            "top_reason"
        ),
    )
    return per.where(F.col("orders") >= F.lit(min_orders)).select(
        "Restaurant_ID",
        "orders",
        "refunds",
        percent("refunds", "orders").alias("refund_rate"),
        "refund_amount",
        "top_reason",
    )


def refund_rate_by_delivery_time(orders: DataFrame, band_minutes: int = 10) -> DataFrame:
    """Refund rate, late-delivery share of refunds and mean rating per delivery-time band."""
    o = distinct_orders(orders, "Time_taken_min", "Refund_Requested", "Refund_Reason", "Customer_Rating")
    late = F.col("Refund_Requested") & (F.lower(F.trim("Refund_Reason")) == "late delivery")
    per = (
        o.select(
            (F.floor(F.col("Time_taken_min") / F.lit(band_minutes)) * F.lit(band_minutes)).cast("long").alias(
                "band_start_min"
            ),
            "Refund_Requested",
            F.coalesce(late, F.lit(False)).alias("late"),
            "Customer_Rating",
        )
        .where(F.col("band_start_min").isNotNull())
        .groupBy("band_start_min")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("Refund_Requested")).alias("refunds"),
            F.count_if(F.col("late")).alias("late_refunds"),
            F.avg("Customer_Rating").alias("avg_rating"),
        )
    )
    return per.select(
        "band_start_min",
        "orders",
        "refunds",
        percent("refunds", "orders").alias("refund_rate"),
        F.when(F.col("refunds") > 0, percent("late_refunds", "refunds")).alias("late_delivery_share"),
        "avg_rating",
    )


def approx_distinct_customers_by_city(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per city (null city kept).

    The sketch is merged across tasks, so the cost does not grow with the
    number of distinct customers; copies of rows never change it.
    """
    return orders.groupBy(city_key("City").alias("City")).agg(
        F.approx_count_distinct("Customer_ID", rsd).cast("double").alias("customers_estimate")
    )


def approx_refund_amount_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of refund amounts per reason.

    percentile_approx returns actual amounts whose rank error is at most
    1/accuracy of the group size; its sketch has bounded size per group.
    """
    o = distinct_orders(orders, "Refund_Requested", "Refund_Amount", "Refund_Reason")
    refunds = o.select(canonical_reason("Refund_Reason").alias("Refund_Reason"), "Refund_Amount", "Refund_Requested").where(
        F.col("Refund_Requested") & F.col("Refund_Reason").isNotNull()
    )
    q = refunds.groupBy("Refund_Reason").agg(
        F.count(F.lit(1)).alias("refunds"),
        F.percentile_approx("Refund_Amount", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "Refund_Reason",
        "refunds",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def refund_reason_trend(orders: DataFrame) -> DataFrame:
    """Refunds per Monday-start week and canonical reason, with the week-on-week change.

    Shows which reasons drive a rise in refunds. Refunds whose reason is not
    one of the six labels form their own group (null reason), so the shares
    of a week add up to 100. previous_week_refunds is the same reason's count
    in the week before: 0 when that week had refunds but none for the reason,
    null when it had no refunds at all. Everything after the first grouping
    runs on one row per (week, reason).
    """
    o = distinct_orders(orders, "Order_Date", "Refund_Requested", "Refund_Amount", "Refund_Reason")
    per = (
        o.where(F.col("Refund_Requested"))
        .select(
            F.date_trunc("week", parse_dayfirst("Order_Date")).cast("date").alias("week_start"),
            canonical_reason("Refund_Reason").alias("Refund_Reason"),
            "Refund_Amount",
        )
        .where(F.col("week_start").isNotNull())
        .groupBy("week_start", "Refund_Reason")
        .agg(F.count(F.lit(1)).alias("refunds"), money_sum("Refund_Amount").alias("refund_amount"))
    )
    weeks = per.groupBy("week_start").agg(F.sum("refunds").alias("week_refunds"))
    cur = per.join(weeks, "week_start").alias("c")
    prev = per.select(
        F.date_add("week_start", 7).alias("week_start"), "Refund_Reason", F.col("refunds").alias("prev_refunds")
    ).alias("p")
    had_prev = weeks.select(F.date_add("week_start", 7).alias("week_start"), F.lit(True).alias("had_prev")).alias("h")
    joined = cur.join(
        prev,
        (F.col("c.week_start") == F.col("p.week_start")) & F.col("c.Refund_Reason").eqNullSafe(F.col("p.Refund_Reason")),
        "left",
    ).join(had_prev, F.col("c.week_start") == F.col("h.week_start"), "left")
    previous = F.when(F.col("h.had_prev"), F.coalesce(F.col("p.prev_refunds"), F.lit(0)))
    return joined.select(
        F.col("c.week_start").alias("week_start"),
        F.col("c.Refund_Reason").alias("Refund_Reason"),
        F.col("c.refunds").alias("refunds"),
        F.col("c.refund_amount").alias("refund_amount"),
        percent(F.col("c.refunds"), F.col("c.week_refunds")).alias("share_of_week"),
        previous.cast("long").alias("previous_week_refunds"),
        (F.col("c.refunds") - previous).cast("long").alias("refunds_change"),
    )
