"""Profiles and headline statistics of the order table.

Table-wide figures are single aggregations (partial per task, one final
row); breakdowns by reason or city are small grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.functions.expressions import (
    MONEY,
    canonical_reason,
    city_key,
    money_sum,
    percent,
    round_even,
)
from refundlens.sources.tables import distinct_orders


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: its Spark type, how many rows are null, total rows.

    All columns are counted in one pass, then unpivoted.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").alias("nulls"),
                F.col("__rows").alias("rows"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.inline(rows))


def table_profile(orders: DataFrame) -> DataFrame:
    """Rows, distinct order IDs, repeated rows and the number of columns."""
    n_cols = len(orders.columns)
    return orders.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ID").alias("distinct_orders")
    ).select(
        "rows",
        "distinct_orders",
        (F.col("rows") - F.col("distinct_orders")).alias("repeated_rows"),
        F.lit(n_cols).cast("long").alias("columns"),
    )


def refund_summary(orders: DataFrame) -> DataFrame:
    """Orders, refunds, mean refund flag in percent (unrounded), refunded money."""
    o = distinct_orders(orders, "Refund_Requested", "Refund_Amount")
    return o.agg(
        F.count(F.lit(1)).alias("Total_Orders"),
        F.count_if(F.col("Refund_Requested")).alias("Total_Refunds"),
        (F.avg(F.col("Refund_Requested").cast("int")) * F.lit(100.0)).alias("Refund_Rate"),
        F.coalesce(money_sum("Refund_Amount"), F.lit(0).cast(MONEY)).alias("Total_Refund_Amount"),
    )


def distinct_customers(orders: DataFrame) -> DataFrame:
    """Exact number of distinct non-null Customer_ID values."""
    return orders.agg(F.count_distinct("Customer_ID").alias("customers"))


def reason_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders per canonical reason, most common first."""
    o = distinct_orders(orders, "Refund_Reason")
    return (
        o.select(canonical_reason("Refund_Reason").alias("Refund_Reason"))
        .where(F.col("Refund_Reason").isNotNull())
        .groupBy("Refund_Reason")
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy(F.col("Count").desc(), F.col("Refund_Reason").asc())
    )


def city_refund_rates(orders: DataFrame) -> DataFrame:
    """Refunds, rounded refund rate and orders per city; orders without a city left out."""
    o = distinct_orders(orders, "City", "Refund_Requested")
    per = (
        o.select(city_key("City").alias("City"), "Refund_Requested")
        .where(F.col("City").isNotNull())
        .groupBy("City")
        .agg(
            F.count_if(F.col("Refund_Requested")).alias("Total_Refunds"),
            F.count(F.lit(1)).alias("Total_Orders"),
        )
    )
    return per.select(
        "City",
        "Total_Refunds",
        round_even(percent("Total_Refunds", "Total_Orders"), 2).alias("Refund_Rate"),
        "Total_Orders",
    ).orderBy(F.col("Refund_Rate").desc(), F.col("City").asc())


def courier_field_imputation(orders: DataFrame) -> DataFrame:
    """Fill values of the two courier columns and how many orders each fills."""
    o = distinct_orders(orders, "Delivery_person_Age", "multiple_deliveries")
    agg = o.agg(
        F.median("Delivery_person_Age").alias("age_median"),
        F.count_if(F.col("Delivery_person_Age").isNull()).alias("age_nulls"),
        F.count_if(F.col("multiple_deliveries").isNull()).alias("md_nulls"),
    )
    rows = F.array(
        F.struct(
            F.lit("Delivery_person_Age").alias("column"),
            F.col("age_median").cast("long").alias("fill_value"),
            F.col("age_nulls").alias("filled_rows"),
        ),
        F.struct(
            F.lit("multiple_deliveries").alias("column"),
            F.lit(0).cast("long").alias("fill_value"),
            F.col("md_nulls").alias("filled_rows"),
        ),
    )
    return agg.select(F.inline(rows))
