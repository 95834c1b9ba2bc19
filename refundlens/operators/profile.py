"""One investigator row per customer joining orders, refund requests and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.operators.customers import customer_stats
from refundlens.operators.requests import customer_request_stats
from refundlens.operators.reviews import latest_review_decision


def customer_refund_profile(orders: DataFrame, events: DataFrame, reviews: DataFrame) -> DataFrame:
    """Order statistics, request outcomes and latest review decision per ordering customer.

    Each side is first reduced to one row per customer, so the two left joins
    are one-to-one and balanced however active a customer is.
    """
    stats = customer_stats(orders)
    req = customer_request_stats(events)
    rev = latest_review_decision(reviews).select("Customer_ID", "latest_decision")
    return (
        stats.join(req, "Customer_ID", "left")
        .join(rev, "Customer_ID", "left")
        .select(
            "Customer_ID",
            F.col("Total_Orders").alias("orders"),
            F.col("Total_Refunds").alias("refunds"),
            F.col("Refund_Rate").alias("refund_rate"),
            F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
            F.coalesce("rejected_requests", F.lit(0)).cast("long").alias("rejected_requests"),
            F.coalesce("paid_amount", F.lit(0)).cast("double").alias("paid_amount"),
            "latest_decision",
        )
    )
