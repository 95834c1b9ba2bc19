"""Flagged customers and restaurants that are tied together by refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.functions.expressions import MONEY, money_sum, percent
from refundlens.operators.components import connected_components
from refundlens.operators.customers import flagged_customers
from refundlens.session import written
from refundlens.sources.tables import distinct_orders


def refunds_by_pair(orders: DataFrame) -> DataFrame:
    """Refunds and refunded money per restaurant and customer, with whether the customer is flagged."""
    refunds = distinct_orders(orders.where("Refund_Requested"), "Customer_ID", "Restaurant_ID", "Refund_Amount")
    pairs = refunds.groupBy("Restaurant_ID", "Customer_ID").agg(F.count(F.lit(1)).alias("refunds"), money_sum("Refund_Amount").alias("amount"))
    flagged = flagged_customers(orders).select("Customer_ID", F.lit(True).alias("flagged"))
    return pairs.join(flagged, "Customer_ID", "left").withColumn("flagged", F.coalesce("flagged", F.lit(False)))


def collusion_rings(orders: DataFrame, min_refunds: int = 2) -> DataFrame:
    """Groups of flagged customers and restaurants that repeated refunds connect.

    A flagged customer is linked with every restaurant that refunded them at
    least min_refunds times. Returns each linked customer and restaurant with
    its group (named by the group's smallest Customer_ID), its number of links
    and the money refunded over them.
    """
    links = written(refunds_by_pair(orders).where(F.col("flagged") & (F.col("refunds") >= min_refunds)))
    # The prefixes keep both kinds of id apart, and every customer before every restaurant.
    customer, restaurant = F.concat(F.lit("c"), "Customer_ID"), F.concat(F.lit("r"), "Restaurant_ID")
    groups = connected_components(links.select(customer.alias("a"), restaurant.alias("b")))
    ends = F.explode(F.array(customer, restaurant)).alias("node")
    members = links.select(ends, "amount").groupBy("node").agg(F.count(F.lit(1)).alias("links"), F.sum("amount").cast(MONEY).alias("refund_amount"))
    return members.join(groups.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left").select(
        F.when(F.col("node").startswith("c"), "customer").otherwise("restaurant").alias("member_type"),
        F.substring("node", 2, 1 << 30).alias("member_id"),
        F.substring(F.coalesce("component", "node"), 2, 1 << 30).alias("group_id"),
        "links",
        "refund_amount",
    )


def flagged_restaurant_concentration(orders: DataFrame) -> DataFrame:
    """Restaurants with more than half of their refunds from flagged customers.

    The customer with the most refunds there comes with them; of several the
    one with the smallest id.
    """
    suspect = F.col("flagged")
    most = F.min(F.when(suspect, F.struct((-F.col("refunds")).alias("less"), F.col("Customer_ID").alias("customer"))))
    per = refunds_by_pair(orders).groupBy("Restaurant_ID").agg(
        F.sum("refunds").alias("refunds"),
        F.coalesce(F.sum(F.when(suspect, F.col("refunds"))), F.lit(0)).alias("flagged_refunds"),
        F.count_if(suspect).alias("flagged_customers"),
        F.sum(F.when(suspect, F.col("amount"))).cast(MONEY).alias("flagged_refund_amount"),
        most.alias("top"),
    )
    return per.where("2 * flagged_refunds > refunds").select(
        "Restaurant_ID",
        "refunds",
        "flagged_refunds",
        percent("flagged_refunds", "refunds").alias("flagged_share"),
        "flagged_customers",
        "flagged_refund_amount",
        F.col("top.customer").alias("top_customer"),
        (-F.col("top.less")).alias("top_customer_refunds"),
    )
