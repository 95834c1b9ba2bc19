"""Synthetic refund labels for an unlabelled order table.

Adds a customer to every order, a hidden risk segment to every customer,
and a refund flag, reason and amount to every order, following the segment
distributions in LabelConfig. Every draw is a hash of (seed, purpose, key),
so labels are the same however the table is partitioned or ordered, and no
customer table or join is needed: a customer's segment is recomputed from
its id wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refundlens.config import ABUSER_REASONS, DEFAULT_LABELS, NORMAL_REASONS, LabelConfig
from refundlens.functions.expressions import customer_id, round_even, uniform


def customer_dimension(spark, config: LabelConfig = DEFAULT_LABELS) -> DataFrame:
    """Customer ids CUST00001 to CUST<n>."""
    return spark.range(1, config.customers + 1).select(customer_id("id").alias("Customer_ID"))


def assign_customers(orders: DataFrame, config: LabelConfig = DEFAULT_LABELS, key: str = "ID") -> DataFrame:
    """Gives each order a customer drawn uniformly, with replacement."""
    n = config.customers
    draw = F.floor(uniform(config.seed, "customer", key) * F.lit(n)).cast("long") + 1
    return orders.withColumn("Customer_ID", customer_id(draw))


def segment_of(config: LabelConfig = DEFAULT_LABELS):
    """Hidden segment of a customer from one draw keyed by Customer_ID."""
    u = uniform(config.seed, "segment", "Customer_ID")
    expr = None
    cumulative = 0.0
    for name, share, *_ in config.segments:
        cumulative += share
        cond = u < F.lit(cumulative)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(config.segments[-1][0]))


def _by_segment(config: LabelConfig, index: int):
    seg = F.col("Segment")
    expr = None
    for row in config.segments:
        cond = seg == F.lit(row[0])
        expr = F.when(cond, F.lit(row[index])) if expr is None else expr.when(cond, F.lit(row[index]))
    return expr


def label_refunds(orders: DataFrame, config: LabelConfig = DEFAULT_LABELS, key: str = "ID") -> DataFrame:
    """Refund flag, reason and amount per order from its customer's segment."""
    seg = orders.withColumn("Segment", segment_of(config))
    requested = uniform(config.seed, "request", key) < _by_segment(config, 2)
    pick = (F.floor(uniform(config.seed, "reason", key) * F.lit(5)) + 1).cast("int")
    abuser = F.element_at(F.array(*[F.lit(r) for r in ABUSER_REASONS]), pick)
    normal = F.element_at(F.array(*[F.lit(r) for r in NORMAL_REASONS]), pick)
    reason = F.when(F.col("Segment") == "High", abuser).otherwise(normal)
    lo, hi = _by_segment(config, 3), _by_segment(config, 4)
    amount = round_even(lo + (hi - lo) * uniform(config.seed, "amount", key), 2)
    return seg.withColumns(
        {
            "Refund_Requested": requested,
            "Refund_Reason": F.when(requested, reason),
            "Refund_Amount": F.when(requested, amount).otherwise(F.lit(0.0)),
        }
    )


def synthesize_refund_labels(orders: DataFrame, config: LabelConfig = DEFAULT_LABELS, keep_segment: bool = False) -> DataFrame:
    """All input rows and columns plus Customer_ID and refund labels; the segment stays hidden."""
    out = label_refunds(assign_customers(orders, config), config)
    return out if keep_segment else out.drop("Segment")
