"""The risk table as of the end of every month, its changes and how well it predicts.

Orders are scanned once and reduced to one cell per customer, month and
refund reason. Each cell counts towards its own and every later month, so a
month's table sees exactly the orders up to its end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refundlens.config import DEFAULT_RISK, RiskConfig
from refundlens.functions.expressions import MONEY, money_sum, parse_dayfirst, percent, round_even, score_tier
from refundlens.operators.customers import rounded_flag
from refundlens.operators.scoring import weighted_score
from refundlens.operators.signals import canonical_orders, combined_reasons, reason_cells, with_signals
from refundlens.session import written
from refundlens.sources.tables import distinct_cases, distinct_orders


def _month(day: Column) -> Column:
    return F.trunc(day, "month")


def monthly_rollups(orders: DataFrame) -> DataFrame:
    """(month, customer and the raw ingredients of the signals) for every month since the customer's first order."""
    dated = orders.withColumn("Order_Date", F.date_format(parse_dayfirst("Order_Date", strict=True), "dd-MM-yyyy"))
    cells = written(reason_cells(canonical_orders(dated).withColumn("own_month", _month(F.col("Order_Day"))), "own_month"))
    last = cells.agg(F.max("own_month").alias("last_month"))  # one row
    months = F.explode(F.sequence("own_month", "last_month", F.expr("interval 1 month"))).alias("month")
    return combined_reasons(cells.crossJoin(F.broadcast(last)).select("*", months), "month")


def monthly_risk(rollups: DataFrame, config: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """(month, Customer_ID, Fraud_Risk_Score, Risk_Tier) of the customers flagged by the end of each month."""
    names = [c for c, _ in config.weights]
    rated = rollups.withColumn("Refund_Rate", round_even(percent("Total_Refunds", "Total_Orders"), 2))
    flagged = with_signals(rated.where(rounded_flag(min_orders=config.min_orders, min_rate=config.min_rate)))
    flagged = written(flagged.fillna(0, subset=names).select("month", "Customer_ID", *[F.col(c).cast("double").alias(c) for c in names]))
    bounds = flagged.groupBy("month").agg(*[f(c).alias(f"{end}_{c}") for c in names for end, f in (("low", F.min), ("high", F.max))])
    scaled = {}
    for c in names:
        width = F.col(f"high_{c}") - F.col(f"low_{c}")
        scale = F.lit(100.0) / F.when(width == 0, 1.0).otherwise(width)
        scaled[f"Scaled_{c}"] = F.col(c) * scale + (F.lit(0.0) - F.col(f"low_{c}") * scale)
    score = weighted_score(config.weights).alias("Fraud_Risk_Score")
    scored = flagged.join(bounds, "month").withColumns(scaled).select("month", "Customer_ID", score)
    return scored.withColumn("Risk_Tier", score_tier("Fraud_Risk_Score", config.score_tiers))


def monthly_watchlist_changes(orders: DataFrame, config: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """Customers on each month's list or the previous one, with both scores and what changed."""
    rollups = written(monthly_rollups(orders))
    listed = written(monthly_risk(rollups, config))
    last = rollups.agg(F.max("month").alias("last"))  # one row
    previous = listed.crossJoin(F.broadcast(last)).where("month < last").select(
        F.add_months("month", 1).alias("month"), "Customer_ID", F.col("Fraud_Risk_Score").alias("previous_score"), F.col("Risk_Tier").alias("previous_tier")
    )
    place = lambda tier: F.array_position(F.array(*[F.lit(t) for t, _, _ in config.score_tiers]), F.col(tier))
    step = place("Risk_Tier") - place("previous_tier")
    change = (
        F.when(F.col("previous_score").isNull(), "entered")
        .when(F.col("Fraud_Risk_Score").isNull(), "left")
        .when(step > 0, "rose")
        .when(step < 0, "fell")
        .otherwise("same")
    )
    return listed.join(previous, ["month", "Customer_ID"], "full").select(
        "month", "Customer_ID", "Fraud_Risk_Score", "Risk_Tier", "previous_score", "previous_tier", change.alias("change")
    )


def risk_score_backtest(orders: DataFrame, reviews: DataFrame, config: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """Per month and risk group: the customers' orders and refunds in the next month, and later abuse decisions."""
    rollups = written(monthly_rollups(orders))
    risk = monthly_risk(rollups, config).select("month", "Customer_ID", "Risk_Tier")
    groups = rollups.select("month", "Customer_ID").join(risk, ["month", "Customer_ID"], "left")
    o = distinct_orders(orders, "Customer_ID", "Order_Date", "Refund_Requested", "Refund_Amount")
    following = o.groupBy("Customer_ID", F.add_months(_month(parse_dayfirst("Order_Date")), -1).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("Refund_Requested").alias("refunds"),
        money_sum(F.when(F.col("Refund_Requested"), F.col("Refund_Amount"))).alias("amount"),
    )
    decided = distinct_cases(reviews, "Customer_ID", "opened_at", "decided_at", "decision").where("decided_at is not null")
    opened = lambda *decisions: F.max(F.when(F.col("decision").isin(*decisions), _month(F.col("opened_at"))))
    cases = decided.groupBy("Customer_ID").agg(
        opened("confirmed_abuse", "cleared").alias("reviewed"), opened("confirmed_abuse").alias("confirmed")
    )
    last = rollups.agg(F.max("month").alias("last"))  # one row
    return (
        groups.crossJoin(F.broadcast(last))
        .where("month < last")
        .join(following, ["month", "Customer_ID"], "left")
        .join(cases, "Customer_ID", "left")
        .groupBy("month", F.coalesce("Risk_Tier", F.lit("Unflagged")).alias("risk_group"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.coalesce(F.sum("orders"), F.lit(0)).alias("next_orders"),
            F.coalesce(F.sum("refunds"), F.lit(0)).alias("next_refunds"),
            F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("next_refund_amount"),
            F.count_if(F.col("reviewed") > F.col("month")).alias("reviewed_later"),
            F.count_if(F.col("confirmed") > F.col("month")).alias("confirmed_later"),
        )
        .select(
            "month", "risk_group", "customers", "next_orders", "next_refunds", "next_refund_amount",
            percent("next_refunds", "next_orders").alias("next_refund_rate"), "reviewed_later", "confirmed_later",
        )
    )


def review_candidates(orders: DataFrame, reviews: DataFrame, risk: DataFrame) -> DataFrame:
    """Customers of the risk table without an open case who had refunds after the day of their latest decision."""
    cases = distinct_cases(reviews, "Customer_ID", "decided_at", "decision")
    latest = F.when(F.col("decided_at").isNotNull(), F.struct("decided_at", "case_id"))
    status = cases.groupBy("Customer_ID").agg(
        F.count_if(F.col("decided_at").isNull()).alias("open_cases"),
        F.count("decided_at").alias("decided_cases"),
        F.max_by("decision", latest).alias("latest_decision"),
        F.to_date(F.max("decided_at")).alias("decided_on"),
    )
    suspects = risk.select("Customer_ID", "Fraud_Risk_Score", "Risk_Tier").join(status, "Customer_ID", "left").where("coalesce(open_cases, 0) = 0")
    refunds = distinct_orders(orders.where("Refund_Requested"), "Customer_ID", "Order_Date", "Refund_Amount")
    return (
        refunds.withColumn("day", parse_dayfirst("Order_Date", strict=True))
        .join(suspects, "Customer_ID")
        .where("decided_on is null or day > decided_on")
        .groupBy("Customer_ID", "Fraud_Risk_Score", "Risk_Tier", F.coalesce("decided_cases", F.lit(0)).alias("decided_cases"), "latest_decision")
        .agg(F.count(F.lit(1)).alias("new_refunds"), money_sum("Refund_Amount").alias("new_refund_amount"))
        .orderBy(F.desc("Fraud_Risk_Score"), "Customer_ID")
    )
