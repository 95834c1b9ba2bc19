"""Rounding, flag rules, signals and scoring on hand-built tables."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refundlens.config import DEFAULT_RISK
from refundlens.functions.expressions import (
    canonical_reason,
    city_key,
    half_up_ratio,
    parse_dayfirst,
    round_even,
    score_tier,
)
from refundlens.operators import customers, scoring, signals
from refundlens.plans import sql_reports
from tests.builders import hand_sized_orders, order, orders_df


def one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first()["v"]


def test_round_half_even_like_numpy(spark):
    assert one(spark, round_even(F.lit(0.545), 2)) == 0.55
    assert one(spark, round_even(F.lit(0.575), 2)) == 0.57
    assert one(spark, round_even(F.lit(5 / 32), 4)) == 0.1562


def test_half_up_ratio_is_exact(spark):
    assert one(spark, half_up_ratio(F.lit(100), F.lit(32), 2)) == 3.13
    assert one(spark, half_up_ratio(F.lit(-100), F.lit(32), 2)) == -3.13
    assert one(spark, half_up_ratio(F.lit(1), F.lit(0), 2)) is None


@pytest.mark.parametrize(
    "text, expected",
    [("02-03-2022", dt.date(2022, 3, 2)), ("2-3-2022", dt.date(2022, 3, 2)), ("02/03/2022", dt.date(2022, 3, 2)), ("31-02-2022", None), (None, None)],
)
def test_dayfirst_dates(spark, text, expected):
    assert one(spark, parse_dayfirst(F.lit(text).cast("string"))) == expected


def test_strict_dayfirst_raises_on_bad_text(spark):
    with pytest.raises(Exception, match="unparseable day-first date"):
        one(spark, parse_dayfirst(F.lit("31-02-2022"), strict=True))


def test_reason_and_city_keys(spark):
    assert one(spark, canonical_reason(F.lit("  item not RECEIVED "))) == "Item Not Received"
    assert one(spark, canonical_reason(F.lit("something else"))) is None
    assert one(spark, city_key(F.lit("  METRO "))) == "metro"
    assert one(spark, city_key(F.lit("   "))) is None


def test_score_tiers_are_right_closed(spark):
    scores = [0.0, 40.0, 40.01, 70.0, 70.01, 100.0, 100.01]
    df = spark.createDataFrame([(s,) for s in scores], "s double")
    got = [r[0] for r in df.select(score_tier("s", DEFAULT_RISK.score_tiers)).collect()]
    assert got == ["Low", "Low", "Medium", "Medium", "High", "High", None]


GOLDEN = [
    (100.0, 100.0, 0.5, 17.0, 84.72),
    (40.0, 100.0, 0.037, 17.0, 44.0),
    (50.0, 100.0, 0.4286, 10.0, 43.99),
    (40.0, 50.0, 2.0, 12.5, 37.57),
    (80.0, 25.0, 0.0952, 13.5, 33.59),
    (33.33, 33.33, 0.1034, 11.67, 6.39),
]


def test_golden_scores(spark):
    cols = ["Refund_Rate", "Reason_Repetition_Rate", "Refunds_Per_Day", "Avg_Reason_Length", "expected"]
    df = spark.createDataFrame(GOLDEN, ", ".join(f"{c} double" for c in cols))
    scaled = scoring.minmax_scale(df, cols[:4])
    rows = scaled.select(scoring.weighted_score(DEFAULT_RISK.weights).alias("score"), "expected").collect()
    assert [r["score"] for r in rows] == [r["expected"] for r in rows]


def test_hand_sized_table(spark):
    risk = {r["Customer_ID"]: r for r in scoring.customer_risk_table(hand_sized_orders(spark)).collect()}
    assert set(risk) == {"A", "B", "F"}
    a, b, f = risk["A"], risk["B"], risk["F"]
    assert (a["Refund_Rate"], a["Reason_Repetition_Rate"], a["Refunds_Per_Day"], a["Avg_Reason_Length"]) == (100.0, 100.0, 1.0, 17.0)
    assert (a["Fraud_Risk_Score"], a["Risk_Tier"]) == (100.0, "High")
    assert (b["Refund_Rate"], b["Reason_Repetition_Rate"], b["Refunds_Per_Day"], b["Avg_Reason_Length"]) == (40.0, 50.0, 0.2, 11.0)
    assert (b["Fraud_Risk_Score"], b["Risk_Tier"]) == (1.04, "Low")
    assert (f["Refund_Rate"], f["Reason_Repetition_Rate"], f["Refunds_Per_Day"], f["Avg_Reason_Length"]) == (71.43, 80.0, 0.1562, 15.6)
    assert (f["Fraud_Risk_Score"], f["Risk_Tier"]) == (46.62, "Medium")
    assert f["Total_Refund_Amount"] == 500


def test_rate_tiers_of_hand_sized_table(spark):
    tiers = {r["Customer_ID"]: r["Risk_Tier"] for r in customers.with_rate_tier(customers.customer_stats(hand_sized_orders(spark))).collect()}
    assert tiers["C"] == "Medium Risk" and tiers["D"] == "High Risk" and tiers["E"] == "Low Risk" and tiers["G"] == "Low Risk"
    timeline = {r["Customer_ID"]: r for r in signals.refund_timeline(hand_sized_orders(spark)).collect()}
    assert (timeline["E"]["Days_Span"], timeline["E"]["Refunds_Per_Day"]) == (0, 1.0)
    assert "G" not in timeline


def test_rounded_and_exact_flag_rules_split(spark):
    rows = [order(f"x{i}", "Z", refund=i < 601) for i in range(2003)]
    df = orders_df(spark, rows)
    assert customers.flagged_customers(df).count() == 0
    assert sql_reports.exact_flagged(df).count() == 1
    got = customers.flag_rule_disagreements(df).first()
    assert (got["rounded_rule"], got["exact_rule"]) == (False, True)


def test_rate_rounding_differs_between_dashboard_and_sql(spark):
    df = orders_df(spark, [order(f"y{i}", "Q", refund=i == 0) for i in range(32)])
    assert customers.customer_stats(df).first()["Refund_Rate"] == 3.12
    assert sql_reports.report_overall(df).first()["refund_rate_percent"] == 3.13


def test_reason_length_rounding_only_in_report(spark):
    rows = [order(f"r{i}", "L", day=i + 1, refund=True, reason=r) for i, r in enumerate(["Item Not Received", "Item Not Received", "Wrong Item"])]
    rows += [order(f"n{i}", "L") for i in range(2)]
    df = orders_df(spark, rows)
    assert scoring.fraud_suspects(df).first()["Avg_Reason_Length"] == 14.67
    assert scoring.customer_risk_table(df).first()["Avg_Reason_Length"] == pytest.approx(44 / 3, abs=0)


def test_single_flagged_customer_scores_zero_and_none_gives_empty(spark):
    rows = [order(f"s{i}", "S", day=i + 1, refund=True, reason="Wrong Item") for i in range(5)]
    df = orders_df(spark, rows)
    assert scoring.customer_risk_table(df).first()["Fraud_Risk_Score"] == 0.0
    empty = orders_df(spark, [order("e1", "E1")])
    out = scoring.customer_risk_table(empty)
    assert out.count() == 0 and len(out.columns) == 13


def test_repetition_counts_null_reasons_in_denominator(spark):
    rows = [
        order("p1", "P", day=1, refund=True, reason="Wrong Item"),
        order("p2", "P", day=2, refund=True, reason=None),
        order("p3", "P", day=3, refund=True, reason=None),
        order("q1", "Q", day=1, refund=True, reason=None),
    ]
    got = {r[0]: r[1] for r in signals.reason_repetition(orders_df(spark, rows)).collect()}
    assert got == {"P": 33.33, "Q": 0.0}


def test_latest_city_skips_missing_and_breaks_ties_by_id(spark):
    rows = [
        order("a1", "C1", day=1, city="Metro"),
        order("a2", "C1", day=2, city=None),
        order("b1", "C2", day=5, city="Urban"),
        order("b2 ", "C2", day=5, city=" Rural "),
    ]
    got = {r["Customer_ID"]: r for r in signals.last_order_context(orders_df(spark, rows)).collect()}
    assert got["C1"]["City"] == "Metro" and got["C1"]["Last_Order_Date"] == dt.date(2024, 1, 2)
    assert got["C2"]["City"] == "Rural"


def test_repeated_rows_count_once(spark):
    rows = [order("d1", "D", refund=True, reason="Wrong Item"), order("d1", "D", refund=True, reason="Wrong Item"), order("d2", "D")]
    s = customers.customer_stats(orders_df(spark, rows)).first()
    assert (s["Total_Orders"], s["Total_Refunds"], float(s["Total_Refund_Amount"])) == (2, 1, 100.0)


def test_results_do_not_depend_on_partitioning(spark):
    df = hand_sized_orders(spark)
    a = sorted(scoring.customer_risk_table(df.repartition(1)).collect())
    b = sorted(scoring.customer_risk_table(df.repartition(7, "ID")).collect())
    assert a == b
