"""SQL-style reports and review views on hand-built tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from refundlens.operators import customers, review, scoring
from refundlens.plans import sql_reports
from tests.builders import hand_sized_orders, order, orders_df


def test_null_city_is_a_group_in_city_impact(spark):
    rows = [order("c1", "A", city=None, refund=True, amount=100.0), order("c2", "A", city=" ", refund=False)]
    rows += [order(f"m{i}", "B", city="Metro", refund=i == 0, amount=100.0 if i == 0 else 0.0) for i in range(4)]
    got = {r["City"]: r for r in sql_reports.report_city_impact(orders_df(spark, rows)).collect()}
    assert set(got) == {None, "metro"}
    assert got["metro"]["avg_refund_amount"] == 25.0
    assert got[None]["total_orders"] == 2


def test_executive_recovery_is_exact_to_cents(spark):
    rows = [order(f"e{i}", "X", refund=i < 3, amount=100.01 if i == 0 else 0.0) for i in range(5)]
    got = sql_reports.report_executive(orders_df(spark, rows)).first()
    assert got["fraud_exposure"] == Decimal("100.01")
    assert got["potential_recovery"] == Decimal("50.01")
    assert got["avg_fraud_rate"] == 60.0


def test_executive_with_no_flagged_customer(spark):
    got = sql_reports.report_executive(orders_df(spark, [order("z1", "Z")])).first()
    assert got["high_risk_accounts"] == 0 and got["fraud_exposure"] is None and got["avg_fraud_rate"] is None


def test_repeated_reasons_lists_null_reason_last(spark):
    rows = [order(f"r{i}", "R", refund=True, reason=[None, "Wrong Item", "Wrong Item"][i % 3]) for i in range(6)]
    got = [(r["Refund_Reason"], r["reason_count"], r["reason_percentage"]) for r in sql_reports.report_repeated_reasons(orders_df(spark, rows)).collect()]
    assert got == [("Wrong Item", 4, 66.67), (None, 2, 33.33)]


def test_review_filters(spark):
    risk = scoring.customer_risk_table(hand_sized_orders(spark))
    assert review.review_queue(risk).count() == 3
    assert review.review_queue(risk, cities=[]).count() == 0
    assert review.review_queue(risk, tiers=["High"]).count() == 1
    assert review.review_queue(risk, start="2024-02-09", end="2024-02-09").count() == 2
    assert review.review_queue(risk, start="2024-02-10", end=None).count() == 3
    kpis = review.suspect_kpis(review.review_queue(risk, cities=[])).first()
    assert (kpis["accounts"], kpis["refund_exposure"], kpis["avg_score"], kpis["high_accounts"]) == (0, Decimal("0.00"), None, 0)


def test_filters_never_change_scores(spark):
    risk = scoring.customer_risk_table(hand_sized_orders(spark))
    full = {r["Customer_ID"]: r["Fraud_Risk_Score"] for r in risk.collect()}
    part = {r["Customer_ID"]: r["Fraud_Risk_Score"] for r in review.review_queue(risk, tiers=["Low", "Medium"]).collect()}
    assert part and all(full[c] == s for c, s in part.items())


def test_customer_without_city_stays_in_risk_table_but_not_queue(spark):
    rows = [order(f"n{i}", "N", day=i + 1, refund=True, reason="Wrong Item", city=None) for i in range(5)]
    risk = scoring.customer_risk_table(orders_df(spark, rows))
    assert risk.count() == 1 and risk.first()["City"] is None
    assert review.review_queue(risk).count() == 0


def test_explain_flags_four_rows_per_suspect(spark):
    risk = scoring.customer_risk_table(hand_sized_orders(spark))
    rows = review.explain_flags(risk, "F").collect()
    assert [(r["Signal"], r["Weight"]) for r in rows] == [
        ("Refund rate (%)", "40%"),
        ("Reason repetition rate (%)", "30%"),
        ("Refunds per day", "20%"),
        ("Avg refund-reason length (chars)", "10%"),
    ]
    assert [r["Value"] for r in rows] == [71.43, 80.0, 0.1562, 15.6]
    assert review.explain_flags(risk, "G").count() == 0


def test_top_k_ties_keep_smaller_id(spark):
    rows = [order(f"{c}{i}", c, day=i + 1, refund=True, reason="Wrong Item") for c in ("T2", "T1") for i in range(5)]
    risk = scoring.customer_risk_table(orders_df(spark, rows))
    assert [r["Customer_ID"] for r in review.top_suspects(risk, 1).collect()] == ["T1"]


def test_rate_tier_counts_add_up(spark):
    df = hand_sized_orders(spark)
    counts = {(r["population"], r["Risk_Tier"]): r["customers"] for r in customers.rate_tier_counts(df).collect()}
    assert sum(v for (p, _), v in counts.items() if p == "all") == 7
    assert counts[("active", "High Risk")] == 3


def test_signal_summary_quartiles_interpolate(spark):
    df = spark.createDataFrame([(float(v),) * 5 for v in (1, 2, 3, 4)], ", ".join(f"{c} double" for c in review.SUMMARY_SIGNALS))
    got = review.signal_summary(df).where("signal = 'Refund_Rate'").first()
    assert (got["p25"], got["p50"], got["p75"]) == (1.75, 2.5, 3.25)
