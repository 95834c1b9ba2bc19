"""Weekly refunds per reason and flagged-customer cohorts on built order rows."""

from __future__ import annotations

import datetime as dt

from refundlens.operators import cohorts, trends
from tests.builders import order, orders_df


def _week(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=7 * (n - 1))


def test_refund_reason_trend(spark):
    rows = [
        order("w1", "A", 1, True, "Wrong Item"),
        order("w1", "A", 1, True, "Wrong Item"),  # an exact copy counts once
        order("w2", "B", 2, True, "Wrong Item"),
        order("w3", "B", 3, True, " late delivery "),
        order("w4", "C", 4, True, "no such reason"),
        order("w5", "C", 5),
        order("w6", "A", 9, True, "Wrong Item"),
        order("w7", "A", 16),
        order("w8", "A", 23, True, "Late Delivery"),
        order("w9", "A", "31-02-2024", True, "Wrong Item"),
    ]
    got = {
        (r["week_start"], r["Refund_Reason"]): (
            r["refunds"],
            float(r["refund_amount"]),
            r["share_of_week"],
            r["previous_week_refunds"],
            r["refunds_change"],
        )
        for r in trends.refund_reason_trend(orders_df(spark, rows)).collect()
    }
    assert got == {
        (_week(1), "Wrong Item"): (2, 200.0, 50.0, None, None),
        (_week(1), "Late Delivery"): (1, 100.0, 25.0, None, None),
        (_week(1), None): (1, 100.0, 25.0, None, None),
        (_week(2), "Wrong Item"): (1, 100.0, 100.0, 2, -1),
        (_week(4), "Late Delivery"): (1, 100.0, 100.0, None, None),
    }


def _month(m):
    return dt.date(2024, m, 1)


def test_repeat_offender_cohorts(spark):
    rows = []
    # P: flagged in January (3 of 5 refunded), no orders in February, diluted in March.
    rows += [order(f"p{i}", "P", 2 + i, i < 3, "Wrong Item" if i < 3 else None) for i in range(5)]
    rows += [order(f"p{i}", "P", 61 + i) for i in range(5, 15)]
    rows.append(order("p_bad", "P", "31-02-2024", True, "Wrong Item"))  # unreadable date
    # Q: first refund in February; 2 of 5 orders refunded by then.
    rows.append(order("q0", "Q", 5))
    rows += [order(f"q{i}", "Q", 33 + i, i < 3, "Missing Item" if i < 3 else None) for i in range(1, 5)]
    rows.append(order("q1", "Q", 34, True, "Missing Item"))  # an exact copy counts once
    # R never asks for a refund; its April order extends the calendar.
    rows += [order(f"r{i}", "R", 3) for i in range(6)] + [order("r6", "R", 100)]
    # S refunds once in January but never has enough orders.
    rows += [order("s0", "S", 4, True, "Poor Quality"), order("s1", "S", 6)]
    rows.append(order("n0", None, 7, True, "Wrong Item"))
    got = {
        (r["cohort_month"], r["month"]): (
            r["months_since_cohort"],
            r["cohort_customers"],
            r["flagged_customers"],
            r["flagged_share"],
        )
        for r in cohorts.repeat_offender_cohorts(orders_df(spark, rows)).collect()
    }
    assert got == {
        (_month(1), _month(1)): (0, 2, 1, 50.0),
        (_month(1), _month(2)): (1, 2, 1, 50.0),
        (_month(1), _month(3)): (2, 2, 0, 0.0),
        (_month(1), _month(4)): (3, 2, 0, 0.0),
        (_month(2), _month(2)): (0, 1, 1, 100.0),
        (_month(2), _month(3)): (1, 1, 1, 100.0),
        (_month(2), _month(4)): (2, 1, 1, 100.0),
    }
