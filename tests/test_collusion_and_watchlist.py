"""Collusion groups, monthly risk tables and review planning on made-up orders, against plain Python."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from refundlens.operators.collusion import collusion_rings, flagged_restaurant_concentration
from refundlens.operators.components import connected_components
from refundlens.operators.scoring import customer_risk_table
from refundlens.operators.watchlist import monthly_watchlist_changes, review_candidates, risk_score_backtest
from refundlens.sources.tables import REVIEW_COLUMNS, ddl
from tests.builders import DAY1, order, orders_df


def smallest_reachable(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {x: root(x) for x in parent}


@pytest.mark.parametrize("kind", ["random", "chain", "hub"])
def test_components_equal_union_find(spark, kind):
    pick = random.Random(1)
    links = {
        "random": [(pick.randrange(300), pick.randrange(300)) for _ in range(200)],
        "chain": [(i, i + 1) for i in pick.sample(range(200), 200)],
        "hub": [(500, i) for i in range(0, 1000, 3)] + [(1, 2), (7, 7)],
    }[kind]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    wanted = smallest_reachable([(a, b) for a, b in links if a != b])
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in wanted.items() if n != c}


@pytest.fixture(scope="module")
def rows():
    pick, found = random.Random(11), []
    for i in range(900):
        customer = pick.randrange(40)
        refund = pick.random() < (0.7 if customer < 15 else 0.1)
        reason = pick.choice(["Wrong Item", "late delivery ", "Poor Quality", None]) if refund else None
        found.append(order(f"0x{i}", f"C{customer:02}", pick.randrange(1, 150), refund, reason, pick.randrange(1, 900) / 4 if refund else 0.0, Restaurant_ID=f"R{pick.randrange(30)}"))
    return found + found[:50]


@pytest.fixture(scope="module")
def orders(spark, rows):
    return orders_df(spark, rows)


def as_dicts(rows):
    names = ["ID", "Order_Date", "Customer_ID"]
    return {r[0]: dict(zip(names, r)) | {"shop": r[6], "refund": r[10], "amount": r[12]} for r in rows}.values()


def flagged(rows):
    total, refunds = Counter(o["Customer_ID"] for o in rows), Counter(o["Customer_ID"] for o in rows if o["refund"])
    return {c for c, n in total.items() if n >= 5 and round(refunds[c] / n * 100, 2) > 30}


def test_collusion_rings(orders, rows):
    every = as_dicts(rows)
    suspects, between = flagged(every), defaultdict(list)
    for o in every:
        if o["refund"] and o["Customer_ID"] in suspects:
            between[o["Customer_ID"], o["shop"]].append(o["amount"])
    for least in (2, 3, 4):
        links = {pair: sum(a) for pair, a in between.items() if len(a) >= least}
        group = smallest_reachable(links)
        wanted = {
            ("customer" if m[0] == "C" else "restaurant", m, group[m], sum(m in p for p in links), sum(a for p, a in links.items() if m in p)) for m in group
        }
        assert {(*r[:4], float(r[4])) for r in collusion_rings(orders, least).collect()} == wanted


def test_flagged_restaurant_concentration(orders, rows):
    every = as_dicts(rows)
    suspects, wanted = flagged(every), {}
    for shop in {o["shop"] for o in every}:
        refunds = [o for o in every if o["shop"] == shop and o["refund"]]
        theirs = [o for o in refunds if o["Customer_ID"] in suspects]
        if 2 * len(theirs) > len(refunds):
            top = min(Counter(o["Customer_ID"] for o in theirs).items(), key=lambda c: (-c[1], c[0]))
            wanted[shop] = (len(refunds), len(theirs), len({o["Customer_ID"] for o in theirs}), sum(o["amount"] for o in theirs), *top)
    found = flagged_restaurant_concentration(orders).collect()
    assert {r[0]: (r[1], r[2], r[4], float(r[5]), r[6], r[7]) for r in found} == wanted
    assert all(r.flagged_share == pytest.approx(100 * r.flagged_refunds / r.refunds) for r in found)


def month_ends():
    firsts = [dt.date(2024, m, 1) for m in range(1, 7)]
    return list(zip(firsts, firsts[1:]))


def test_monthly_changes_equal_scoring_each_month_alone(orders):
    dated = orders.withColumn("day", F.to_date("Order_Date", "dd-MM-yyyy"))
    lists = {}
    for first, following in month_ends():
        table = customer_risk_table(dated.where(F.col("day") < following).drop("day"))
        lists[first] = {r.Customer_ID: (r.Fraud_Risk_Score, r.Risk_Tier) for r in table.collect()}
    before, wanted = {}, set()
    tiers = ["Low", "Medium", "High"]
    for month, now in lists.items():
        for c in now.keys() | before.keys():
            change = "entered" if c not in before else "left" if c not in now else None
            if not change:
                step = tiers.index(now[c][1]) - tiers.index(before[c][1])
                change = "rose" if step > 0 else "fell" if step < 0 else "same"
            wanted.add((month, c, *now.get(c, (None, None)), *before.get(c, (None, None)), change))
        before = now
    assert set(map(tuple, monthly_watchlist_changes(orders).collect())) == wanted


def case(i, customer, opened, decided=None, decision=None):
    at = lambda day: day and dt.datetime.combine(DAY1 + dt.timedelta(days=day - 1), dt.time(15))
    return (i, customer, at(opened), at(decided), decision, "r", None)


def test_backtest_counts_what_follows(spark, orders, rows):
    cases = [case(i, f"C{i:02}", 20 + 3 * i, 30 + 3 * i if i % 4 else None, ["confirmed_abuse", "cleared", "needs_more_info"][i % 3]) for i in range(40)]
    reviews = spark.createDataFrame(cases + cases[:5], ddl(REVIEW_COLUMNS))
    every = [o | {"day": dt.datetime.strptime(o["Order_Date"], "%d-%m-%Y").date()} for o in as_dicts(rows)]
    dated = orders.withColumn("day", F.to_date("Order_Date", "dd-MM-yyyy"))
    wanted = {}
    for first, following in month_ends()[:-1]:
        tier = {r.Customer_ID: r.Risk_Tier for r in customer_risk_table(dated.where(F.col("day") < following).drop("day")).collect()}
        groups = defaultdict(set)
        for c in {o["Customer_ID"] for o in every if o["day"] < following}:
            groups[tier.get(c, "Unflagged")].add(c)
        for name, members in groups.items():
            after = [o for o in every if o["Customer_ID"] in members and o["day"].replace(day=1) == following]
            refunds = [o for o in after if o["refund"]]
            later = [c for c in cases if c[1] in members and c[2].date() >= following and c[3] and c[4] != "needs_more_info"]
            confirmed = {c[1] for c in later if c[4] == "confirmed_abuse"}
            wanted[first, name] = (len(members), len(after), len(refunds), sum(o["amount"] for o in refunds), len({c[1] for c in later}), len(confirmed))
    found = risk_score_backtest(orders, reviews).collect()
    assert {(r.month, r.risk_group): (r.customers, r.next_orders, r.next_refunds, float(r.next_refund_amount), r.reviewed_later, r.confirmed_later) for r in found} == wanted
    assert all(r.next_refund_rate == (pytest.approx(100 * r.next_refunds / r.next_orders) if r.next_orders else None) for r in found)


def test_review_candidates_around_the_decision_day(spark):
    days = {"A": [10, 20, 30], "B": [10, 20], "C": [10, 30], "D": [10, 30], "E": [30, 31]}
    rows = [order(f"{c}{i}", c, d, True, "Wrong Item", 10.5) for c, its in days.items() for i, d in enumerate(its)]
    rows += [order(f"{c}x{i}", c, 1) for c in days for i in range(3)]
    cases = [
        case(1, "A", 5, 20, "cleared"),  # one refund before, one on and one after the decision day
        case(2, "B", 5, 20, "cleared"),  # the last refund is on the decision day
        case(3, "C", 5, 20, "cleared"), case(4, "C", 25),  # reviewed again right now
        case(5, "D", 5, 12, "cleared"), case(6, "D", 5, 12, "confirmed_abuse"),  # a tie goes to the larger case id
    ]
    orders = orders_df(spark, rows + rows[:4])
    found = review_candidates(orders, spark.createDataFrame(cases + cases[:1], ddl(REVIEW_COLUMNS)), customer_risk_table(orders))
    wanted = {"A": (1, "cleared", 1, 10.5), "D": (2, "confirmed_abuse", 1, 10.5), "E": (0, None, 2, 21.0)}
    assert {r.Customer_ID: (r.decided_cases, r.latest_decision, r.new_refunds, float(r.new_refund_amount)) for r in found.collect()} == wanted
