"""Sliding-window request alerts against a brute-force pair count on built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refundlens.operators import requests


def _brute(sub, n, days):
    a, b = sub.alias("a"), sub.alias("b")
    inside = (F.col("b.event_time") > F.col("a.event_time") - F.expr(f"INTERVAL {days} DAYS")) & (
        F.col("b.event_time") <= F.col("a.event_time")
    )
    counts = (
        a.join(b, (F.col("a.Customer_ID") == F.col("b.Customer_ID")) & inside)
        .groupBy("a.event_id", "a.Customer_ID", "a.event_time")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return counts.where(F.col("c") >= n).groupBy("Customer_ID").agg(
        F.min("event_time").alias("alert_time"), F.min_by("c", "event_time").alias("requests_in_window")
    )


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def built(spark):
    base = dt.datetime(2025, 3, 1, 12, 0, 0)
    rows = []
    # A very active customer: one event every 90 minutes for 20 days.
    rows += [("CUST_HOT", base + dt.timedelta(minutes=90 * i)) for i in range(320)]
    # Exactly one window apart: the earlier event has left the window.
    rows += [("CUST_EDGE", base), ("CUST_EDGE", base + dt.timedelta(days=7)), ("CUST_EDGE", base + dt.timedelta(days=7))]
    # Three events at the same instant reach the threshold at once.
    rows += [("CUST_TIE", base)] * 3
    # One microsecond inside the window.
    rows += [
        ("CUST_NEAR", base),
        ("CUST_NEAR", base + dt.timedelta(days=7) - dt.timedelta(microseconds=1)),
        ("CUST_NEAR", base + dt.timedelta(days=7) - dt.timedelta(microseconds=1)),
    ]
    # Too sparse to alert, and a row without a customer.
    rows += [("CUST_SPARSE", base + dt.timedelta(days=8 * i)) for i in range(5)]
    rows += [(None, base), (None, base), (None, base)]
    return spark.createDataFrame([(i, c, t) for i, (c, t) in enumerate(rows)], "event_id bigint, Customer_ID string, event_time timestamp")


@pytest.mark.parametrize("slices", [1, 7, 168, 10_000])
def test_matches_brute_force_for_any_slice_width(spark, built, slices):
    got = requests.sliding_window_alerts(built, 3, 7.0, slices_per_window=slices)
    assert _rows(got) == _rows(_brute(built, 3, 7))


def test_edge_cases(spark, built):
    got = {r["Customer_ID"]: r for r in requests.sliding_window_alerts(built, 3, 7.0).collect()}
    assert set(got) == {"CUST_HOT", "CUST_TIE", "CUST_NEAR"}
    assert got["CUST_TIE"]["requests_in_window"] == 3
    assert got["CUST_HOT"]["requests_in_window"] == 3


def test_targets_restrict_evaluation_but_keep_context(spark, built):
    week = 7 * 86400 * 1_000_000
    hot = built.where(F.col("Customer_ID") == "CUST_HOT")
    times = sorted(r[0] for r in hot.select(F.unix_micros("event_time")).collect())
    later_bucket = times[0] // week + 1
    targets = spark.createDataFrame([("CUST_HOT", later_bucket)], "Customer_ID string, bucket bigint")
    got = (
        requests.sliding_window_alerts(hot, 3, 7.0, targets=targets)
        .select(F.unix_micros("alert_time").alias("alert_time"), "requests_in_window")
        .collect()
    )
    first_target = min(t for t in times if t // week == later_bucket)
    context = sum(1 for t in times if first_target - week < t <= first_target)
    assert len(got) == 1
    assert got[0]["alert_time"] == first_target
    # The first target event already counts the events of the previous bucket.
    assert got[0]["requests_in_window"] == context > 3
