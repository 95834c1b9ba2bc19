"""Streaming jobs over files landing in several arrivals, with a restart in between.

Each job must end with the same rows as its batch counterpart over the whole
table, however the files were split into micro-batches, even when a file is
delivered twice under another name.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from refundlens.operators import customers, requests
from refundlens.sources import tables
from refundlens.sources.exports import parse_export_lines
from refundlens.streaming import events, incremental


def _chunks(df, key, scratch, parts=4):
    """Writes the table as `parts` parquet files split by a hash of key."""
    files = []
    for i in range(parts):
        out = f"{scratch}/chunk{i}"
        df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == i).coalesce(1).write.parquet(out)
        files.append(glob.glob(f"{out}/part-*.parquet")[0])
    return files


def _land(files, landing, names):
    os.makedirs(landing, exist_ok=True)
    for f, name in zip(files, names):
        shutil.copy(f, f"{landing}/{name}.parquet")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _run_twice(job, table, key, scratch):
    files = _chunks(table, key, scratch)
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    _land(files[:2], landing, ["a0", "a1"])
    job(landing, root)
    _land(files[2:] + files[:1], landing, ["a2", "a3", "a4_redelivered"])
    return job(landing, root)


@pytest.fixture()
def odd_events(spark, odd):
    return tables.read_refund_events(spark, f"{odd}/refund_requests.parquet")


def test_dedup_events(spark, odd_events, scratch):
    out = _run_twice(lambda s, r: events.dedup_refund_events(spark, s, r, 1), odd_events, "event_id", scratch)
    assert _rows(out) == _rows(odd_events.distinct())


def test_request_status_upsert(spark, odd_events, scratch):
    out = _run_twice(lambda s, r: events.refund_request_status_upsert(spark, s, r, 1), odd_events, "event_id", scratch)
    assert _rows(out.select(*sorted(out.columns))) == _rows(requests.request_state(odd_events).select(*sorted(out.columns)))


def test_daily_stream(spark, odd_events, scratch):
    out = _run_twice(lambda s, r: events.refund_events_daily_stream(spark, s, 7.0, r, 1), odd_events, "event_id", scratch)
    assert _rows(out) == _rows(requests.daily_event_counts(odd_events, 7.0))
    late = spark.read.parquet(f"{scratch}/out/late_events").drop("batch_id")
    expected_late = odd_events.distinct().where(
        (F.unix_micros("received_at") - F.unix_micros("event_time")) > F.lit(7 * 86400 * 1_000_000)
    )
    assert _rows(late.select(*odd_events.columns)) == _rows(expected_late)


def test_repeat_request_alerts(spark, odd_events, scratch):
    out = _run_twice(lambda s, r: events.repeat_request_alerts(spark, s, 3, 7.0, r, 1), odd_events, "event_id", scratch)
    assert _rows(out) == _rows(requests.repeat_request_alerts(odd_events, 3, 7.0))
    notified = spark.read.parquet(f"{scratch}/out/notifications")
    assert notified.count() == notified.select("Customer_ID").distinct().count() == out.count()


def test_sliding_window_matches_brute_force(spark, odd_events):
    sub = odd_events.distinct().where(F.col("status") == "submitted").select("Customer_ID", "event_time")
    a, b = sub.alias("a"), sub.alias("b")
    window = (F.col("b.event_time") > F.col("a.event_time") - F.expr("INTERVAL 7 DAYS")) & (F.col("b.event_time") <= F.col("a.event_time"))
    counts = a.join(b, (F.col("a.Customer_ID") == F.col("b.Customer_ID")) & window).groupBy("a.Customer_ID", "a.event_time").count()
    brute = counts.where("count >= 3").groupBy("Customer_ID").agg(
        F.min("event_time").alias("alert_time"), F.min_by("count", "event_time").alias("requests_in_window")
    )
    assert _rows(requests.sliding_window_alerts(sub, 3, 7.0)) == _rows(brute)


def test_incremental_customer_stats(spark, odd, scratch):
    orders = tables.read_food_orders(spark, f"{odd}/food_orders.parquet")
    out = _run_twice(lambda s, r: incremental.incremental_customer_stats(spark, s, r, 1), orders, "Ingested_At", scratch)
    expected = customers.customer_stats(orders).join(
        orders.groupBy("Customer_ID").agg(F.max("Ingested_At").alias("Last_Ingested_At")), "Customer_ID"
    )
    cols = sorted(out.columns)
    assert _rows(out.select(*cols)) == _rows(expected.select(*cols))


def test_incremental_export_ingest(spark, odd, scratch):
    lines = tables.read_export_lines(spark, f"{odd}/order_export_lines.parquet")
    out = _run_twice(lambda s, r: incremental.incremental_export_ingest(spark, s, r, 1), lines, "line_no", scratch)
    assert _rows(out) == _rows(parse_export_lines(lines))
