"""Batch jobs that publish outputs: all-or-nothing refresh, idempotent loads, raw CSV reading."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refundlens.operators.cleaning import validate_orders
from refundlens.plans import jobs, outputs
from refundlens.sources import tables
from refundlens.sources.csv_io import read_raw_orders_csv
from tests.builders import hand_sized_orders, order, orders_df


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_refresh_publishes_all_or_nothing(spark, scratch, monkeypatch):
    orders = hand_sized_orders(spark)
    root = f"{scratch}/refresh"
    first = _rows(jobs.daily_risk_refresh(spark, orders, root))
    second = _rows(jobs.daily_risk_refresh(spark, orders, root))
    assert first == second
    published = outputs.latest_run(spark, root)

    def broken(*args, **kwargs):
        raise RuntimeError("report failed")

    monkeypatch.setattr(jobs, "report_executive", broken)
    with pytest.raises(RuntimeError):
        jobs.daily_risk_refresh(spark, orders, root)
    assert outputs.latest_run(spark, root) == published
    assert _rows(outputs.read_published(spark, root, "customer_risk_table")) == first
    assert outputs.read_published(spark, root, "report_overall").count() == 1


def test_load_orders_table_twice_keeps_one_copy(spark, scratch):
    rows = [order("a", "A"), order("a", "A"), order("b", "B", city=None)]
    df = orders_df(spark, rows)
    for _ in range(2):
        loaded = jobs.load_orders_table(spark, df, "test_orders_load", f"{scratch}/table")
    assert loaded.count() == 3
    assert loaded.schema == df.schema


def test_validate_job_writes_quarantine_and_passing_rows(spark, scratch):
    rows = [
        order("ok", "A"),
        order("bad_date", "A", day="31-02-2024"),
        order("no_reason", "A", refund=True),
        order("reason_only", "A", reason="Wrong Item"),
        order("old", "A", Delivery_person_Age=80.0, Customer_Rating=6.0),
    ]
    root = f"{scratch}/validate"
    v = jobs.run_validate_orders(spark, orders_df(spark, rows), root)
    got = {(r["ID"], r["rule"]) for r in v.collect()}
    assert got == {
        ("bad_date", "date"),
        ("no_reason", "refund_without_reason"),
        ("reason_only", "reason_without_refund"),
        ("old", "age"),
        ("old", "rating"),
    }
    assert [r["ID"] for r in spark.read.parquet(f"{root}/validated_orders").collect()] == ["ok"]
    assert spark.read.parquet(f"{root}/quarantine").count() == 4


def test_validate_job_splits_distinct_orders_exactly(spark, odd, scratch):
    orders = tables.read_food_orders(spark, f"{odd}/food_orders.parquet")
    root = f"{scratch}/validate_odd"
    v = jobs.run_validate_orders(spark, orders, root)
    passed = spark.read.parquet(f"{root}/validated_orders")
    held = spark.read.parquet(f"{root}/quarantine")
    distinct = orders.select(*passed.columns).distinct()
    assert passed.count() + held.count() == distinct.count()
    assert passed.join(held, "ID", "left_semi").count() == 0
    assert held.where(F.size("rules") == 0).count() == 0
    assert v.count() == v.select("ID", "rule").distinct().count() == held.select(F.explode("rules")).count()
    expected = validate_orders(orders).distinct()
    assert sorted(map(tuple, v.collect())) == sorted(map(tuple, expected.collect()))


def test_raw_csv_reader_handles_missing_words(spark, scratch):
    path = f"{scratch}/raw.csv"
    # A small export made up for the test, columns in their own order.
    with open(path, "w", encoding="utf-8") as f:
        f.write("Customer_ID,ID,Order_Date,Delivery_person_Age,Refund_Requested,City,Extra\n")
        f.write('CUST00001,0x1,02-03-2022,36.0,True,"Metro, North",x\n')
        f.write("CUST00002,0x2,2-3-2022,NaN,False,N/A,\n")
        f.write("CUST00003,0x3,02/03/2022,NULL,,None,y\n")
    df = read_raw_orders_csv(spark, path)
    rows = {r["ID"]: r for r in df.collect()}
    assert rows["0x1"]["Delivery_person_Age"] == 36.0 and rows["0x1"]["City"] == "Metro, North"
    assert rows["0x1"]["Refund_Requested"] is True and rows["0x2"]["Refund_Requested"] is False
    assert rows["0x2"]["Delivery_person_Age"] is None and rows["0x2"]["City"] is None
    assert rows["0x3"]["Refund_Requested"] is None and rows["0x3"]["Extra"] == "y"
    assert df.where(F.col("Refund_Amount").isNotNull()).count() == 0
