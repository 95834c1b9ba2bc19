"""Published versions, raw CSV files and export ingestion, on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from refundlens.config import EXPORT_HEADER, RAW_MISSING_WORDS
from refundlens.operators import review
from refundlens.operators.cleaning import clean_orders
from refundlens.plans import jobs, outputs, runs
from refundlens.sources.csv_io import write_csv
from refundlens.sources.exports import accepted_orders, classify_lines
from refundlens.streaming.incremental import incremental_export_ingest
from tests.builders import order, orders_df

LINES = "file_name string, line_no long, line string"


def suspects(spark, customers, city="Metro"):
    rows = [order(f"{c}{i}", c, 10 + i, i < n, "Wrong Item" if i < n else None, city=city) for c, n in customers.items() for i in range(6)]
    return orders_df(spark, rows)


def test_review_page_comes_from_one_version(spark, scratch, monkeypatch):
    root = f"{scratch}/published"
    jobs.publish_risk_table(spark, suspects(spark, {"A": 2, "B": 4, "C": 6}), root)
    old = outputs.read_published(spark, root, "customer_risk_table")
    wanted = {name: sorted(map(str, df.collect())) for name, df in {
        "queue": review.review_queue(old), "kpis": review.suspect_kpis(old), "filter_options": review.review_filter_options(old), "explanations": review.explain_flags(old)
    }.items()}
    latest = outputs.latest_run

    def refreshed_meanwhile(*args):
        run_id = latest(*args)
        jobs.publish_risk_table(spark, suspects(spark, {"Z": 5}, "Elsewhere"), root)
        return run_id

    monkeypatch.setattr(outputs, "latest_run", refreshed_meanwhile)
    top = jobs.run_review_page(spark, root, f"{scratch}/page", k=2).collect()
    monkeypatch.undo()
    assert [(r.rank, r.Customer_ID) for r in top] == [(1, "C"), (2, "B")]
    assert {name: sorted(map(str, spark.read.parquet(f"{scratch}/page/{name}").collect())) for name in wanted} == wanted
    assert [r.Customer_ID for r in jobs.run_review_page(spark, root, f"{scratch}/next").collect()] == ["Z"]
    assert jobs.run_review_page(spark, root, f"{scratch}/none", cities=["Nowhere"]).collect() == []
    assert spark.read.parquet(f"{scratch}/none/kpis").first()[:2] == (0, 0)


def test_results_of_two_folders_stay_readable(spark, scratch):
    for name, n in (("one", 3), ("two", 5)):
        suspects(spark, {name: n}).write.parquet(f"{scratch}/{name}/food_orders.parquet")
    jobs_of = (runs.customer_risk_table, runs.clean_orders, runs.fraud_suspects_report)
    found = {(job, name): job(spark, f"{scratch}/{name}") for job in jobs_of for name in ("one", "two")}
    assert all({r.Customer_ID for r in df.collect()} == {name} for (_, name), df in found.items())


@pytest.mark.parametrize("files", [1, 4])
def test_raw_csv_files_of_any_column_order(spark, scratch, files):
    rows = [order(f"i{i}", f"C{i % 3}", 1 + i, i % 2 == 0, "Wrong Item", Complaint_Text=t) for i, t in enumerate([*RAW_MISSING_WORDS, " NA", 'a "b",\nc', "Null"])]
    orders = orders_df(spark, rows + rows[:5]).withColumn("Delivery_person_Age", F.when(F.col("ID") != "i3", F.col("Delivery_person_Age")))
    text = orders.withColumn("Ingested_At", F.col("Ingested_At").cast("string"))
    for i in range(files):
        columns = text.columns[i:] + text.columns[:i]
        write_csv(text.where(F.pmod(F.hash("ID"), F.lit(files)) == i).select(*columns), f"{scratch}/{i}", single_file=True)
    found = jobs.run_clean_raw_orders(spark, f"{scratch}/[0-9]", f"{scratch}/clean")
    known = F.when(~F.col("Complaint_Text").isin(list(RAW_MISSING_WORDS)), F.col("Complaint_Text"))
    wanted = clean_orders(orders).withColumn("Complaint_Text", known)
    assert sorted(map(str, found.collect())) == sorted(map(str, wanted.collect()))


def line(id, value="10", age="30"):
    return f"{id},02-03-2025,Metro,{age},1,RST1,Plain,{value},10"


def test_export_records_need_an_id_and_plain_numbers(spark):
    lines = [line("NA"), line("  "), line("x1", "30d"), line("x2", "0x10"), line("x3", "Infinity"), line("x4", " 3e1 "), line("x5", age="30f"), line("x6", "-1.5")]
    rows = classify_lines(spark.createDataFrame([("f", i, t) for i, t in enumerate(lines)], LINES)).orderBy("line_no").collect()
    assert [r.reason for r in rows] == ["id", "id", "order_value", "order_value", "order_value", None, "age", None]
    assert [r.Order_Value for r in rows if r.kind == "accepted"] == [30.0, -1.5]


def test_last_record_of_an_order_stays(spark):
    rows = [("b", 1, line("x ", "3")), ("a", 9, line("x", "2")), ("a", 10, line("x", "1")), ("a", 2, line("y", "5")), ("a", 11, line("y", "4"))]
    found = accepted_orders(classify_lines(spark.createDataFrame(rows, LINES))).collect()
    assert {r.ID: r.Order_Value for r in found} == {"x": 3.0, "y": 4.0} and len(found) == 2


def test_a_file_delivered_again_changes_nothing(spark, scratch):
    source, root = f"{scratch}/lines", f"{scratch}/out"
    parts = [[("a", 1, EXPORT_HEADER), ("a", 2, line("x", "1")), ("a", 3, "broken")], [("b", 1, line("x", "2")), ("b", 2, line("z", "7"))]]

    def deliver(rows):
        spark.createDataFrame(rows, LINES).coalesce(1).write.mode("append").parquet(source)
        orders = incremental_export_ingest(spark, source, root)
        tables = [orders, *(spark.read.parquet(f"{root}/{name}").drop("batch_id") for name in ("quarantine", "file_report"))]
        return [sorted(map(str, t.collect())) for t in tables]

    deliver(parts[0])
    once = deliver(parts[1])
    assert [len(t) for t in once] == [2, 1, 2] and "Order_Value=2.0" in once[0][0]
    assert deliver(parts[0]) == once
    late = deliver([*parts[1], ("b", 3, line("late", "1"))])  # a file completed later
    assert len(late[0]) == 3 and late[1] == once[1]
