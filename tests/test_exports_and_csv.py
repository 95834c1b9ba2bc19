"""Export-line parsing and the CSV hand-off round trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from refundlens.operators.cleaning import clean_orders
from refundlens.sources.csv_io import read_orders_csv, write_orders_csv
from refundlens.sources.exports import EXPORT_HEADER, classify_lines
from tests.builders import order, orders_df

# Export lines made up for the test, covering the dirt the exports carry.
LINES = [
    "﻿" + EXPORT_HEADER,
    "0x1 ,02-03-2025,Metro,36.0,1,RST1,\"Cafe, Curry & Sons\",100.50,30",
    "0x2,2-3-2025,NA,36,NaN,RST2,\"The \"\"Masala\"\" Kebab\",200,25",
    "",
    EXPORT_HEADER,
    "0x3,31-02-2025,Metro,30,1,RST3,Plain,10,10",
    "0x4,02/03/2025,Metro,30",
    "0x5,02/03/2025,Metro,30.5,1,RST5,Plain,10,10",
    "0x6,02/03/2025,Metro,30,1,RST6,Plain,ten,10",
    "0x1 ,02-03-2025,Metro,36.0,1,RST1,\"Cafe, Curry & Sons\",100.50,30",
    "0x7,02/03/2025,Metro,,None,RST7,\"broken,10,10",
]


def test_export_lines_are_classified(spark):
    df = spark.createDataFrame([("exports/a.csv", i + 1, line) for i, line in enumerate(LINES)], "file_name string, line_no bigint, line string")
    rows = {r["line_no"]: r for r in classify_lines(df).collect()}
    kinds = [rows[i + 1]["kind"] for i in range(len(LINES))]
    assert kinds == ["skipped", "accepted", "accepted", "skipped", "skipped", "rejected", "rejected", "rejected", "rejected", "accepted", "rejected"]
    assert rows[6]["reason"] == "date" and rows[7]["reason"] == "field_count" and rows[8]["reason"] == "age"
    first, second = rows[2], rows[3]
    assert (first["ID"], first["Delivery_person_Age"], first["Restaurant_Name"], first["Order_Value"]) == ("0x1", 36, "Cafe, Curry & Sons", 100.5)
    assert (second["City"], second["multiple_deliveries"], second["Restaurant_Name"]) == (None, None, 'The "Masala" Kebab')
    assert first["Order_Date"] == dt.date(2025, 3, 2) == second["Order_Date"]
    from refundlens.sources.exports import accepted_orders

    assert accepted_orders(classify_lines(df)).count() == 2


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Complaint texts made up for the test: commas, quotes, line breaks and blanks.
    rows = [
        order("a ", "C1", refund=True, reason="Wrong Item", Complaint_Text='  said "no", then\nleft  '),
        order("b", "C2", city=None, Complaint_Text=""),
        order("c", "C3", Delivery_person_Age=None, multiple_deliveries=None, Customer_Rating=None),
    ]
    clean = clean_orders(orders_df(spark, rows))
    path = f"{scratch}/orders_csv"
    write_orders_csv(clean, path)
    write_orders_csv(clean, path)
    back = read_orders_csv(spark, path)
    # An empty text and a missing one are both an empty field once read back.
    expected = clean.withColumn("Complaint_Text", F.when(F.col("Complaint_Text") != "", F.col("Complaint_Text")))
    assert sorted(back.collect()) == sorted(expected.collect())
    text = open(next(p for p in __import__("glob").glob(f"{path}/part-*.csv") if __import__("os").path.getsize(p) > 0)).read()
    assert "True" in text or "False" in text
