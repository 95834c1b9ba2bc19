"""Small order tables built inside tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from refundlens.sources.tables import FOOD_ORDER_COLUMNS, ddl

DAY1 = dt.date(2024, 1, 1)


def day_text(day: int) -> str:
    return (DAY1 + dt.timedelta(days=day - 1)).strftime("%d-%m-%Y")


def order(oid, customer, day=40, refund=False, reason=None, amount=None, city="Metro", **extra):
    row = {
        "ID": oid,
        "Order_Date": day_text(day) if isinstance(day, int) else day,
        "Customer_ID": customer,
        "City": city,
        "Delivery_person_Age": 30.0,
        "multiple_deliveries": 1.0,
        "Restaurant_ID": "RST0000001",
        "Order_Value": 250.0,
        "Time_taken_min": 30,
        "Customer_Rating": 4.0,
        "Refund_Requested": refund,
        "Refund_Reason": reason,
        "Refund_Amount": (100.0 if refund else 0.0) if amount is None else amount,
        "Complaint_Text": None,
        "Ingested_At": dt.datetime(2024, 3, 1),
    }
    row.update(extra)
    return tuple(row[name] for name, _ in FOOD_ORDER_COLUMNS)


def orders_df(spark, rows):
    return spark.createDataFrame(rows, ddl(FOOD_ORDER_COLUMNS))


def hand_sized_orders(spark):
    """46 orders of seven customers with known flags, signals and scores."""
    rows = []
    n = 0

    def add(customer, refunds, others):
        nonlocal n
        for day, reason in refunds:
            n += 1
            rows.append(order(f"o{n}", customer, day, True, reason))
        for _ in range(others):
            n += 1
            rows.append(order(f"o{n}", customer, 40))

    add("A", [(d, "Item Not Received") for d in range(1, 6)], 0)
    add("B", [(1, "Wrong Item"), (10, "Missing Item")], 3)
    add("C", [(d, "Wrong Item") for d in range(1, 4)], 7)
    add("D", [(d, "Wrong Item") for d in range(1, 5)], 0)
    add("E", [(1, "Poor Quality")], 9)
    add("F", [(d, "Item Not Received") for d in range(1, 5)] + [(32, "Wrong Item")], 2)
    add("G", [], 5)
    return orders_df(spark, rows)
