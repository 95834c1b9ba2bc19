"""Readers for the order, refund-workflow, review and export tables.

Each reader selects the known columns by name and casts them to their
declared types, so a job never depends on column order or on how a file
writer encoded a type. Parquet scans keep column pruning and filter
pushdown: callers select what they need and Catalyst pushes it to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOOD_ORDER_COLUMNS = (
    ("ID", "string"),
    ("Order_Date", "string"),
    ("Customer_ID", "string"),
    ("City", "string"),
    ("Delivery_person_Age", "double"),
    ("multiple_deliveries", "double"),
    ("Restaurant_ID", "string"),
    ("Order_Value", "double"),
    ("Time_taken_min", "bigint"),
    ("Customer_Rating", "double"),
    ("Refund_Requested", "boolean"),
    ("Refund_Reason", "string"),
    ("Refund_Amount", "double"),
    ("Complaint_Text", "string"),
    ("Ingested_At", "timestamp"),
)

REFUND_EVENT_COLUMNS = (
    ("event_id", "bigint"),
    ("request_id", "bigint"),
    ("order_id", "string"),
    ("Customer_ID", "string"),
    ("status", "string"),
    ("event_time", "timestamp"),
    ("received_at", "timestamp"),
    ("Refund_Reason", "string"),
    ("amount", "double"),
    ("channel", "string"),
    ("message", "string"),
)

REVIEW_COLUMNS = (
    ("case_id", "bigint"),
    ("Customer_ID", "string"),
    ("opened_at", "timestamp"),
    ("decided_at", "timestamp"),
    ("decision", "string"),
    ("reviewer", "string"),
    ("note", "string"),
)

EXPORT_LINE_COLUMNS = (("file_name", "string"), ("line_no", "bigint"), ("line", "string"))

#: Rows in which one task looks for copies, about.
ROWS_PER_TASK = 250_000


def ddl(columns) -> str:
    return ", ".join(f"`{name}` {typ}" for name, typ in columns)


def _typed(df: DataFrame, columns) -> DataFrame:
    present = set(df.columns)
    exprs = [
        (F.col(name).cast(typ) if name in present else F.lit(None).cast(typ)).alias(name)
        for name, typ in columns
    ]
    return df.select(*exprs)


def read_food_orders(spark: SparkSession, path: str) -> DataFrame:
    """The order fact table: one row per delivered order, copies included."""
    return _typed(spark.read.parquet(path), FOOD_ORDER_COLUMNS)


def read_refund_events(spark: SparkSession, path: str) -> DataFrame:
    """Refund workflow events, possibly redelivered and out of order."""
    return _typed(spark.read.parquet(path), REFUND_EVENT_COLUMNS)


def read_review_outcomes(spark: SparkSession, path: str) -> DataFrame:
    """Manual abuse review cases of customers."""
    return _typed(spark.read.parquet(path), REVIEW_COLUMNS)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of order export CSV files, one row per text line."""
    return _typed(spark.read.parquet(path), EXPORT_LINE_COLUMNS)


def distinct_rows(df: DataFrame, most_rows: int, *keys: str) -> DataFrame:
    """One of each row of df, which has at most `most_rows` rows.

    Most rows have no copy, so nothing is gained by looking for copies before
    the shuffle. Rows are dealt by `keys` over partitions whose number grows
    with the table, so a task's hash table does not.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, -(-most_rows // ROWS_PER_TASK), min(cores, most_rows // 1000))  # a small table leaves no task without rows
    return df.repartition(tasks, *keys).distinct()


def distinct_orders(orders: DataFrame, *columns: str) -> DataFrame:
    """One row per order ID with the requested columns.

    Copies of an order are identical rows, so a distinct over ID plus the
    needed columns removes them. This plans as a hash aggregate on the
    projected columns (partial aggregation before the shuffle), unlike a
    keyed dropDuplicates, which needs a sort-based first() per column.
    """
    cols = ["ID"] + [c for c in columns if c != "ID"]
    return orders.select(*cols).distinct()


def distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """One row per refund event id; redelivered events are identical copies."""
    cols = ["event_id"] + [c for c in columns if c != "event_id"]
    return events.select(*cols).distinct()


def distinct_cases(reviews: DataFrame, *columns: str) -> DataFrame:
    """One row per review case id; repeated cases are identical copies."""
    cols = ["case_id"] + [c for c in columns if c != "case_id"]
    return reviews.select(*cols).distinct()
