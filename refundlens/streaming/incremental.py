"""Incremental maintenance of tables as new order files land.

Both jobs read their source folder as a file stream: the checkpoint records
which files were processed, so a restarted run resumes with the next file
and never processes one twice. Results are change logs (one partition per
micro-batch) resolved on read, which makes a replayed micro-batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.functions.expressions import MONEY, percent, round_even
from refundlens.session import written
from refundlens.sources.exports import ACCEPTED_COLUMNS, accepted_records, classify_lines, latest_records, line_report, rejected_lines
from refundlens.sources.tables import EXPORT_LINE_COLUMNS, FOOD_ORDER_COLUMNS, ddl
from refundlens.streaming.common import (
    BATCH,
    default_stream_root,
    latest_per_key,
    read_batches,
    read_stream,
    run_available,
    write_batch_partition,
)

STATS_DDL = "Customer_ID string, Total_Orders bigint, Total_Refunds bigint, Total_Refund_Amount decimal(18,2), Last_Ingested_At timestamp"


def incremental_customer_stats(spark: SparkSession, source: str, output_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-customer order and refund totals kept up to date as order files arrive.

    The stream drops order IDs it has already merged (keyed state), then a
    stateful aggregation per Customer_ID adds each new order to its
    customer's totals; each micro-batch emits only changed customers. The
    state store and the checkpoint make the totals survive restarts without
    double counting, and they equal a full recomputation whatever the batches.
    """
    root = output_root or default_stream_root(spark, "incremental_customer_stats", source)
    orders = read_stream(spark, source, ddl(FOOD_ORDER_COLUMNS), max_files_per_trigger)
    per = (
        orders.dropDuplicates(["ID"])
        .groupBy("Customer_ID")
        .agg(
            F.count(F.lit(1)).alias("Total_Orders"),
            F.count_if(F.col("Refund_Requested")).alias("Total_Refunds"),
            F.sum(F.col("Refund_Amount").cast(MONEY)).alias("Total_Refund_Amount"),
            F.max("Ingested_At").alias("Last_Ingested_At"),
        )
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.withColumn("Total_Refund_Amount", F.col("Total_Refund_Amount").cast(MONEY)), f"{root}/changes", batch_id)

    run_available(per.writeStream.outputMode("update").foreachBatch(merge), f"{root}/_checkpoint")
    return current_customer_stats(spark, root)


def current_customer_stats(spark: SparkSession, root: str) -> DataFrame:
    log = read_batches(spark, f"{root}/changes", STATS_DDL)
    latest = latest_per_key(log, ["Customer_ID"], ["Total_Orders", "Total_Refunds", "Total_Refund_Amount", "Last_Ingested_At"])
    return latest.select(
        "Customer_ID",
        "Total_Orders",
        "Total_Refunds",
        "Total_Refund_Amount",
        round_even(percent("Total_Refunds", "Total_Orders"), 2).alias("Refund_Rate"),
        "Last_Ingested_At",
    )


RECORDS_DDL = f"{ddl(ACCEPTED_COLUMNS)}, file_name string, line_no bigint"


def incremental_export_ingest(spark: SparkSession, source: str, output_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parses export files as they land, each line once, into an orders table.

    Each micro-batch parses its new lines exactly as the batch ingestion does
    and writes accepted records, rejected lines and a per-file report to its
    own partitions. The report is the ledger of processed files: lines of a
    file that is in it already are looked up and skipped, so a file delivered
    again changes no output, and one that arrives in parts is still completed.
    The orders table holds the last record of each order ID.
    """
    root = output_root or default_stream_root(spark, "incremental_export_ingest", source)
    lines = read_stream(spark, source, ddl(EXPORT_LINE_COLUMNS), max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["file_name", "line_no"])
        ledger = read_batches(spark, f"{root}/file_report", "file_name string").where(F.col(BATCH) != batch_id)
        seen = fresh.join(ledger.select("file_name").distinct(), "file_name", "left_semi").select("file_name").distinct()
        if not seen.isEmpty():
            done = read_batches(spark, f"{root}/lines", "file_name string, line_no bigint").where(F.col(BATCH) != batch_id)
            fresh = fresh.join(done.join(seen, "file_name", "left_semi").select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        classified = written(classify_lines(fresh))
        write_batch_partition(accepted_records(classified), f"{root}/accepted", batch_id)
        write_batch_partition(rejected_lines(classified), f"{root}/quarantine", batch_id)
        write_batch_partition(classified.select("file_name", "line_no"), f"{root}/lines", batch_id)
        write_batch_partition(line_report(classified), f"{root}/file_report", batch_id)

    run_available(lines.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    return ingested_orders(spark, root)


def ingested_orders(spark: SparkSession, root: str) -> DataFrame:
    """One row per accepted order ID over all files processed so far."""
    return latest_records(read_batches(spark, f"{root}/accepted", RECORDS_DDL))
