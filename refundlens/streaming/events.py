"""Structured Streaming jobs over the refund workflow event log.

Every job reads event files as a stream, keeps its progress and state in a
checkpoint folder, and runs until all available files are processed
(trigger availableNow), so a scheduler can start it repeatedly and each run
picks up where the last one stopped. Results never depend on how events are
split into micro-batches, on their arrival order or on redelivered copies.
Large keyed state (seen event ids, per-request aggregates) lives in the
state store; sessions built with refundlens.session use the RocksDB store,
which keeps it on local disk rather than on the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.operators.requests import (
    REQUEST_STATE_DDL,
    _window_micros,
    finish_request_state,
    request_state_aggregates,
    sliding_window_alerts,
)
from refundlens.plans.outputs import path_exists
from refundlens.sources.tables import REFUND_EVENT_COLUMNS, ddl
from refundlens.streaming.common import (
    BATCH,
    default_stream_root,
    latest_per_key,
    read_batches,
    read_stream,
    run_available,
    write_batch_partition,
)

EVENT_DDL = ddl(REFUND_EVENT_COLUMNS)
EVENT_COLUMNS = tuple(name for name, _ in REFUND_EVENT_COLUMNS)


def _root(spark, job, source, output_root):
    return output_root or default_stream_root(spark, job, source)


def dedup_refund_events(spark: SparkSession, source: str, output_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Appends each distinct event once to a deduplicated event table.

    The stream keeps every seen event_id in its state, so a copy is dropped
    however much later it arrives. The file sink commits each micro-batch
    exactly once through the checkpoint.
    """
    root = _root(spark, "dedup_refund_events", source, output_root)
    events = read_stream(spark, source, EVENT_DDL, max_files_per_trigger)
    writer = events.dropDuplicates(["event_id"]).writeStream.format("parquet").option("path", f"{root}/events")
    run_available(writer.outputMode("append"), f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/events")


def refund_request_status_upsert(spark: SparkSession, source: str, output_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps one current-state row per refund request, upserted from the event stream.

    A stateful streaming aggregation per request_id holds the aggregates of
    its events; each micro-batch emits only the requests it changed, which
    go to the batch's partition of a change log. The current table is the
    newest row per request across the log.
    """
    root = _root(spark, "refund_request_status_upsert", source, output_root)
    changes = f"{root}/changes"
    events = read_stream(spark, source, EVENT_DDL, max_files_per_trigger)
    per = events.groupBy("request_id").agg(*request_state_aggregates())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(finish_request_state(batch), changes, batch_id)

    run_available(per.writeStream.outputMode("update").foreachBatch(upsert), f"{root}/_checkpoint")
    return current_request_state(spark, root)


def current_request_state(spark: SparkSession, root: str) -> DataFrame:
    """The current request table: newest change per request_id."""
    cols = [c.split()[0] for c in REQUEST_STATE_DDL.split(", ")]
    log = read_batches(spark, f"{root}/changes", REQUEST_STATE_DDL)
    return latest_per_key(log, ["request_id"], cols[1:])


def refund_events_daily_stream(spark: SparkSession, source: str, lateness_days: float = 7.0, output_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily event counts and amounts per status, with late arrivals set aside.

    Distinct events whose arrival trails their event time by more than the
    allowed lateness go to a side table; the others are counted. Each
    micro-batch writes its own partial daily counts; the daily table is their
    sum, so a replayed batch replaces its own partials and nothing is counted
    twice.
    """
    root = _root(spark, "refund_events_daily_stream", source, output_root)
    events = read_stream(spark, source, EVENT_DDL, max_files_per_trigger).dropDuplicates(["event_id"])
    late = (F.unix_micros("received_at") - F.unix_micros("event_time")) > F.lit(_window_micros(lateness_days))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch_partition(batch.where(late), f"{root}/late_events", batch_id)
        partial = batch.where(~late).groupBy(F.to_date("event_time").alias("day"), "status").agg(
            F.count(F.lit(1)).alias("events"), F.sum(F.col("amount").cast("decimal(18,2)")).alias("amount")
        )
        write_batch_partition(partial, f"{root}/daily_partials", batch_id)
        batch.unpersist()

    run_available(events.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    return daily_from_partials(spark, root)


def daily_from_partials(spark: SparkSession, root: str) -> DataFrame:
    parts = read_batches(spark, f"{root}/daily_partials", "day date, status string, events bigint, amount decimal(28,2)")
    return parts.groupBy("day", "status").agg(
        F.sum("events").cast("long").alias("events"), F.sum("amount").cast("double").alias("amount")
    )


def repeat_request_alerts(spark: SparkSession, source: str, n: int = 3, window_days: float = 7.0, output_root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Alerts on customers submitting at least n requests within a sliding window.

    Distinct submitted events are appended to an event table partitioned by
    window-wide time bucket and batch. Each micro-batch re-evaluates only the
    (customer, bucket) cells its new events can change: an event at t affects
    windows ending in [t, t + window), which lie in its own bucket and the
    next. The buckets involved are a short list bounded by the calendar, so
    the history read prunes to those bucket partitions instead of scanning
    every event seen so far. Alerts found go to the batch's partition of a
    change log; the alerts table keeps each customer's earliest alert, with
    the count from the newest evaluation. Customers alerted for the first
    time are also appended once to a notification table.
    """
    root = _root(spark, "repeat_request_alerts", source, output_root)
    w = _window_micros(window_days)
    events = (
        read_stream(spark, source, EVENT_DDL, max_files_per_trigger)
        .dropDuplicates(["event_id"])
        .where(F.col("status") == "submitted")
        .select("event_id", "Customer_ID", "event_time")
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        bucket = F.floor(F.unix_micros("event_time") / F.lit(w)).cast("long")
        batch = batch.withColumn("bucket", bucket).persist()
        # Range partitioning keeps a small bucket in one file and splits a busy one over tasks.
        batch.repartitionByRange("bucket", "Customer_ID").withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode(
            "overwrite"
        ).option("partitionOverwriteMode", "dynamic").partitionBy("bucket", BATCH).parquet(f"{root}/submitted")
        touched = batch.select(
            "Customer_ID", F.explode(F.array(F.col("bucket"), F.col("bucket") + 1)).alias("bucket")
        ).distinct()
        cells = touched.select("Customer_ID", "bucket").union(
            touched.select("Customer_ID", (F.col("bucket") - 1).alias("bucket"))
        ).distinct()
        buckets = sorted({r[0] for r in cells.select("bucket").distinct().collect() if r[0] is not None})
        if not buckets:
            batch.unpersist()
            return
        folders = [f"{root}/submitted/bucket={b}" for b in buckets]
        folders = [f for f in folders if path_exists(spark, f)]
        history = (
            spark.read.option("basePath", f"{root}/submitted")
            .parquet(*folders)
            .where(F.col(BATCH) <= batch_id)
            .withColumn("bucket", F.col("bucket").cast("long"))
        )
        relevant = history.join(cells, ["Customer_ID", "bucket"], "left_semi")
        found = sliding_window_alerts(relevant, n, window_days, targets=touched).persist()
        write_batch_partition(found, f"{root}/alert_changes", batch_id)
        earlier = read_batches(spark, f"{root}/notifications", "Customer_ID string, alert_time timestamp, requests_in_window bigint")
        fresh = found.join(earlier.where(F.col(BATCH) < batch_id).select("Customer_ID"), "Customer_ID", "left_anti")
        write_batch_partition(fresh, f"{root}/notifications", batch_id)
        found.unpersist()
        batch.unpersist()

    run_available(events.writeStream.foreachBatch(process), f"{root}/_checkpoint")
    return current_alerts(spark, root)


def current_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Earliest alert per customer; for equal times, the newest evaluation's count."""
    log = read_batches(spark, f"{root}/alert_changes", "Customer_ID string, alert_time timestamp, requests_in_window bigint")
    key = F.struct(F.col("alert_time"), (-F.col(BATCH)).alias("newest"))
    return log.groupBy("Customer_ID").agg(
        F.min("alert_time").alias("alert_time"), F.min_by("requests_in_window", key).alias("requests_in_window")
    )
