"""Refund workflow analytics over the refund request event log.

Events may be delivered twice (identical copies) and arrive out of order.
Every result here depends only on the set of distinct events, never on
arrival order: latest-state questions use max_by over (event_time, event_id)
and first-time questions use min, both of which copies cannot change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refundlens.functions.expressions import cents, hours_between, seconds_between
from refundlens.operators.ranking import exact_quantiles
from refundlens.session import checkpoint_root
from refundlens.sources.tables import distinct_events

DECISIONS = ("approved", "rejected")


def _key():
    return F.struct(F.col("event_time").alias("t"), F.col("event_id").alias("e"))


def _when_status(statuses, value):
    statuses = [statuses] if isinstance(statuses, str) else list(statuses)
    return F.when(F.col("status").isin(statuses), value)


def request_state_aggregates():
    """Aggregates of a request's events that copies and arrival order cannot change."""

    def sub(c):
        return F.min_by(F.col(c), _when_status("submitted", _key()))

    def any_(c):
        return F.min_by(F.col(c), _key())

    return [
        F.max_by("status", _key()).alias("status"),
        F.min(_when_status("submitted", F.col("event_time"))).alias("submitted_at"),
        F.min(_when_status(DECISIONS, F.col("event_time"))).alias("decided_at"),
        F.min(_when_status("paid", F.col("event_time"))).alias("paid_at"),
        sub("amount").alias("requested_amount"),
        F.max_by(F.col("status"), _when_status(DECISIONS, _key())).alias("_final"),
        F.max_by(F.col("amount"), _when_status("approved", _key())).alias("_approved_amount"),
        sub("order_id").alias("_sub_order_id"),
        any_("order_id").alias("_any_order_id"),
        sub("Customer_ID").alias("_sub_customer"),
        any_("Customer_ID").alias("_any_customer"),
        sub("channel").alias("_sub_channel"),
        any_("channel").alias("_any_channel"),
    ]


REQUEST_STATE_DDL = (
    "request_id bigint, order_id string, Customer_ID string, channel string, status string, "
    "submitted_at timestamp, decided_at timestamp, paid_at timestamp, requested_amount double, granted_amount double"
)


def finish_request_state(per: DataFrame) -> DataFrame:
    """Turns the per-request aggregates into the request state columns."""
    granted = (
        F.when(F.col("_final") == "rejected", F.lit(0.0))
        .when(F.col("_final") == "approved", F.col("_approved_amount"))
    )
    return per.select(
        "request_id",
        F.coalesce("_sub_order_id", "_any_order_id").alias("order_id"),
        F.coalesce("_sub_customer", "_any_customer").alias("Customer_ID"),
        F.coalesce("_sub_channel", "_any_channel").alias("channel"),
        "status",
        "submitted_at",
        "decided_at",
        "paid_at",
        "requested_amount",
        granted.alias("granted_amount"),
    )


def request_state(events: DataFrame) -> DataFrame:
    """Current state of every refund request, rebuilt from its events.

    status is that of the latest event (ties: larger event_id); timestamps are
    the first submitted, decided (approved or rejected) and paid events;
    granted_amount is the latest approval's amount, 0 after a final rejection,
    null while undecided. Identity columns come from the submitted event,
    else from the earliest event.
    """
    ev = distinct_events(
        events, "request_id", "order_id", "Customer_ID", "status", "event_time", "amount", "channel"
    )
    return finish_request_state(ev.groupBy("request_id").agg(*request_state_aggregates()))


def late_refund_events(events: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Distinct events whose arrival trails their event time by more than the threshold."""
    ev = distinct_events(events, "request_id", "status", "event_time", "received_at")
    lateness = seconds_between("event_time", "received_at")
    micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    return ev.where(micros > F.lit(threshold_seconds * 1_000_000)).select(
        "event_id", "request_id", "status", "event_time", "received_at", lateness.alias("lateness_seconds")
    )


def request_decisions(events: DataFrame) -> DataFrame:
    """Per request: first submitted and first decided time, submitting channel."""
    ev = distinct_events(events, "request_id", "status", "event_time", "channel")
    return ev.groupBy("request_id").agg(
        F.min(_when_status("submitted", F.col("event_time"))).alias("submitted_at"),
        F.min(_when_status(DECISIONS, F.col("event_time"))).alias("decided_at"),
        F.min_by(F.col("channel"), _when_status("submitted", _key())).alias("channel"),
    )


def refund_decision_latency(events: DataFrame) -> DataFrame:
    """Decided requests per channel with mean, median and 90th percentile wait in hours.

    The percentiles are exact; a channel holding most requests is still split
    over many tasks (see exact_quantiles).
    """
    d = request_decisions(events).where(
        F.col("submitted_at").isNotNull()
        & F.col("decided_at").isNotNull()
        & (F.col("decided_at") >= F.col("submitted_at"))
    )
    h = d.select("channel", hours_between("submitted_at", "decided_at").alias("hours"))
    counts = h.groupBy("channel").agg(F.count(F.lit(1)).alias("decided_requests"), F.avg("hours").alias("mean_hours"))
    quantiles = exact_quantiles(h, ["channel"], "hours", [0.5, 0.9], ["p50_hours", "p90_hours"])
    return counts.join(quantiles, "channel", "left").select(
        "channel", "decided_requests", "mean_hours", "p50_hours", "p90_hours"
    )


def _order_amounts(orders: DataFrame) -> DataFrame:
    return (
        orders.select(F.trim("ID").alias("order_id"), "Refund_Amount")
        .distinct()
        .withColumn("_matched", F.lit(True))
    )


def payout_reconciliation(events: DataFrame, orders: DataFrame) -> DataFrame:
    """What each request actually paid against its order's refund amount.

    Requests and orders meet in one equi join on the order id; both sides
    are one row per key, so the join is balanced.
    """
    ev = distinct_events(events, "request_id", "order_id", "status", "event_time", "amount")
    per = ev.groupBy("request_id").agg(
        F.min_by(F.col("order_id"), _key()).alias("order_id"),
        F.max_by(F.col("status"), _key()).alias("latest_status"),
        F.count_if(F.col("status") == "approved").alias("approvals"),
        F.count_if(F.col("status") == "paid").alias("payments"),
        F.sum(_when_status("paid", F.col("amount").cast("decimal(18,2)"))).alias("paid"),
    )
    joined = per.join(_order_amounts(orders), "order_id", "left")
    paid_c = (F.col("paid") * 100).cast("long")
    order_c = cents("Refund_Amount")
    outcome = (
        F.when(F.col("_matched").isNull(), "no_order")
        .when(F.col("latest_status") == "rejected", "rejected")
        .when(F.col("approvals") == 0, "pending")
        .when(F.col("payments") == 0, "unpaid")
        .when(paid_c == order_c, "full")
        .when(paid_c < order_c, "partial")
        .when(paid_c > order_c, "over")
    )
    return joined.select(
        "request_id",
        "order_id",
        F.col("Refund_Amount").alias("order_refund_amount"),
        F.col("paid").cast("double").alias("paid_amount"),
        outcome.alias("outcome"),
    )


def orphan_refund_requests(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Requests none of whose events names an order present in the order table."""
    ev = distinct_events(events, "request_id", "order_id", "Customer_ID", "event_time")
    order_ids = orders.select(F.trim("ID").alias("order_id")).distinct()
    matched = ev.join(order_ids, "order_id", "left_semi").select("request_id").distinct()
    per = ev.groupBy("request_id").agg(
        F.min_by("order_id", _key()).alias("order_id"),
        F.min_by("Customer_ID", _key()).alias("Customer_ID"),
        F.min("event_time").alias("first_event_time"),
    )
    return per.join(matched, "request_id", "left_anti")


def refunds_by_channel(events: DataFrame) -> DataFrame:
    """Requests, final approvals and rejections, approval rate and granted money per channel."""
    ev = distinct_events(events, "request_id", "status", "event_time", "amount", "channel")
    per = ev.groupBy("request_id").agg(
        F.coalesce(
            F.min_by(F.col("channel"), _when_status("submitted", _key())), F.min_by(F.col("channel"), _key())
        ).alias("channel"),
        F.max_by(F.col("status"), _when_status(DECISIONS, _key())).alias("final"),
        F.max_by(F.col("amount").cast("decimal(18,2)"), _when_status("approved", _key())).alias("approved_amount"),
    )
    approved = F.col("final") == "approved"
    agg = per.groupBy("channel").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(approved).alias("approved"),
        F.count_if(F.col("final") == "rejected").alias("rejected"),
        F.sum(F.when(approved, F.col("approved_amount"))).alias("_granted"),
    )
    decided = F.col("approved") + F.col("rejected")
    return agg.select(
        "channel",
        "requests",
        "approved",
        "rejected",
        F.when(decided > 0, F.col("approved") * F.lit(100.0) / decided).alias("approval_rate"),
        F.coalesce(F.col("_granted"), F.lit(0)).cast("double").alias("granted_amount"),
    )


def open_request_backlog(events: DataFrame) -> DataFrame:
    """Requests submitted but undecided at the end of each day.

    Each request adds +1 on its submission day and, once decided, -1 on the day
    it stops being open; a running sum over the calendar (one row per day) gives the
    backlog. No request is paired with any day, so the cost is linear.
    """
    d = request_decisions(events).where(F.col("submitted_at").isNotNull())
    sub_day = F.to_date("submitted_at")
    close_day = F.when(F.col("decided_at").isNotNull(), F.greatest(sub_day, F.to_date("decided_at")))
    deltas = d.select(
        F.explode(
            F.array(
                F.struct(sub_day.alias("day"), F.lit(1).alias("delta")),
                F.struct(close_day.alias("day"), F.lit(-1).alias("delta")),
            )
        ).alias("x")
    ).select("x.day", "x.delta").where(F.col("day").isNotNull())
    daily = deltas.groupBy("day").agg(F.sum("delta").alias("delta"))
    span = d.agg(F.min(sub_day).alias("lo"), F.max(sub_day).alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(daily, "day", "left")
        .select("day", F.sum(F.coalesce("delta", F.lit(0))).over(running).alias("open_requests"))
    )


def customer_request_stats(events: DataFrame) -> DataFrame:
    """Per customer: distinct requests, finally rejected requests and paid money."""
    ev = distinct_events(events, "request_id", "Customer_ID", "status", "event_time", "amount")
    per_req = ev.groupBy("request_id").agg(
        F.min_by("Customer_ID", _key()).alias("Customer_ID"),
        F.max_by(F.col("status"), _when_status(DECISIONS, _key())).alias("final"),
        F.sum(_when_status("paid", F.col("amount").cast("decimal(18,2)"))).alias("paid"),
    )
    return per_req.groupBy("Customer_ID").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("final") == "rejected").alias("rejected_requests"),
        F.sum("paid").alias("paid_amount"),
    )


def _window_micros(days: float) -> int:
    return int(days * 24 * 3600 * 1_000_000)


def sliding_window_alerts(
    submitted: DataFrame,
    n: int = 3,
    window_days: float = 7.0,
    targets: DataFrame | None = None,
    slices_per_window: int = 168,
) -> DataFrame:
    """Earliest time each customer reaches n submitted requests within the window.

    The count of a customer's events in (t - window, t] is C(t) - C(t - window),
    where C(x) is the number of the customer's events at or before x. Every
    distinct event time t asks for C at two positions (probes). C is found
    without gathering a customer in one task:

    - time is cut into slices (a window holds `slices_per_window` of them);
      events and probes are ranked together inside each (customer, slice),
      events before probes at equal times, which gives the events of the
      slice up to the probe;
    - a running sum over the per-(customer, slice) event counts, a table
      bounded by the time span rather than by the number of events, adds the
      events of all earlier slices.

    A customer holding a large share of all events is thus spread over its
    slices, and no pairs of events are formed. Rows without a customer or
    time belong to no customer's window and are left out.

    `targets`, when given, is a set of (Customer_ID, bucket) pairs with
    bucket = floor(event time / window): only events in those buckets are
    evaluated, while all given events count as context (used to re-evaluate
    what new events touch).
    """
    w = _window_micros(window_days)
    width = max(1, w // slices_per_window)
    ev = submitted.select("Customer_ID", F.unix_micros(F.col("event_time").cast("timestamp")).alias("t")).where(
        F.col("Customer_ID").isNotNull() & F.col("t").isNotNull()
    )
    times = ev
    if targets is not None:
        times = (
            ev.withColumn("bucket", F.floor(F.col("t") / F.lit(w)).cast("long"))
            .join(targets.select("Customer_ID", "bucket").distinct(), ["Customer_ID", "bucket"], "left_semi")
            .drop("bucket")
        )
    probes = times.distinct().select(
        "Customer_ID",
        "t",
        F.explode(
            F.array(
                F.struct(F.col("t").alias("x"), F.lit(1).alias("sign")),
                F.struct((F.col("t") - F.lit(w)).alias("x"), F.lit(-1).alias("sign")),
            )
        ).alias("p"),
    ).select("Customer_ID", "t", "p.x", "p.sign", F.lit(1).alias("probe"))
    rows = ev.select(
        "Customer_ID", F.lit(None).cast("long").alias("t"), F.col("t").alias("x"), F.lit(0).alias("sign"), F.lit(0).alias("probe")
    ).unionByName(probes).withColumn("slice", F.floor(F.col("x") / F.lit(width)).cast("long"))
    in_slice = Window.partitionBy("Customer_ID", "slice").orderBy("x", "probe").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = rows.withColumn("upto", F.sum(1 - F.col("probe")).over(in_slice)).where(F.col("probe") == 1)
    per_slice = rows.groupBy("Customer_ID", "slice").agg(F.sum(1 - F.col("probe")).alias("events"))
    earlier = Window.partitionBy("Customer_ID").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.select("Customer_ID", "slice", F.coalesce(F.sum("events").over(earlier), F.lit(0)).alias("before"))
    counts = (
        ranked.join(offsets, ["Customer_ID", "slice"])
        .groupBy("Customer_ID", "t")
        .agg(F.sum(F.col("sign") * (F.col("before") + F.col("upto"))).cast("long").alias("in_window"))
        .where(F.col("in_window") >= F.lit(n))
    )
    return counts.groupBy("Customer_ID").agg(
        F.timestamp_micros(F.min("t")).alias("alert_time"),
        F.min_by("in_window", F.col("t")).alias("requests_in_window"),
    )


def repeat_request_alerts(events: DataFrame, n: int = 3, window_days: float = 7.0) -> DataFrame:
    """Customers who submit at least n refund requests within a sliding window.

    The distinct submitted events feed several branches of the window count
    (events, probes, per-slice counts), each pruned to other columns, so they
    are checkpointed to the shared checkpoint folder once instead of being
    de-duplicated per branch; the checkpoint also cuts the lineage.
    """
    checkpoint_root(events.sparkSession)
    ev = (
        distinct_events(events, "Customer_ID", "status", "event_time")
        .where(F.col("status") == "submitted")
        .select("Customer_ID", "event_time")
        .checkpoint(eager=True)
    )
    return sliding_window_alerts(ev, n, window_days)


def daily_event_counts(events: DataFrame, lateness_days: float = 7.0) -> DataFrame:
    """Events and amounts per (event day, status), excluding events that arrived too late."""
    ev = distinct_events(events, "status", "event_time", "received_at", "amount")
    on_time = (F.unix_micros("received_at") - F.unix_micros("event_time")) <= F.lit(_window_micros(lateness_days))
    return (
        ev.where(on_time)
        .groupBy(F.to_date("event_time").alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("events"), F.sum(F.col("amount").cast("decimal(18,2)")).cast("double").alias("amount"))
    )
