"""Ready-to-run jobs over a folder of tables.

Each function takes a Spark session and a folder holding the tables as
`<name>.parquet` (food_orders, refund_requests, review_outcomes,
order_export_lines) and returns the job's result as a DataFrame. Jobs that
publish outputs write them below the shared checkpoint folder unless an
output location is given.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from refundlens.operators import (
    cleaning,
    cohorts,
    collusion,
    customers,
    profiling,
    requests,
    review,
    reviews,
    scoring,
    signals,
    trends,
    watchlist,
)
from refundlens.plans import jobs, outputs, sql_reports
from refundlens.sources import tables


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_food_orders(spark, f"{tables_dir}/food_orders.parquet")


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_refund_events(spark, f"{tables_dir}/refund_requests.parquet")


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_review_outcomes(spark, f"{tables_dir}/review_outcomes.parquet")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_export_lines(spark, f"{tables_dir}/order_export_lines.parquet")


def _root(spark: SparkSession, job: str, output_root: str | None) -> str:
    """The given folder, or a new one for this run, so that a later run leaves its results readable."""
    return output_root or f"{outputs.default_output_root(spark, job)}/{outputs.new_run_id()}"


def _published(spark: SparkSession, tables_dir: str, output_root: str | None) -> str:
    """The folder where all versions of one order table's risk table are published."""
    return output_root or outputs.default_output_root(spark, f"published/{_folder_key(tables_dir)}")


def _folder_key(tables_dir: str) -> str:
    return hashlib.sha1(tables_dir.encode("utf-8")).hexdigest()[:12]


# Scoring and review


def customer_risk_table(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Scores flagged customers 0-100, tiers them, adds last order date and city, and writes the table the review queue reads."""
    return jobs.run_customer_risk_table(spark, _orders(spark, tables_dir), _published(spark, tables_dir, output_root))


def risk_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scored customer risk table, computed without writing it."""
    return scoring.customer_risk_table(_orders(spark, tables_dir))


def fraud_suspects_report(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Writes the ranked ten-column suspects report as a CSV folder and reads it back."""
    return jobs.run_fraud_suspects_report(spark, _orders(spark, tables_dir), _root(spark, "fraud_suspects_csv", output_root))


def review_queue(spark: SparkSession, tables_dir: str, cities=None, tiers=None, start=None, end=None) -> DataFrame:
    """The ranked analyst list for a choice of cities, score tiers and last-order dates."""
    return review.review_queue(risk_table(spark, tables_dir), cities, tiers, start, end)


def explain_flags(spark: SparkSession, tables_dir: str, customer_id: str | None = None) -> DataFrame:
    """The four unscaled signals behind each suspect's score, with their weights."""
    return review.explain_flags(risk_table(spark, tables_dir), customer_id)


def review_page(
    spark: SparkSession, tables_dir: str, k: int = 20, cities=None, tiers=None, start=None, end=None, published: str | None = None, output_root: str | None = None
) -> DataFrame:
    """The first k suspects of a reviewer's selection, served from the published risk table with all parts of the page."""
    root = _published(spark, tables_dir, published)
    if outputs.latest_run(spark, root) is None:
        jobs.publish_risk_table(spark, _orders(spark, tables_dir), root)
    return jobs.run_review_page(spark, root, _root(spark, "review_page", output_root), k, cities, tiers, start, end)


def suspect_kpis(spark: SparkSession, tables_dir: str, cities=None, tiers=None, start=None, end=None) -> DataFrame:
    """Headline figures of a review-queue selection: accounts, exposure, mean score, High count."""
    return review.suspect_kpis(review_queue(spark, tables_dir, cities, tiers, start, end))


def review_filter_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities reviewers can pick from and the range of suspects' last order dates."""
    return review.review_filter_options(risk_table(spark, tables_dir))


def top_suspects(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k highest-scoring suspects."""
    return review.top_suspects(risk_table(spark, tables_dir), k)


def score_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspects and refund exposure per score tier."""
    return review.score_tier_counts(risk_table(spark, tables_dir))


def suspects_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suspects, mean score, High count and exposure per city."""
    return review.suspects_by_city(risk_table(spark, tables_dir))


def signal_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive statistics of each signal over flagged customers."""
    return review.signal_summary(risk_table(spark, tables_dir))


# Customer statistics and signals


def customer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, refunds, refunded money and rounded refund rate per customer."""
    return customers.customer_stats(_orders(spark, tables_dir))


def flagged_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers meeting the flag rule on the rounded rate."""
    return customers.flagged_customers(_orders(spark, tables_dir))


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with at least five orders, with their refund statistics."""
    return customers.active_customers(_orders(spark, tables_dir))


def rate_tier_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per refund-rate tier, for all and for active customers."""
    return customers.rate_tier_counts(_orders(spark, tables_dir))


def high_risk_accounts(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Active High Risk customers, highest rate first."""
    return customers.high_risk_accounts(_orders(spark, tables_dir), k)


def top_refund_rate_customers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The customers with the highest refund rate, any order count."""
    return customers.top_refund_rate_customers(_orders(spark, tables_dir), k)


def business_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund money of High Risk accounts and what stopping them would recover."""
    return customers.business_impact(_orders(spark, tables_dir))


def flag_rule_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers on which the rounded-rate and exact-rate flag rules disagree."""
    return customers.flag_rule_disagreements(_orders(spark, tables_dir))


def reason_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each customer's refunds that carry their commonest reason."""
    return signals.reason_repetition(_orders(spark, tables_dir))


def avg_reason_length(spark: SparkSession, tables_dir: str, digits: int | None = None) -> DataFrame:
    """Mean length of each customer's canonical refund reasons."""
    return signals.avg_reason_length(_orders(spark, tables_dir), digits)


def refund_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last refund, count, span and refunds per day per customer."""
    return signals.refund_timeline(_orders(spark, tables_dir))


def last_order_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest order date and latest known city per customer."""
    return signals.last_order_context(_orders(spark, tables_dir))


def overall_reason_length(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean reason length over all refund rows, the baseline for the length signal."""
    return signals.overall_reason_length(_orders(spark, tables_dir))


# SQL business reports


def report_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row SQL headline: orders, refunds, refund rate, refunded money."""
    return sql_reports.report_overall(_orders(spark, tables_dir))


def report_top_suspects(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """SQL report of the top customers under the exact flag rule."""
    return sql_reports.report_top_suspects(_orders(spark, tables_dir), k)


def report_repeated_reasons(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """SQL report of how often flagged customers repeat each reason."""
    return sql_reports.report_repeated_reasons(_orders(spark, tables_dir), k)


def report_city_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL report of refund volume, rate and money per city."""
    return sql_reports.report_city_impact(_orders(spark, tables_dir))


def report_executive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row SQL summary of flagged accounts, exposure and recoverable money."""
    return sql_reports.report_executive(_orders(spark, tables_dir))


def flagged_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refund order of customers flagged by the exact rule, for case review."""
    return sql_reports.flagged_refunds(_orders(spark, tables_dir))


def reason_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's refunds by reason with each reason's share."""
    return sql_reports.reason_shares(_orders(spark, tables_dir))


# Profiling, cleaning and loading


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline totals of orders, refunds, refund rate and refunded money."""
    return profiling.refund_summary(_orders(spark, tables_dir))


def distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact number of distinct ordering customers."""
    return profiling.distinct_customers(_orders(spark, tables_dir))


def reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per canonical refund reason, most common first."""
    return profiling.reason_counts(_orders(spark, tables_dir))


def city_refund_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds and rounded refund rate per city, cities without a name left out."""
    return profiling.city_refund_rates(_orders(spark, tables_dir))


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the raw order table."""
    return profiling.null_counts(_orders(spark, tables_dir))


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct orders and repeated rows of the raw order table."""
    return profiling.table_profile(_orders(spark, tables_dir))


def courier_field_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill values and filled-row counts of the two courier columns."""
    return profiling.courier_field_imputation(_orders(spark, tables_dir))


def clean_orders(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Profiles the raw orders, then writes one cleaned row per order with parsed dates."""
    return jobs.run_clean_orders(spark, _orders(spark, tables_dir), _root(spark, "clean_orders", output_root))


def validate_orders(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Checks every order against the table's rules and quarantines the violations."""
    return jobs.run_validate_orders(spark, _orders(spark, tables_dir), _root(spark, "validate_orders", output_root))


def load_orders_table(spark: SparkSession, tables_dir: str, table: str = "refund_orders", path: str | None = None) -> DataFrame:
    """Replaces a catalog table with the raw orders for SQL use and checks its row count."""
    path = path or outputs.default_output_root(spark, f"tables/{table}")
    return jobs.load_orders_table(spark, _orders(spark, tables_dir), table, path)


def export_orders_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Writes cleaned orders as a CSV hand-off folder and reads it back."""
    clean = cleaning.clean_orders(_orders(spark, tables_dir))
    return jobs.run_export_orders_csv(spark, clean, _root(spark, "orders_csv", path))


def daily_risk_refresh(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Rebuilds cleaned orders, risk table, suspects CSV and SQL reports, published all or nothing."""
    return jobs.daily_risk_refresh(spark, _orders(spark, tables_dir), _published(spark, tables_dir, output_root))


# Trends


def weekly_refund_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly orders, refunds, rate and money with the change against the week before."""
    return trends.weekly_refund_trend(_orders(spark, tables_dir))


def rolling_city_refund_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day rolling refund rate per city and day."""
    return trends.rolling_city_refund_rate(_orders(spark, tables_dir))


def restaurant_refund_rates(spark: SparkSession, tables_dir: str, min_orders: int = 20) -> DataFrame:
    """Refund rate, money and commonest reason per restaurant with enough orders."""
    return trends.restaurant_refund_rates(_orders(spark, tables_dir), min_orders)


def refund_rate_by_delivery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund rate, late-delivery share and rating per delivery-time band."""
    return trends.refund_rate_by_delivery_time(_orders(spark, tables_dir))


def approx_distinct_customers_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct customers per city."""
    return trends.approx_distinct_customers_by_city(_orders(spark, tables_dir))


def approx_refund_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile refund amount per reason."""
    return trends.approx_refund_amount_quantiles(_orders(spark, tables_dir))


# Refund workflow


def late_refund_events(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Workflow events that arrived more than the threshold after they happened."""
    return requests.late_refund_events(_events(spark, tables_dir), threshold_seconds)


def refund_decision_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided requests per channel with exact mean, median and 90th percentile wait."""
    return requests.refund_decision_latency(_events(spark, tables_dir))


def payout_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each request paid against its order's refund amount."""
    return requests.payout_reconciliation(_events(spark, tables_dir), _orders(spark, tables_dir))


def orphan_refund_requests(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Requests naming no known order, written to a quarantine table."""
    orphans = requests.orphan_refund_requests(_events(spark, tables_dir), _orders(spark, tables_dir))
    path = _root(spark, "orphan_refund_requests", output_root)
    outputs.write_table(orphans, path)
    return spark.read.parquet(path)


def refunds_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, approvals, rejections, approval rate and granted money per channel."""
    return requests.refunds_by_channel(_events(spark, tables_dir))


def open_request_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests submitted but undecided at the end of each day."""
    return requests.open_request_backlog(_events(spark, tables_dir))


def request_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every refund request, computed in batch."""
    return requests.request_state(_events(spark, tables_dir))


# Reviews


def latest_review_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cases, open cases and latest decision per reviewed customer."""
    return reviews.latest_review_decision(_reviews(spark, tables_dir))


def flag_rule_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often flagged and unflagged customers were confirmed by analysts."""
    return reviews.flag_rule_precision(_orders(spark, tables_dir), _reviews(spark, tables_dir))


def reviewer_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decided and open cases, confirmation share and median decision time per analyst."""
    return reviews.reviewer_workload(_reviews(spark, tables_dir))


def customer_refund_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One investigator row per customer: orders, requests, payments, latest review."""
    from refundlens.operators.profile import customer_refund_profile as build

    return build(_orders(spark, tables_dir), _events(spark, tables_dir), _reviews(spark, tables_dir))


# Export ingestion


def ingest_order_exports(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Parses export lines into typed orders, quarantining rejected lines, with a per-file report."""
    return jobs.run_ingest_order_exports(spark, _lines(spark, tables_dir), _root(spark, "ingest_order_exports", output_root))


# Streaming and incremental jobs (each reads its table as a file stream)


def dedup_refund_events(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Streams the event log into a table holding each event once."""
    from refundlens.streaming import events

    return events.dedup_refund_events(spark, f"{tables_dir}/refund_requests.parquet", output_root)


def refund_request_status_upsert(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Streams the event log into a current-state table per request."""
    from refundlens.streaming import events

    return events.refund_request_status_upsert(spark, f"{tables_dir}/refund_requests.parquet", output_root)


def refund_events_daily_stream(spark: SparkSession, tables_dir: str, lateness_days: float = 7.0, output_root: str | None = None) -> DataFrame:
    """Streams daily event counts and amounts per status, setting late arrivals aside."""
    from refundlens.streaming import events

    return events.refund_events_daily_stream(spark, f"{tables_dir}/refund_requests.parquet", lateness_days, output_root)


def repeat_request_alerts(spark: SparkSession, tables_dir: str, n: int = 3, window_days: float = 7.0, output_root: str | None = None) -> DataFrame:
    """Streams alerts for customers submitting many requests within a sliding window."""
    from refundlens.streaming import events

    return events.repeat_request_alerts(spark, f"{tables_dir}/refund_requests.parquet", n, window_days, output_root)


def incremental_customer_stats(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Keeps per-customer totals up to date as order files arrive."""
    from refundlens.streaming import incremental

    return incremental.incremental_customer_stats(spark, f"{tables_dir}/food_orders.parquet", output_root)


def incremental_export_ingest(spark: SparkSession, tables_dir: str, output_root: str | None = None) -> DataFrame:
    """Ingests export files as they land, each file once."""
    from refundlens.streaming import incremental

    return incremental.incremental_export_ingest(spark, f"{tables_dir}/order_export_lines.parquet", output_root)


# Complaint text, models and synthetic labels


def complaint_term_counts(spark: SparkSession, tables_dir: str, k: int = 50) -> DataFrame:
    """Most frequent words in refund complaint texts."""
    from refundlens.operators import complaints

    return complaints.complaint_term_counts(_orders(spark, tables_dir), k)


def reused_complaint_texts(spark: SparkSession, tables_dir: str, min_customers: int = 2) -> DataFrame:
    """Complaint texts used word for word by several customers."""
    from refundlens.operators import complaints

    return complaints.reused_complaint_texts(_orders(spark, tables_dir), min_customers)


def near_duplicate_complaints(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Customers whose complaint texts are near copies of another customer's text."""
    from refundlens.operators import complaints

    return complaints.near_duplicate_complaints(_orders(spark, tables_dir), threshold)


def _model_path(spark: SparkSession, tables_dir: str, model_path: str | None) -> str:
    return model_path or outputs.default_output_root(spark, f"abuse_model/{_folder_key(tables_dir)}")


def abuse_model_training(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Trains and saves the abuse classifier and scores every customer with it."""
    from refundlens.operators import abuse_model

    path = _model_path(spark, tables_dir, model_path)
    scores, _ = abuse_model.train_abuse_model(spark, _orders(spark, tables_dir), _reviews(spark, tables_dir), path)
    return scores


def abuse_model_scoring(spark: SparkSession, tables_dir: str, model_path: str | None = None, k: int | None = None, output_root: str | None = None) -> DataFrame:
    """Scores customers with the saved model, training one first if none is saved yet."""
    from refundlens.operators import abuse_model

    path = _model_path(spark, tables_dir, model_path)
    if not abuse_model.has_current_model(spark, path):
        abuse_model.train_abuse_model(spark, _orders(spark, tables_dir), _reviews(spark, tables_dir), path)
    scores = abuse_model.score_customers(spark, _orders(spark, tables_dir), path, k)
    out = _root(spark, "abuse_scores", output_root)
    outputs.write_table(scores, out)
    return spark.read.parquet(out)


def explain_model_scores(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """What each feature adds to the abuse probability of every flagged customer; trains a model first if none is saved."""
    from refundlens.operators import abuse_model

    path = _model_path(spark, tables_dir, model_path)
    if not abuse_model.has_current_model(spark, path):
        abuse_model.train_abuse_model(spark, _orders(spark, tables_dir), _reviews(spark, tables_dir), path)
    return abuse_model.explain_scores(spark, _orders(spark, tables_dir), path)


def synthesize_refund_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels the orders parsed from the export lines, which carry no customers or refunds."""
    from refundlens.operators import labelling
    from refundlens.sources.exports import parse_export_lines

    return labelling.synthesize_refund_labels(parse_export_lines(_lines(spark, tables_dir)))


def refund_reason_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refunds per week and canonical reason, with each reason's share and week-on-week change."""
    return trends.refund_reason_trend(_orders(spark, tables_dir))


def repeat_offender_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per month of first refund and how many of them are flagged in each later month."""
    return cohorts.repeat_offender_cohorts(_orders(spark, tables_dir))


# Collusion, watch list over time and review planning


def collusion_rings(spark: SparkSession, tables_dir: str, min_refunds: int = 2) -> DataFrame:
    """Groups of flagged customers and restaurants connected by repeated refunds."""
    return collusion.collusion_rings(_orders(spark, tables_dir), min_refunds)


def flagged_restaurant_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Restaurants with more than half of their refunds from flagged customers."""
    return collusion.flagged_restaurant_concentration(_orders(spark, tables_dir))


def monthly_watchlist_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who entered or left the list of flagged customers each month, and whose tier changed."""
    return watchlist.monthly_watchlist_changes(_orders(spark, tables_dir))


def risk_score_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each month's risk groups did in the next month and how analysts decided later."""
    return watchlist.risk_score_backtest(_orders(spark, tables_dir), _reviews(spark, tables_dir))


def review_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagged customers whom nobody reviews now and who had refunds since their last decision."""
    return watchlist.review_candidates(_orders(spark, tables_dir), _reviews(spark, tables_dir), risk_table(spark, tables_dir))
