"""Batch jobs that read the order tables, write their outputs and read them back.

A job returns what it wrote, read back from storage, so its result is what
downstream readers will see, and the lineage behind it is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refundlens.config import DEFAULT_RISK, RiskConfig
from refundlens.operators import review
from refundlens.operators.cleaning import clean_orders, passing_orders, quarantined_orders
from refundlens.operators.profiling import null_counts, table_profile
from refundlens.operators.ranking import top_k_ranked
from refundlens.operators.scoring import SUSPECT_COLUMNS, customer_risk_table, flagged_rollup, fraud_suspects
from refundlens.plans import outputs
from refundlens.plans.sql_reports import (
    report_city_impact,
    report_executive,
    report_overall,
    report_repeated_reasons,
    report_top_suspects,
)
from refundlens.session import written
from refundlens.sources.csv_io import read_orders_csv, read_raw_orders_csv, read_suspects_csv, write_orders_csv, write_suspects_csv
from refundlens.sources.exports import accepted_orders, classify_lines, line_report, rejected_lines

def _by_score():
    return (F.col("Fraud_Risk_Score").desc(), F.col("Customer_ID").asc())


def run_clean_orders(spark: SparkSession, orders: DataFrame, root: str) -> DataFrame:
    """Profiles the raw orders, writes the cleaned order table and reads it back."""
    outputs.write_table(null_counts(orders), f"{root}/profile")
    outputs.write_table(clean_orders(orders), f"{root}/clean_orders")
    return spark.read.parquet(f"{root}/clean_orders")


def run_fraud_suspects_report(spark: SparkSession, orders: DataFrame, path: str, config: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """Writes the ranked suspects report as a CSV folder with a header, replacing an earlier one."""
    write_suspects_csv(fraud_suspects(orders, config), path)
    return read_suspects_csv(spark, path).orderBy(*_by_score())


def publish_risk_table(spark: SparkSession, orders: DataFrame, root: str, config: RiskConfig = DEFAULT_RISK) -> str:
    """Writes the customer risk table as a new version below root and returns the version's id."""
    run_id = outputs.new_run_id()
    outputs.write_table(customer_risk_table(orders, config), outputs.version_path(root, run_id, "customer_risk_table"))
    outputs.commit(spark, root, run_id)
    return run_id


def run_customer_risk_table(spark: SparkSession, orders: DataFrame, root: str, config: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """Publishes the customer risk table that the review page reads, and reads this version back."""
    run_id = publish_risk_table(spark, orders, root, config)
    return outputs.read_run(spark, root, run_id, "customer_risk_table").orderBy(*_by_score())


def run_review_page(spark: SparkSession, root: str, page: str, k: int = 20, cities=None, tiers=None, start=None, end=None) -> DataFrame:
    """One reviewer selection from the newest published risk table below root, without scoring again.

    The version is looked up once, so a refresh that finishes meanwhile
    changes none of the outputs. Below `page` it writes the filtered list, its
    headline figures, the filter choices over all suspects and the
    explanations of the listed customers; it returns the first k of the list.
    """
    run_id = outputs.latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no risk table is published below {root}")
    risk = outputs.read_run(spark, root, run_id, "customer_risk_table")
    outputs.write_table(review.review_queue(risk, cities, tiers, start, end), f"{page}/queue")
    queue = spark.read.parquet(f"{page}/queue")
    outputs.write_table(review.suspect_kpis(queue), f"{page}/kpis")
    outputs.write_table(review.review_filter_options(risk), f"{page}/filter_options")
    outputs.write_table(review.explain_flags(review.filter_suspects(risk, cities, tiers, start, end)), f"{page}/explanations")
    top = top_k_ranked(queue, _by_score(), k)
    return top.select("rank", "Customer_ID", "Fraud_Risk_Score", "Risk_Tier", "City")


def run_clean_raw_orders(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Cleans raw order CSV files into the order table, after a report of what was read."""
    raw = written(read_raw_orders_csv(spark, path))
    types = spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in raw.schema.fields], "column string, type string")
    outputs.write_table(types, f"{root}/column_types")
    outputs.write_table(table_profile(raw), f"{root}/row_counts")
    return run_clean_orders(spark, raw, root)


def load_orders_table(spark: SparkSession, orders: DataFrame, table: str, path: str | None = None, jdbc_url: str | None = None, jdbc_properties: dict | None = None) -> DataFrame:
    """Replaces a queryable table with the raw orders and checks its row count.

    With a JDBC URL the rows go to that database table; otherwise to a catalog
    table (stored at `path` when given). Overwrite mode makes reruns
    idempotent: the table never holds two loads.
    """
    expected = orders.count()
    if jdbc_url:
        orders.write.jdbc(jdbc_url, table, mode="overwrite", properties=jdbc_properties or {})
        loaded = spark.read.jdbc(jdbc_url, table, properties=jdbc_properties or {})
    else:
        writer = orders.write.mode("overwrite").format("parquet")
        if path:
            writer = writer.option("path", path)
        writer.saveAsTable(table)
        spark.catalog.refreshTable(table)
        loaded = spark.table(table)
    got = loaded.count()
    if got != expected:
        raise RuntimeError(f"table {table} holds {got} rows after loading {expected}")
    return loaded


def run_export_orders_csv(spark: SparkSession, clean: DataFrame, path: str) -> DataFrame:
    """Writes cleaned orders as a CSV folder for hand-off and reads it back."""
    expected = clean.count()
    write_orders_csv(clean, path)
    back = read_orders_csv(spark, path)
    got = back.count()
    if got != expected:
        raise RuntimeError(f"CSV folder {path} holds {got} rows, expected {expected}")
    return back


def run_validate_orders(spark: SparkSession, orders: DataFrame, root: str) -> DataFrame:
    """Quarantines rule-breaking orders, writes the passing ones and a per-rule report.

    Rows are checked before de-duplication, so every row is shuffled once, in
    either the passing or the quarantine output; the violations and the
    per-rule report are then read from the (small) quarantine table.
    """
    outputs.write_table(quarantined_orders(orders), f"{root}/quarantine")
    outputs.write_table(passing_orders(orders), f"{root}/validated_orders")
    quarantine = spark.read.parquet(f"{root}/quarantine")
    outputs.write_table(quarantine.select("ID", F.explode("rules").alias("rule")).distinct(), f"{root}/violations")
    v = spark.read.parquet(f"{root}/violations")
    outputs.write_table(v.groupBy("rule").agg(F.count(F.lit(1)).alias("orders")), f"{root}/rule_report")
    return v


def run_ingest_order_exports(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Parses export lines: accepted orders, quarantined lines and a per-file report."""
    classified = classify_lines(lines)
    outputs.write_table(classified, f"{root}/classified")
    c = spark.read.parquet(f"{root}/classified")
    outputs.write_table(accepted_orders(c), f"{root}/orders")
    outputs.write_table(rejected_lines(c), f"{root}/quarantine")
    outputs.write_table(line_report(c), f"{root}/file_report")
    return spark.read.parquet(f"{root}/orders")


def daily_risk_refresh(spark: SparkSession, orders: DataFrame, root: str, config: RiskConfig = DEFAULT_RISK) -> DataFrame:
    """Rebuilds every published output from the current orders, all or nothing.

    Outputs go to a fresh run folder; the commit marker is written only after
    all of them succeeded, and readers always resolve the newest committed
    run, so a failed run leaves the previous outputs in place.
    """
    run_id = outputs.new_run_id()

    def out(name):
        return outputs.version_path(root, run_id, name)

    outputs.write_table(null_counts(orders), out("profile"))
    outputs.write_table(clean_orders(orders), out("clean_orders"))
    flagged = flagged_rollup(orders, config)
    outputs.write_table(customer_risk_table(orders, config, flagged), out("customer_risk_table"))
    write_suspects_csv(fraud_suspects(orders, config, flagged), out("fraud_suspects_csv"))
    reports = {
        "report_overall": report_overall(orders),
        "report_top_suspects": report_top_suspects(orders),
        "report_repeated_reasons": report_repeated_reasons(orders),
        "report_city_impact": report_city_impact(orders),
        "report_executive": report_executive(orders, config.recovery_share),
    }
    for name, df in reports.items():
        outputs.write_table(df, out(name))
    outputs.commit(spark, root, run_id)
    return outputs.read_published(spark, root, "customer_risk_table").orderBy(*_by_score())


__all__ = [
    "SUSPECT_COLUMNS",
    "daily_risk_refresh",
    "load_orders_table",
    "publish_risk_table",
    "run_clean_orders",
    "run_clean_raw_orders",
    "run_customer_risk_table",
    "run_export_orders_csv",
    "run_fraud_suspects_report",
    "run_ingest_order_exports",
    "run_review_page",
    "run_validate_orders",
]
