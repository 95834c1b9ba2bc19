"""Jobs over large order tables: small shares per task and no work repeated per row or step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from refundlens.operators import cleaning
from refundlens.plans.jobs import run_export_orders_csv
from refundlens.sources import tables
from refundlens.sources.csv_io import read_raw_orders_csv, write_csv
from tests.builders import orders_df, order


@pytest.fixture
def orders(spark, monkeypatch):
    """Each of 200 orders twice, half of them with a rating out of range, and tasks that take five rows each."""
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 5)
    rows = [order(f"o{i}", f"c{i % 20}", refund=i % 3 == 0, reason="Wrong Item" if i % 3 == 0 else None, Customer_Rating=4.0 + i % 2 * 5, Restaurant_ID=f"r{i % 7}") for i in range(200)]
    return orders_df(spark, rows * 2)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_takes_more_tasks_for_more_rows(orders):
    clean = cleaning.clean_orders(orders)
    assert clean.count() == 200
    assert clean.rdd.getNumPartitions() == 80


def test_a_larger_export_has_more_files(spark, orders, tmp_path):
    back = run_export_orders_csv(spark, cleaning.clean_orders(orders), str(tmp_path / "csv"))
    assert back.count() == 200
    assert back.select(F.input_file_name()).distinct().count() > 40


@pytest.mark.parametrize("build", [cleaning.passing_orders, cleaning.quarantined_orders])
def test_validation_takes_more_tasks_for_more_rows(orders, build):
    checked = build(orders)
    assert checked.count() == 100
    assert checked.rdd.getNumPartitions() == 80


def test_raw_columns_are_located_once_per_file(spark, orders, tmp_path):
    for part, columns in enumerate((orders.columns, orders.columns[::-1])):
        write_csv(orders.select(*columns), str(tmp_path / f"part={part}"))
    raw = read_raw_orders_csv(spark, str(tmp_path / "*"))
    assert "array_position" not in _plan(raw)
    assert raw.distinct().exceptAll(orders.distinct()).count() == 0 and raw.count() == 800
