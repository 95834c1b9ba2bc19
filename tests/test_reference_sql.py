"""Every query that has reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import pytest

from refundlens.oracles import reference_sql
from refundlens.plans import runs
from tests.compare import assert_same, duck

ORDERED = {
    "customer_risk_table",
    "daily_risk_refresh",
    "fraud_suspects_report",
    "review_queue",
    "top_suspects",
    "high_risk_accounts",
    "top_refund_rate_customers",
    "report_top_suspects",
    "report_repeated_reasons",
    "report_city_impact",
    "reason_counts",
    "city_refund_rates",
    "review_filter_options",
}

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_query_matches_reference_sql(spark, request, name, folder):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(runs, name)(spark, tables_dir)
    con = duck(tables_dir)
    ref = con.execute(SQL[name])
    ref_cols = [d[0] for d in ref.description]
    ref_rows = ref.fetchall()
    assert df.columns == ref_cols
    assert_same(df.collect(), ref_rows, df.columns, ordered=name in ORDERED)
