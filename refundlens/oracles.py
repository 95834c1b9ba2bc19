"""Reference SQL that restates what a query returns, for checking it.

Each query that has one keeps a DuckDB SQL file named after the query,
beside the module that implements it. The SQL reads the source tables as
views named food_orders, refund_requests, review_outcomes and
order_export_lines.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("refundlens.operators", "refundlens.plans", "refundlens.sources", "refundlens.streaming")


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text, for every .sql file in the library."""
    found = {}
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(found.items()))
