"""Every deterministic query must match its reference SQL on both typical and edge-case data."""

from __future__ import annotations

from importlib import import_module

import pytest

from starhouse.warehouse import queries as warehouse_queries
from starhouse.warehouse import sql as warehouse_sql
from tests.comparison import assert_matches_sql


def collect_sql_query_cases(*packages: str) -> list:
    """Return a test case for each query with a same-named statement in its package's ``sql`` module."""
    cases = []
    for package in packages:
        queries, sql = import_module(f"starhouse.{package}.queries"), import_module(
            f"starhouse.{package}.sql"
        )
        names = [
            name.lower()
            for name in vars(sql)
            if name.isupper() and not name.startswith("_")
        ]
        cases += [
            pytest.param(getattr(queries, name), getattr(sql, name.upper()), id=name)
            for name in names
            if hasattr(queries, name)
        ]
    return cases


READ_QUERY_CASES = {
    case.id: case
    for case in collect_sql_query_cases("plans", "history", "reports", "audits")
}
PERSISTED_CASES = [
    *collect_sql_query_cases("landing", "warehouse"),
    *map(READ_QUERY_CASES.pop, ["stored_star_audit", "dashboard_extracts"]),
]
IN_MEMORY_CASES = list(READ_QUERY_CASES.values())
REPLAY = pytest.param(
    warehouse_queries.warehouse_replay_with_restart,
    warehouse_sql.FACT_SALES,
    id="replay",
)


@pytest.mark.parametrize(("query", "sql"), [*IN_MEMORY_CASES, *PERSISTED_CASES, REPLAY])
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


@pytest.mark.parametrize(("query", "sql"), [*IN_MEMORY_CASES, REPLAY])
def test_query_matches_sql_on_typical_data(spark, small_dir, query, sql):
    assert_matches_sql(query(spark, small_dir), sql, small_dir)
