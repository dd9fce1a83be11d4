from __future__ import annotations

import pytest

from starhouse.audits.stored import count_rule_violations, find_key_gaps
from starhouse.warehouse.salvage import summarize_key_faults, repair_star_schema
from starhouse.warehouse.star_tables import KEYS, StarTables
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def damaged(spark, awkward_dir) -> StarTables:
    return StarTables.from_parquet(spark, awkward_dir)


@pytest.fixture(scope="module")
def salvaged(damaged) -> StarTables:
    return repair_star_schema(damaged)


def test_repair_resolves_all_rule_violations(damaged, salvaged):
    assert all(rule.breaches for rule in count_rule_violations(damaged).collect())
    assert not any(rule.breaches for rule in count_rule_violations(salvaged).collect())


def test_repair_preserves_facts_and_distinct_dimension_versions(damaged, salvaged):
    sales = damaged.facts.drop(*KEYS.values())
    assert_same_rows(salvaged.facts.select(sales.columns), sales)
    assert_same_rows(
        salvaged.dimensions["customer"].drop("customer_key"),
        damaged.dimensions["customer"].distinct(),
    )


def test_repair_rekeys_only_sales_with_known_dimension_member(salvaged):
    faults = summarize_key_faults(salvaged).collect()
    assert {row.fault for row in faults if row.mended_sales} == {"version_starts_later"}
    assert {row.fault for row in faults if not row.mended_sales} == {
        "null_key",
        "dangling_key",
        "shared_key",
        "no_day",
    }


def test_repair_of_empty_star_schema_returns_empty_tables(damaged):
    dimensions = {name: df.limit(0) for name, df in damaged.dimensions.items()}
    repaired = repair_star_schema(
        StarTables(damaged.facts.limit(0), dimensions, damaged.cutoff)
    )
    assert (
        repaired.facts.isEmpty()
        and repaired.dimensions["date"].isEmpty()
        and find_key_gaps(repaired).isEmpty()
    )
