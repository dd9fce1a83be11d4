from __future__ import annotations

from datetime import date, datetime

import pytest

from starhouse.landing.queries import sample_rows_by_count, sample_rows_by_fraction
from starhouse.operators.sampling import sample_by_count, sample_by_fraction
from starhouse.operators.tables import (
    conform_to_schema,
    count_after_cutoff,
    split_at_cutoff,
    union_by_name,
)
from starhouse.sources.schemas import ID, TEXT, columns
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, to_multiset, run_sql


def test_conform_to_schema_reorders_casts_and_raises_on_missing_columns(spark):
    df = make_dataframe(spark, "name string, spare int, id int", [("a", 0, 1)])
    assert conform_to_schema(df, columns(id=ID, name=TEXT)).dtypes == [
        ("id", "bigint"),
        ("name", "string"),
    ]
    with pytest.raises(ValueError, match="people lacks the declared columns age"):
        conform_to_schema(df, columns(id=ID, age=ID), "people")


def test_union_by_name_aligns_columns_and_keeps_duplicates(spark):
    row_by_schema = {"a int, b int": (1, 2), "b int, a int": (2, 1), "c int": (3,)}
    dfs = [make_dataframe(spark, ddl, [row]) for ddl, row in row_by_schema.items()]
    assert_same_rows(union_by_name(dfs), [(1, 2, None), (1, 2, None), (None, None, 3)])


def test_history_includes_entire_cutoff_day(spark):
    cutoff = date(2019, 12, 31)
    end_of_day = datetime(2019, 12, 31, 23, 59, 59, 999999)
    next_midnight = datetime(2020, 1, 1)
    df = make_dataframe(
        spark, "at timestamp_ntz", [(end_of_day,), (next_midnight,), (None,)]
    )
    assert [
        list(to_multiset(split_df)) for split_df in split_at_cutoff(df, "at", cutoff)
    ] == [[(end_of_day,)], [(next_midnight,)]]
    counts_df = count_after_cutoff({"some": df, "none": df.limit(0)}, "at", cutoff)
    assert_same_rows(counts_df, [("some", 3, 1), ("none", 0, 0)])


def test_samples_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(2000)
    for sample_fn, size in ((sample_by_count, 200), (sample_by_fraction, 0.1)):
        sampled_rows = to_multiset(sample_fn(df, ["id"], size, seed=1))
        assert sampled_rows == to_multiset(
            sample_fn(df.repartition(7), ["id"], size, seed=1)
        )
        assert (
            sampled_rows & to_multiset(sample_fn(df, ["id"], size, seed=2))
        ).total() < 45


def test_sample_size_edge_cases(spark):
    assert sample_by_count(spark.range(5), ["id"], 200, seed=1).count() == 5
    assert [
        sample_by_fraction(spark.range(99), ["id"], fraction, seed=1).count()
        for fraction in (0, 1)
    ] == [0, 99]
    with pytest.raises(ValueError):
        sample_by_fraction(spark.range(5), ["id"], 1.5, seed=1)


def test_customer_sample_has_exact_size_and_is_uniform(spark, medium_dir):
    ids = [
        customer_id
        for (customer_id,) in run_sql(
            "SELECT customer_id FROM customer_snapshot ORDER BY 1", medium_dir
        )
    ]
    sampled_ids = {
        row.customer_id for row in sample_rows_by_count(spark, medium_dir).collect()
    }
    assert len(sampled_ids) == 200 and sampled_ids <= set(ids)
    assert 70 <= len(sampled_ids & set(ids[: len(ids) // 2])) <= 130


def test_supplier_sample_contains_about_half_the_rows(spark, medium_dir):
    ids = [
        supplier_id
        for (supplier_id,) in run_sql(
            "SELECT supplier_id FROM supplier_snapshot ORDER BY 1", medium_dir
        )
    ]
    sampled_ids = {
        row.supplier_id for row in sample_rows_by_fraction(spark, medium_dir).collect()
    }
    for group in (ids, ids[: len(ids) // 2]):
        assert (
            abs(len(sampled_ids & set(group)) - len(group) / 2)
            <= 2.5 * len(group) ** 0.5
        )
