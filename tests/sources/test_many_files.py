"""Tests for deliveries with many small files. All file contents, including corrupt bytes, are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from starhouse import Days, FolderTree
from starhouse.sources.file_tree import CHANGES, ORDERS
from tests.builders import settings, write_files
from tests.comparison import assert_same_rows

FIRST, SECOND = date(2020, 1, 1), date(2020, 1, 2)


@pytest.fixture
def root(tmp_path) -> str:
    folder = f"changes/{SECOND}/cities"
    root_path = tmp_path / "a delivery"
    files = {
        f"changes/{FIRST}/customers/{i}.csv": f"\ufeffid\r\n{i}\r\n" for i in range(600)
    }
    edge_case_names = [
        "_a.csv",
        ".b.csv",
        "é+%3A#?[] {}.csv",
        "c.csv.tmp",
        "old/d.csv",
        "batch=1/e.csv",
    ]
    files |= {f"{folder}/{name}": "id\n1" for name in edge_case_names} | {
        f"{folder}/empty.csv": ""
    }
    files |= {
        f"{folder}/{name}.csv": f"id\n{'x' * (3 << 20)}"
        for name in ("bulky [1]", "_bulky")
    }
    write_files(root_path, files | {f"changes/{SECOND}/_temporary/f.csv": "id\n1"})
    (root_path / folder / "damaged.csv").write_bytes(b"id\n\xff")
    return str(root_path)


def test_small_files_share_partitions_and_match_spark_reader(spark, root):
    tree = FolderTree(spark, root)
    reference_tree = FolderTree(spark, root, compacted=True)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "8m"}):
        assert (
            tree.lines(CHANGES, FIRST).rdd.getNumPartitions()
            <= spark.sparkContext.defaultParallelism
        )
    assert_same_rows(tree.lines(CHANGES), reference_tree.lines(CHANGES))
    assert_same_rows(
        tree.headers(CHANGES, ["cities"]), reference_tree.headers(CHANGES, ["cities"])
    )


def test_non_contiguous_days_add_no_per_file_overhead(spark, tmp_path):
    days = [FIRST + timedelta(days=offset) for offset in range(70)]
    tree = FolderTree(
        spark,
        write_files(
            tmp_path, {f"orders/OrderDatePartition={day}/a.csv": "id" for day in days}
        ),
    )
    weekdays = [day for day in days if day.weekday() < 5]

    def count_regexp_extracts(selected_days: list[date]) -> int:
        plan = (
            tree.listing(ORDERS, Days.of(selected_days))
            ._jdf.queryExecution()
            .optimizedPlan()
        )
        return plan.toString().count("regexp_extract")

    assert sorted(tree.stamps(ORDERS, Days.of(weekdays))) == weekdays
    assert count_regexp_extracts(weekdays) <= count_regexp_extracts(days)


def test_distributed_listing_produces_same_fingerprints_as_spark_listing(
    spark, root, tmp_path
):
    tree = FolderTree(spark, root)
    assert not tree.listing(CHANGES).inputFiles()
    before = tree.stamps(CHANGES)
    assert before == FolderTree(spark, root, compacted=True).stamps(CHANGES)
    write_files(tmp_path / "a delivery", {f"changes/{FIRST}/customers/7.csv": "id\n8"})
    after = tree.stamps(CHANGES)
    assert after[FIRST] != before[FIRST] and after[SECOND] == before[SECOND]
