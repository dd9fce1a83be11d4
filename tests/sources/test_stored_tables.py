from __future__ import annotations

from datetime import date

from starhouse.days import Days
from starhouse.sources.batch_tables import AppendTable, UpsertTable
from starhouse.sources.day_table import DayTable
from starhouse.sources.load_log import LoadLog
from starhouse.sources.schemas import DATE, ID, columns
from tests.builders import list_data_files, make_dataframe, settings
from tests.comparison import assert_same_rows

MON = date(2020, 1, 6)
TUE = date(2020, 1, 7)
WED = date(2020, 1, 8)
DAY_TABLE_SCHEMA = "id bigint, day date"


def make_day_table(spark, folder) -> DayTable:
    return DayTable(spark, f"{folder}/table", columns(id=ID, day=DATE), "day")


def test_replace_overwrites_only_target_partitions_and_clears_those_without_rows(
    spark, tmp_path
):
    table = make_day_table(spark, tmp_path)
    assert table.read().count() == 0
    table.replace(
        make_dataframe(spark, DAY_TABLE_SCHEMA, [(1, MON), (2, TUE), (3, WED)]),
        Days.since(MON),
    )
    monday_files = list_data_files(table.root, f"day={MON}")
    table.replace(
        make_dataframe(spark, DAY_TABLE_SCHEMA, [(9, MON), (4, WED)]),
        Days.between(TUE, WED),
    )
    assert_same_rows(table.read(), [(1, MON), (4, WED)])
    assert_same_rows(spark.read.parquet(table.root), [(1, MON), (4, WED)])
    assert list_data_files(table.root, f"day={MON}") == monday_files
    assert len(table.read(WED).inputFiles()) == 1
    assert table.days() == Days.of([MON, WED]) and not list_data_files(
        table.root, f"day={TUE}"
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    table = make_day_table(spark, tmp_path)
    day_expr = f"IF(id < 10, DATE '{MON}', DATE '{TUE}') AS day"
    df = spark.range(0, 60_000, 1, 8).selectExpr("xxhash64(id) AS id", day_expr)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}):
        table.replace(df, Days.since(MON))
    assert len(list_data_files(table.root, f"day={MON}")) == 1
    assert len(list_data_files(table.root, f"day={TUE}")) >= 4


def test_load_log_uses_latest_entry_per_day(spark, tmp_path):
    log = LoadLog(spark, f"{tmp_path}/log")
    assert not log.loaded()
    log.record(Days.through(WED))
    log.reopen(Days.since(TUE))
    log.record(Days.of(WED))
    assert LoadLog(spark, log.root).loaded() == Days.through(MON) | Days.of(WED)


def test_load_log_detects_days_with_changed_files(spark, tmp_path):
    log = LoadLog(spark, f"{tmp_path}/log")
    log.record_stamps({MON: 1, TUE: -(2**63)})
    log.record_stamps({MON: 3})
    assert log.outdated({MON: 1, TUE: -(2**63), WED: 4}) == {MON: 1, WED: 4}


def test_upsert_table_prunes_buckets_by_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), columns(id=ID), ["id"])
    table.merge(0, spark.range(1000), lambda _, changes_df: changes_df)
    matched_df = table.read(make_dataframe(spark, "id int", [(7,)]))
    assert_same_rows(matched_df, [(7,)])
    assert (len(matched_df.inputFiles()), len(table.read().inputFiles())) == (
        1,
        table.buckets,
    )


def test_upserts_replace_all_rows_per_key_and_are_compacted(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), columns(key=ID, value=ID), ["key"], full_every=2
    )
    batches = [
        [(1, 1), (1, 2), (2, 1), (None, 1)],
        [(1, 3)],
        [(None, 2), (None, 3)],
        [(3, 1)],
    ]
    for batch_id, rows in [*enumerate(batches), (1, [(1, 99)])]:
        table.merge(
            batch_id,
            make_dataframe(spark, "key bigint, value bigint", rows),
            lambda _, changes_df: changes_df,
        )
    assert_same_rows(table.read(), [(1, 3), (2, 1), (None, 2), (None, 3), (3, 1)])
    assert {path.split("/")[-3] for path in table.read().inputFiles()} == {
        "full=2",
        "batch=3",
    }


def test_uncommitted_batch_is_ignored_and_overwritten_on_retry(spark, tmp_path):
    def make_batch(*days: date):
        return make_dataframe(spark, "id bigint, file_date date", enumerate(days))

    table = AppendTable(spark, str(tmp_path), columns(id=ID, file_date=DATE))
    table.append(0, make_batch(MON, TUE))
    spark.range(50, 60).write.parquet(f"{tmp_path}/file_date={TUE}/batch=1")
    assert table.read().count() == 2
    for _ in range(2):
        table.append(1, make_batch(TUE))
    assert_same_rows(table.read(), [(0, MON), (1, TUE), (0, TUE)])
    assert len(table.read(Days.of(MON)).inputFiles()) == 1
