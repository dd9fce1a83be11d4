"""Tests for scanning files on disk. All file contents, including malformed lines, are synthetic."""

from __future__ import annotations

from datetime import date
from itertools import product

import pytest

from starhouse import FolderTree
from starhouse.sources.file_tree import AREAS, DIMS, ORDERS
from starhouse.sources.foreign_tree import ForeignTree
from starhouse.sources.scans import (
    Scan,
    scan_change_feed,
    scan_code_lists,
    scan_day_folders,
    scan_inferred,
    scan_typed,
)
from starhouse.sources.schemas import CITIES, ENTITIES, ID, TEXT, columns
from starhouse.sources.text_files import TextFiles, split_lines, write_lines
from tests.awkward_data import generate_edge_case_files
from tests.builders import make_dataframe, make_packed_tree, settings, write_files
from tests.comparison import assert_same_rows


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    files = {
        "a.csv": 'id|name\r\n1.0|"x|y"\r\n\r\n2.5|half\r\n3|"open\r\n4|a|b\r\n5|""\r\n6|',
        "b.csv": "name|spare|id\nswapped|0|7\n",
        "c.csv": "id\n8\n",
        "empty.csv": "",
        "header.csv": "id|name\n",
        "partial.csv.tmp": "id|name\n9|stray\n",
    }
    scan = scan_typed(spark, write_files(tmp_path, files), columns(id=ID, name=TEXT))
    assert_same_rows(scan.rows, [(1, "x|y"), (5, ""), (6, None), (7, "swapped")])
    assert_same_rows(
        scan.rejects.selectExpr(
            "substring_index(file_path, '/', -1)", *scan.rejects.columns[1:]
        ),
        [
            ("a.csv", 4, "unfit_value", "id", "2.5|half"),
            ("a.csv", 5, "broken", None, '3|"open'),
            ("a.csv", 6, "broken", None, "4|a|b"),
            ("c.csv", 2, "missing_column", "name", "8"),
        ],
    )


def test_scan_reads_hidden_files_and_skips_subfolders(spark, tmp_path):
    files = {
        "a.csv": "id\n1",
        "_b.csv": "id\n2\nn/a",
        ".c.csv": "id\n3",
        "old/d.csv": "id\n4",
        "x=1/e.csv": "id\n5",
    }
    scan = scan_typed(spark, write_files(tmp_path, files), columns(id=ID))
    assert_same_rows(scan.rows, [(1,), (2,), (3,)])
    assert scan.rejects.first().file_path.endswith(f"{tmp_path}/_b.csv")


def test_code_lists_keep_schema_despite_invalid_values(spark, tmp_path):
    files = {
        "dims/colors/a.csv": "code_id|code_name|last_edited_by|valid_from\n1|Red|2|\nn/a|Blue||",
        "dims/buying_groups/a.csv": "code_name|code_id\n7|2.0",
        "dims/people/a.csv": "code_id\n9",
    }
    codes_df = scan_code_lists(spark, write_files(tmp_path, files))
    assert [data_type for _, data_type in codes_df.dtypes] == [
        "string",
        "bigint",
        "string",
        "bigint",
        "timestamp_ntz",
    ]
    expected = [
        ("colors", 1, "Red", 2),
        ("colors", None, "Blue", None),
        ("buying_groups", 2, "7", None),
    ]
    assert_same_rows(codes_df.drop("valid_from"), expected)


def test_schema_is_inferred_from_all_files(spark, tmp_path):
    files = {
        "a.csv": "id;rate;zip;at;day;flag;blank\n1;2;01234;2020-01-01 00:00:00;2020-01-01;True;\n",
        "b.csv": "id;rate;zip;at;day;flag;blank;odd name\n2.0;2.5;99999;2020-01-01 00:00:00.1234567;;0;;n/a\n",
    }
    folder = write_files(tmp_path, files)
    expected_types = [
        "bigint",
        "decimal(38,10)",
        "string",
        "timestamp_ntz",
        "date",
        "boolean",
        "string",
        "string",
        "string",
    ]
    assert [
        data_type for _, data_type in scan_inferred(spark, folder, ";").dtypes
    ] == expected_types
    overridden_df = scan_inferred(spark, folder, ";", columns(rate=ID, absent=ID))
    assert_same_rows(overridden_df.select("rate", "absent"), [(2, None), (None, None)])


def test_change_feed_reads_plain_and_hive_style_date_partitions(spark, tmp_path):
    header = "|".join(CITIES.names)
    folders = [
        "2020-01-01/cities",
        "day=2020-01-02/cities",
        "2020-01-02/countries",
        "2020-02-30/cities",
    ]
    files = {
        f"changes/{folder}/a.csv": f"{header}\n{i}|||||||"
        for i, folder in enumerate(folders)
    }
    root = write_files(tmp_path, files)
    feed_df = scan_change_feed(spark, root, "cities").rows
    assert_same_rows(
        feed_df.select("city_id", "file_date"),
        [(0, date(2020, 1, 1)), (1, date(2020, 1, 2))],
    )
    assert (
        len(scan_change_feed(spark, root, "cities", date(2020, 1, 1)).rows.inputFiles())
        == 1
    )


def test_missing_partition_is_empty_but_missing_root_raises(spark, tmp_path):
    assert (
        scan_day_folders(spark, str(tmp_path), ORDERS, date(2020, 1, 5)).rows.count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        scan_change_feed(spark, f"{tmp_path}/nowhere", "cities")
    with pytest.raises(FileNotFoundError):
        scan_typed(spark, f"{tmp_path}/nowhere", CITIES)


@pytest.mark.parametrize("area", AREAS, ids=lambda area: area.name)
def test_folder_tree_matches_packed_tree(spark, tmp_path, area):
    hidden_paths = [
        "dims/people/_a.csv",
        "changes/2020-01-01/cities/.a.csv",
        "order_lines/OrderDate=2020-01-01/_a.csv",
    ]
    files = generate_edge_case_files() | dict.fromkeys(
        [*hidden_paths, "dims/old/dims/people/a.csv"], "id\n1"
    )
    folder_tree = FolderTree(spark, write_files(tmp_path / "a delivery", files))
    trees = (folder_tree, make_packed_tree(spark, files))
    assert_same_rows(*(tree.lines(area).drop("file_path") for tree in trees))
    assert_same_rows(*(tree.headers(area).drop("file_path") for tree in trees))


def test_foreign_tree_maps_source_names_to_declared_names(spark, tmp_path):
    def make_pascal_case_header(schema) -> str:
        return (
            "|".join(schema.names)
            .title()
            .replace("_Id", "ID")
            .replace("_Url", "URL")
            .replace("_", "")
        )

    files = {
        "Full/Shop_Customers/a.csv": f"{make_pascal_case_header(ENTITIES['customers'])}\n1{'|' * 30}",
        "Full/Shop_Colors/a.csv": "ColorID|Shade|LastEditedBy|ValidFrom|ValidTo\n2||||",
        "Full/calendar/a.csv": "DateKey|Date|Day|WeekDay|WeekDayName|Month|MonthName|Quarter|Year\n3||||||||",
        "New_Orders/OrderDatePartition=2020-01-01/a.csv": f"{make_pascal_case_header(ENTITIES['orders'])}\n4{'|' * 15}",
    }
    root = write_files(tmp_path, files)
    entity_mapping = {"Shop_Customers": "customers", "Shop_Colors": "colors"}
    column_overrides = {"colors": {"Shade": "code_name"}}
    tree = ForeignTree(
        spark,
        root,
        {"dims": "Full", "orders": "New_Orders"},
        entity_mapping,
        column_overrides,
    )
    area_by_entity = {
        "customers": DIMS,
        "colors": DIMS,
        "calendar": DIMS,
        "orders": ORDERS,
    }
    scans = [
        Scan(tree.records(area, entities=[entity]), ENTITIES[entity])
        for entity, area in area_by_entity.items()
    ]
    assert [[row[0] for row in scan.rows.collect()] for scan in scans] == [
        [1],
        [2],
        [3],
        [4],
    ]
    assert date(2020, 1, 1) in tree.stamps(ORDERS)


def test_splitting_large_file_across_tasks_preserves_line_numbers(spark, tmp_path):
    text = "\r\n".join(
        ["the|header", *("" if i % 50 == 0 else f"line|{i}" for i in range(2, 3000))]
    )
    files = {
        "large.csv": text,
        "other.csv": text.replace("header", "second"),
        "small.csv": "h\n1",
    }
    folder = write_files(tmp_path, files)
    expected = TextFiles(spark, [folder], ".csv").lines().toArrow()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        split_df = TextFiles(spark, [folder], ".csv").lines(whole_file_bytes=100)
    assert len(split_df.inputFiles()) > 10
    assert_same_rows(split_df, expected)


def test_bom_and_line_ending_handling_is_independent_of_file_size(spark, tmp_path):
    lines_by_ending = {
        "": ["2"],
        "\n": ["2"],
        "\r\n": ["2"],
        "\r": ["2\r"],
        "\r\r\n": ["2\r"],
        "\n\r": ["2", "\r"],
    }
    files, expected = {}, []
    for i, (bom, ending) in enumerate(product(["", "\ufeff"], lines_by_ending)):
        files[f"{i}.csv"] = f"{bom}id\r\n1\r1\n2{ending}"
        expected += [
            (f"{i}.csv", "id", *line)
            for line in enumerate(["id", "1\r1", *lines_by_ending[ending]], 1)
        ]
    text_files = TextFiles(spark, [write_files(tmp_path, files)], ".csv")
    packed_lines_df = split_lines(
        make_dataframe(spark, "file_path string, file_text string", files.items()),
        deal_out=True,
    )
    for lines_df in (
        packed_lines_df,
        text_files.lines(),
        text_files.lines(whole_file_bytes=1),
    ):
        actual_df = lines_df.selectExpr(
            "substring_index(file_path, '/', -1)", "header", "line_number", "text"
        )
        assert_same_rows(actual_df.filter("text != ''"), expected)
    for headers_df in (text_files.headers(), text_files.headers(whole_file_bytes=1)):
        assert_same_rows(headers_df.select("header"), [("id",)] * len(files))


def test_lines_with_different_headers_are_written_to_separate_files(spark, tmp_path):
    lines_df = spark.range(60).selectExpr(
        "id % 2 AS folder",
        "string(id % 15) AS header",
        "string(id) AS text",
        "'f' AS file_path",
        "id AS line_number",
    )
    write_lines(lines_df, str(tmp_path), ["folder"], None)
    files = [
        [*map(int, path.read_text().split())] for path in tmp_path.glob("*/part-*")
    ]
    assert sorted(files) == sorted([i % 15, i, i + 30] for i in range(30))


@pytest.mark.parametrize("order_by", [(), ("line_number",)])
def test_large_partition_is_written_as_multiple_files_with_headers(
    spark, tmp_path, order_by
):
    lines_df = spark.range(1000).selectExpr(
        "IF(id < 990, 'large', 'small') AS folder",
        "'head' AS header",
        "string(id) AS text",
        "'f' AS file_path",
        "id AS line_number",
    )
    write_lines(lines_df, str(tmp_path), ["folder"], None, order_by, file_bytes=500)
    files = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("folder=large/part-*"))
    ]
    written_ids = [int(line) for file in files for line in file[1:]]
    assert len(files) >= 8 and {file[0] for file in files} == {"head"}
    assert (written_ids if order_by else sorted(written_ids)) == list(range(990))
    assert len(list(tmp_path.glob("folder=small/part-*"))) == 1
