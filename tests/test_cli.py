from __future__ import annotations

import re

import pytest

from starhouse.cli import main
from starhouse.warehouse.sql import EXTRACTS_TO_STAR
from tests.awkward_data import generate_edge_case_files
from tests.builders import write_files
from tests.comparison import assert_same_rows, run_sql


def test_end_to_end_load_query_repair_and_audit(spark, awkward_dir, tmp_path, capsys):
    delivery_dir = write_files(tmp_path / "delivery", generate_edge_case_files())
    lake_args = ["--lake", f"{tmp_path}/lake"]
    common_args = [*lake_args, "--warehouse", f"{tmp_path}/warehouse"]
    query = """
        SELECT order_line_id, valid_from_date FROM fact_sales LEFT JOIN dim_customers_scd2 USING (customer_key)"""

    main(["land", "--delivery", delivery_dir, *lake_args])
    main(["build", *common_args, "--cutoff", "2019-12-31"])
    main(["next-day", *common_args])
    assert "Loaded: 2020-01-01 through 2020-01-01" in capsys.readouterr().out
    main(["catch-up", *common_args])
    main(
        [
            "sql",
            "--warehouse",
            f"{tmp_path}/warehouse",
            query,
            "--output",
            f"{tmp_path}/answer",
        ]
    )

    expected = run_sql(
        f"SELECT order_line_id, customer_valid_from FROM ({EXTRACTS_TO_STAR})",
        awkward_dir,
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/answer"), expected)

    main(["repair", *common_args])
    recovered_count = int(
        re.search(r"Recovered sales: (\d+)", capsys.readouterr().out)[1]
    )
    main(["repair", *common_args])
    assert "Recovered sales: 0\nRestated sales: 0\n" in capsys.readouterr().out
    assert (
        spark.read.parquet(f"{tmp_path}/warehouse/fact_sales").count()
        == len(expected) + recovered_count
    )

    # The synthetic calendar export has duplicate keys, which is the only expected audit failure.
    with pytest.raises(SystemExit):
        main(["audit", "--warehouse", f"{tmp_path}/warehouse"])
    assert re.findall(r"(.*): [1-9]\d* of", capsys.readouterr().out) == [
        "date repeated_key"
    ]
