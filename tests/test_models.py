"""Test model quality on held-out data and model invariants on edge-case data."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, posexplode

from starhouse import Inputs, LiveStar
from starhouse.models import queries
from starhouse.models.backorder_risk import build_order_features
from starhouse.models.demand import forecast_demand
from starhouse.models.segments import with_segments
from starhouse.plans.sql import STAR_CTES
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows, run_sql

FIRST_WEEK = date(2021, 3, 22)


def test_backorder_risk_auc_and_calibration_on_holdout_orders(spark, medium_dir):
    scored = queries.backorder_risk_model(spark, medium_dir).toArrow()
    labels = scored["needs_backorder"].to_numpy()
    risk = scored["risk"].to_numpy()
    area_under_curve = (
        np.searchsorted(np.sort(risk[~labels]), risk[labels]).mean() / (~labels).sum()
    )
    assert area_under_curve >= 0.70
    assert abs(risk.mean() - labels.mean()) <= 0.05


def test_each_holdout_order_gets_one_risk_score(spark, awkward_dir):
    scored = (
        queries.backorder_risk_model(spark, awkward_dir)
        .filter("risk BETWEEN 0 AND 1")
        .drop("risk")
    )
    holdout_sql = "SELECT DISTINCT order_id, backorder_order_id IS NOT NULL FROM sales_orders WHERE order_date > '2019-12-31'"
    assert_same_rows(scored, run_sql(holdout_sql, awkward_dir))


def test_risk_features_do_not_leak_post_order_data(spark, awkward_dir):
    inputs = Inputs.from_parquet(spark, awkward_dir)
    post_order_columns = [
        "picked_quantity",
        "picked_by_person_id",
        "picking_completed_when",
        "last_edited_by",
        "last_edited_when",
    ]
    null_columns = dict.fromkeys([*post_order_columns, "backorder_order_id"], lit(None))
    tables = ("sales_orders", "sales_order_lines")
    masked_inputs = inputs.replacing(
        **{name: inputs[name].withColumns(null_columns) for name in tables}
    )
    assert_same_rows(
        *(
            build_order_features(source).select("order_id", posexplode("features"))
            for source in (inputs, masked_inputs)
        )
    )


def test_forecast_beats_naive_last_week_baseline(spark, medium_dir):
    weekly_sql = f"{STAR_CTES} SELECT stock_item_id, date_trunc('week', order_date)::DATE, sum(quantity) FROM sales GROUP BY ALL"
    demand = Counter(
        {
            (item, week): quantity or 0
            for item, week, quantity in run_sql(weekly_sql, medium_dir)
        }
    )
    rows = queries.item_demand_forecast(spark, medium_dir).collect()
    assert [(len(rows),)] == run_sql("SELECT 4 * count(*) FROM stock_items", medium_dir)
    assert all(
        actual == demand[item, week] and forecast >= 0
        for item, week, actual, forecast in rows
    )
    squared_error = sum((actual - forecast) ** 2 for _, _, actual, forecast in rows)
    assert squared_error < sum(
        (actual - demand[item, date(2021, 3, 15)]) ** 2 for item, _, actual, _ in rows
    )
    assert (
        0.5
        <= sum(row.forecast_quantity for row in rows)
        / sum(row.actual_quantity for row in rows)
        <= 2
    )


def test_forecast_does_not_leak_future_data(spark, small_dir):
    inputs = Inputs.from_parquet(spark, small_dir)
    training_inputs = inputs.replacing(
        sales_orders=inputs["sales_orders"].filter(col("order_date") < FIRST_WEEK)
    )
    forecasts = (
        forecast_demand(LiveStar(source), source["stock_items"], FIRST_WEEK)
        for source in (inputs, training_inputs)
    )
    assert_same_rows(*(df.drop("actual_quantity") for df in forecasts))


def test_forecasts_are_finite_on_edge_case_data(spark, awkward_dir):
    forecasts = (
        queries.item_demand_forecast(spark, awkward_dir)
        .toArrow()["forecast_quantity"]
        .to_numpy()
    )
    assert (
        len(forecasts) == 9 * 4
        and np.isfinite(forecasts).all()
        and (forecasts >= 0).all()
    )


def test_segments_are_compact_and_rfm_metrics_are_exact(spark, medium_dir):
    segments = queries.customer_segments(spark, medium_dir)
    rfm_sql = f"""{STAR_CTES}
        SELECT customer_id, max(max(order_date)) OVER () - max(order_date), count(DISTINCT order_id),
               coalesce(sum(amount), 0)
        FROM sales WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1"""
    assert_same_rows(segments.drop("segment_id"), run_sql(rfm_sql, medium_dir))

    matrix = np.array(segments.collect(), dtype=float)
    log_features = np.log1p(matrix[:, 1:4].clip(0))
    labels = matrix[:, 4].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == segment].mean(0) for segment in range(5)])
    assert (
        ((points[:, None] - centroids) ** 2).sum(2).argmin(1) == labels
    ).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.45 * (points**2).sum()


@pytest.mark.parametrize("customers", [0, 1, 3])
def test_identical_customers_share_a_segment(spark, customers):
    ddl = "customer_id int, recency_days int, order_count int, revenue int"
    profiles = make_dataframe(spark, ddl, [(i, 0, 1, -5) for i in range(customers)])
    assert [row.segment_id for row in with_segments(profiles).collect()] == [
        0
    ] * customers


def baskets(data_dir: str, date_filter: str) -> dict[int, set[int]]:
    purchases_sql = f"""{STAR_CTES} SELECT customer_id, list(stock_item_id) FROM sales
        WHERE customer_id IS NOT NULL AND stock_item_key IS NOT NULL AND order_date {date_filter} GROUP BY 1"""
    return {
        customer: set(items) for customer, items in run_sql(purchases_sql, data_dir)
    }


def get_validated_recommendations(spark, data_dir: str) -> dict[int, list[int]]:
    training_baskets = baskets(data_dir, "<= '2020-12-31'")
    recommendations = defaultdict(list)
    for customer, rank, item in sorted(
        queries.item_recommendations(spark, data_dir).collect()
    ):
        recommendations[customer].append(item)
        assert rank == len(recommendations[customer]) and customer in training_baskets
    sold_items = set().union(*training_baskets.values())
    for customer, items in training_baskets.items():
        candidates = sold_items - items
        assert (
            len(set(recommendations[customer]) & candidates)
            == len(recommendations[customer])
            == min(10, len(candidates))
        )
    return recommendations


def test_recommendations_beat_popularity_baseline_on_holdout_sales(spark, medium_dir):
    training_baskets = baskets(medium_dir, "<= '2020-12-31'")
    holdout_baskets = baskets(medium_dir, "> '2020-12-31'")
    buyer_counts = Counter(
        item for items in training_baskets.values() for item in items
    )
    ranking = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    bestsellers = {
        customer: [item for item in ranking if item not in items][:10]
        for customer, items in training_baskets.items()
    }

    def count_hits(recommendations: dict[int, list[int]]) -> int:
        return sum(
            bool(holdout_baskets.get(customer, set()) & set(items))
            for customer, items in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, medium_dir)
    ) > 1.1 * count_hits(bestsellers)


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir"])
def test_recommends_all_candidates_when_fewer_than_top_k(spark, request, data):
    get_validated_recommendations(spark, request.getfixturevalue(data))
