"""Entry points that train and apply each model on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.models import backorder_risk
from starhouse.models.demand import forecast_demand
from starhouse.models.recommendations import get_purchases_through, recommend_items
from starhouse.models.segments import build_rfm_profiles, with_segments
from starhouse.operators.tables import split_at_cutoff
from starhouse.plans.star import LiveStar
from starhouse.session import materialize, new_scratch_path
from starhouse.sources.inputs import Inputs


def backorder_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on orders dated on or before the cutoff, and predict the backorder risk of later orders."""
    inputs = Inputs.from_parquet(spark, data_dir)
    model_path = new_scratch_path(spark, "backorder-model")
    train_df, test_df = split_at_cutoff(
        materialize(backorder_risk.build_order_features(inputs)),
        "order_date",
        inputs.cutoff,
    )
    backorder_risk.train(train_df, model_path)
    return backorder_risk.score(test_df, model_path)


def item_demand_forecast(
    spark: SparkSession, data_dir: str, first_week: date = date(2021, 3, 22)
) -> DataFrame:
    """Return each item's forecast and actual quantity for the four weeks starting at ``first_week``."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return forecast_demand(LiveStar(inputs), inputs["stock_items"], first_week)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recency, order count, revenue and segment (one of five) of each customer with orders."""
    return with_segments(build_rfm_profiles(Inputs.from_parquet(spark, data_dir)))


def item_recommendations(
    spark: SparkSession, data_dir: str, train_end_date: date = date(2020, 12, 31)
) -> DataFrame:
    """Recommend ten new items per customer, based on sales ordered on or before ``train_end_date``."""
    return recommend_items(
        get_purchases_through(Inputs.from_parquet(spark, data_dir), train_end_date)
    )
