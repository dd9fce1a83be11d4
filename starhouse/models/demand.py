"""A top-down forecast of weekly demand per stock item.

Most items' sales are too sparse to model as individual time series. Total demand is therefore forecast first, from
its recent level and last year's seasonality, and then allocated to items by their long-run share of demand.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    expr,
    get,
    lit,
    try_divide,
)

from starhouse.functions.dates import week_start
from starhouse.functions.measures import zero_if_null, total
from starhouse.plans.star import Star
from starhouse.session import materialize

# The averaging window for the demand level, and the half-life of a sale's weight in an item's share.
LEVEL_WEEKS = 8
SHARE_HALF_LIFE_WEEKS = 52

# Last year's seasonality is smoothed with a centred moving average over this many weeks on either side.
SEASON_RADIUS_WEEKS = 3


def forecast_demand(
    star: Star,
    stock_items: DataFrame,
    first_week: date,
    horizon_weeks: int = 4,
    season_weight: float = 0.7,
) -> DataFrame:
    """Return forecast and actual demand to date per item and week, starting on the Monday ``first_week``.

    Only sales ordered before ``first_week`` affect the forecast. One year gives a noisy estimate of seasonality, so
    the seasonal factor is damped by the exponent ``season_weight``: 0 ignores it and 1 applies it in full.
    """
    if first_week.weekday() != 0:
        raise ValueError(f"{first_week} is not a Monday")
    week_offset = (
        (datediff(week_start("order_date"), lit(first_week)) / 7)
        .cast("int")
        .alias("week")
    )
    demand = materialize(
        star.lines(item=["stock_item_id"])
        .groupBy("stock_item_id", week_offset)
        .agg(total("total_quantity").alias("quantity"))
        .filter(f"stock_item_id IS NOT NULL AND week < {horizon_weeks}")
    )
    history = demand.filter("week < 0").selectExpr(
        "stock_item_id", "week", "double(greatest(quantity, 0)) AS quantity"
    )
    weight = expr(f"sum(quantity * pow(2, week / {SHARE_HALF_LIFE_WEEKS}))")
    normalized_forecasts = (
        try_divide(expr(_total_forecast_sql(weeks_ahead, season_weight)), weight)
        for weeks_ahead in range(horizon_weeks)
    )
    forecast_per_weight = history.agg(array(*normalized_forecasts)).scalar()
    return (
        stock_items.join(
            history.groupBy("stock_item_id").agg(weight.alias("weight")),
            "stock_item_id",
            "left",
        )
        .selectExpr(
            "stock_item_id",
            "weight",
            f"explode(sequence(0, {horizon_weeks - 1})) AS week",
        )
        .join(demand, ["stock_item_id", "week"], "left")
        .select(
            "stock_item_id",
            date_add(lit(first_week), col("week") * 7).alias("week_start"),
            zero_if_null("quantity").alias("actual_quantity"),
            zero_if_null(col("weight") * get(forecast_per_weight, "week")).alias(
                "forecast_quantity"
            ),
        )
    )


def _total_forecast_sql(weeks_ahead: int, season_weight: float) -> str:
    """Build SQL for total demand at ``weeks_ahead``: the recent level times last year's damped seasonal factor."""

    def build_mean_sql(start: int, end: int) -> str:
        return f"(sum(quantity) FILTER (WHERE week >= {start} AND week <= {end}) / {end - start + 1})"

    prior_year_mean = build_mean_sql(
        weeks_ahead - 52 - SEASON_RADIUS_WEEKS, weeks_ahead - 52 + SEASON_RADIUS_WEEKS
    )
    seasonal_factor = f"coalesce(try_divide({prior_year_mean}, {build_mean_sql(-52 - LEVEL_WEEKS, -53)}), 1)"
    return (
        f"{build_mean_sql(-LEVEL_WEEKS, -1)} * pow({seasonal_factor}, {season_weight})"
    )
