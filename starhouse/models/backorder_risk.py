"""Predict the probability that an order will need a backorder, using only data available at order time."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from starhouse.operators.joins import lookup_join
from starhouse.sources.inputs import Inputs

# A single undersupplied line causes a backorder, so the odds scale with sums over the order lines. The sums are
# log-transformed so that they act linearly on the log-odds.
_LINE_FEATURES = (
    "ln(count(*))",
    "ln(sum(exp(lead_months)))",
    "ln(sum(exp(2 * lead_months)))",
    "max(lead_months)",
    "avg(chilled)",
    "max(chilled * lead_months)",
    "avg(ln(1 + units))",
    "ln(1 + sum(units))",
    "avg(ln(1 + price))",
)

# asinh is roughly linear for short lead times and logarithmic for long ones, which keeps exp() from overflowing.
_LEAD_TIME_EXPR = "asinh(greatest(lead_time_days, 0) / 30) AS lead_months"


def build_order_features(inputs: Inputs) -> DataFrame:
    """Return one row per dated order: ``order_id``, ``order_date``, the label ``needs_backorder`` and ``features``.

    No picking or last-edited column is read, and no order's features depend on another order.
    """
    orders = (
        inputs["sales_orders"]
        .filter("order_date IS NOT NULL")
        .selectExpr(
            "order_id",
            "order_date",
            "backorder_order_id IS NOT NULL AS needs_backorder",
            "double(is_undersupply_backordered <=> true) AS accepts",
        )
        .distinct()
    )
    lines = inputs["sales_order_lines"].select(
        "order_line_id", "order_id", "stock_item_id", "quantity", "unit_price"
    )
    item_attributes = {
        "lead_time_days": "lead_time_days",
        "is_chiller_stock": "is_chiller_stock",
    }
    basket_features = (
        lookup_join(
            lines.distinct(),
            inputs["stock_items"],
            {"stock_item_id": "stock_item_id"},
            item_attributes,
        )
        .selectExpr(
            "order_id",
            _LEAD_TIME_EXPR,
            "double(is_chiller_stock <=> true) AS chilled",
            "double(greatest(quantity, 0)) AS units",
            "double(greatest(unit_price, 0)) AS price",
        )
        .groupBy("order_id")
        .agg(expr(f"array({', '.join(_LINE_FEATURES)})").alias("basket"))
    )
    features_sql = f"array_append(coalesce(basket, array_repeat(0D, {len(_LINE_FEATURES)})), accepts) AS features"
    return orders.join(basket_features, "order_id", "left").selectExpr(
        "order_id", "order_date", "needs_backorder", features_sql
    )


def train(orders: DataFrame, model_path: str) -> None:
    """Fit a logistic regression on :func:`build_order_features` rows and save it. ``model_path`` must not exist."""
    # Laplace smoothing: add one all-zero example per class so that training works even without any backorders.
    prior = orders.sparkSession.range(0, 2, 1, 1).selectExpr(
        "id = 1", f"array_repeat(0D, {len(_LINE_FEATURES) + 1})"
    )
    labelled_df = orders.select("needs_backorder", "features").union(prior)
    train_df = labelled_df.select(
        col("needs_backorder").cast("double").alias("label"), _feature_vector()
    )
    LogisticRegression(regParam=1e-3, maxIter=40, tol=1e-4).fit(train_df).save(
        model_path
    )


def score(orders: DataFrame, model_path: str) -> DataFrame:
    """Predict ``risk`` for :func:`build_order_features` rows using the model saved at ``model_path``."""
    scored = LogisticRegressionModel.load(model_path).transform(
        orders.withColumn("features", _feature_vector())
    )
    return scored.select(
        "order_id",
        "needs_backorder",
        vector_to_array(col("probability"))[1].alias("risk"),
    )


def _feature_vector() -> Column:
    return array_to_vector(col("features")).alias("features")
