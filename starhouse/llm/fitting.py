"""Shared classifier training utilities: bounded sampling of labelled texts and a small log loss optimizer."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from starhouse.llm.tables import stage


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    sample_size: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return (draw, label, text) for up to ``sample_size`` documents labelled 0 or 1, sampled by a hash of their id.

    Null ids and labels with no matching document are dropped. Multiple labels for an id are averaged, and
    documents are deduplicated by id. Sorting by ``draw`` gives a deterministic order across runs.
    """
    labels_by_id = labels.filter(col(label).cast("double").isin(0, 1)).groupBy(
        col(doc_id).alias("id")
    )
    matched_labels = labels_by_id.agg(
        avg(col(label).cast("double")).alias("label")
    ).join(docs.select(col(doc_id).alias("id")), "id", "left_semi")
    sampled_labels = stage(
        matched_labels.withColumn("draw", xxhash64("id"))
        .orderBy("draw")
        .limit(sample_size)
    )
    texts = docs.select(col(doc_id).alias("id"), col(text).cast("string").alias("text"))
    return (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("draw", "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimize_log_loss(
    predict: Callable[[np.ndarray], np.ndarray],
    compute_jacobian: Callable[[np.ndarray], np.ndarray],
    labels: np.ndarray,
    prior: np.ndarray,
    penalty: float | np.ndarray,
    max_iterations: int = 40,
) -> np.ndarray:
    """Find the parameters that minimize log loss plus ``penalty`` / 2 times their squared distance from ``prior``.

    ``predict`` returns each example's probability of label 1, and ``compute_jacobian`` its derivative with respect
    to each parameter. Uses Fisher scoring with step halving whenever a step would increase the loss.
    """

    def evaluate(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        probs = predict(parameters).clip(1e-9, 1 - 1e-9)
        log_loss = -labels @ np.log(probs) - (1 - labels) @ np.log1p(-probs)
        return log_loss + np.sum(penalty * (parameters - prior) ** 2) / 2, probs

    parameters, (loss, probs) = prior, evaluate(prior)
    for _ in range(max_iterations):
        jacobian = compute_jacobian(parameters)
        weighted_jacobian = jacobian.T / (probs * (1 - probs))
        gradient = weighted_jacobian @ (probs - labels) + penalty * (parameters - prior)
        step = np.linalg.solve(
            weighted_jacobian @ jacobian + penalty * np.eye(len(prior)), gradient
        )
        while (trial := evaluate(parameters - step))[0] > loss and np.abs(
            step
        ).max() > 1e-6:
            step /= 2
        improvement, parameters, (loss, probs) = (
            loss - trial[0],
            parameters - step,
            trial,
        )
        if improvement <= 1e-4 * (1 + loss):
            break
    return parameters
