"""Mixes sources to target weights by sampling with hash thresholds.

Every document has a deterministic hash. Each source is repeated for as many full epochs as its target allows, and
documents below a hash threshold get one extra copy to fill the remainder. The threshold comes from a histogram of
word counts per hash bucket, refining only the bucket that contains it. Documents are never sorted, large sources are
aggregated in parallel across all tasks, and the mixture for a smaller budget is always a subset of that for a larger one.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    md5,
    shiftright,
    shiftrightunsigned,
    struct,
    unhex,
    when,
    xxhash64,
)

from starhouse.llm.tables import stage
from starhouse.llm.texts import repartition_small_input
from starhouse.llm.words import word_count
from starhouse.operators.ordering import number_rows
from starhouse.operators.tables import union_by_name

# Adds a ``weight`` column to a table with one row per ``source``.
Weights = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 12

# Broadcast the narrow per-source tables when there are at most this many sources.
_BROADCAST_SOURCES = 100_000


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Assign weights by source name. The ``None`` key matches the null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        pairs = [(name, float(weight)) for name, weight in weights.items()]
        weight_lookup = sources.sparkSession.createDataFrame(
            pairs, "name string, weight double"
        )
        return (
            sources.join(weight_lookup, expr("source <=> name"), "left")
            .drop("name")
            .fillna(default, ["weight"])
        )

    return add_weights


def cyclic_weights(pattern: Sequence[float]) -> Weights:
    """Assign the weights in ``pattern`` round-robin to sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, [asc_nulls_last("source")], "place", start=0)
        weights = lit([float(weight) for weight in pattern])
        return numbered.withColumn(
            "weight", weights[(col("place") % len(pattern)).cast("int")]
        ).drop("place")

    return add_weights


class DataMixture:
    """A sample of whole documents that allocates ``budget`` times the total word count across sources by weight.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the other sources. Each source
    ends up within half a document of its target. Null is treated as its own source, and a null text has size 0. Rows
    with the same id and text share a hash and are sampled together, each counting towards the target. Sources with
    zero words or zero weight are excluded. Other columns do not affect sampling.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        budget: float = 1.0,
        max_epochs: float = 1.0,
        seed: int = 0,
        doc_id: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        source_col = col(source).cast("string")
        text_col = col(text).cast("string")
        self._docs = docs
        # Use a digest of the source as the join key, since it is non-null and has a fixed width.
        self._keys = [
            coalesce(unhex(md5(source_col)), lit(b"")).alias("source_key"),
            shiftrightunsigned(
                xxhash64(lit(seed), doc_id, text_col), 64 - _HASH_BITS
            ).alias("hash"),
        ]
        metadata_cols = [
            col(doc_id).alias("doc_id"),
            source_col.alias("source"),
            word_count(text_col).alias("size"),
        ]
        self._sizes = stage(
            repartition_small_input(docs.select(doc_id, text, source)).select(
                *metadata_cols, *self._keys
            )
        )
        sources = self._sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        sources = stage(weights(sources).drop("source"))
        self._few_sources = sources.count() <= _BROADCAST_SOURCES
        self._plan = self._with_thresholds(
            _with_target_word_counts(sources, budget, max_epochs)
        )

    def report(self) -> DataFrame:
        """Return doc_id, source, size, source_size, target, ``copies`` and ``taken`` (words sampled) for every row."""
        rows = self._with_copies(self._sizes).withColumn(
            "taken", col("copies") * col("size")
        )
        return rows.select(
            "doc_id", "source", "size", "source_size", "target", "copies", "taken"
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, repeated once per sampled copy."""
        rows = self._with_copies(
            self._docs.select(*self._keys, struct("*").alias("row"))
        )
        return rows.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )

    def _with_copies(self, rows: DataFrame) -> DataFrame:
        copies = expr("CAST(epochs + IF(hash < threshold, 1, 0) AS int)")
        return self._join(rows, self._plan).withColumn("copies", copies)

    def _join(self, rows: DataFrame, source_lookup: DataFrame) -> DataFrame:
        return rows.join(
            broadcast(source_lookup) if self._few_sources else source_lookup,
            "source_key",
        )

    def _with_thresholds(self, targets: DataFrame) -> DataFrame:
        """Add each source's number of full ``epochs`` and the hash ``threshold`` below which documents get an extra copy."""
        targets = targets.withColumn(
            "epochs", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        unresolved = targets.selectExpr(
            "source_key", "0L AS prefix", "target - epochs * source_size AS wanted"
        )
        cumulative_words = F.sum("words").over(
            Window.partitionBy("source_key").orderBy("bucket")
        )
        thresholds = []
        for shift in reversed(range(0, _HASH_BITS, _BUCKET_BITS)):
            candidates = self._join(self._sizes, unresolved).filter(
                f"shiftright(hash, {shift + _BUCKET_BITS}) = prefix"
            )
            histogram = candidates.groupBy(
                "source_key", "wanted", shiftright("hash", shift).alias("bucket")
            ).agg(
                F.sum("size").alias("words"),
                (F.min("hash") == F.max("hash")).alias("single"),
            )
            histogram = histogram.withColumn(
                "wanted", col("wanted") - (cumulative_words - col("words"))
            )
            boundary_buckets = stage(histogram.filter("wanted > 0 AND wanted <= words"))
            threshold_expr = f"shiftleft(bucket + IF(2 * wanted >= words, 1, 0), {shift}) AS threshold"
            thresholds.append(
                boundary_buckets.filter("single").selectExpr(
                    "source_key", threshold_expr
                )
            )
            unresolved = boundary_buckets.filter("NOT single").selectExpr(
                "source_key", "bucket AS prefix", "wanted"
            )
            if unresolved.isEmpty():
                break
        return stage(targets.join(union_by_name(thresholds), "source_key", "left"))


def _with_target_word_counts(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` word count proportional to each source's weight, capped at ``max_epochs`` times its size."""
    max_words = col("source_size") * lit(float(max_epochs))
    weight = col("weight")

    def sum_or_zero(values: Column) -> Column:
        return coalesce(F.sum(values), lit(0))

    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > max_words
        total_words, capped_words, uncapped_weight, num_capped = sources.agg(
            sum_or_zero(col("source_size")),
            sum_or_zero(when(is_capped, col("source_size"))),
            sum_or_zero(when(~is_capped, weight)),
            count_if(is_capped),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(max_words, weight * words_per_weight)
            )
        words_per_weight = (
            budget * total_words - max_epochs * capped_words
        ) / uncapped_weight
        prev_num_capped = num_capped
