"""Corpus preprocessing pipeline: toxicity filtering, near-duplicate and substring deduplication, mixing, tokenization.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the
last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from starhouse.llm import queries
from starhouse.llm.simhash import drop_near_duplicates
from starhouse.llm.substrings import deduplicate_substrings
from starhouse.llm.tables import stage


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity model on the ``labels`` table and drop flagged documents. Null and empty texts are kept."""
    model = queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return model.drop_toxic(docs, queries.TOXIC_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen substrings and update ``n_chars``. Drop documents that have all their words removed.

    Rows with nothing removed, including those with null or empty text, pass through unchanged.
    """
    non_text_columns = [name for name in docs.columns if name != "text"]
    packed_df = docs.select("doc_id", "text", struct(*non_text_columns).alias("row"))
    deduped_df = deduplicate_substrings(
        packed_df, queries.MIN_DUPLICATE_WORDS, keep=["row"]
    ).filter("n_removed = 0 OR n_removed < n_words")
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    updated_columns = {"text": col("text"), "n_chars": n_chars}
    return deduped_df.select(
        [
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source for the training mixture, emitting each row 0, 1 or 2 times. Null counts as a source."""
    return queries.build_training_mixture(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and then decode every row, including duplicates. Null or empty text encodes to just the EOS token id."""
    return queries.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Each stage's output is written to shared storage and read back."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
