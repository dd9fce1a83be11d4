"""Predefined corpus jobs with the signature ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, lpad, sha2, size

from starhouse.llm import pieces
from starhouse.llm.context_mixing import ContextMixer
from starhouse.llm.mixing import DataMixture, cyclic_weights
from starhouse.llm.quality import fit_quality_model
from starhouse.llm.simhash import find_near_duplicates
from starhouse.llm.substrings import deduplicate_substrings
from starhouse.llm.tables import DOCUMENT_KEY, document_key
from starhouse.llm.top_k import quantize_vectors, top_k
from starhouse.llm.toxicity import ToxicityModel, fit_toxicity_model
from starhouse.llm.unigrams import compute_unigram_scores
from starhouse.llm.words import normalize_whitespace

SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
MIN_DUPLICATE_WORDS = 20
GOOD_FROM, TOXIC_FROM = 0.7, 0.5
TOKENIZER_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return a ``held_out`` flag that is true when the CRC32 of ``doc_id`` assigns the row to ``fold``."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    scores = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    return scores.select(
        "doc_id",
        held_out,
        "score",
        (col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on four of five folds."""
    return fit_toxicity_model(docs, labels.filter(~in_fold(5, 0)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag the documents held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_toxicity_model(docs, read_table(spark, data_dir, "labels")).score(
        docs
    )
    is_toxic = (col("score") >= TOXIC_FROM).cast("int")
    return scores.select("doc_id", in_fold(5, 0), "score", is_toxic.alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document log10 probabilities under context-mixing and unigram models trained on four of five folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 1)
    train_docs = docs.filter(~held_out)
    baseline = compute_unigram_scores(docs, train_docs).withColumnRenamed(
        "log10_probability", "base_score"
    )
    scores = ContextMixer(train_docs).score(
        docs, keep=["doc_id", *document_key("doc_id", "text")]
    )
    score = (col("bits") * -math.log10(2)).alias("score")
    return scores.join(baseline, DOCUMENT_KEY).select(
        "doc_id",
        held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        score,
        "bits_per_byte",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for each vector whose id is a multiple of 50."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's total and removed word counts and remaining text's hash."""
    deduplicated = deduplicate_substrings(
        read_table(spark, data_dir, "documents"), MIN_DUPLICATE_WORDS
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace(col("text")), 256).alias("kept_sha256"),
    )


def build_training_mixture(docs: DataFrame) -> DataMixture:
    """Build a mixture with a budget of 1.5x the corpus, cyclic source weights 5, 2, 1 and at most two epochs each."""
    return DataMixture(docs, cyclic_weights([5, 2, 1]), budget=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mixture takes from each document, with its source's size and target."""
    report = build_training_mixture(read_table(spark, data_dir, "documents")).report()
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> pieces.SentencePieceTokenizer:
    return pieces.SentencePieceTokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_MODEL_FILE)
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token ``ids`` (including EOS), token count, and hashes of the ids and the decoded text."""
    return pieces.encode(docs, load_tokenizer(tokenizer_dir), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return tokenize_documents(read_table(spark, data_dir, "documents")).drop("ids")
