"""Toxicity scoring of deobfuscated text.

The *terms* of a deobfuscated text are its words and their fixed-length prefixes, which approximate stems. A word or
stem that is frequent in the text yields an extra term, since a single use may be harmless where repeated use is not.
A lexicon weights each term by the probability that it alone makes a document toxic. It is fitted as a noisy-OR
model, in which terms compete to explain a label, so a harmless word gains no weight from co-occurring with an insult.
Co-occurring insults would explain each other away too, so each weight has a lower bound based on the term's own label
counts. A logistic calibration curve then maps the weights and density of a text's terms to its score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    inline,
    sort_array,
    sqrt,
    struct,
    try_divide,
)

from starhouse.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_indices,
    row_sums,
    mark_run_starts,
    to_list_array,
)
from starhouse.llm.deobfuscation import Deobfuscator
from starhouse.llm.fitting import minimize_log_loss, sample_labelled_documents, sigmoid
from starhouse.llm.tables import stage
from starhouse.llm.texts import TextBlock, map_texts

_STEM_BYTES = 6
_TERM_BITS = 44

# A term is frequent in a text if it occurs at least twice and makes up at least this fraction of the words.
_TERM_DENSITY_SCALE = 0.004

# A term is a lexicon candidate if the z-score of its toxic document count, against the base rate, exceeds this.
_CANDIDATE_THRESHOLD = 3.0

# One-sided 5% critical value, under the null hypothesis of an even split of toxic and clean documents.
_CRITICAL_Z_SCORE = 1.645

_NUM_FOLDS = 5

# Under the prior, a text without lexicon terms is clean and a single high-confidence term makes it toxic.
_CALIBRATION_PRIOR = np.array([-4.0, 2.0, 3.0, 3.0])


@dataclass(frozen=True)
class ToxicityModel:
    """A deobfuscator, the sorted lexicon ``terms``, their weights (``strengths``) and the calibration ``curve``."""

    restorer: Deobfuscator
    terms: np.ndarray
    strengths: np.ndarray
    curve: np.ndarray

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        with_restored: bool = False,
        text: str = "text",
    ) -> DataFrame:
        """Return the ``keep`` columns, each full text's ``score`` in [0, 1], and optionally the ``restored`` text.

        A null or empty text scores the same as any text without toxic terms. Rows are scored independently, so
        duplicates get the same score. Other columns are ignored.
        """

        def score_block(texts: TextBlock) -> list[np.ndarray | pa.Array]:
            restored = self.restorer.restore(texts)
            bags = _BagsOfWords.of(restored)
            term_idx = np.searchsorted(self.terms, bags.terms)
            weights = np.append(self.strengths, 0)[term_idx] * (
                np.append(self.terms, -1)[term_idx] == bags.terms
            )
            scores = sigmoid(bags.evidence(weights) @ self.curve)
            return [scores, restored.to_arrow()] if with_restored else [scores]

        return map_texts(
            docs,
            text,
            keep,
            score_block,
            "score double, restored string" if with_restored else "score double",
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        nested_docs = docs.select(struct("*").alias("row"))
        return (
            self.score(nested_docs, ["row"], text=f"row.{text}")
            .filter(col("score") < threshold)
            .select("row.*")
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    sample_size: int = 30_000,
    max_terms: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit the deobfuscator on all ``docs``, and the classifier on those ``labels`` marks as toxic (1) or clean (0).

    The lexicon and calibration curve are fitted on at most ``sample_size`` labelled documents, using the
    ``max_terms`` terms most associated with toxicity. As in scoring, a document contributes every such term it
    contains. If there are no toxic examples, no text is classified as toxic.
    """
    deobfuscator = Deobfuscator(docs, text)
    sample = sample_labelled_documents(docs, labels, label, sample_size, doc_id, text)

    def extract_terms(texts: TextBlock) -> list[np.ndarray | pa.Array]:
        bags = _BagsOfWords.of(deobfuscator.restore(texts))
        term_counts = pa.StructArray.from_arrays(
            [bags.terms, bags.counts], ["term", "times"]
        )
        return [bags.words, to_list_array(term_counts, bags.offsets)]

    schema = "words long, terms array<struct<term: long, times: long>>"
    bags_df = stage(map_texts(sample, "text", ["label", "draw"], extract_terms, schema))
    table = _select_candidate_terms(bags_df, max_terms).toArrow().sort_by("draw")
    terms, offsets = from_list_array(table["term"].combine_chunks())
    lexicon, term_idx = np.unique(terms, return_inverse=True)
    train_bags = _BagsOfWords(
        term_idx,
        from_list_array(table["times"].combine_chunks())[0],
        offsets,
        table["words"].to_numpy(),
    )
    train_labels = table["label"].to_numpy()
    weights = _fit_noisy_or(
        train_bags, train_labels, np.ones(len(train_labels), bool), len(lexicon)
    )
    keep_mask = weights > 0.01
    return ToxicityModel(
        deobfuscator,
        lexicon[keep_mask],
        weights[keep_mask],
        _fit_calibration_curve(train_bags, train_labels, len(lexicon)),
    )


@dataclass(frozen=True)
class _BagsOfWords:
    """The distinct terms, term frequencies and word count of each document in a batch."""

    terms: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    words: np.ndarray

    @staticmethod
    def of(texts: TextBlock) -> _BagsOfWords:
        starts, ends, offsets = texts.spans(_letter_mask(texts.data))
        doc_idx = row_indices(offsets)
        word_counts = np.diff(offsets)
        stem_idx = np.flatnonzero(ends - starts >= _STEM_BYTES)
        hashes = np.append(
            texts.hashes(starts, ends),
            ~texts.hashes(starts[stem_idx], starts[stem_idx] + _STEM_BYTES),
        )
        keys = np.sort(
            np.append(doc_idx, doc_idx[stem_idx]) << _TERM_BITS
            | (hashes >> 64 - _TERM_BITS).view(np.int64)
        )
        run_starts = np.flatnonzero(mark_run_starts(keys))
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys))

        frequent_idx = np.flatnonzero(
            counts
            >= np.maximum(2, _TERM_DENSITY_SCALE * word_counts)[keys >> _TERM_BITS]
        )
        keys = np.insert(keys, frequent_idx, keys[frequent_idx] ^ 1)
        counts = np.insert(counts, frequent_idx, counts[frequent_idx])
        term_offsets = np.searchsorted(keys >> _TERM_BITS, np.arange(len(offsets)))
        return _BagsOfWords(
            keys & (1 << _TERM_BITS) - 1, counts, term_offsets, word_counts
        )

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Return per-document features: intercept, log-scaled total weight, noisy-OR and saturating term density."""
        hit_idx = np.flatnonzero(weights)
        weights = weights[hit_idx]
        offsets = np.searchsorted(hit_idx, self.offsets)
        density = (
            100
            * row_sums(weights * self.counts[hit_idx], offsets)
            / np.maximum(self.words, 1)
        )
        noisy_or = 1 - np.exp(row_sums(np.log1p(-weights), offsets))
        log_total = np.log1p(row_sums(weights, offsets))
        return np.column_stack(
            [np.ones(len(density)), log_total, noisy_or, density / (1 + density)]
        )


def _letter_mask(data: np.ndarray) -> np.ndarray:
    """Mark the bytes of lower-case ASCII letters and non-ASCII characters, except Latin-1 and general punctuation."""
    two_byte_lead = data == 0xC2
    three_byte_lead = data == 0xE2
    symbol_lead = two_byte_lead | three_byte_lead
    return (data - ord("a") < 26) | (data >= 0x80) & ~(
        symbol_lead | np.roll(symbol_lead, 1) | np.roll(three_byte_lead, 2)
    )


def _select_candidate_terms(bags_df: DataFrame, max_terms: int) -> DataFrame:
    """Filter each document's terms to the overall top ``max_terms`` by association with the toxic label."""
    base_rate = bags_df.agg(avg("label")).first()[0] or 0.0
    doc_terms = bags_df.select("draw", "label", inline("terms"))
    z_score = try_divide(
        F.sum(col("label") - base_rate), sqrt(count("*") * base_rate * (1 - base_rate))
    )
    candidates = doc_terms.groupBy("term").agg(
        z_score.alias("suspicion"), F.sum("label").alias("toxic")
    )
    candidates = candidates.filter(
        (col("suspicion") > _CANDIDATE_THRESHOLD) & (col("toxic") > 1)
    )
    candidates = stage(candidates.orderBy(desc("suspicion"), "term").limit(max_terms))
    ranked_terms = sort_array(
        collect_list(struct("suspicion", "term", "times")), asc=False
    )
    matched_terms = (
        doc_terms.join(broadcast(candidates), "term")
        .groupBy("draw")
        .agg(ranked_terms.alias("found"))
    )
    return bags_df.join(matched_terms, "draw", "left").select(
        "draw", "label", "words", "found.term", "found.times"
    )


def _fit_noisy_or(
    bags: _BagsOfWords, labels: np.ndarray, train_mask: np.ndarray, num_terms: int
) -> np.ndarray:
    """Fit ``num_terms`` term weights to the documents in ``train_mask`` by expectation-maximisation.

    Each term's expected count is discounted by half a document, which zeroes out terms that never explain a label
    alone. Each weight is floored at a lower confidence bound on (toxic - clean) / total over the term's documents.
    """
    lengths = np.diff(bags.offsets)
    terms = bags.terms[np.repeat(train_mask, lengths)]
    offsets = lengths_to_offsets(lengths[train_mask])
    labels = labels[train_mask]
    doc_idx = row_indices(offsets)
    smoothed_doc_freq = np.bincount(terms, minlength=num_terms) + 1.0
    terms = terms[labels[doc_idx] > 0]
    doc_idx = doc_idx[labels[doc_idx] > 0]
    weights = np.bincount(terms, labels[doc_idx], num_terms) / smoothed_doc_freq
    lower_bound = (
        2 * weights
        - (smoothed_doc_freq - 1 + _CRITICAL_Z_SCORE * np.sqrt(smoothed_doc_freq - 1))
        / smoothed_doc_freq
    )
    for discount in np.minimum(np.linspace(0, 1, 60), 0.5):
        toxic_prob = 1 - 0.995 * np.exp(
            np.bincount(doc_idx, np.log1p(-weights)[terms], len(labels))
        )
        expected_counts = weights * np.bincount(
            terms, (labels / toxic_prob)[doc_idx], num_terms
        )
        weights = np.maximum(expected_counts - discount, 0) / smoothed_doc_freq
    return np.maximum(weights, lower_bound)


def _fit_calibration_curve(
    bags: _BagsOfWords, labels: np.ndarray, num_terms: int
) -> np.ndarray:
    """Fit the calibration curve on out-of-fold features to avoid label leakage."""
    fold_ids = np.arange(len(labels)) % _NUM_FOLDS
    doc_idx = row_indices(bags.offsets)
    fold_weights = np.array(
        [
            _fit_noisy_or(bags, labels, fold_ids != held_out, num_terms)
            for held_out in range(_NUM_FOLDS)
        ]
    )
    features = bags.evidence(fold_weights[fold_ids[doc_idx], bags.terms])

    def compute_jacobian(coefs: np.ndarray) -> np.ndarray:
        toxic_prob = sigmoid(features @ coefs)
        return features * (toxic_prob * (1 - toxic_prob))[:, None]

    return minimize_log_loss(
        lambda coefs: sigmoid(features @ coefs),
        compute_jacobian,
        labels,
        _CALIBRATION_PRIOR,
        penalty=0.1,
    )
