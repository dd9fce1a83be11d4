"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line has a binary label, good or bad. Its unary score depends on its own features and those of the previous and
next lines, and a pairwise weight encourages adjacent labels to agree. Forward-backward computes each line's marginal
probability of being good, and a document's quality is the length-weighted mean of those marginals.

Only documents are labelled, so line labels are latent: the CRF is trained so that the weighted mean predicts the
document's label.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from starhouse.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_indices,
    row_sums,
    mark_run_starts,
    to_list_array,
)
from starhouse.llm.fitting import minimize_log_loss, sample_labelled_documents, sigmoid
from starhouse.llm.texts import TextBlock, map_texts

# Each byte class's fraction of a line is a feature. Lower-case and non-ASCII letters fall into the default class 0.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_TABLE = np.array(
    [
        next(
            (
                class_id
                for class_id, chars in enumerate(_BYTE_CLASSES, 1)
                if chr(byte) in chars
            ),
            0,
        )
        for byte in range(256)
    ]
)
_SENTENCE_ENDS = np.frombuffer(b".!?\"'", np.uint8)

_NUM_FEATURES = len(_BYTE_CLASSES) + 9

# Training starts from zero feature weights and a small pairwise weight. Weights that couple lines are regularized
# most strongly; otherwise they would grow until every line took its document's label.
_PRIOR = np.append(np.zeros(3 * _NUM_FEATURES), 1.0)
_PENALTY = np.repeat([0.05, 1.0, 10.0], [_NUM_FEATURES, 2 * _NUM_FEATURES, 1])

_LINE_SCORES_TYPE = "array<struct<line: int, good: double>>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF. ``parameters`` holds the current, previous and next line's weights, then the pairwise weight."""

    parameters: np.ndarray

    def score(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Return the ``keep`` columns, a document ``score`` from 0 to 1, and each line's P(good) in ``lines``.

        Lines are numbered from 0, and blank lines are skipped. A null or blank text scores 0. Rows are scored
        independently, so duplicate rows get the same score. Other columns are ignored.
        """

        def score_block(texts: TextBlock) -> list[np.ndarray | pa.Array]:
            lines, line_numbers = _LineFeatures.of(texts)
            good_probs, _ = forward_backward(
                lines.leanings(self.parameters), self.parameters[-1], lines.offsets
            )
            line_scores = pa.StructArray.from_arrays(
                [line_numbers.astype(np.int32), good_probs], ["line", "good"]
            )
            return [
                row_sums(good_probs * lines.shares, lines.offsets).clip(0, 1),
                to_list_array(line_scores, lines.offsets),
            ]

        return map_texts(
            docs, text, keep, score_block, f"score double, lines {_LINE_SCORES_TYPE}"
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_documents: int = 10_000,
    sample_lines: int = 500,
    doc_id: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Fit a quality model on the documents that ``labels`` marks as good (1) or bad (0).

    Training samples at most ``sample_documents`` documents, then drops those with more than ``sample_lines`` lines.
    If there are no labels, every line gets probability 0.5.
    """

    def extract_features(texts: TextBlock) -> list[pa.Array]:
        lines = _LineFeatures.of(texts)[0]
        return [
            to_list_array(lines.features.ravel(), lines.offsets * _NUM_FEATURES),
            to_list_array(lines.shares, lines.offsets),
        ]

    sample = sample_labelled_documents(
        docs, labels, label, sample_documents, doc_id, text
    )
    features_df = map_texts(
        sample,
        "text",
        ["label", "draw"],
        extract_features,
        "features array<float>, shares array<double>",
    )
    table = (
        features_df.filter(size("shares").between(1, sample_lines))
        .toArrow()
        .sort_by("draw")
    )
    features = from_list_array(table["features"].combine_chunks())[0].reshape(
        -1, _NUM_FEATURES
    )
    lines = _LineFeatures(features, *from_list_array(table["shares"].combine_chunks()))
    return QualityModel(
        minimize_log_loss(
            lines.quality, lines.slopes, table["label"].to_numpy(), _PRIOR, _PENALTY
        )
    )


def forward_backward(
    unary_scores: np.ndarray, pairwise_weight: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probability of being good, and of sharing the previous line's label (0 for a first line).

    A labelling has weight exp(sum of its good lines' unary scores + ``pairwise_weight`` per agreeing adjacent pair).
    Message passing is vectorized across chains, and messages are log-odds.
    """
    longest_first = np.argsort(-np.diff(offsets))
    first_lines = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    last_lines = first_lines + lengths - 1

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + pairwise_weight, 0) - np.logaddexp(
            log_odds, pairwise_weight
        )

    forward = unary_scores.copy()
    backward = unary_scores.copy()
    for step, num_active in enumerate(
        np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0)))
    ):
        left = first_lines[:num_active] + step
        right = last_lines[:num_active] - step
        forward[left + 1] += compute_message(forward[left])
        backward[right - 1] += compute_message(backward[right])
    prev_forward = np.roll(forward, 1)
    agreement_probs = sigmoid(
        pairwise_weight
        + np.logaddexp(prev_forward + backward, 0)
        - np.logaddexp(prev_forward, backward)
    )
    agreement_probs[first_lines[lengths > 0]] = 0
    return sigmoid(forward + backward - unary_scores), agreement_probs


@dataclass(frozen=True)
class _LineFeatures:
    """Per-line features for a batch of documents. ``shares`` is each line's fraction of its document's length."""

    features: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(texts: TextBlock) -> tuple[_LineFeatures, np.ndarray]:
        """Return the features of the non-blank lines and their line numbers within each text."""
        newlines = np.flatnonzero(texts.data == ord("\n"))
        words = TextBlock(texts.data, np.append(0, newlines + 1)).words()
        non_blank = np.flatnonzero(np.diff(words.offsets))
        word_offsets = lengths_to_offsets(np.diff(words.offsets)[non_blank])
        starts = words.starts[word_offsets[:-1]]
        ends = words.ends[word_offsets[1:] - 1]
        offsets = np.searchsorted(starts, texts.offsets)
        doc_idx = row_indices(offsets)
        line_lengths = ends - starts
        word_counts = np.diff(word_offsets)

        num_classes = len(_BYTE_CLASSES) + 1
        class_bins = row_indices(
            np.append(0, newlines + 1)
        ) * num_classes + _BYTE_CLASS_TABLE.take(texts.data)
        class_bins = np.bincount(
            class_bins, minlength=len(newlines) * num_classes
        ).reshape(-1, num_classes)[non_blank]
        word_hashes = texts.hashes(words.starts, words.ends)
        line_idx = row_indices(word_offsets)
        length_fractions = line_lengths / row_sums(line_lengths, offsets)[doc_idx]
        features = [
            np.ones(len(non_blank)),
            *np.sqrt(class_bins[:, 1:] / class_bins.sum(axis=1, keepdims=True)).T * 2,
            np.log(word_counts) / 3,
            np.log(row_sums(words.ends - words.starts, word_offsets) / word_counts) / 2,
            2
            - 2
            * row_sums(mark_run_starts(word_hashes, line_idx), word_offsets)
            / word_counts,
            2
            - 2
            * _count_distinct_per_group(word_hashes, line_idx, len(non_blank))
            / word_counts,
            1
            - (
                _count_distinct_per_group(
                    texts.hashes(starts, ends), doc_idx, len(texts)
                )
                / np.diff(offsets).clip(1)
            )[doc_idx],
            _BYTE_CLASS_TABLE[texts.data[starts]] == 1,
            np.isin(texts.data[ends - 1], _SENTENCE_ENDS),
            length_fractions,
        ]
        line_numbers = non_blank - np.searchsorted(newlines, texts.offsets)[doc_idx]
        return (
            _LineFeatures(
                np.stack(features, axis=1, dtype=np.float32), length_fractions, offsets
            ),
            line_numbers,
        )

    def leanings(self, parameters: np.ndarray) -> np.ndarray:
        own_scores, prev_scores, next_scores = (
            parameters[:-1].reshape(3, -1) @ self.features.T
        )
        return (
            own_scores + self._shifted(prev_scores, 1) + self._shifted(next_scores, -1)
        )

    def quality(self, parameters: np.ndarray) -> np.ndarray:
        good_probs, _ = forward_backward(
            self.leanings(parameters), parameters[-1], self.offsets
        )
        return row_sums(good_probs * self.shares, self.offsets)

    def slopes(self, parameters: np.ndarray) -> np.ndarray:
        """Return the gradient of each document's quality with respect to ``parameters``.

        Each derivative is a covariance with the length-weighted fraction of good lines, so one central difference
        of the marginals, perturbing the unary scores along ``shares``, gives all of them
        (Domke, "Implicit Differentiation by Perturbation", 2010).
        """
        unary_scores = self.leanings(parameters)
        epsilon = 1e-3
        perturbed = (
            unary_scores + delta * self.shares for delta in (epsilon, -epsilon)
        )
        marginals_plus, marginals_minus = (
            forward_backward(scores, parameters[-1], self.offsets)
            for scores in perturbed
        )
        unary_grad, pairwise_grad = (np.array(marginals_plus) - marginals_minus) / (
            2 * epsilon
        )
        context_grads = (
            unary_grad,
            self._shifted(unary_grad, -1),
            self._shifted(unary_grad, 1),
        )
        weight_grads = [
            row_sums(self.features * grad[:, None], self.offsets)
            for grad in context_grads
        ]
        return np.column_stack([*weight_grads, row_sums(pairwise_grad, self.offsets)])

    def _shifted(self, values: np.ndarray, shift: int) -> np.ndarray:
        """Shift values to the next (1) or previous (-1) line within each document, padding with zero."""
        shifted = np.roll(values, shift)
        non_empty = np.diff(self.offsets) > 0
        shifted[
            (self.offsets[:-1] if shift > 0 else self.offsets[1:] - 1)[non_empty]
        ] = 0
        return shifted


def _count_distinct_per_group(
    hashes: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    keys = np.sort(group_ids << 32 | (hashes >> 32).astype(np.int64))
    return np.bincount(keys[mark_run_starts(keys)] >> 32, minlength=num_groups)
