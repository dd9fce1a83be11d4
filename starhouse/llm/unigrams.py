"""An exact word unigram model, used as a baseline for language model scores."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, log10, size

from starhouse.llm.arrays import lengths_to_offsets, row_sums, to_list_array
from starhouse.llm.counting import select_frequent_terms, count_terms
from starhouse.llm.events import EventIndex
from starhouse.llm.tables import DOCUMENT_KEY, document_key, stage, staged
from starhouse.llm.texts import TextBlock, map_texts


def compute_unigram_scores(
    docs: DataFrame,
    train_docs: DataFrame,
    smoothing: float = 0.5,
    table_words: int = 1 << 18,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Score each distinct document using word counts from all rows of ``train_docs``.

    Tokens are the ASCII-lowercased words plus one end-of-sequence (EOS) token per text; a null text has only EOS.
    Returns ``DOCUMENT_KEY``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` and the
    ``log10_probability`` under additive ``smoothing``, with one extra token for all out-of-vocabulary (OOV) tokens.

    The ``table_words`` most frequent words are looked up in a broadcast table, which keeps hot keys out of the join
    that resolves the rest. This setting does not affect the result.
    """
    term_counts = count_terms(
        train_docs, text, lambda texts: texts.lowered().slices(*texts.words()[:2])
    )
    eos_count = train_docs.count()
    total_words, vocab_size = term_counts.agg(
        coalesce(F.sum("count"), lit(0)), count("*")
    ).first()
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _WordCounts(select_frequent_terms(term_counts, table_words).toArrow())
    )

    def score_frequent_terms(texts: TextBlock) -> list[np.ndarray | pa.Array]:
        lowered, (starts, stops, offsets) = texts.lowered(), texts.words()
        terms = lowered.slices(starts, stops)
        counts = broadcast_counts.value.of(terms, lowered.hashes(starts, stops))
        rare_terms = to_list_array(
            terms.filter(counts == 0), lengths_to_offsets(counts == 0)[offsets]
        )
        return [
            np.diff(offsets),
            row_sums(np.log10(1 + counts / smoothing), offsets),
            rare_terms,
        ]

    # A token's log probability is the OOV log probability plus a gain that depends on its count.
    oov_log_prob = np.log10(
        smoothing
        / (total_words + eos_count + smoothing * (vocab_size + (eos_count > 0) + 1))
    )
    num_tokens = F.max("words") + 1
    num_rows = F.sum("rows")
    schema = "words long, gain double, rare array<binary>"
    with staged(
        map_texts(docs, text, document_key(doc_id, text), score_frequent_terms, schema)
    ) as frequent_scores:
        rare_counts = frequent_scores.select(
            *DOCUMENT_KEY, explode("rare").alias("term")
        ).join(term_counts, "term")
        partial_scores = frequent_scores.select(
            *DOCUMENT_KEY, lit(1), "words", col("words") - size("rare"), "gain"
        ).union(
            rare_counts.select(
                *DOCUMENT_KEY,
                lit(0),
                lit(0),
                lit(1),
                log10(1 + col("count") / smoothing),
            )
        )
        return stage(
            partial_scores.toDF(*DOCUMENT_KEY, "rows", "words", "known", "gain")
            .groupBy(DOCUMENT_KEY)
            .agg(
                num_tokens.alias("n_tokens"),
                ((F.sum("known") / num_rows).cast("long") + int(eos_count > 0)).alias(
                    "n_known"
                ),
                lit(total_words + eos_count).cast("long").alias("train_tokens"),
                (
                    num_tokens * oov_log_prob
                    + F.sum("gain") / num_rows
                    + np.log10(1 + eos_count / smoothing)
                ).alias("log10_probability"),
            )
        )


class _WordCounts:
    """A (term, count) lookup table, indexed once for all blocks. Hash matches are verified by comparing bytes."""

    def __init__(self, table: pa.Table):
        # Words are never empty, so the empty term is a safe sentinel for lookup misses.
        self._terms = pa.concat_arrays(
            [pa.array([b""]), *table["term"].cast(pa.binary()).chunks]
        )
        self._counts = np.append(0, table["count"].to_numpy())
        vocab = TextBlock.of(self._terms)
        hashes, indices = np.unique(
            vocab.hashes(vocab.offsets[:-1], vocab.offsets[1:] - 1), return_index=True
        )
        self._index = EventIndex(hashes, indices.astype(np.int32))

    def of(self, terms: pa.BinaryArray, hashes: np.ndarray) -> np.ndarray:
        """Return the count of each term, or 0 for lookup misses, which fall back to the join."""
        indices = self._index.find(hashes)
        return self._counts.take(indices) * pc.equal(
            self._terms.take(indices), terms
        ).to_numpy(zero_copy_only=False)
