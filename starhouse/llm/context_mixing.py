"""A byte-level language model that predicts one bit at a time by logistic context mixing.

Bytes are encoded as variable-length codes of hexadecimal digits, four bits each; the most frequent bytes use a single
digit. Four predictors look up how often each bit was 0 and 1 after their context in the training corpus.
A gate selects a mixer, which computes a weighted sum of their log-odds, and an adaptive map, which refines the sum.
Both learn online from the part of a text that is already scored, and are reset for every text, so a score never
depends on how the corpus is partitioned. The design follows Mahoney, "Adaptive Weighing of Context Models for
Lossless Data Compression" (2005).

A byte's *window* is the byte, the six before it and its *depth* (offset within its word). It determines the *events*
(context and next byte) of all four predictors, so tasks count and look up windows, and derive events only for the
distinct ones. A byte at a depth greater than six also needs a long-word event. Those events and the windows are a
text's *keys*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import chain, groupby, pairwise, product
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode_outer,
    monotonically_increasing_id,
    shiftright,
    struct,
)
from pyspark.sql.types import StructType

from starhouse.llm import events
from starhouse.llm.arrays import (
    combine_hashes,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    iter_row_blocks,
    mark_run_starts,
)
from starhouse.llm.counting import count_hashed_features
from starhouse.llm.texts import (
    BLOCK_BYTES,
    TextBlock,
    byte_lengths,
    sliding_uint64_view,
    repartition_small_input,
    iter_text_blocks,
)

# Context lengths, in bytes, of the three n-gram predictors. The fourth uses up to eight bytes of the current word.
_ORDERS = (2, 4, 6)
_PREDICTORS = len(_ORDERS) + 1

# Number of preceding bytes in a window, and the length of each kind of context derived from it.
_REACH = max(_ORDERS)
_KINDS = (*_ORDERS, *range(_REACH + 1))

# Flag bit for long-word events, which makes them sort after all windows.
_LONG = np.uint64(1 << 63)

# Number of gates. A byte's gate is its depth in buckets of two, capped at the last bucket.
_GATES = 4

# End-of-text marker. This byte never occurs in UTF-8.
_END = 0xFF

# Digits scored between updates of the mixer and the map, then their learning rates and the mixer's step limit.
_STRIDE = 128
_MIXER_RATE = 0.004
_LARGEST_STEP = 0.05
_MAP_RATE = 0.003

# The adaptive map holds one correction per integer log-odds value up to this magnitude.
_MAP_REACH = 15

# Lanes per batch, chosen so that their arrays stay in the CPU cache.
_LANES_AT_ONCE = 96

# Bit signs for each of the 16 digits, plus an all-zero row for the padding digit.
_SIGNS = np.array([*product([1, -1], repeat=4), [0] * 4], np.float32)

# Quantization step for storing log-odds in one byte.
_UNIT = 1 / 12

# Texts are scored in bundles of about this size, each of which looks up the log-odds of its distinct events once.
# A bundle with little repetition is flushed earlier, when it reaches the key limit.
_BUNDLE_BYTES, _BUNDLE_KEYS = 1 << 24, 7 << 19
_BUNDLES = "blocks array<binary>, keys array<binary>"

# Maximum number of sequential scoring waves for large inputs. Each frees its shuffle files before the next begins.
_WAVES = 4

# Code tables indexed by byte rank: the 16-bit code and which of its four digits are used. The 15 most frequent bytes
# use one digit, the next 15 use F plus one digit, and the rest use FF plus two, so codes increase with rank.
_SPELLINGS = np.concatenate(
    [np.arange(15) << 12, 0xF000 | np.arange(15) << 8, 0xFF00 | np.arange(226)]
)
_LENGTHS = np.repeat([1, 2, 4], [15, 15, 226]).astype(np.uint8)
_USED = np.arange(4) < _LENGTHS[:, None]
_DIGITS = (_SPELLINGS[:, None] >> [12, 8, 4, 0] & 15).astype(np.uint8)

# Indexed by two ranks: the 1-based position of the first bit where their codes differ, or 17 if they are equal.
_PARTING = (17 - np.frexp(_SPELLINGS[:, None] ^ _SPELLINGS)[1]).astype(np.uint8)

# Indexed by that position: multipliers that convert the per-bit log-odds of one code into those of the other.
_BRANCH = np.tri(18, 16, -2, np.int8) - np.eye(18, 16, -1, np.int8)


class ContextMixer:
    """Context-mixing model trained on all of ``docs``. Null texts are treated as empty, and duplicates all count.

    Every observed context has its own counts. They are stored in enough shards to expect at most
    ``16 << table_bits`` counts per predictor in each. The number of shards does not affect the result.
    With an empty corpus, every bit has probability 0.5.
    """

    def __init__(self, docs: DataFrame, table_bits: int = 18, text: str = "text"):
        byte_counts = count_hashed_features(docs, text, lambda texts: [texts.data], 256)
        ranks = np.argsort(np.argsort(-byte_counts, kind="stable")).astype(np.uint8)
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        num_shards = max(-(-int(byte_counts.sum()) // (16 << table_bits)), parallelism)

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            keys = (_keys(texts, ranks)[0] for texts, _ in iter_text_blocks(batches))
            return events.compute_partial_counts(
                keys,
                num_shards,
                lambda *key_counts: _aggregate_event_counts(*key_counts, ranks),
            )

        partial_counts = repartition_small_input(
            docs.select(col(text).cast("string").alias("text"))
        ).mapInArrow(count_partition, events.COUNTS_SCHEMA)
        self._ranks = ranks
        self._shards = num_shards
        self._counts = events.merge_partial_counts(partial_counts, num_shards)

    def score(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",), text: str = "text"
    ) -> DataFrame:
        """Return the ``keep`` columns with each text's total cost in ``bits`` and its ``bits_per_byte``.

        The end-of-text marker is scored as a byte, so a null or empty text has a score too. Other columns are ignored.
        """
        ranks = self._ranks
        num_shards = self._shards
        score_schema = StructType.fromDDL("bits double, bits_per_byte double")
        passthrough_cols = [
            column
            for column in keep
            if not isinstance(column, str) or column not in score_schema.names
        ]
        source = repartition_small_input(
            docs.select(
                col(text).cast("string").alias("text"),
                struct(*passthrough_cols).alias("_kept"),
            )
        )
        schema = StructType([source.schema["_kept"], *score_schema])

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for bundle_id, parts in groupby(
                events.iter_rows(batches), itemgetter("bundle")
            ):
                yield events.build_lookup_requests(
                    bundle_id,
                    _keys_to_events(_read_keys(part["keys"] for part in parts), ranks),
                    num_shards,
                )

        def score_bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            responses, keys, blocks = {}, [], []
            for row in events.iter_rows(batches):
                if row["keys"]:
                    keys.append(row["keys"])
                elif row["block"]:
                    blocks.append(row["block"])
                else:
                    responses[row["shard"]] = row["data"]
            predictions = _Predictions(_read_keys(keys), ranks, responses, num_shards)
            keys.clear()
            events.release_memory()
            scores, positions = [], []
            for texts, rows in _read_blocks(blocks):
                bits = _compute_bit_costs(texts, ranks, predictions)
                scores.append(
                    pa.record_batch(
                        [rows["_kept"], bits, bits / np.diff(texts.offsets)],
                        schema.names,
                    )
                )
                positions.append(rows["_place"].to_numpy())
            yield pa.concat_batches(scores).take(np.argsort(np.concatenate(positions)))

        def score_wave(wave_df: DataFrame) -> DataFrame:
            # Shuffle each bundle in small parts so that neither Spark nor Arrow needs a large buffer.
            keys = wave_df.select("bundle", explode_outer("keys").alias("keys"))
            parts = self._answers(
                keys.mapInArrow(build_requests, events.REQUEST_SCHEMA)
            )
            for payload_df in (
                keys,
                wave_df.select("bundle", explode_outer("blocks").alias("block")),
            ):
                parts = parts.unionByName(payload_df, allowMissingColumns=True)
            by_bundle = parts.repartition(
                3 * num_bundles // num_waves + 1, "bundle"
            ).groupBy("bundle")
            return events.stage_large_rows(by_bundle.applyInArrow(score_bundle, schema))

        # Materialize the bundles so that responses match the texts that requested them, even if a task is retried.
        bundles = source.mapInArrow(
            lambda batches: _iter_bundles(batches, ranks), _BUNDLES
        )
        bundles = events.stage_large_rows(
            bundles.withColumn("bundle", monotonically_increasing_id())
        )
        num_bundles = bundles.count()
        num_waves = min(
            max(num_bundles // docs.sparkSession.sparkContext.defaultParallelism, 1),
            _WAVES,
        )
        # Partition ID plus index within the partition assigns bundles to waves round-robin.
        wave_key = shiftright("bundle", 33) + col("bundle") % (1 << 33)
        wave_scores = [
            score_wave(bundles.filter(wave_key % num_waves == wave))
            for wave in range(num_waves)
        ]
        return reduce(DataFrame.union, wave_scores).select(
            "_kept.*", *score_schema.names
        )

    def bits(self, texts: TextBlock) -> np.ndarray:
        """Return each text's cost in bits. This runs a Spark job, so it cannot be called from a task."""
        ranks, num_shards = self._ranks, self._shards
        keys = events.distinct(_keys(texts, ranks)[0])
        requests = pa.table(
            events.build_lookup_requests(0, _keys_to_events(keys, ranks), num_shards)
        )
        responses = self._answers(
            self._counts.sparkSession.createDataFrame(requests)
        ).collect()
        return _compute_bit_costs(
            texts,
            ranks,
            _Predictions(
                keys, ranks, {row.shard: row.data for row in responses}, num_shards
            ),
        )

    def _answers(self, requests: DataFrame) -> DataFrame:
        return events.serve_lookup_requests(
            self._counts, requests, self._shards, _make_log_odds_lookup
        )


class _LogOddsTable:
    """Decoded shard responses for the ``requested`` events, with each digit's four log-odds packed into a uint32.

    ``digits`` holds the concatenated responses, and the entries for event i begin at ``starts[i]``. It ends with four
    digits of zero log-odds. ``responses`` is emptied in place to free memory early.
    """

    def __init__(
        self, requested: np.ndarray, responses: dict[int, bytes], num_shards: int
    ):
        lengths = _LENGTHS[requested.astype(np.uint8)]
        start = 0
        num_digits = int(lengths.sum()) + 4
        self.digits = np.zeros(num_digits, np.uint32)
        self.starts = np.empty(len(requested), np.min_scalar_type(num_digits))
        for shard, indices in events.partition_by_shard(requested, num_shards):
            offsets = start + lengths_to_offsets(lengths.take(indices))
            self.digits[start : offsets[-1]] = events.decompress_array(
                responses.pop(shard), np.uint32
            )
            self.starts[indices], start = offsets[:-1], offsets[-1]


class _Predictions:
    """Lookup table with one row per digit of the sorted ``keys``: the digit and each predictor's per-bit log-odds of a 0.

    Window rows come first. Long-word rows hold only the last predictor's log-odds, in ``long_odds``.
    """

    def __init__(
        self,
        keys: np.ndarray,
        ranks: np.ndarray,
        responses: dict[int, bytes],
        num_shards: int,
    ):
        odds_table, (windows, long_events) = _LogOddsTable(
            _keys_to_events(keys, ranks), responses, num_shards
        ), _split_keys(keys)
        key_ranks = np.concatenate(
            [
                ranks.take((windows >> _context_shift(0)).view(np.int64)),
                long_events.astype(np.uint8),
            ]
        )
        lengths = _LENGTHS[key_ranks]
        rows = np.zeros(len(keys) + 1, np.int32 if len(keys) < 1 << 27 else np.int64)
        np.cumsum(lengths, dtype=rows.dtype, out=rows[1:])
        events.release_memory()
        self._fill(windows, key_ranks, rows, odds_table)
        del odds_table
        events.release_memory()
        # Each index value packs a key's first row with its number of additional rows in the low two bits.
        rows <<= 2
        rows[:-1] += lengths - 1
        self._index = events.EventIndex(keys, rows[:-1])

    def _fill(
        self,
        windows: np.ndarray,
        key_ranks: np.ndarray,
        rows: np.ndarray,
        odds_table: _LogOddsTable,
    ) -> None:
        def expand_chunk(first_key: int, starts: np.ndarray) -> Iterator[np.ndarray]:
            """Store the digits of the keys starting at ``first_key``, and yield their log-odds per row of ``starts``."""
            chunk_ranks = key_ranks[first_key : first_key + starts.shape[1]]
            used = np.flatnonzero(_USED.take(chunk_ranks, axis=0))
            key_idx = used >> 2
            digit_idx = used & 3
            digits = _DIGITS.take(chunk_ranks, axis=0).take(used)
            self.digits[rows[first_key] :][: len(used)] = digits
            signs = _SIGNS.astype(np.int8).take(digits, axis=0).ravel()
            for predictor_starts in starts:
                yield (
                    odds_table.digits.take(
                        predictor_starts.take(key_idx) + digit_idx
                    ).view(np.int8)
                    * signs
                ).view(np.uint32)

        self.digits, self.odds = np.empty(rows[-1], np.uint8), np.empty(
            (rows[len(windows)], _PREDICTORS), np.uint32
        )
        self.long_odds, remaining_starts = (
            np.empty(len(self.digits) - len(self.odds), np.uint32),
            odds_table.starts,
        )
        for chunk in events.pieces(len(windows)):
            starts = np.full(
                (_PREDICTORS, len(windows[chunk])), len(odds_table.digits) - 4
            )
            for kind, indices, is_run_start, _ in _iter_event_runs(windows[chunk]):
                starts[min(kind, _PREDICTORS - 1)][indices] = remaining_starts.take(
                    is_run_start.cumsum() - 1
                )
                remaining_starts = remaining_starts[np.count_nonzero(is_run_start) :]
            for predictor, log_odds in enumerate(expand_chunk(chunk.start, starts)):
                self.odds[rows[chunk.start] :][: len(log_odds), predictor] = log_odds
        for chunk in events.pieces(len(remaining_starts)):
            first_key = len(windows) + chunk.start
            for log_odds in expand_chunk(first_key, remaining_starts[None, chunk]):
                self.long_odds[rows[first_key] - len(self.odds) :][
                    : len(log_odds)
                ] = log_odds

    def rows(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices for each key as a ragged array of (values, offsets)."""
        packed = np.concatenate(
            [self._index.find(keys[chunk]) for chunk in events.pieces(len(keys))]
        )
        first_rows, extra_rows = packed >> 2, packed & 3
        offsets = lengths_to_offsets(extra_rows + 1)
        first_rows[1:] -= (first_rows + extra_rows)[:-1]
        deltas = np.ones(offsets[-1], packed.dtype)
        deltas[offsets[:-1]] = first_rows
        return deltas.cumsum(out=deltas), offsets


def _compute_bit_costs(
    texts: TextBlock, ranks: np.ndarray, predictions: _Predictions
) -> np.ndarray:
    """Return the cost in bits of each text in a block.

    Each (text, gate) pair has independent mixer state, and its digits form a *lane*. Scoring is vectorized
    across lanes, advancing one stride at a time.
    """
    keys, depth = _keys(texts, ranks)
    gates = np.minimum(depth >> 1, _GATES - 1)
    indices_by_gate = [np.flatnonzero(gates == gate) for gate in range(_GATES)]
    lane_offsets = lengths_to_offsets(
        np.concatenate(
            [
                np.diff(np.searchsorted(indices, texts.offsets))
                for indices in indices_by_gate
            ]
        )
    )
    keys[: len(depth)] = keys.take(np.concatenate(indices_by_gate))
    rows, offsets = predictions.rows(keys)

    # Long-word bytes all map to the last gate, so they are still in the same order as their events.
    long_idx = (
        len(depth)
        - len(indices_by_gate[-1])
        + np.flatnonzero(depth.take(indices_by_gate[-1]) > _REACH)
    )
    rows, long_rows = np.split(rows, [offsets[len(depth)]])
    long_odds = np.zeros(len(rows) + _STRIDE, np.uint32)
    long_digit_idx = concat_ranges(
        offsets.take(long_idx), np.diff(offsets[len(depth) :])
    )
    long_odds[long_digit_idx] = predictions.long_odds.take(
        long_rows - len(predictions.odds)
    )
    rows, long_odds = (
        sliding_window_view(values, _STRIDE)
        for values in (np.pad(rows, (0, _STRIDE)), long_odds)
    )

    lane_offsets = offsets.take(lane_offsets)
    longest_first = np.argsort(-np.diff(lane_offsets), kind="stable")
    lane_starts = lane_offsets[longest_first]
    lengths = np.diff(lane_offsets)[longest_first]
    mixer = _MixerState(len(lengths))
    for start in range(0, lengths[0], _STRIDE):
        num_active = np.count_nonzero(lengths > start)
        positions = np.arange(start, start + _STRIDE)
        for first_lane in range(0, num_active, _LANES_AT_ONCE):
            lanes = slice(first_lane, min(first_lane + _LANES_AT_ONCE, num_active))
            stride_rows = rows[lane_starts[lanes] + start].astype(np.int64)
            digits = predictions.digits.take(stride_rows, mode="wrap")
            inputs = (
                predictions.odds.take(stride_rows, axis=0, mode="wrap")
                .swapaxes(1, 2)
                .copy()
            )
            inputs[:, -1] |= long_odds[lane_starts[lanes] + start]
            # Use the padding digit for positions past the end of a lane.
            if lengths[lanes.stop - 1] < start + _STRIDE:
                digits[positions >= lengths[lanes, None]] = 16
            signs = _SIGNS.take(digits, axis=0, mode="wrap").reshape(
                len(stride_rows), -1
            )
            mixer.step(lanes, inputs.view(np.int8).astype(np.float32), signs)
    padding_bits = 4 * (-lengths % _STRIDE)
    return np.bincount(longest_first % len(texts), mixer.bits - padding_bits)


class _MixerState:
    """Per-lane mixer weights, adaptive map and accumulated cost in bits."""

    def __init__(self, num_lanes: int):
        self.bits = np.zeros(num_lanes)
        self._weights = np.full((num_lanes, _PREDICTORS), 1.2 / _PREDICTORS, np.float32)
        self._corrections = np.zeros((num_lanes, 2 * _MAP_REACH + 1), np.float32)
        self._middles = (
            np.arange(_LANES_AT_ONCE, dtype=np.float32)[:, None] * (2 * _MAP_REACH + 1)
            + _MAP_REACH
        )

    def step(self, lanes: slice, inputs: np.ndarray, signs: np.ndarray) -> None:
        """Score the next stride of ``lanes``, then update their weights and adaptive maps.

        ``inputs`` holds the log-odds of a 0, indexed by (lane, predictor, bit). ``signs`` is 1 where the bit is 0 and
        -1 where it is 1. Padding has sign 0, which costs one bit and contributes no gradient.
        """
        weights = self._weights[lanes]
        corrections = self._corrections[lanes]
        logits = np.vecmat(weights * _UNIT, inputs)
        logits.clip(-_MAP_REACH, _MAP_REACH, out=logits)
        buckets = np.rint(logits)
        buckets += self._middles[: len(inputs)]
        buckets = buckets.astype(np.int64)
        logits += corrections.take(buckets, mode="wrap")
        logits *= signs
        inverse_prob = np.exp(np.negative(logits, out=logits), out=logits)
        inverse_prob += 1
        self.bits[lanes] += np.log2(inverse_prob).sum(axis=1)

        error = np.subtract(
            signs, np.divide(signs, inverse_prob, out=inverse_prob), out=inverse_prob
        )
        weights += (_MIXER_RATE * _UNIT * np.matvec(inputs, error)).clip(
            -_LARGEST_STEP, _LARGEST_STEP
        )
        # Mirror the update so that equal log-odds for a 0 and for a 1 receive the same correction.
        gradient = np.bincount(
            buckets.ravel(), error.ravel(), corrections.size
        ).reshape(corrections.shape)
        corrections += _MAP_RATE * (gradient - gradient[:, ::-1])


def _iter_bundles(
    batches: Iterator[pa.RecordBatch], ranks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Group whole rows into bundles, each containing compressed row blocks and their distinct keys."""
    blocks = iter_text_blocks(batches)
    for first_block in blocks:
        yield _build_bundle(chain([first_block], blocks), ranks)


def _build_bundle(
    blocks: Iterator[tuple[TextBlock, pa.RecordBatch]], ranks: np.ndarray
) -> pa.RecordBatch:
    deduplicator, keys, batches, num_bytes = events.ApproxDeduplicator(), [], [], 0
    for texts, rows in blocks:
        keys.extend(deduplicator.sift(_keys(texts, ranks)[0]))
        batches.append(rows)
        num_bytes += rows.nbytes
        if num_bytes >= _BUNDLE_BYTES or sum(map(len, keys)) >= _BUNDLE_KEYS:
            break
    # Reassign in separate statements so that each step frees the previous intermediate result.
    keys = np.concatenate(keys)
    keys = events.distinct(keys)
    keys = [events.delta_encode(keys[chunk]) for chunk in events.pieces(len(keys))]

    # Sort by length: lanes of similar length finish together, which minimizes the steps per block.
    rows = pa.concat_batches(batches)
    rows = rows.append_column("_place", pa.array(np.arange(len(rows))))
    lengths = byte_lengths(rows.column(0)) + 1
    order = np.argsort(lengths)
    streams = [
        _serialize_batch(rows.take(order[block]))
        for block in iter_row_blocks(lengths[order], BLOCK_BYTES)
    ]
    return pa.record_batch({"blocks": [streams], "keys": [keys]})


def _serialize_batch(rows: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return sink.getvalue().to_pybytes()


def _read_blocks(
    streams: Iterable[bytes],
) -> Iterator[tuple[TextBlock, pa.RecordBatch]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return iter_text_blocks(
        rows
        for stream in streams
        for rows in pa.ipc.open_stream(stream, options=options)
    )


def _read_keys(parts: Iterable[bytes]) -> np.ndarray:
    """Decode a bundle's sorted keys from delta-encoded parts, which may arrive in any order."""
    return np.concatenate(sorted(map(events.from_gaps, parts), key=itemgetter(0)))


def _keys(texts: TextBlock, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys (one window per byte, then the long-word events) and each byte's depth, capped at eight.

    A window packs its bytes from newest to oldest, followed by three bits of depth. Word contexts of seven or eight
    bytes do not fit in an event, so they are identified by a 55-bit hash.
    """
    in_word = np.concatenate([np.zeros(8, bool), texts.in_word()])
    depth = np.zeros(len(texts.data), np.uint8)
    in_same_word = np.ones(len(texts.data), bool)
    for lag in range(1, 9):
        in_same_word &= in_word[8 - lag : -lag]
        depth += in_same_word.view(np.uint8)

    data = np.concatenate([np.zeros(7, np.uint8), texts.data])
    long_idx = np.flatnonzero(depth > _REACH)
    data[texts.offsets[1:] + 6] = _END
    keys = np.empty(len(depth) + len(long_idx), "<u8")
    windows, long_events = np.split(keys, [len(depth)])
    windows[:] = sliding_uint64_view(data)
    for chunk in events.pieces(len(long_idx)):
        chunk_depth = depth.take(long_idx[chunk])
        chunk_ranks = ranks.take(data[7:].take(long_idx[chunk]))
        long_events[chunk] = (
            combine_hashes(
                mix64(windows.take(long_idx[chunk] - 1) >> 64 - 8 * chunk_depth),
                chunk_depth,
            )
            << 8
            | _LONG
            | chunk_ranks
        )

    prefix_lengths = np.minimum(np.diff(texts.offsets), _REACH)
    indices = concat_ranges(texts.offsets[:-1], prefix_lengths)
    bits_to_clear = (56 - 8 * concat_ranges(0, prefix_lengths)).astype(np.uint64)
    windows[indices] = windows[indices] >> bits_to_clear << bits_to_clear
    windows.view(np.uint8)[::8] = (depth - (depth > 7)) * 32
    windows >>= 5
    return keys, depth


def _split_keys(keys: np.ndarray) -> list[np.ndarray]:
    """Split sorted keys into windows and long-word events."""
    return np.split(keys, [np.searchsorted(keys, _LONG)])


def _context_shift(length: int) -> int:
    """Return the right shift that reduces a window to its current byte and ``length`` context bytes."""
    return 8 * (_REACH - length) + 3


def _iter_event_runs(
    windows: np.ndarray,
) -> Iterator[tuple[int, slice | np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (kind, matching window indices, run-start mask, window prefixes) for each kind of context.
    A prefix holds the bytes that determine the event, so sorted windows with the same event are contiguous.
    """
    depth = windows.astype(np.uint8) & 7
    for kind, length in enumerate(_KINDS):
        indices = (
            slice(None) if kind < len(_ORDERS) else np.flatnonzero(depth == length)
        )
        prefixes = windows[indices] >> _context_shift(length)
        yield kind, indices, mark_run_starts(prefixes), prefixes


def _encode_events(kind: int, prefixes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Encode window ``prefixes`` in place as events: context kind, context bytes and the rank of the next byte."""
    context_bits = 8 * _KINDS[kind]
    xor_masks = (
        np.arange(256, dtype=np.uint64) << context_bits + 8
        ^ np.uint64(kind << 56)
        ^ ranks
    )
    for chunk in events.pieces(len(prefixes)):
        prefixes[chunk] = prefixes[chunk] << 8 ^ xor_masks.take(
            (prefixes[chunk] >> context_bits).view(np.int64)
        )
    return prefixes


def _keys_to_events(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Expand sorted, distinct keys into events, ordered by chunk and context kind, with long-word events last."""
    windows, long_events = _split_keys(keys)
    runs = (
        run
        for chunk in events.pieces(len(windows))
        for run in _iter_event_runs(windows[chunk])
    )
    return np.concatenate(
        [
            *(
                _encode_events(kind, prefixes.compress(is_run_start), ranks)
                for kind, _, is_run_start, prefixes in runs
            ),
            long_events,
        ]
    )


def _aggregate_event_counts(
    keys: np.ndarray, counts: np.ndarray, ranks: np.ndarray
) -> list[events.EventCounts]:
    """Sum per-key ``counts`` by event, returning sorted, distinct events with their totals."""
    (windows, long_events), event_counts = _split_keys(keys), []
    for kind, indices, is_run_start, prefixes in _iter_event_runs(windows):
        totals = events.sum_runs(counts[: len(windows)][indices], is_run_start)
        prefixes = _encode_events(kind, prefixes[is_run_start], ranks)
        order = np.argsort(prefixes, kind="stable")
        prefixes = prefixes.take(order)
        event_counts.append((prefixes, totals.take(order)))
    return [*event_counts, (long_events, counts[len(windows) :])]


def _make_log_odds_lookup(
    counted: np.ndarray, counts: np.ndarray
) -> Callable[[np.ndarray], bytes]:
    """Build a lookup of the log-odds of each used digit's observed bits, which compress better than log-odds of a 0.

    Log-odds of the ``counted`` events are precomputed. An unseen event derives its log-odds from the neighboring event
    with the longest common prefix, up to the first differing bit, and has zero log-odds after that.
    """
    # Append a maximum-value sentinel to keep every search in bounds.
    sorted_events = np.append(counted, ~np.uint64(0))
    index = events.EventIndex(counted, np.arange(len(counted), dtype=np.int32))
    precomputed = np.zeros((len(sorted_events), 4), np.uint32)
    for chunk in events.iter_context_slices(counted):
        precomputed[chunk] = _compute_log_odds(counted[chunk], counts[chunk])

    def lookup_log_odds(requested: np.ndarray) -> np.ndarray:
        positions = index.find(requested).astype(np.int64)
        log_odds = precomputed.take(positions, axis=0)
        unseen_idx = np.flatnonzero(sorted_events.take(positions) != requested)
        unseen = requested.take(unseen_idx)
        next_idx = np.searchsorted(sorted_events, unseen)
        prev_diff_bit = _first_differing_bit(sorted_events.take(next_idx - 1), unseen)
        next_diff_bit = _first_differing_bit(sorted_events.take(next_idx), unseen)
        neighbor_log_odds = precomputed.take(
            next_idx - (prev_diff_bit > next_diff_bit), axis=0
        ).view(np.int8)
        log_odds[unseen_idx] = (
            neighbor_log_odds
            * _BRANCH.take(np.maximum(prev_diff_bit, next_diff_bit), axis=0)
        ).view(np.uint32)
        return log_odds.compress(_USED.take(requested.astype(np.uint8), axis=0).ravel())

    def build_response(requested: np.ndarray) -> bytes:
        return events.compress_array(
            np.concatenate(
                [
                    lookup_log_odds(requested[chunk])
                    for chunk in events.pieces(len(requested))
                ]
            )
        )

    return build_response


def _first_differing_bit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the 1-based position of the first differing code bit for each event pair, or 0 if the contexts differ."""
    return _PARTING.take(left.astype(np.uint16) << 8 | right.astype(np.uint8)) * (
        left ^ right < 256
    )


def _compute_log_odds(counted: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the log-odds of each bit of each event given the preceding bits, packed as four bytes per digit.

    The ``counted`` events that share a context and bit prefix are contiguous, so their counts are summed as a run.
    """
    is_run_start = mark_run_starts(counted >> 8)
    is_singleton = is_run_start & np.append(is_run_start[1:], True)
    # If a context has only one event, that event has the same log-odds at every bit.
    log_odds = _lookup_quantized_log_odds(counts, np.zeros_like(counts)).view(
        np.uint8
    ) * np.uint32(0x01010101)
    log_odds = np.stack([log_odds] * 4, axis=1)
    lengths = _LENGTHS.take(counted.astype(np.uint8)) * ~is_singleton
    for digit in range(lengths.max()):
        indices = np.flatnonzero(lengths > digit)
        active_events, cumulative_counts, digit_log_odds = (
            counted.take(indices),
            lengths_to_offsets(counts.take(indices)),
            np.empty((len(indices), 4), np.int8),
        )
        diff_bits = np.pad(
            _first_differing_bit(active_events[:-1], active_events[1:]), 1
        )
        run_bounds = (
            np.flatnonzero(diff_bits <= bit) for bit in range(4 * digit, 4 * digit + 5)
        )
        prefix_counts = (
            np.repeat(np.diff(cumulative_counts.take(bounds)), np.diff(bounds))
            for bounds in run_bounds
        )
        for bit_log_odds, (parent_counts, bit_counts) in zip(
            digit_log_odds.T, pairwise(prefix_counts)
        ):
            bit_log_odds[:] = _lookup_quantized_log_odds(
                bit_counts, parent_counts - bit_counts
            )
        log_odds[:, digit][indices] = digit_log_odds.view(np.uint32).ravel()
    return log_odds


def _lookup_quantized_log_odds(
    bit_counts: np.ndarray, opposite_counts: np.ndarray
) -> np.ndarray:
    """Convert bit counts to quantized log-odds. Most counts are small enough to use the precomputed table."""
    log_odds = _SMALL_ODDS.take(bit_counts << 7 | opposite_counts, mode="clip")
    large_idx = np.flatnonzero(bit_counts | opposite_counts >= 128)
    log_odds[large_idx] = _quantize_log_odds(
        bit_counts.take(large_idx), opposite_counts.take(large_idx)
    )
    return log_odds


def _quantize_log_odds(
    bit_counts: np.ndarray, opposite_counts: np.ndarray
) -> np.ndarray:
    return (
        np.rint(np.log((bit_counts + 0.4) / (opposite_counts + 0.4)) / _UNIT)
        .clip(-127, 127)
        .astype(np.int8)
    )


_SMALL_ODDS = _quantize_log_odds(*np.ogrid[:128, :128])
