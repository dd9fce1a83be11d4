"""Sharded counts of *events*: 64-bit integers that hold a context and, in the lowest byte, the next symbol.

The counts table is sharded by context, so all events with the same context are in one shard. Each task emits its
distinct events once, in one packed row per shard, so a frequent context does not become a hot key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse.llm.arrays import (
    GOLDEN,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    mark_run_starts,
)
from starhouse.llm.tables import stage
from starhouse.session import overriding

COUNTS_SCHEMA = "shard long, events binary, counts binary"
REQUEST_SCHEMA = "bundle long, shard long, events binary"
_RESPONSE_SCHEMA = "bundle long, shard long, data binary"

_MAX_EVENTS_IN_MEMORY = 1 << 21
_BATCH_BYTES = 1 << 21

# Large arrays are processed in chunks of this length to keep temporary arrays small.
_CHUNK_SIZE = 1 << 16

# Number of slots in a task's cache of recently seen events.
_DEDUP_CACHE_SIZE = 1 << 20

EventCounts = tuple[np.ndarray, np.ndarray]


def stage_large_rows(df: DataFrame) -> DataFrame:
    """Run :func:`stage` with small Arrow batches and no Parquet compression, for rows that can be megabytes each.

    Both the executor and its Python worker hold each batch off-heap, and codec buffers would add to that.
    The values are already compressed.
    """
    with (
        overriding(
            df.sparkSession,
            "spark.sql.execution.arrow.maxBytesPerBatch",
            str(_BATCH_BYTES),
        ),
        overriding(
            df.sparkSession, "spark.sql.parquet.compression.codec", "uncompressed"
        ),
    ):
        return stage(df)


def compute_partial_counts(
    blocks: Iterable[np.ndarray],
    num_shards: int,
    expand_counts: Callable[[np.ndarray, np.ndarray], list[EventCounts]] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield ``COUNTS_SCHEMA`` rows for a task's events, flushing whenever the in-memory limit is reached.

    If each value in ``blocks`` represents several events, ``expand_counts`` converts the sorted values and their
    counts into sorted (events, counts) pairs, listed in ascending event order.
    """
    for events, counts in _iter_merged_counts(
        map(_count_events, _buffer_blocks(blocks)), 3 * _MAX_EVENTS_IN_MEMORY // 4
    ):
        if expand_counts:
            events, counts = map(np.concatenate, zip(*expand_counts(events, counts)))
        yield from (
            _encode_counts(shard, events.take(indices), counts.take(indices))
            for shard, indices in partition_by_shard(events, num_shards)
        )
        del events, counts


def merge_partial_counts(partial_counts: DataFrame, num_shards: int) -> DataFrame:
    """Sum ``COUNTS_SCHEMA`` rows into a staged table with one row per shard."""

    def merge_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for merged in _iter_merged_counts(map(_decode_counts, iter_rows(batches))):
            yield _encode_counts(key[0].as_py(), *merged)

    return stage_large_rows(
        partial_counts.repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(merge_shard, COUNTS_SCHEMA)
    )


def build_lookup_requests(
    bundle_id: int, events: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build one ``REQUEST_SCHEMA`` row per target shard for the given distinct events."""
    requests = (
        (shard, delta_encode(events.take(indices)))
        for shard, indices in partition_by_shard(events, num_shards)
    )
    return pa.RecordBatch.from_pylist(
        [
            {"bundle": bundle_id, "shard": shard, "events": encoded}
            for shard, encoded in requests
        ]
    )


def serve_lookup_requests(
    counts: DataFrame,
    requests: DataFrame,
    num_shards: int,
    make_handler: Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray], bytes]],
) -> DataFrame:
    """Return (bundle, shard, data) for each row of ``requests``.

    ``make_handler`` builds a shard's request handler from its sorted events and their counts.
    Each task holds one shard in memory at a time and streams that shard's requests.
    """

    def serve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        empty_shard_handler = make_handler(
            np.zeros(0, np.uint64), np.zeros(0, np.int64)
        )
        for shard, rows in groupby(iter_rows(batches), itemgetter("shard")):
            handler = empty_shard_handler
            for row in rows:
                if row["bundle"] is None:
                    handler = make_handler(*_decode_counts(row))
                else:
                    data = handler(from_gaps(row["events"]))
                    yield pa.record_batch(
                        {"bundle": [row["bundle"]], "shard": [shard], "data": [data]}
                    )

    combined = requests.unionByName(counts, allowMissingColumns=True).repartition(
        num_shards, "shard"
    )
    return combined.sortWithinPartitions(
        "shard", combined["bundle"].asc_nulls_first()
    ).mapInArrow(serve_partition, _RESPONSE_SCHEMA)


class EventIndex:
    """Maps distinct events to distinct, non-negative ``values``. Unknown events map to any of those values or to 0.

    The events are not stored. Slots with hash collisions are marked, and the colliding events go to the next hash table.
    """

    def __init__(self, events: np.ndarray, values: np.ndarray, level: int = 1):
        self._factor = mix64(np.array([level]))[0] | 1
        self._table = table = np.zeros(5 * len(events) // 2 + 1, values.dtype)
        for chunk in pieces(len(events)):
            table[self._slots(events[chunk])] = values[chunk]
        has_collision = np.zeros(len(events), bool)
        # The first pass finds events whose slot was overwritten; the second also finds those that overwrote it.
        for chunk in 2 * [*pieces(len(events))]:
            slots = self._slots(events[chunk])
            has_collision[chunk] = table.take(slots) != values[chunk]
            table[slots.compress(has_collision[chunk])] = -1
        self._next = (
            EventIndex(events[has_collision], values[has_collision], level + 1)
            if has_collision.any()
            else None
        )

    def find(self, events: np.ndarray) -> np.ndarray:
        values = self._table.take(self._slots(events), mode="wrap")
        collision_indices = np.flatnonzero(values < 0)
        if len(collision_indices):
            values[collision_indices] = self._next.find(events.take(collision_indices))
        return values

    def _slots(self, events: np.ndarray) -> np.ndarray:
        return _slots(events, len(self._table), self._factor)


class ApproxDeduplicator:
    """Drops most duplicates from an event stream, more cheaply than sorting. Every event is emitted at least once."""

    def __init__(self):
        self._recent = np.zeros(_DEDUP_CACHE_SIZE, np.uint64)
        # To avoid false cache hits, every slot starts with an event that hashes to a different slot.
        self._recent[0] = 1

    def sift(self, events: np.ndarray) -> Iterator[np.ndarray]:
        for chunk in pieces(len(events)):
            slots = _slots(events[chunk], _DEDUP_CACHE_SIZE)
            cache_misses = np.flatnonzero(
                self._recent.take(slots, mode="wrap") != events[chunk]
            )
            self._recent[slots.take(cache_misses)] = new_events = events[chunk].take(
                cache_misses
            )
            yield new_events


def pieces(length: int) -> Iterator[slice]:
    return (
        slice(start, start + _CHUNK_SIZE) for start in range(0, length, _CHUNK_SIZE)
    )


def iter_context_slices(events: np.ndarray) -> Iterator[slice]:
    """Return slices that split sorted events into chunks at context boundaries."""
    starts = np.searchsorted(events, events[::_CHUNK_SIZE] >> 8 << 8)
    return map(slice, starts, [*starts[1:], len(events)])


def distinct(events: np.ndarray) -> np.ndarray:
    """Sort ``events`` in place and return the distinct values."""
    events.sort()
    return events.compress(mark_run_starts(events))


def partition_by_shard(
    events: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each non-empty shard with the indices of its ``events``, in ascending order."""
    shard_ids = np.empty(len(events), np.min_scalar_type(num_shards))
    sizes = np.zeros(num_shards, np.int64)
    for chunk in pieces(len(events)):
        shard_ids[chunk] = _slots(events[chunk] >> 8, num_shards)
        sizes += np.bincount(shard_ids[chunk], minlength=num_shards)
    offsets = lengths_to_offsets(sizes)
    order = np.empty(len(events), np.min_scalar_type(len(events)))
    write_offsets = offsets[:-1].copy()
    for chunk in pieces(len(events)):
        sizes = np.bincount(shard_ids[chunk], minlength=num_shards)
        order[concat_ranges(write_offsets, sizes)] = chunk.start + np.argsort(
            shard_ids[chunk], kind="stable"
        )
        write_offsets += sizes
    for shard in np.flatnonzero(np.diff(offsets)).tolist():
        yield shard, order[offsets[shard] : offsets[shard + 1]]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, copying one at a time because their values can be large."""
    for batch in batches:
        for row in range(batch.num_rows):
            yield from batch.slice(row, 1).to_pylist()
    release_memory()


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Workers would retain it, and later steps can rarely reuse it."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def sum_runs(counts: np.ndarray, is_run_start: np.ndarray) -> np.ndarray:
    """Sum ``counts`` within each run, where ``is_run_start`` marks the first element of each run."""
    return np.diff(lengths_to_offsets(counts).compress(np.append(is_run_start, True)))


def compress_array(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8) + pa.compress(values.ravel(), "zstd", asbytes=True)


def decompress_array(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True), dtype
    )


def delta_encode(events: np.ndarray) -> bytes:
    """Delta-encode and compress events. Any order works, but mostly ascending input compresses best."""
    deltas = events.copy()
    deltas[1:] -= events[:-1]
    return _pack_integers(deltas)


def from_gaps(data: bytes) -> np.ndarray:
    return _unpack_integers(data).cumsum()


def _slots(
    events: np.ndarray, num_slots: int, multiplier: np.uint64 = GOLDEN
) -> np.ndarray:
    slots = events * multiplier
    slots >>= 32
    slots *= num_slots
    slots >>= 32
    return slots.view(np.int64)


def _buffer_blocks(blocks: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Buffer blocks up to the in-memory limit, since one large sort is cheaper than merging several small ones."""
    buffer, num_events = [], 0
    for block in blocks:
        buffer.append(block)
        num_events += len(block)
        if num_events >= _MAX_EVENTS_IN_MEMORY:
            yield buffer
            buffer, num_events = [], 0
    if buffer:
        yield buffer


def _count_events(blocks: list[np.ndarray]) -> EventCounts:
    """Count the events in ``blocks``, clearing the input list to free memory early."""
    events = np.concatenate(blocks)
    blocks.clear()
    events.sort()
    run_starts = np.flatnonzero(mark_run_starts(events))
    return events.take(run_starts), np.diff(run_starts, append=len(events))


def _iter_merged_counts(
    partials: Iterable[EventCounts], flush_threshold: float = np.inf
) -> Iterator[EventCounts]:
    """Merge partial counts, flushing the result whenever it reaches ``flush_threshold`` distinct events."""
    buffer, num_unmerged = [], 0
    for partial in partials:
        buffer.append(partial)
        num_unmerged += len(partial[0])
        del partial
        if num_unmerged >= min(flush_threshold, _MAX_EVENTS_IN_MEMORY) // 2:
            buffer = [_merge_sorted_counts(buffer)]
            num_unmerged = 0
            if len(buffer[0][0]) >= flush_threshold:
                yield buffer.pop()
    if buffer:
        yield _merge_sorted_counts(buffer)


def _merge_sorted_counts(partials: list[EventCounts]) -> EventCounts:
    """Merge sorted partial counts one event range at a time, clearing the input list to free memory early."""
    boundaries = np.sort(
        np.concatenate([events[_CHUNK_SIZE::_CHUNK_SIZE] for events, _ in partials])
    )
    merged_ranges = [
        _sum_by_event(range_partials)
        for range_partials in zip(
            *[_split_counts(partial, boundaries) for partial in partials]
        )
    ]
    partials.clear()
    events, counts = map(np.concatenate, zip(*merged_ranges))
    return events, counts


def _split_counts(
    partial: EventCounts, boundaries: np.ndarray
) -> Iterator[EventCounts]:
    split_indices = np.searchsorted(partial[0], boundaries)
    return zip(*[np.split(values, split_indices) for values in partial])


def _sum_by_event(partials: Iterable[EventCounts]) -> EventCounts:
    events, counts = map(np.concatenate, zip(*partials))
    order = np.argsort(events, kind="stable")
    events = events.take(order)
    is_run_start = mark_run_starts(events)
    return events.compress(is_run_start), sum_runs(counts.take(order), is_run_start)


def _encode_counts(
    shard: int, events: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": [shard],
            "events": [delta_encode(events)],
            "counts": [_pack_integers(counts)],
        }
    )


def _decode_counts(row: dict) -> EventCounts:
    return from_gaps(row["events"]), _unpack_integers(row["counts"]).view(np.int64)


def _pack_integers(values: np.ndarray) -> bytes:
    """Compress 64-bit integers, grouping bytes by significance (byte shuffle) so that small values compress well."""
    return compress_array(values.view(np.uint8).reshape(-1, 8).T)


def _unpack_integers(data: bytes) -> np.ndarray:
    return (
        np.stack(decompress_array(data, np.uint8).reshape(8, -1), axis=1)
        .view(np.uint64)
        .ravel()
    )
