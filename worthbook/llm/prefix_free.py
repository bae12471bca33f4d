"""Exact substring deduplication by suffix sorting with prefix-free parsing.

A byte is removed if it lies in a *window*, a string of ``min_length`` bytes within one document,
that also starts earlier in the corpus. The parse follows Boucher et al., "Prefix-Free Parsing
for Building Big BWTs" (2019), distributed so that no task needs the full parse:

1. A *trigger* is a string of just over half a window whose minimum rolling hash is at its start or
   its end. This depends only on its own bytes, and every window contains one. A *phrase* runs from
   one trigger to the end of the next, so phrase suffixes that contain a trigger are prefix-free.
2. A window cannot be a duplicate if one of its triggers is unique in the corpus. A global count of
   trigger hashes therefore prunes the work to the repetitive part of the text.
3. The remaining phrases are sharded by their ending trigger, which equal phrase suffixes share.
   Each shard sorts the suffixes of its phrase dictionary, and the suffixes of the parse by the
   text they expand to. Together, the two ranks order the corpus's suffixes up to the window
   length, making equal windows adjacent. This step compares bytes, not hashes.
4. All but the earliest of equal windows are routed back to their text blocks as spans to remove.

A null text is treated as empty. A null ``doc_id`` sorts last, and rows with the same id sort in
read order, so one of them keeps its text. Every input row has a result row, and empty input
returns an empty result. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from worthbook.llm.rows import stored
from worthbook.llm.shards import (
    PACKET_SCHEMA,
    Arrays,
    ShardFunction,
    partition_into_packets,
    route_packets,
    take_or_default,
    map_shards,
    unpack_batches,
    pack,
    run_starts,
)
from worthbook.llm.text import (
    GOLDEN,
    sliding_uint64,
    run_boundaries,
    span_hashes,
    text_blocks,
    utf8,
)

_ROLLING_HASH_BYTES = 8
# Hash bits kept when counting triggers. A collision only causes a phrase to be shuffled needlessly.
_COUNTING_HASH_BITS = 48
_PHRASE_BATCH_SIZE = 100_000
_MAX_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary"


@dataclass(frozen=True)
class ParsingSettings:
    """The window length, and two tuning settings that affect performance but never the result.

    There is one shard per ``shard_bytes`` of text. A trigger that occurs more than
    ``crowded_trigger`` times is a hot key that would skew its shard, so its windows are
    partitioned individually.
    """

    min_length: int = 100
    shard_bytes: int = 16 << 20
    crowded_trigger: int = 50_000

    def __post_init__(self) -> None:
        if self.min_length < _ROLLING_HASH_BYTES or self.shard_bytes < 1:
            raise ValueError(f"{self} is out of range")

    @property
    def trigger_length(self) -> int:
        return (self.min_length + _ROLLING_HASH_BYTES) // 2

    @property
    def reach(self) -> int:
        """The maximum number of bytes a window can extend beyond a trigger that it contains."""
        return self.min_length - self.trigger_length


class _Phrases(NamedTuple):
    """Phrase occurrences, each representing the windows whose first trigger ends the phrase.

    A row of ``text`` has that trigger in the middle, with the rest of the phrase before it and the
    following text after it. Its windows start in columns ``first`` to ``last``, and bytes outside
    those windows are zeroed. ``position`` is the offset of column zero within the block.
    """

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc_id: np.ndarray
    block: np.ndarray
    position: np.ndarray

    def take(self, rows: np.ndarray) -> _Phrases:
        return self._make(column[rows] for column in self)

    def cuts(
        self, first: np.ndarray, last: np.ndarray, parsing: ParsingSettings
    ) -> Arrays:
        """Return the (block, start, length) spans covered by windows ``first`` to ``last``."""
        return self.block, self.position + first, last - first + parsing.min_length


def remove_duplicate_spans(
    documents: DataFrame, parsing: ParsingSettings = ParsingSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``removed`` byte ranges and ``kept`` bytes per document.

    Ranges are maximal and half-open. They may split a character, so ``kept`` is binary.
    """
    blocks = _materialize_blocks(documents)
    n_blocks, n_bytes = blocks.agg(F.count("*"), F.sum("n_bytes")).first()
    n_blocks = max(n_blocks, 1)
    n_shards = (n_bytes or 0) // parsing.shard_bytes + 1
    map_blocks = partial(_map_blocks, blocks.drop("n_bytes"), n_blocks)

    trigger_counts = blocks.mapInArrow(
        partial(_count_block_triggers, parsing, n_shards), PACKET_SCHEMA
    )
    repeated_triggers = map_shards(
        trigger_counts,
        n_shards,
        partial(_merge_trigger_counts, n_blocks),
        PACKET_SCHEMA,
    )
    phrases = map_blocks(
        repeated_triggers, partial(_parse_block, parsing, n_shards), PACKET_SCHEMA
    )
    spans = map_shards(
        phrases,
        n_shards,
        partial(_find_duplicate_spans, parsing, n_blocks),
        PACKET_SCHEMA,
    )
    return map_blocks(spans, _remove_spans, _RESULT_SCHEMA)


def _materialize_blocks(documents: DataFrame) -> DataFrame:
    """Materialize the corpus as packets numbered from zero, giving every byte a stable address."""

    def to_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            ids = rows["doc_id"].fill_null(_MAX_ID).to_numpy()
            is_null = rows["doc_id"].is_null().to_numpy(zero_copy_only=False)
            payload = pack(ids, is_null, texts.offsets, texts.values)
            yield pa.record_batch(
                {"payload": [payload], "n_bytes": [len(texts.values)]}
            )

    texts = documents.select(F.col("doc_id").cast("long"), utf8("text"))
    packed = texts.mapInArrow(to_blocks, "payload binary, n_bytes long").withColumns(
        {"task": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    blocks = stored(packed, "text-blocks")
    # The unpartitioned window and the broadcast hold only one row per task that wrote blocks.
    task_stats = blocks.groupBy("task").agg(
        F.count("*").alias("blocks"), F.max("serial").alias("last")
    )
    id_offset = F.sum("blocks").over(Window.orderBy("task")) - 1 - F.col("last")
    id_offsets = stored(
        task_stats.select("task", id_offset.alias("shift")), "block-numbers"
    )
    block_id = (F.col("serial") + F.col("shift")).cast("int").alias("shard")
    return blocks.join(F.broadcast(id_offsets), "task").select(
        block_id, "payload", "n_bytes"
    )


def _map_blocks(
    blocks: DataFrame,
    n_blocks: int,
    packets: DataFrame,
    func: ShardFunction,
    schema: str,
) -> DataFrame:
    """Call ``func`` with each block, followed by the packets routed to it.

    The block size bounds the size of those packets. All such cogroups in a plan reuse a single
    shuffle of the text.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_block(
        key: tuple[pa.Scalar, ...], block: pa.Table, block_packets: pa.Table
    ) -> pa.Table:
        payloads = (
            arrays
            for _, arrays in unpack_batches(
                block.to_batches() + block_packets.to_batches()
            )
        )
        return pa.Table.from_batches(func(key[0].as_py(), payloads), arrow_schema)

    packets_by_block = route_packets(packets, n_blocks).groupBy("shard")
    return (
        blocks.groupBy("shard")
        .cogroup(packets_by_block)
        .applyInArrow(process_block, schema)
    )


def _find_triggers(data: np.ndarray, parsing: ParsingSettings) -> Arrays:
    """Return each trigger's start offset and hash. Triggers spanning two documents are harmless."""
    n_starts = len(data) - parsing.trigger_length + 1
    last_offset = parsing.trigger_length - _ROLLING_HASH_BYTES
    if n_starts <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    rolling_hashes = (sliding_uint64(data) * GOLDEN).view(np.uint32)[1::2].copy()
    sliding_min, width = rolling_hashes, 1
    while width <= last_offset:
        step = min(width, last_offset + 1 - width)
        sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
        width = width + step
    starts = np.flatnonzero(
        np.minimum(
            rolling_hashes[:n_starts],
            rolling_hashes[last_offset : last_offset + n_starts],
        )
        == sliding_min[:n_starts]
    )
    hashes = span_hashes(data, starts, parsing.trigger_length) >> np.uint64(
        64 - _COUNTING_HASH_BITS
    )
    return starts, hashes.view(np.int64)


def _count_block_triggers(
    parsing: ParsingSettings, n_shards: int, blocks: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, (*_, data) in unpack_batches(blocks):
        hashes, counts = np.unique(_find_triggers(data, parsing)[1], return_counts=True)
        yield partition_into_packets(
            n_shards,
            hashes % n_shards,
            hashes,
            counts,
            np.full(len(hashes), block, np.int32),
        )


def _merge_trigger_counts(
    n_blocks: int, _: int, partial_counts: Iterator[Arrays]
) -> Iterator[pa.RecordBatch]:
    """Send each block the hashes and corpus-wide counts of its non-unique triggers."""
    hashes, counts, blocks = map(np.concatenate, zip(*partial_counts))
    codes = pd.factorize(hashes)[0]
    totals = np.bincount(codes, counts).astype(np.int64)[codes]
    yield partition_into_packets(
        n_blocks, blocks[totals > 1], hashes[totals > 1], totals[totals > 1]
    )


def _parse_block(
    parsing: ParsingSettings, n_shards: int, block: int, packets: Iterator[Arrays]
) -> Iterator[pa.RecordBatch]:
    """Route a block's phrases to their shards, skipping windows that cannot be duplicates."""
    ids, _, offsets, data = next(packets)
    count_packets = list(packets)
    if not count_packets:
        return
    repeated_hashes, totals = map(np.concatenate, zip(*count_packets))
    starts, hashes = _find_triggers(data, parsing)
    totals = take_or_default(
        totals, pd.Index(repeated_hashes).get_indexer(hashes), missing=1
    )

    length, reach = parsing.min_length, parsing.reach
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    next_unique = np.minimum.accumulate(np.where(totals == 1, starts, len(data))[::-1])[
        ::-1
    ]
    first = np.maximum(np.append(0, starts[:-1] + 1), offsets[doc_idx])
    last = np.minimum.reduce(
        [starts, offsets[doc_idx + 1] - length, next_unique - reach - 1]
    )
    candidates = np.flatnonzero(first <= last)

    # Split each occurrence of a hot trigger into one row per window to avoid skew.
    is_hot = totals > parsing.crowded_trigger
    n_splits = np.where(is_hot[candidates], (last - first + 1)[candidates], 1)
    triggers = np.repeat(candidates, n_splits)
    window_offsets = np.arange(len(triggers)) - np.repeat(
        np.cumsum(n_splits) - n_splits, n_splits
    )

    contexts = sliding_window_view(np.pad(data, reach), length + reach)
    columns = np.arange(length + reach, dtype=np.int32)
    for batch_start in range(0, len(triggers), _PHRASE_BATCH_SIZE):
        trigger_idx = triggers[batch_start : batch_start + _PHRASE_BATCH_SIZE]
        position = starts[trigger_idx] - reach
        is_split = is_hot[trigger_idx]
        first_col = (
            first[trigger_idx]
            + window_offsets[batch_start : batch_start + len(trigger_idx)]
            - position
        ).astype(np.int32)
        last_col = np.where(is_split, first_col, last[trigger_idx] - position).astype(
            np.int32
        )
        text = contexts[starts[trigger_idx]]
        text *= (columns >= first_col[:, None]) & (columns < last_col[:, None] + length)
        shard_keys = hashes[trigger_idx].view(np.uint64)
        shard_keys[is_split] = span_hashes(
            data, (position + first_col)[is_split], length
        )
        blocks = np.full(len(trigger_idx), block, np.int32)
        phrases = _Phrases(
            text, first_col, last_col, ids[doc_idx[trigger_idx]], blocks, position
        )
        unique_idx, duplicates = _split_duplicate_phrases(phrases)
        yield partition_into_packets(
            n_shards, shard_keys[unique_idx] % n_shards, *phrases.take(unique_idx)
        )
        # Duplicates within the block are resolved map-side. A shard only forwards their spans.
        spans = duplicates.cuts(duplicates.first, duplicates.last, parsing)
        yield partition_into_packets(n_shards, duplicates.block % n_shards, *spans)


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that compare and sort bytewise."""
    return np.pad(rows, [(0, 0), (0, 1)]).view(f"S{rows.shape[1] + 1}").reshape(-1)


def _split_duplicate_phrases(phrases: _Phrases) -> tuple[np.ndarray, _Phrases]:
    """Return the row indices of first occurrences, in corpus order, and the duplicate phrases."""
    order = np.lexsort([phrases.position, phrases.block, phrases.doc_id])
    bounds = np.stack([phrases.first, phrases.last], axis=1).view(np.uint8)
    key_bytes = np.hstack([phrases.text, bounds])[order]
    buffers = [None, pa.py_buffer(key_bytes)]
    dedup_keys = pa.Array.from_buffers(
        pa.binary(key_bytes.shape[1]), len(key_bytes), buffers
    )
    is_duplicate = pd.Index(
        dedup_keys.dictionary_encode().indices.to_numpy()
    ).duplicated()
    return order[~is_duplicate], phrases.take(order[is_duplicate])


def _find_duplicate_spans(
    parsing: ParsingSettings, n_blocks: int, _: int, packets: Iterator[Arrays]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate spans, deduplicating phrases incrementally to limit memory use."""
    buffered: list[Arrays] = []

    def flush_duplicates() -> pa.RecordBatch:
        phrases = _Phrases(*map(np.concatenate, zip(*buffered)))
        buffered.clear()
        unique_idx, duplicates = _split_duplicate_phrases(phrases)
        buffered.append(phrases.take(unique_idx))
        return partition_into_packets(
            n_blocks, *duplicates.cuts(duplicates.first, duplicates.last, parsing)
        )

    rows_since_flush = 0
    for columns in packets:
        if len(columns) != len(_Phrases._fields):
            yield partition_into_packets(n_blocks, *columns)
            continue
        buffered.append(columns)
        rows_since_flush += len(columns[0])
        if rows_since_flush > max(_PHRASE_BATCH_SIZE, len(buffered[0][0])):
            yield flush_duplicates()
            rows_since_flush = 0
    if buffered:
        yield flush_duplicates()
        yield partition_into_packets(
            n_blocks, *_duplicate_window_spans(buffered.pop(), parsing)
        )


class _SortedStrings(NamedTuple):
    """Each string's dense rank, and the longest common prefix (LCP) array of distinct strings."""

    places: np.ndarray
    shared: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray) -> _SortedStrings:
        distinct, dense_ranks = np.unique(_as_byte_strings(rows), return_inverse=True)
        distinct = distinct.view(np.uint8).reshape(len(distinct), -1)
        return cls(
            dense_ranks, np.append(0, (distinct[1:] != distinct[:-1]).argmax(axis=1))
        )

    def ranks(self, rows: np.ndarray, prefix_length: int) -> np.ndarray:
        """Rank the strings at indices ``rows`` by their first ``prefix_length`` bytes."""
        return np.cumsum(self.shared < prefix_length)[self.places[rows]]


def _duplicate_window_spans(phrases: _Phrases, parsing: ParsingSettings) -> Arrays:
    """Return the spans of windows that duplicate an earlier one, given phrases in corpus order.

    Phrases are sorted from their last byte backwards, which orders their suffixes of every length
    at once. An occurrence's windows overlap, so its duplicate windows merge into a single span.
    """
    length = parsing.min_length
    dictionary = _SortedStrings.of(phrases.text[:, length - 1 :: -1])
    parse = _SortedStrings.of(phrases.text[:, length:])
    first = np.full_like(phrases.first, length)
    last = np.full_like(phrases.last, -1)
    for column in range(parsing.reach + 1):
        rows = np.flatnonzero((phrases.first <= column) & (column <= phrases.last))
        ranks = dictionary.ranks(rows, length - column) << 32 | parse.ranks(
            rows, column
        )
        suffix_order = np.argsort(ranks, kind="stable")
        duplicate_rows = rows[np.delete(suffix_order, run_starts(ranks[suffix_order]))]
        first[duplicate_rows], last[duplicate_rows] = (
            np.minimum(first[duplicate_rows], column),
            column,
        )
    matched_rows = np.flatnonzero(last >= 0)
    return phrases.take(matched_rows).cuts(
        first[matched_rows], last[matched_rows], parsing
    )


def _remove_spans(_: int, packets: Iterator[Arrays]) -> Iterator[pa.RecordBatch]:
    ids, is_null, offsets, data = next(packets)
    coverage_deltas = np.zeros(len(data) + 1, np.int32)
    for starts, lengths in packets:
        np.add.at(coverage_deltas, starts, np.int32(1))
        np.subtract.at(coverage_deltas, starts + lengths, np.int32(1))
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    starts, inclusive_ends = map(np.flatnonzero, run_boundaries(is_removed, offsets))
    span_offsets = np.searchsorted(starts, offsets)
    doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, inclusive_ends + 1 - doc_starts], ["start", "stop"]
    )
    output_offsets = (
        offsets - np.append(0, np.cumsum(inclusive_ends + 1 - starts))[span_offsets]
    )
    buffers = [
        None,
        pa.py_buffer(output_offsets.astype(np.int32)),
        pa.py_buffer(data[~is_removed]),
    ]
    yield pa.record_batch(
        {
            "doc_id": pa.array(ids, mask=is_null),
            "n_bytes": np.diff(offsets),
            "removed": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
            "kept": pa.Array.from_buffers(pa.binary(), len(ids), buffers),
        }
    )
