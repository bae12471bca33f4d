"""Vectorised word tokenisation and hashing, processed in blocks of a few megabytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Null text is always treated as an empty string.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
BLOCK_BYTES = 4 << 20
# End-of-text token. It is the hash of the empty string, which is never a word.
END_TOKEN = np.uint64(0)

_MAX_VECTORISED_SPAN = 128
_VALUES_PER_CHUNK = 1 << 14
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_FACTOR, _SECOND_FACTOR = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Ragged(NamedTuple):
    """A ragged array in which sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the sequence that each value belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )

    def places(self) -> np.ndarray:
        """Return the zero-based position of each value within its sequence."""
        return np.arange(len(self.values)) - np.repeat(
            self.offsets[:-1], np.diff(self.offsets)
        )


def utf8(column: str) -> Column:
    """Cast a text column to binary, keeping its name and replacing nulls with empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)


def text_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Split batches into row blocks and yield each with the bytes of its binary ``text`` column."""
    for batch in batches:
        for start, texts in _byte_blocks(batch["text"]):
            yield batch.slice(start, len(texts.offsets) - 1), texts


def _byte_blocks(texts: pa.Array) -> Iterator[tuple[int, Ragged]]:
    if not len(texts):
        return
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data_buffer or b"", np.uint8)
    n_blocks = max(1, -(-(offsets[-1] - offsets[0]) // BLOCK_BYTES))
    split_points = np.searchsorted(
        offsets, np.linspace(offsets[0], offsets[-1], n_blocks + 1)[:-1]
    )
    boundaries = np.unique([*split_points, len(texts)])
    for start, stop in zip(boundaries, boundaries[1:]):
        block_offsets = offsets[start : stop + 1]
        yield start, Ragged(
            data[block_offsets[0] : block_offsets[-1]], block_offsets - block_offsets[0]
        )


def lower_case(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values | is_upper.view(np.uint8) * np.uint8(32), texts.offsets)


def run_boundaries(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flag the first and last byte of each run in ``mask``. Runs never cross text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return mask & ~continues_run[:-1], mask & ~continues_run[1:]


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)


def _word_boundaries(texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
    return run_boundaries(_is_word_byte(texts.values), texts.offsets)


def normalize_whitespace(texts: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return all words, each with one trailing space, and the text offsets as word indices."""
    starts, ends = map(np.flatnonzero, _word_boundaries(texts))
    offsets = np.append(0, np.cumsum(ends - starts + 2))
    normalized = np.full(offsets[-1], 0x20, np.uint8)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    normalized[is_word_byte] = texts.values[_is_word_byte(texts.values)]
    return Ragged(normalized, offsets), np.searchsorted(starts, texts.offsets)


def word_count(column: str) -> Column:
    """Count the words in each row of a text column."""

    def count_words(texts: Ragged) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(_word_boundaries(texts)[0]), texts.offsets)
        )

    return map_text_column(column, count_words)


def repeated_word_count(column: str) -> Column:
    """Count the words in each row of a text column that equal the preceding word."""

    def count_repeats(texts: Ragged) -> np.ndarray:
        hashes, offsets = tokens(texts)
        repeat_indices = np.flatnonzero(
            (hashes[:-1] == hashes[1:]) & (hashes[:-1] != END_TOKEN)
        )
        return np.diff(np.searchsorted(repeat_indices, offsets))

    return map_text_column(column, count_repeats)


def map_text_column(column: str, block_fn: Callable[[Ragged], np.ndarray]) -> Column:
    """Apply ``block_fn`` to blocks of a text column in an Arrow UDF, giving one long per row."""

    def apply_to_blocks(texts: pa.Array) -> pa.Array:
        results = np.zeros(len(texts), np.int64)
        for start, block in _byte_blocks(texts):
            results[start : start + len(block.offsets) - 1] = block_fn(block)
        return pa.array(results)

    return F.arrow_udf(apply_to_blocks, "long")(utf8(column))


def tokens(texts: Ragged) -> Ragged:
    """Tokenise each text into 64-bit word hashes, followed by ``END_TOKEN``."""
    starts, ends = map(np.flatnonzero, _word_boundaries(texts))
    hashes = span_hashes(texts.values, starts, ends - starts + 1)
    word_offsets = np.searchsorted(starts, texts.offsets)
    return Ragged(
        np.insert(hashes, word_offsets[1:], END_TOKEN),
        word_offsets + np.arange(len(word_offsets)),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ values >> np.uint64(30)) * _FIRST_FACTOR
    values = (values ^ values >> np.uint64(27)) * _SECOND_FACTOR
    return values ^ values >> np.uint64(31)


def apply_in_chunks(
    function: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """Apply an elementwise function in chunks, so intermediate results fit in the CPU cache."""
    starts = range(0, max(len(columns[0]), 1), _VALUES_PER_CHUNK)
    chunks = (
        [column[start : start + _VALUES_PER_CHUNK] for column in columns]
        for start in starts
    )
    return np.concatenate([function(*chunk) for chunk in chunks])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of ``data``, based only on the span's bytes."""
    hash_spans = partial(_hash_spans, data, sliding_uint64(data))
    return apply_in_chunks(hash_spans, starts, np.broadcast_to(lengths, starts.shape))


def _hash_spans(
    data: np.ndarray, windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    hashes = lengths.astype(np.uint64) * GOLDEN
    for span in np.flatnonzero(lengths > _MAX_VECTORISED_SPAN):
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    active = np.flatnonzero(lengths <= _MAX_VECTORISED_SPAN)
    positions = starts[active]
    remaining = lengths[active]
    while len(active):
        hashes[active] = mix64(
            hashes[active]
            ^ windows[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        unfinished = np.flatnonzero(remaining > 8)
        active = active[unfinished]
        positions = positions[unfinished] + 8
        remaining = remaining[unfinished] - 8
    return hashes
