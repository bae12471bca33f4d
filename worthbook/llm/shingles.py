"""Vectorised XXH64 hashing of word shingles, one block of texts at a time.

The overhead of one library call per shingle far exceeds the cost of hashing. Most shingles are
shorter than one XXH64 stripe, where the published specification reduces to a few array operations.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

from worthbook.llm.text import Ragged, sliding_uint64, normalize_whitespace

# The five XXH64 prime constants.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_STRIPE_BYTES = 32
# Sized so that a batch of hashes stays in the CPU cache between steps.
_SPAN_BATCH_SIZE = 1 << 13


def shingle_hashes(texts: Ragged, width: int, seed: int) -> Ragged:
    """Hash each text's shingles of ``width`` consecutive words, joined by single spaces.

    A text with fewer words produces one shingle, and a text with no words produces none.
    """
    words, word_offsets = normalize_whitespace(texts)
    n_words = np.diff(word_offsets)
    widths = np.clip(n_words, 1, width)
    n_shingles = n_words - widths + 1
    offsets = np.append(0, np.cumsum(n_shingles))
    first_words = np.arange(offsets[-1]) + np.repeat(
        word_offsets[:-1] - offsets[:-1], n_shingles
    )
    starts = words.offsets[first_words]
    stops = words.offsets[first_words + np.repeat(widths, n_shingles)] - 1
    return Ragged(xxh64(words.values, starts, stops, seed), offsets)


def xxh64(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Compute the XXH64 hash of each span of ``data``."""
    lanes = sliding_uint64(data)
    hashes = np.empty(len(starts), np.uint64)
    for batch_start in range(0, len(starts), _SPAN_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _SPAN_BATCH_SIZE)
        hashes[batch] = _hash_short_spans(lanes, starts[batch], stops[batch], seed)
    long_indices = np.flatnonzero(stops - starts >= _STRIPE_BYTES)
    spans = map(
        data.tobytes().__getitem__,
        map(slice, starts[long_indices].tolist(), stops[long_indices].tolist()),
    )
    hashes[long_indices] = np.fromiter(
        map(xxhash.xxh64_intdigest, spans, repeat(seed)), np.uint64
    )
    return hashes


def _hash_short_spans(
    lanes: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int
) -> np.ndarray:
    """Consume input in 8-byte, 4-byte and 1-byte lanes, then apply the final avalanche."""
    lengths = stops - starts
    hashes = lengths.astype(np.uint64) + _PRIME_5 + seed
    for offset in range(0, _STRIPE_BYTES - 8, 8):
        indices = np.flatnonzero(lengths >= offset + 8)
        lane = _rotate_left(lanes[starts[indices] + offset] * _PRIME_2, 31) * _PRIME_1
        hashes[indices] = _rotate_left(hashes[indices] ^ lane, 27) * _PRIME_1 + _PRIME_4
    indices = np.flatnonzero(lengths & 4 > 0)
    lane = (lanes[stops[indices] - (lengths[indices] & 7)] & 0xFFFFFFFF) * _PRIME_1
    hashes[indices] = _rotate_left(hashes[indices] ^ lane, 23) * _PRIME_2 + _PRIME_3
    for remaining in (3, 2, 1):
        indices = np.flatnonzero(lengths & 3 >= remaining)
        lane = (lanes[stops[indices] - remaining] & 0xFF) * _PRIME_5
        hashes[indices] = _rotate_left(hashes[indices] ^ lane, 11) * _PRIME_1
    hashes = (hashes ^ hashes >> 33) * _PRIME_2
    hashes = (hashes ^ hashes >> 29) * _PRIME_3
    return hashes ^ hashes >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
