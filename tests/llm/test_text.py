from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_texts, words
from worthbook.llm import shards, text

BYTES = st.lists(
    st.sampled_from([b" ", b"\n", b"a", b"Z", b"\x00", b"\xc3\x89", b"x" * 70])
)


@given(st.lists(BYTES.map(b"".join), min_size=1))
def test_token_hashes_map_one_to_one_to_words(texts):
    batch = pa.record_batch(
        {"text": pa.array([b"skipped", *texts], pa.binary())}
    ).slice(1)
    ((_, block),) = text.text_blocks([batch])
    hashes = text.tokens(text.lower_case(block))
    expected = [word for doc in texts for word in [*doc.lower().split(), None]]
    assert np.diff(hashes.offsets).tolist() == [len(doc.split()) + 1 for doc in texts]
    assert (
        len(set(zip(expected, hashes.values)))
        == len(set(expected))
        == len(set(hashes.values))
    )


def test_counts_consecutive_repeated_words_per_document(spark):
    docs = documents(
        spark, [*edge_case_texts(), (12, "a a\na A a, b"), (13, "b"), (14, "b b")]
    )
    for doc, count in (
        docs.coalesce(1).select("text", text.repeated_word_count("text")).collect()
    ):
        assert count == sum(prev == curr for prev, curr in pairwise(words(doc)))


def test_text_blocks_contain_each_row_exactly_once(monkeypatch):
    monkeypatch.setattr(text, "BLOCK_BYTES", 10)
    texts = [b"", b"a" * 35, b"", b"bb", b"c" * 9, b"d" * 9, b""]
    blocks = list(text.text_blocks([pa.record_batch({"text": texts})]))
    assert len(blocks) > 1
    assert [doc for batch, _ in blocks for doc in batch["text"].to_pylist()] == texts
    assert b"".join(block.values.tobytes() for _, block in blocks) == b"".join(texts)


def test_pack_unpack_round_trips_arrays():
    arrays = [
        np.array([2**64 - 1, 0, 2**64 - 1], np.uint64),
        np.zeros(0, np.uint64),
        np.arange(12, dtype=np.uint8).reshape(3, 4),
        np.array([-1, 2**40, 7])[::2],
    ]
    for expected, actual in zip(
        arrays, shards.unpack(shards.pack(*arrays)), strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_pack_unpack_round_trips_runs_of_repeated_values():
    values = [np.array([2**64 - 1, 0, 2**64 - 1], np.uint64), np.array([-1, 2**40, 7])]
    arrays = [np.repeat(array, [40, 1, 300]) for array in values] + [np.arange(50)]
    for expected, actual in zip(
        arrays, shards.unpack(shards.pack(*arrays)), strict=True
    ):
        np.testing.assert_array_equal(actual, expected, strict=True)


@pytest.mark.parametrize("largest", [5, 2**60 - 1, 2**60, 2**63 - 1])
def test_fast_argsort_sorts_keys_with_or_without_spare_index_bits(largest):
    keys = np.array([largest, 0, -largest, 3, 0, -1])
    assert keys[shards.fast_argsort(keys)].tolist() == sorted(keys.tolist())


def test_sum_stream_by_key_aggregates_incrementally(monkeypatch):
    monkeypatch.setattr(shards, "_ROWS_BEFORE_FOLDING", 2)
    chunks = [(np.array([3, 1, key]), np.array([1, 1, 1])) for key in (1, 2, 3, 4)]
    keys, counts = shards.sum_stream_by_key(chunks)
    assert dict(zip(keys, counts)) == {1: 5, 2: 1, 3: 5, 4: 1}
