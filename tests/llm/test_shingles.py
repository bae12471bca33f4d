import random

import numpy as np
import pytest
import xxhash

from tests.llm.corpus import edge_case_texts, words
from worthbook.llm.shingles import shingle_hashes, xxh64
from worthbook.llm.text import Ragged


@pytest.mark.parametrize("seed", [0, 42, 2**64 - 1])
def test_xxh64_matches_xxhash_for_all_span_lengths(seed):
    data = random.Random(1).randbytes(140)
    spans = [(start, stop) for start in range(141) for stop in range(start, 141)]
    actual = xxh64(np.frombuffer(data, np.uint8), *np.array(spans).T, seed)
    assert actual.tolist() == [
        xxhash.xxh64_intdigest(data[slice(*span)], seed) for span in spans
    ]


@pytest.mark.parametrize("width", [1, 3, 9])
@pytest.mark.parametrize(
    "texts", [[text for _, text in edge_case_texts()], [""], [" ", None]]
)
def test_shingle_hashes_match_reference(texts, width):
    encoded = [(text or "").encode() for text in texts]
    block = Ragged(
        np.frombuffer(b"".join(encoded), np.uint8), np.cumsum([0, *map(len, encoded)])
    )

    hashes, offsets = shingle_hashes(block, width, 7)

    for tokens, actual in zip(
        map(words, texts), np.split(hashes, offsets[1:-1]), strict=True
    ):
        shingles = [
            tokens[i : i + width] for i in range(max(len(tokens) - width + 1, 1))
        ]
        assert actual.tolist() == [
            xxhash.xxh64_intdigest(b" ".join(s), 7) for s in shingles if s
        ]
