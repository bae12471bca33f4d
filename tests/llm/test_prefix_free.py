import random
import re

import pytest

from tests.llm.corpus import documents, nulls_last, edge_case_texts, generate_text
from tests.support import row_multiset, data_dir
from worthbook.llm.prefix_free import ParsingSettings, remove_duplicate_spans
from worthbook.llm.queries import read_corpus_table


def reference_remove_repeats(rows, length):
    """Remove duplicate spans by checking each sliding window against a set of all earlier ones."""
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: nulls_last(row[0])):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"x+", mask)
        ), deduped


def assert_removal_matches_reference(docs, settings):
    result = remove_duplicate_spans(docs, settings).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in result
    ]
    assert row_multiset(actual) == row_multiset(
        reference_remove_repeats(
            docs.select("doc_id", "text").collect(), settings.min_length
        )
    )


def test_matches_reference_on_sample_tables(spark):
    assert_removal_matches_reference(
        read_corpus_table(spark, data_dir("sf0.001")),
        ParsingSettings(shard_bytes=200_000),
    )


@pytest.mark.parametrize(
    "parsing",
    [ParsingSettings(), ParsingSettings(shard_bytes=50_000, crowded_trigger=2)],
)
def test_matches_reference_on_edge_cases_and_window_boundaries(spark, parsing):
    passage = generate_text(20, 200, vocabulary=5000)
    rows = edge_case_texts() + [
        (20, passage),
        (21, f"<{passage[:99]}>"),
        (22, f"[{passage[200:300]}]"),
        (23, passage[400:460]),
        (24, passage[460:520]),
        (25, passage[-101:]),
        (26, "abc" * 200 + "é" * 120 + "\x00" * 250),
    ]
    assert_removal_matches_reference(documents(spark, rows), parsing)


@pytest.mark.parametrize("length", [8, 21])
def test_matches_reference_on_highly_repetitive_text(spark, as_if_many_shards, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", [4, 1], k=rng.randrange(400)))) for n in range(60)
    ]
    settings = ParsingSettings(length, shard_bytes=2500, crowded_trigger=40)
    assert_removal_matches_reference(documents(spark, rows), settings)
