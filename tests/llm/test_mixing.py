from collections import Counter

import pytest

from tests.llm.corpus import documents, edge_case_texts, generate_text, words
from tests.support import row_multiset
from worthbook.llm.mixing import MixSettings, mix_sources
from worthbook.llm.queries import TRAINING_MIX


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name for name, weight in weights.items() if weight * scale > 2 * sizes[name]
        ]
        if not capped:
            return targets | {name: weight * scale for name, weight in weights.items()}
        for name in capped:
            targets[name] = 2 * sizes[name]
            del weights[name]


def test_source_token_counts_are_close_to_targets(spark, as_if_large):
    sources = ["hot", "hot", "hot", "a", "B", "é", None, None, "", "hot"]
    rows = [
        (100 + n, generate_text(n, 5 + n % 40), None, sources[n % 10])
        for n in range(600)
    ]
    rows += [
        (doc_id, text, None, "odd")
        for doc_id, text in edge_case_texts()
        if doc_id != 10
    ]
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words(text))

    result = mix_sources(documents(spark, rows), TRAINING_MIX).documents.collect()
    assert row_multiset((row.doc_id, row.size) for row in result) == row_multiset(
        (r[0], len(words(r[1]))) for r in rows
    )
    assert {row.source: row.source_size for row in result} == sizes
    assert {row.source: row.target for row in result} == pytest.approx(
        reference_targets(sizes)
    )
    assert all(row.taken in (0, row.size, 2 * row.size) for row in result)
    assert 0 <= 1.5 * sizes.total() - sum(row.taken for row in result) < 125
    for source, target in reference_targets(sizes).items():
        assert (
            abs(sum(row.taken for row in result if row.source == source) - target) < 125
        )

    reordered = documents(spark, rows[::-1]).repartition(5)
    assert row_multiset(mix_sources(reordered, TRAINING_MIX).documents) == row_multiset(
        result
    )


def test_schedule_prefixes_match_source_weights(spark):
    rows = [(doc_id, "a b", None, "xyz"[doc_id % 3]) for doc_id in range(120)]
    mix = mix_sources(
        documents(spark, rows), MixSettings({"x": 3, "y": 1}, budget=0.5, epochs=2)
    )
    schedule = mix.schedule.orderBy("position").collect()
    assert [entry.position for entry in schedule] == list(range(1, 61))
    for length in range(4, 61, 4):
        source_counts = Counter(entry.source for entry in schedule[:length])
        assert source_counts == {"x": 3 * length // 4, "y": length // 4}
    doc_ids = [entry.doc_id for entry in schedule if entry.source == "x"]
    assert len(set(doc_ids[:40])) == 40 and doc_ids[:40] != sorted(doc_ids[:40])
