import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.corpus import documents, nulls_last, edge_case_texts, generate_text
from tests.support import row_multiset, table
from worthbook.llm import queries
from worthbook.llm.simhash import SimHash, find_similar_pairs


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def test_clusters_match_brute_force_pairwise_comparison(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr("worthbook.llm.simhash._LINKS_PER_TASK", 10)
    mutated_words = generate_text(9, 600).split()
    rows = edge_case_texts()
    for step in range(40):
        mutated_words[15 * step] = "changed"
        rows.append((200 - step, " ".join(mutated_words)))
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    min_ids = [doc_id for doc_id, _ in rows]
    for _ in rows:
        for a, b in combinations(range(len(rows)), 2):
            if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
                min_ids[a] = min_ids[b] = min(min_ids[a], min_ids[b], key=nulls_last)

    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (row[0], f"{fp:016x}", min_id)
        for row, fp, min_id in zip(rows, fingerprints, min_ids)
    ]
    assert len(set(min_ids)) < len(set(fingerprints)) - 5
    assert row_multiset(queries.near_duplicates(spark, str(tmp_path))) == row_multiset(
        expected
    )


@pytest.mark.parametrize(
    "method",
    [
        SimHash(),
        SimHash(crowded_bucket=3),
        SimHash(max_distance=0),
        SimHash(max_distance=5, segments=3),
    ],
)
def test_index_finds_all_pairs_within_max_hamming_distance(spark, method):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bits = [0, 1, 20, 31, 32, 33, 50, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(5)))
        for centre in centres * 60
    }
    signed_df = table(
        spark, "fingerprint long", [(fp - (fp >> 63 << 64),) for fp in fingerprints]
    )
    actual = {
        frozenset(fp % 2**64 for fp in pair)
        for pair in find_similar_pairs(signed_df, method).collect()
    }
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= method.max_distance
    ]
    assert actual == set(map(frozenset, expected))
