from collections import Counter, defaultdict
from itertools import combinations

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, edge_case_texts, generate_text, words
from tests.support import row_multiset
from worthbook.llm.packing import BatchSettings, optimal_boundaries, pack_documents


def padded_size(histogram, boundaries):
    return sum(
        n * min(b for b in boundaries if b >= length) for length, n in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 99), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, num_buckets):
    boundaries = optimal_boundaries(histogram, num_buckets)
    candidates = combinations(histogram, min(num_buckets, len(histogram)) - 1)
    assert len(boundaries) <= num_buckets
    assert padded_size(histogram, boundaries) == min(
        padded_size(histogram, [*candidate, max(histogram)]) for candidate in candidates
    )


def test_batches_cover_each_token_once_and_fill_token_budget(spark, as_if_large):
    rows = edge_case_texts() + [
        (100 + n, generate_text(n, 1 + n * n % 150)) for n in range(300)
    ]
    settings = BatchSettings(max_length=128, token_budget=1000, buckets=4)
    sequences = pack_documents(documents(spark, rows), settings).collect()

    token_counts = Counter()
    batches = defaultdict(list)
    for sequence in sorted(sequences, key=lambda sequence: sequence.token_start):
        assert sequence.token_start == token_counts[sequence.doc_id, sequence["copy"]]
        token_counts[sequence.doc_id, sequence["copy"]] += sequence.n_tokens
        batches[sequence.batch_id].append(sequence)
    lengths = [(doc_id, len(words(text))) for doc_id, text in rows]
    assert row_multiset(
        (doc_id, length) for (doc_id, _), length in token_counts.items()
    ) == row_multiset(lengths)
    assert {(seq.n_tokens, seq.bucket, seq.slot) for seq in batches.pop(None)} == {
        (0, None, None)
    }

    histogram = Counter(seq.n_tokens for seq in sequences if seq.n_tokens)
    boundaries = optimal_boundaries(histogram, 4)
    partial_batch_widths = []
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (width,) = {min(b for b in boundaries if b >= seq.n_tokens) for seq in batch}
        assert {seq.padded_length for seq in batch} == {width} and len(
            batch
        ) * width <= 1000
        assert sorted(seq.slot for seq in batch) == list(range(len(batch)))
        partial_batch_widths += [width] * (len(batch) < 1000 // width)
    assert len(partial_batch_widths) == len(set(partial_batch_widths))
