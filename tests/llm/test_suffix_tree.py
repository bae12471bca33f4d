import math
import random
import zlib
from collections import Counter, defaultdict
from contextlib import nullcontext
from itertools import accumulate

import pytest

from tests.llm.corpus import documents, nulls_last, edge_case_texts
from tests.support import shuffle_files
from worthbook.llm import queries, sieve, suffix_tree, token_join
from worthbook.llm.rows import stored
from worthbook.llm.shards import unpack
from worthbook.llm.suffix_tree import (
    MIXTURE_WEIGHTS,
    TreeSettings,
    fit_suffix_tree,
    score_documents,
)

SETTINGS = TreeSettings(max_depth=3, min_count=5, shard_tokens=2500)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def with_contexts(text):
    """Yield each token with its contexts, shortest first."""
    history = [None, *tokens(text)]
    for pos in range(1, len(history)):
        depths = range(min(pos, SETTINGS.max_depth) + 1)
        yield history[pos], [tuple(history[pos - depth : pos]) for depth in depths]


class ReferenceSuffixTree:
    """In-memory reference implementation of the suffix tree model that counts every context."""

    def __init__(self, texts):
        self.counts = defaultdict(Counter)
        self.weights = {}
        for word, contexts in (pair for text in texts for pair in with_contexts(text)):
            for context in contexts:
                self.counts[context][word] += 1
        self.totals = {
            context: next_counts.total() for context, next_counts in self.counts.items()
        }
        for context in sorted(self.counts, key=len)[1:]:
            if self.totals[context] >= SETTINGS.min_count:
                gain, weight = max(
                    (self.gain(context, weight), weight) for weight in MIXTURE_WEIGHTS
                )
                if gain > SETTINGS.min_divergence * self.totals[context]:
                    self.weights[context] = weight

    def gain(self, context, weight):
        total = 0
        for word, count in self.counts[context].items():
            context_prob = (count - 1) / (self.totals[context] - 1)
            backoff_prob = self.probability(context[1:], word, 1)
            total += count * math.log(weight * context_prob / backoff_prob + 1 - weight)
        return total

    def probability(self, context, word, left_out=0):
        if not context:
            root = self.counts[()]
            return (root[word] - left_out + 1) / (
                self.totals[()] - left_out + len(root) + 1
            )
        backoff_prob = self.probability(context[1:], word, left_out)
        if context not in self.weights:
            return backoff_prob
        context_prob = (self.counts[context][word] - left_out) / (
            self.totals[context] - left_out
        )
        return (
            self.weights[context] * context_prob
            + (1 - self.weights[context]) * backoff_prob
        )


def generate_context_dependent_text(seed):
    """Generate synthetic text in which some words depend on up to three preceding words."""
    parts = [
        "red big old fox",
        "Blue big old whale",
        "a",
        "b",
        "c d",
        "old",
        f"rare{seed % 90}",
    ]
    return " ".join(random.Random(seed).choices(parts, k=20))


def retained_weights(model):
    branch_weights = [unpack(row.payload)[1] for row in model.branches.tables.collect()]
    return sorted(
        w for weights in (model.trunk.weights, *branch_weights) for w in weights if w
    )


@pytest.mark.parametrize("slots", [sieve.MAX_SLOTS, 1])
def test_sharded_scores_match_reference(spark, as_if_many_shards, monkeypatch, slots):
    monkeypatch.setattr(sieve, "MAX_SLOTS", slots)
    train_texts = [generate_context_dependent_text(seed) for seed in range(150)] + [
        None,
        "a",
    ]
    rows = edge_case_texts() + [
        (seed, generate_context_dependent_text(seed)) for seed in range(1000, 1600)
    ]
    model = fit_suffix_tree(documents(spark, list(enumerate(train_texts))), SETTINGS)
    reference = ReferenceSuffixTree(train_texts)
    assert retained_weights(model) == sorted(reference.weights.values())
    assert (b"red", b"big", b"old") in reference.weights and (
        b"a",
        b"b",
    ) not in reference.weights
    vocabulary = [*reference.counts[()], "unknown"]
    assert sum(
        reference.probability((b"red", b"big", b"old"), w) for w in vocabulary
    ) == pytest.approx(1)

    scored = score_documents(documents(spark, rows), model).collect()
    expected = [
        (
            nulls_last(doc_id),
            sum(
                math.log10(reference.probability(c[-1], w))
                for w, c in with_contexts(text)
            ),
        )
        for doc_id, text in rows
    ]
    actual = [(nulls_last(row.doc_id), row.score) for row in scored]
    assert sorted(actual) == [
        (doc_id, pytest.approx(score)) for doc_id, score in sorted(expected)
    ]


def test_unranked_words_and_batched_scoring_do_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "MAX_RANKED_WORDS", 3)
    monkeypatch.setattr(token_join, "LOT_TOKENS", 4000)
    texts = [generate_context_dependent_text(seed) for seed in range(120)] + [None, "a"]
    docs = documents(spark, list(enumerate(texts)))
    reference = ReferenceSuffixTree(texts[20:])
    files_before = shuffle_files(spark)
    scored = score_documents(
        docs, fit_suffix_tree(docs.filter("doc_id >= 20"), SETTINGS)
    )
    leftover_sizes = [
        size for file, size in shuffle_files(spark).items() if file not in files_before
    ]
    assert sum(leftover_sizes) < sum(len(text or "") for text in texts)
    for row, text in zip(sorted(scored.collect()), texts, strict=True):
        log_probs = [
            math.log10(reference.probability(c[-1], w)) for w, c in with_contexts(text)
        ]
        assert row.score == pytest.approx(sum(log_probs))


def generate_markov_text(seed):
    """Generate text from a Markov chain of 200 words, each with 40 non-uniform transitions."""
    strides = random.Random(seed).choices(range(1, 41), range(40, 0, -1), k=500)
    return " ".join(f"w{position % 200}" for position in accumulate(strides))


def test_scoring_shuffles_tokens_seen_in_training_once(spark, monkeypatch):
    docs = stored(
        documents(spark, [(seed, generate_markov_text(seed)) for seed in range(400)]),
        "walks",
    )
    model = fit_suffix_tree(docs, TreeSettings(shard_tokens=70_000))
    monkeypatch.setattr("worthbook.llm.rows.releasing_shuffles", nullcontext)

    files_before = shuffle_files(spark)
    scored = score_documents(docs, model)
    shuffle_bytes = sum(
        size for file, size in shuffle_files(spark).items() if file not in files_before
    )

    assert shuffle_bytes < 3.5 * 400 * 501
    assert scored.filter("n_known = 501 AND score > base_score").count() == 400


@pytest.mark.parametrize("entries, lots", [(0, 3), (10_000, 1)])
def test_scoring_batch_size_is_at_least_shuffled_model_size(
    spark, monkeypatch, entries, lots
):
    monkeypatch.setattr(token_join, "LOT_TOKENS", 2500)
    texts = [generate_markov_text(seed) for seed in range(4)] + [
        generate_context_dependent_text(seed) for seed in range(100)
    ]
    docs = documents(spark, list(enumerate(texts)))
    reference = ReferenceSuffixTree(texts[1:])
    model = fit_suffix_tree(docs.filter("doc_id > 0"), SETTINGS)
    assert model.counts.entries > 0 and model.branches.entries > model.counts.entries
    counts = model.counts._replace(entries=0)
    branches = model.branches._replace(entries=entries)

    scored = score_documents(docs, model._replace(counts=counts, branches=branches))

    assert len({file.rpartition("/")[0] for file in scored.inputFiles()}) == lots
    for row, text in zip(sorted(scored.collect()), texts, strict=True):
        log_probs = [
            math.log10(reference.probability(c[-1], w)) for w, c in with_contexts(text)
        ]
        assert row.score == pytest.approx(sum(log_probs))


def test_learns_passage_at_min_count_regardless_of_corpus_size(spark):
    frequent_text, rare_text = (
        " ".join(f"{letter}{n}" for n in range(20)) for letter in "pq"
    )
    min_count = TreeSettings().min_count
    train_texts = (
        ["a b " * 25_000] * 40
        + [frequent_text] * min_count
        + [rare_text] * (min_count - 1)
    )
    model = fit_suffix_tree(documents(spark, list(enumerate(train_texts))))
    eval_docs = documents(spark, [(0, frequent_text), (1, rare_text)])
    frequent_row, rare_row = sorted(score_documents(eval_docs, model).collect())
    assert frequent_row.base_score < -90 and frequent_row.score > -2
    assert rare_row.score < -90


def test_outperforms_unigram_baseline_on_held_out_texts(spark, tmp_path):
    rows = [(seed, generate_context_dependent_text(seed)) for seed in range(300)] + [
        (300, None),
        (301, "É é"),
    ]
    held_out_ids = {
        doc_id for doc_id, _ in rows if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        word
        for doc_id, text in rows
        if doc_id not in held_out_ids
        for word in tokens(text)
    )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = sorted(queries.language_model_scores(spark, str(tmp_path)).collect())
    for row, (doc_id, text) in zip(result, rows, strict=True):
        token_counts = [counts[word] for word in tokens(text)]
        base_score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        n_known = sum(count > 0 for count in token_counts)
        assert row[:6] == (
            doc_id,
            doc_id in held_out_ids,
            len(token_counts),
            n_known,
            counts.total(),
            pytest.approx(base_score),
        )
    held_out = [row for row in result if row.held_out]
    assert sum(row.score for row in held_out) > 0.7 * sum(
        row.base_score for row in held_out
    )
