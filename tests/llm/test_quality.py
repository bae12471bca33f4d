import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    edge_case_texts,
    generate_text,
    with_conflicting_columns,
    words,
)
from tests.support import row_multiset, data_dir, table
from worthbook.llm import queries
from worthbook.llm.kneser_ney import (
    NgramSettings,
    fit_ngram_model,
    with_log_probability,
)
from worthbook.llm.quality import classify_quality

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


class ReferenceKneserNey:
    """In-memory reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.ngrams(text))
        for length in range(order, 0, -1):
            count_of_counts, lower_order_counts = Counter(counts.values()), Counter()
            ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            self.discounts[length] = [0] + [
                k - (k + 1) * ratio * count_of_counts[k + 1] / count_of_counts[k]
                for k in (1, 2, 3)
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
                lower_order_counts[ngram[1:]] += (
                    count if ngram[1:2] == ("start",) else 1
                )
            counts = lower_order_counts
        self.totals = {
            context: (
                sum(next_counts.values()),
                sum(self.discount(context, n) for n in next_counts.values()),
            )
            for context, next_counts in self.followers.items()
        }

    def ngrams(self, text):
        tokens = ["start"] * (self.order - 1) + words(text) + ["end"]
        return list(zip(*[tokens[offset:] for offset in range(self.order)]))

    def discount(self, context, count):
        return self.discounts[len(context) + 1][min(count, 3)]

    def probability(self, context, word):
        uniform_prob = 1 / (len(self.followers[()]) + 1)
        backoff_prob = self.probability(context[1:], word) if context else uniform_prob
        if context not in self.totals:
            return backoff_prob
        (total, discount_mass), count = self.totals[context], self.followers[
            context
        ].get(word, 0)
        return (
            count - self.discount(context, count) + discount_mass * backoff_prob
        ) / total

    def score(self, text):
        return sum(
            math.log10(self.probability(g[:-1], g[-1])) for g in self.ngrams(text)
        )


@pytest.mark.parametrize("order", [2, 3])
def test_sharded_scores_match_reference(spark, order):
    train_texts = [generate_text(seed, 40, vocabulary=900) for seed in range(100)] + [
        None,
        "",
    ]
    settings = NgramSettings(order, shard_tokens=1500)
    model = fit_ngram_model(documents(spark, list(enumerate(train_texts))), settings)
    docs = documents(spark, edge_case_texts()).selectExpr(
        "doc_id", "text", "text AS own"
    )
    scored = with_log_probability(docs, model).collect()
    reference = ReferenceKneserNey(train_texts, order)
    assert len(scored) == len(edge_case_texts())
    for row in scored:
        assert row.n_tokens == len(words(row.own)) + 1
        assert row.log10_probability == pytest.approx(
            reference.score(row.own), abs=1e-6
        )


def test_large_vocabulary_is_not_truncated(spark):
    train_texts = [
        generate_text(seed, 60_000, vocabulary=1_000_000) for seed in range(5)
    ]
    assert len({word for text in train_texts for word in words(text)}) > 1 << 16
    settings = NgramSettings(shard_tokens=100_000)
    model = fit_ngram_model(documents(spark, list(enumerate(train_texts))), settings)
    texts = [train_texts[0], generate_text(9, 5000, vocabulary=1_000_000)]
    reference = ReferenceKneserNey(train_texts, 3)
    docs = documents(spark, list(enumerate(texts))).select("doc_id", "text")
    scores = [
        row.log10_probability
        for row in sorted(with_log_probability(docs, model).collect())
    ]
    assert scores == pytest.approx([reference.score(text) for text in texts], abs=1e-6)


def test_perplexity_threshold_is_per_language(spark):
    small_vocab = [
        (n, generate_text(n, 80, vocabulary=20), "plain") for n in range(100)
    ]
    large_vocab = [
        (n, generate_text(n, 80, vocabulary=2000).replace("w", "v"), None)
        for n in range(100, 200)
    ]
    wrong_lang = (200, large_vocab[0][1][::-1], "plain")
    blank = (201, " ", "plain")
    labels = [(n, 1, None) for n in range(200)]
    labels += [(None, 1, 0), (200, 1, 0), (200, 0, 0), (5, None, None)]
    result = classify_quality(
        documents(spark, [*small_vocab, *large_vocab, wrong_lang, wrong_lang, blank]),
        with_conflicting_columns(table(spark, LABELS_SCHEMA, labels)),
    ).collect()
    thresholds = {row.lang: row.max_perplexity for row in result}
    assert thresholds[None] > 10 * thresholds["plain"]
    assert [row.kept for row in result if row.doc_id >= 200] == [False] * 3
    assert all(row.kept for row in result if row.doc_id < 200)


def test_rejects_word_repetition_unless_typical_for_language(spark):
    def repeat_words(text):
        return " ".join(f"{word} {word}" for word in text.split())

    clean = [(n, generate_text(n, 80), "plain") for n in range(100)]
    repetitive = [
        (n, repeat_words(generate_text(n, 40)), "doubling") for n in range(100, 200)
    ]
    # Synthetic text, deliberately corrupted for this test.
    corrupted = [
        (200, "w1 " * 80, "plain"),
        (201, repeat_words("w1 w2 w3 w4 " * 10), "plain"),
    ]
    labels = table(spark, LABELS_SCHEMA, [(n, 1, 0) for n in range(200)])
    classified = classify_quality(
        documents(spark, clean + repetitive + corrupted), labels
    )
    rejected = classified.filter("NOT kept").selectExpr(
        "doc_id", "echo_percent", "perplexity < max_perplexity"
    )
    assert row_multiset(rejected) == row_multiset([(200, 97, True), (201, 49, True)])


def test_low_quality_documents_do_not_inflate_thresholds(spark):
    clean = [(n, generate_text(n, 80), "plain", "books") for n in range(100)]
    # Synthetic text, deliberately corrupted for this test.
    duplicates = [
        (n, generate_text(0, 80).upper(), "plain", "books") for n in range(1000, 1200)
    ]
    spam = [
        (n, generate_text(n, 80).replace("w", "#", 60), "plain", "spam")
        for n in range(2000, 2200)
    ]
    # This language has no held-out text, and most of its rows are duplicates of one corrupted text.
    low_resource = [
        (n, generate_text(n, 80), "small", "books") for n in range(100, 130)
    ]
    low_resource += [(n, duplicates[0][1], "small", "books") for n in range(3000, 3070)]
    train_id = spark.range(100, 130).filter("pmod(xxhash64(0, id), 4) != 0").first().id
    labels = table(spark, LABELS_SCHEMA, [(n, 1, 0) for n in [*range(100), train_id]])
    classified = classify_quality(
        documents(spark, clean + duplicates + spam + low_resource), labels
    )
    accepted = classified.filter("kept").selectExpr("lang", "doc_id < 1000 AS is_clean")
    assert row_multiset(accepted) == {("plain", True): 100, ("small", True): 30}


def test_language_without_trusted_text_has_no_perplexity_threshold(spark):
    classified = classify_quality(
        documents(spark, edge_case_texts()), table(spark, LABELS_SCHEMA, [])
    )
    expected = [(doc_id, None, bool(words(text))) for doc_id, text in edge_case_texts()]
    assert row_multiset(
        classified.select("doc_id", "max_perplexity", "kept")
    ) == row_multiset(expected)


def test_predictions_agree_with_held_out_labels(spark):
    docs, labels = (
        queries.read_corpus_table(spark, data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    classified = classify_quality(docs, labels.filter(~is_held_out)).join(
        labels.filter(is_held_out), "doc_id"
    )
    pass_rate = dict(
        classified.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rate[1] > 0.97 and pass_rate[0] < 0.05
