"""An n-gram language model with interpolated modified Kneser-Ney smoothing.

The estimator follows Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language
Modeling" (1998). N-grams are sharded by their second-to-last word. An n-gram shares that word with
all its contexts and lower-order forms down to the bigram, so a single join finds all the counts
needed to score a token. Only the vocabulary, which contains every word of the training text, is
sent to every task, at twenty bytes per word.

Words keep their case and punctuation, and each text ends with an end token. An out-of-vocabulary
word has a count of zero, so it receives only its share of the discounted probability mass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.llm.rows import stored
from worthbook.llm.shards import (
    PACKET_SCHEMA,
    Arrays,
    partition_into_packets,
    make_empty_packets,
    take_or_default,
    map_shards,
    unpack_batches,
    pack,
    make_packet_batch,
    run_starts,
    sum_by_key,
    sum_stream_by_key,
)
from worthbook.llm.text import (
    END_TOKEN,
    GOLDEN,
    Ragged,
    mix64,
    text_blocks,
    tokens,
    utf8,
)
from worthbook.llm.token_join import ShardedCounts, with_token_sums

# Reserved word ids. The vocabulary follows: the end token, then words by descending frequency.
_UNKNOWN, _START, _FIRST_WORD = 0, 1, 2
# Discounts for counts of 1, 2, and 3 or more, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Maximum token lookups a task handles per training token in its shard.
_REQUESTS_PER_TRAINED_TOKEN = 8


@dataclass(frozen=True)
class NgramSettings:
    """The n-gram order and the number of training tokens per shard."""

    order: int = 3
    shard_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if self.order < 2:
            raise ValueError(f"{self} needs an order of 2 or more")


class _NgramEncoder(NamedTuple):
    """Encodes texts as n-grams of word ids and assigns each n-gram to a shard."""

    settings: NgramSettings
    vocabulary: pd.Index
    shards: int

    def ngrams(self, texts: Ragged) -> list[np.ndarray]:
        """Return one array of word ids per n-gram position, with one entry per token."""
        indices = self.vocabulary.get_indexer(texts.values)
        word_ids = np.where(indices < 0, _UNKNOWN, indices + _FIRST_WORD).astype(
            np.uint32
        )
        positions = texts.places()
        lags = range(self.settings.order - 1, -1, -1)
        return [
            np.where(positions < lag, _START, np.roll(word_ids, lag)) for lag in lags
        ]

    def shard_of(self, ngrams: Arrays) -> np.ndarray:
        return ngrams[-2] % self.shards

    def within_shard(self, ngrams: Arrays) -> Arrays:
        """Return the n-grams with the second-to-last word id converted to a shard-local id."""
        return [*ngrams[:-2], ngrams[-2] // self.shards, ngrams[-1]]

    def adjusted_counts(
        self, *table: np.ndarray
    ) -> Iterator[tuple[int, Arrays, np.ndarray]]:
        """Yield the sorted n-grams and counts of each order, highest first.

        Lower orders use continuation counts: the number of distinct preceding words. An n-gram at
        the start of a text has no predecessor and keeps its raw count.
        """
        *ngrams, counts = table
        yield self.settings.order, ngrams, counts
        for order in range(self.settings.order - 1, 0, -1):
            *ngrams, counts = sum_by_key(
                *ngrams[1:], np.where(ngrams[1] == _START, counts, 1)
            )
            yield order, ngrams, counts


class NgramModel(NamedTuple):
    """Sharded n-gram counts, discounts by order and count, and unigram probabilities.

    ``followers`` holds, for each word, the combined bitmask of all words observed after it.
    """

    counts: ShardedCounts
    coding: _NgramEncoder
    discounts: np.ndarray
    unigrams: np.ndarray
    followers: np.ndarray


def fit_ngram_model(
    texts: DataFrame, settings: NgramSettings = NgramSettings()
) -> NgramModel:
    """Fit on the ``text`` column of all rows. An empty input gives a uniform distribution."""
    texts = stored(texts.select(utf8("text")), "training-text")
    vocabulary, n_tokens = _build_vocabulary(texts)
    encoder = _NgramEncoder(
        settings, vocabulary, max(1, -(-n_tokens // settings.shard_tokens))
    )
    count_tables = stored(_count_ngrams(texts, encoder), "ngram-counts")

    tokens_per_shard, counts, followers, counts_of_counts = _compute_statistics(
        count_tables, encoder
    )
    counts_of_counts[1] = _counts_of_counts(counts)
    discounts = np.array(
        [_estimate_discounts(*histogram) for histogram in counts_of_counts]
    )
    discounted_probs = (counts - discounts[1][np.minimum(counts, 3)]) / max(
        counts.sum(), 1
    )
    unigrams = discounted_probs + (1 - discounted_probs.sum()) / (len(vocabulary) + 1)
    sharded_counts = ShardedCounts(count_tables, tokens_per_shard, texts.count())
    return NgramModel(sharded_counts, encoder, discounts, unigrams, followers)


def with_log_probability(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``log10_probability``. Needs a ``doc_id`` column."""
    encoder, followers = model.coding, model.followers

    def build_requests(texts: Ragged) -> tuple[Ragged, Arrays]:
        words = tokens(texts)
        ngrams = encoder.ngrams(words)
        # A word never seen before its successor matches no context, and packs smaller as unknown.
        for prev_ids, next_ids in zip(ngrams[:-2], ngrams[1:]):
            prev_ids[followers[prev_ids] & _word_bitmask(next_ids) == 0] = _UNKNOWN
        return Ragged(encoder.shard_of(ngrams), words.offsets), encoder.within_shard(
            ngrams
        )

    requests_per_task = _REQUESTS_PER_TRAINED_TOKEN * encoder.settings.shard_tokens
    scorer_factory = partial(_make_scorer, encoder, model.discounts, model.unigrams)
    output_cols = ["n_tokens", "log10_probability"]
    scored = with_token_sums(
        documents,
        model.counts,
        build_requests,
        scorer_factory,
        output_cols,
        requests_per_task,
    )
    return scored.withColumn("n_tokens", F.col("n_tokens").cast("long"))


def _hash_ngrams(ngrams: Arrays) -> np.ndarray:
    """Return a 64-bit hash of each n-gram."""
    hashes = np.zeros(len(ngrams[0]), np.uint64)
    for word_ids in ngrams:
        hashes = mix64(hashes + GOLDEN ^ word_ids)
    return hashes


def _word_bitmask(word_ids: np.ndarray) -> np.ndarray:
    """Map each word id to a 32-bit mask with a single bit set."""
    return np.uint32(1) << (word_ids & 31)


def _build_vocabulary(texts: DataFrame) -> tuple[pd.Index, int]:
    """Return the vocabulary (end token, then words by descending frequency) and token count."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches):
            words, counts = np.unique(
                tokens(block).values.view(np.int64), return_counts=True
            )
            yield pa.record_batch({"word": words, "count": counts})

    partial_counts = texts.mapInArrow(count_words, "word long, count long")
    counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count")).toArrow()
    counts = counts.sort_by([("count", "descending"), ("word", "ascending")])
    words = counts["word"].to_numpy().view(np.uint64)
    return pd.Index(np.insert(words[words != END_TOKEN], 0, END_TOKEN)), int(
        counts["count"].to_numpy().sum()
    )


def _count_ngrams(texts: DataFrame, encoder: _NgramEncoder) -> DataFrame:
    """Return one packet per shard, holding the word ids and count of each of its n-grams."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches):
            words = tokens(block)
            *ngrams, counts = sum_by_key(
                *encoder.ngrams(words), np.ones(len(words.values), np.int64)
            )
            yield partition_into_packets(
                encoder.shards, encoder.shard_of(ngrams), *ngrams, counts
            )

    def merge_counts(shard: int, packets: Iterator[Arrays]) -> Iterator[pa.RecordBatch]:
        yield make_packet_batch([shard], [pack(*sum_stream_by_key(packets))])

    dtypes = [*[np.uint32] * encoder.settings.order, np.int64]
    empty_packets = make_empty_packets(texts.sparkSession, encoder.shards, *dtypes)
    return map_shards(
        texts.mapInArrow(count_partition, PACKET_SCHEMA),
        encoder.shards,
        merge_counts,
        PACKET_SCHEMA,
        empty_packets,
    )


def _compute_statistics(count_tables: DataFrame, encoder: _NgramEncoder) -> Arrays:
    """Return tokens per shard, word continuation counts, follower masks and counts of counts."""
    sizes = {
        "shard": encoder.shards,
        "word": _FIRST_WORD + len(encoder.vocabulary),
        "followers": _FIRST_WORD + len(encoder.vocabulary),
        "spectrum": 4 * (encoder.settings.order + 1),
    }

    def make_batch(
        kind: str, indices: Iterable[int], values: Iterable[int]
    ) -> pa.RecordBatch:
        index = pa.array(indices, pa.int64())
        value = pa.array(values, pa.int64())
        return pa.record_batch(
            [pa.repeat(kind, len(index)), index, value], ["kind", "place", "n"]
        )

    def compute_shard_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, table in unpack_batches(batches):
            yield make_batch("shard", [shard], [table[-1].sum()])
            for order, ngrams, counts in encoder.adjusted_counts(*table):
                if order > 1:
                    yield make_batch(
                        "spectrum", 4 * order + np.arange(4), _counts_of_counts(counts)
                    )
                else:
                    yield make_batch("word", ngrams[0], counts)
                if order == 2:
                    # All bigrams with the same first word are in the same shard.
                    context_starts = run_starts(ngrams[0])
                    bitmasks = np.bitwise_or.reduceat(
                        _word_bitmask(ngrams[1]), context_starts
                    )
                    yield make_batch("followers", ngrams[0][context_starts], bitmasks)

    shard_stats = count_tables.mapInArrow(
        compute_shard_stats, "kind string, place long, n long"
    )
    sums = (
        shard_stats.groupBy("kind", "place")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    totals = {kind: np.zeros(size, np.int64) for kind, size in sizes.items()}
    for kind, group in sums.groupby("kind"):
        totals[kind][group["place"]] = group["n"]
    followers = totals["followers"].astype(np.uint32)
    followers[_START] |= _word_bitmask(_START)
    return totals["shard"], totals["word"], followers, totals["spectrum"].reshape(-1, 4)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    """Return how many of the counts equal 1, 2, 3 and 4."""
    return np.bincount(np.minimum(counts, 5), minlength=5)[1:5]


def _estimate_discounts(*histogram: int) -> list[float]:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts 1 to 4."""
    if all(histogram):
        ratio = histogram[0] / (histogram[0] + 2 * histogram[1])
        estimates = [
            k - (k + 1) * ratio * histogram[k] / histogram[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return [0.0, *estimates]
    return [0.0, *_FALLBACK_DISCOUNTS]


def _make_scorer(
    encoder: _NgramEncoder,
    discounts: np.ndarray,
    unigrams: np.ndarray,
    *table: np.ndarray,
) -> Callable[..., Arrays]:
    """Use a shard's counts to build a function that counts and scores tokens by their n-grams."""
    lookups = []
    for order, ngrams, counts in encoder.adjusted_counts(*table):
        if order == 1:
            break
        ngrams = encoder.within_shard(ngrams)
        context_starts = run_starts(*ngrams[:-1])
        ngram_discounts = discounts[order][np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, context_starts)
        discounted_probs = (counts - ngram_discounts) / np.repeat(
            totals, np.diff(context_starts, append=len(counts))
        )
        backoff_weights = np.add.reduceat(ngram_discounts, context_starts) / totals
        ngram_index, context_index = pd.Index(_hash_ngrams(ngrams)), pd.Index(
            _hash_ngrams(ngrams[:-1])[context_starts]
        )
        lookups.insert(
            0, (order, ngram_index, discounted_probs, context_index, backoff_weights)
        )

    def score(*ngrams: np.ndarray) -> Arrays:
        probability = unigrams[ngrams[-1]]
        for (
            order,
            ngram_index,
            discounted_probs,
            context_index,
            backoff_weights,
        ) in lookups:
            suffixes = ngrams[-order:]
            probability *= take_or_default(
                backoff_weights,
                context_index.get_indexer(_hash_ngrams(suffixes[:-1])),
                missing=1,
            )
            probability += take_or_default(
                discounted_probs, ngram_index.get_indexer(_hash_ngrams(suffixes))
            )
        return (
            ngrams[-1] == _FIRST_WORD,
            np.ones(len(probability)),
            np.log10(probability),
        )

    return score
