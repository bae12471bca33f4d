"""Variable-order language model based on a probabilistic suffix tree.

Follows Ron, Singer and Tishby, "The Power of Amnesia" (1996):

1. Every context that occurs at least ``min_count`` times is a candidate, regardless of corpus size.
2. The words that follow each candidate are counted over the whole corpus.
3. A context's distribution is smoothed by interpolating with that of its next shorter suffix. The
   context is retained if the mixture diverges enough from the suffix's distribution. Divergence
   uses a leave-one-out estimate, because the plug-in estimate is large for any context when most
   words are rare. The same estimate selects the mixture weight.
4. A token is scored in the state given by the longest retained suffix of the preceding words.

The tree grows with the corpus, so it is stored in sharded tables. The *trunk* holds the few hot
contexts that are too frequent for one shard; their counts are partitioned by next word. Every other
context belongs to a *branch*: its shortest suffix outside the trunk (usually its last word) plus
all contexts ending in that suffix. Each branch is fitted and stored in a single shard, where tokens
are joined to it to look up their state. The trunk boundary does not affect the scores.

Each branch shard also replicates the trunk counts of the words seen in it, so most tokens are
scored in one lookup. Only words missing from that shard are forwarded to their own shard for the
trunk's part of the score.

Hashes do not compress, so frequent words are encoded by rank and only rare words by hash. Each
token is shuffled with its preceding words, from which its branch derives and counts the contexts.

The root is the add-one smoothed unigram distribution over all training words plus one unknown word.
Texts are lower-cased (ASCII only) and terminated with an end token, which also marks the start of a
text in contexts. A null text is treated as empty and so contains only that token. Null IDs and
duplicate rows are treated as ordinary documents. With no training text, every token is the unknown
word, with probability one. An empty input table produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.llm.rows import stored, materialize_to_folder
from worthbook.llm.shards import (
    PACKET_SCHEMA,
    Arrays,
    partition_into_packets,
    make_empty_packets,
    coalesce_packets,
    take_or_default,
    map_shards,
    unpack_batches,
    pack,
    make_packet_batch,
    run_starts,
    fast_argsort,
    sum_by_key,
    sum_stream_by_key,
    unpack,
)
from worthbook.llm.sieve import BloomFilter
from worthbook.llm.text import (
    END_TOKEN,
    GOLDEN,
    Ragged,
    lower_case,
    mix64,
    apply_in_chunks,
    text_blocks,
    tokens,
    utf8,
    word_count,
)
from worthbook.llm.token_join import (
    PreLookup,
    PartialScores,
    ShardedCounts,
    shuffle_round_count,
    with_token_sums,
)
from worthbook.sources.storage import temporary_folder

_ROOT = 0
_CANDIDATE_SCHEMA = "context long, parent int, total long"
# A shard fits this many maximum-size branches, which limits skew between shards.
_BRANCHES_PER_SHARD = 16
# Each task fits its branches in this many chunks and needs working memory for only one at a time.
_NUM_CHUNKS = 8
# Maximum number of words encoded by rank. The rest keep their hash and are counted the same way.
MAX_RANKED_WORDS = 1 << 18
# Candidate weights for interpolating a context's own counts with its suffix's distribution.
MIXTURE_WEIGHTS = (0.01, 0.03, 0.1, 0.2, 0.4, 0.6, 0.8, 0.95)


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for retaining contexts, and the number of training tokens per shard.

    A context has up to ``max_depth`` words and must occur at least ``min_count`` times.
    ``min_divergence`` is in nats per occurrence.
    """

    max_depth: int = 4
    min_count: int = 32
    min_divergence: float = 0.05
    shard_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if self.max_depth < 0 or self.min_count < 2:
            raise ValueError(f"{self} is out of range")


class Trunk(NamedTuple):
    """The most frequent contexts by node ID, shortest first. Retained ones have positive weight."""

    contexts: pd.Index
    parents: np.ndarray
    depths: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    n_words: int

    def states(self) -> np.ndarray:
        """Return each node's longest retained suffix, falling back to the root."""
        states = np.arange(len(self.parents), dtype=np.int32)
        for _ in range(self.depths.max()):
            states = np.where(self.weights[states] > 0, states, self.parents[states])
        return states

    def root_probability(self, counts: np.ndarray, left_out: int = 0) -> np.ndarray:
        return (counts - left_out + 1) / (
            self.totals[_ROOT] - left_out + self.n_words + 1
        )

    def probability(
        self, nodes: np.ndarray, counts: Arrays, left_out: int = 0
    ) -> np.ndarray:
        """Return the probability of each word given its node, from its ``_suffix_counts``."""
        if len(counts) == 1:
            return self.root_probability(counts[0], left_out)
        suffix_probs = self.probability(self.parents[nodes], counts[1:], left_out)
        context_probs = (counts[0] - left_out) / np.maximum(self.totals - left_out, 1)[
            nodes
        ]
        weight = self.weights[nodes]
        return weight * context_probs + (1 - weight) * suffix_probs


class Vocabulary(NamedTuple):
    """The words that are frequent enough to be part of a context.

    ``ranked`` holds the hashes of the end token and the most frequent words. ``others`` is a Bloom
    filter over the rest.
    """

    ranked: pd.Index
    others: BloomFilter

    def may_hold(self, token_ids: np.ndarray) -> np.ndarray:
        in_vocabulary = token_ids < len(self.ranked)
        unranked = np.flatnonzero(~in_vocabulary)
        in_vocabulary[unranked] = self.others.passes(token_ids[unranked])
        return in_vocabulary


class SuffixTreeModel(NamedTuple):
    """A fitted suffix tree: the trunk, its next-word counts and the branches.

    ``retained`` is a Bloom filter over the branch states and their suffixes outside the trunk.
    """

    trunk: Trunk
    counts: ShardedCounts
    branches: ShardedCounts
    retained: BloomFilter
    vocabulary: Vocabulary
    settings: TreeSettings


def fit_suffix_tree(
    texts: DataFrame, settings: TreeSettings = TreeSettings()
) -> SuffixTreeModel:
    """Fit a suffix tree model on the ``text`` column of all rows."""
    texts = texts.select(utf8("text"))
    text_lengths = texts.select(word_count("text").alias("words"))
    n_texts, n_tokens = text_lengths.agg(
        F.count("*"), F.sum(F.col("words") + 1)
    ).first()
    n_shards = max(1, -(-(n_tokens or 0) // settings.shard_tokens))
    frequent_words = stored(
        _count_frequent_words(texts, n_shards, settings.min_count), "words"
    )
    vocabulary = _build_vocabulary(frequent_words)
    with temporary_folder(texts.sparkSession, "tokens") as folder:
        blocks = materialize_to_folder(
            _tokenize_blocks(texts, vocabulary.ranked), f"{folder}/blocks"
        )
        trunk = _build_trunk(
            blocks, frequent_words, vocabulary.ranked, n_tokens or 0, n_shards, settings
        )
        build_paths = partial(_build_paths, trunk, vocabulary, settings.max_depth)
        tables = stored(
            _next_word_counts(blocks, trunk, build_paths, n_shards), "next-word-counts"
        )
        trunk = _fit_trunk_weights(trunk, tables, settings)
        # Process shards in groups so that only one group's tokens are on disk at a time.
        shard_groups = np.array_split(
            np.arange(n_shards), min(shuffle_round_count(n_tokens or 0), n_shards)
        )
        fit_group = partial(
            _fit_branches, blocks, tables, trunk, build_paths, n_shards, settings
        )
        group_tables = [
            stored(fit_group(range(group[0], group[-1] + 1)), "branches")
            for group in shard_groups
        ]
    branch_tables = reduce(lambda acc, df: acc.union(df), group_tables)
    retained = BloomFilter.of(
        branch_tables.select(F.explode("leading").alias("context")), "context"
    )
    counts, branches = (
        _to_sharded_counts(df, n_texts) for df in (tables, branch_tables)
    )
    return SuffixTreeModel(trunk, counts, branches, retained, vocabulary, settings)


def score_documents(documents: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities per document.

    ``score`` uses the full tree and ``base_score`` only the root. Other input columns are ignored.
    """
    trunk = model.trunk
    vocabulary = model.vocabulary
    retained = model.retained
    n_shards = len(model.counts.tokens)
    max_depth = model.settings.max_depth

    def build_lookups(texts: Ragged) -> tuple[Ragged, Arrays]:
        words, offsets = _encode_texts(texts, vocabulary.ranked)
        paths = _build_paths(trunk, vocabulary, max_depth, words)
        lengths, *steps = paths.sifted(retained)
        shard_ids = _shard_ids(np.where(lengths > 0, paths.branches, words), n_shards)
        return Ragged(shard_ids, offsets), [words, paths.nodes, lengths, *steps]

    count_columns = ["n_tokens", "n_known"]
    score_columns = ["base_score", "score"]
    scored = with_token_sums(
        documents.select("doc_id", "text"),
        model.counts,
        build_lookups,
        partial(_make_trunk_scorer, trunk),
        count_columns + score_columns,
        task_tokens=model.settings.shard_tokens * 3 // 2,
        detour=PreLookup(model.branches, partial(_make_branch_scorer, trunk, n_shards)),
    )
    return scored.select(
        "doc_id", *[F.col(name).cast("long") for name in count_columns], *score_columns
    )


def _to_sharded_counts(tables: DataFrame, n_texts: int) -> ShardedCounts:
    n_tokens, n_entries = (
        _collect_by_shard(tables, name) for name in ("n_tokens", "entries")
    )
    return ShardedCounts(
        tables.select("shard", "payload"), n_tokens, n_texts, int(n_entries.sum())
    )


def _shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return ``keys % n_shards`` using floor division, which is much faster in NumPy."""
    return apply_in_chunks(
        lambda chunk: (chunk - chunk // n_shards * n_shards).view(np.int64), keys
    )


def _collect_by_shard(tables: DataFrame, column: str) -> np.ndarray:
    return tables.select("shard", column).toArrow().sort_by("shard")[column].to_numpy()


def _count_frequent_words(texts: DataFrame, n_shards: int, min_count: int) -> DataFrame:
    """Return the hash and total count of every word frequent enough to be a context."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches):
            words, counts = np.unique(
                tokens(lower_case(block)).values, return_counts=True
            )
            yield partition_into_packets(n_shards, words % n_shards, words, counts)

    def merge_counts(_: int, packets: Iterator[Arrays]) -> Iterator[pa.RecordBatch]:
        words, totals = sum_stream_by_key(packets)
        columns = {"word": words.view(np.int64), "total": totals}
        yield pa.record_batch(columns).filter(totals >= min_count)

    return map_shards(
        texts.mapInArrow(count_words, PACKET_SCHEMA),
        n_shards,
        merge_counts,
        "word long, total long",
    )


def _build_vocabulary(frequent_words: DataFrame) -> Vocabulary:
    """Rank words by frequency. The end token ranks first, so its value is unchanged."""
    top_words = (
        frequent_words.orderBy(F.desc("total"), "word")
        .limit(MAX_RANKED_WORDS)
        .toArrow()
    )
    words = top_words["word"].to_numpy().view(np.uint64)
    cutoff_count = (
        top_words["total"][-1].as_py() if len(words) == MAX_RANKED_WORDS else 0
    )
    unranked_filter = BloomFilter.of(
        frequent_words.where(F.col("total") <= cutoff_count), "word"
    )
    return Vocabulary(
        pd.Index(np.insert(words[words != END_TOKEN], 0, END_TOKEN)), unranked_filter
    )


def _to_token_ids(hashes: np.ndarray, ranked_words: pd.Index) -> np.ndarray:
    """Map each word to its rank, falling back to its hash if it is unranked."""
    ranks = ranked_words.get_indexer(hashes)
    return np.where(ranks >= 0, ranks.view(np.uint64), hashes)


def _encode_texts(texts: Ragged, ranked_words: pd.Index) -> Ragged:
    hashes, offsets = tokens(lower_case(texts))
    return Ragged(_to_token_ids(hashes, ranked_words), offsets)


def _tokenize_blocks(texts: DataFrame, ranked_words: pd.Index) -> DataFrame:
    """Encode each text block as token IDs so that later passes can skip tokenization."""

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches):
            yield make_packet_batch(
                [0], [pack(_encode_texts(block, ranked_words).values)]
            )

    return texts.mapInArrow(encode_blocks, PACKET_SCHEMA)


def _unpack_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (words for _, (words,) in unpack_batches(batches))


def _extend_contexts(contexts: np.ndarray, preceding_words: np.ndarray) -> np.ndarray:
    """Return the hash of each context with one word prepended. The empty context hashes to zero."""
    return apply_in_chunks(
        lambda hashes, words: mix64((hashes + 1) * GOLDEN ^ words),
        contexts,
        preceding_words,
    )


def _match_trunk_contexts(
    trunk: Trunk, max_depth: int, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's deepest trunk node and its next longer context (zero if none)."""
    # Each text is preceded by the previous text's end token; the first wraps around to the last.
    branches = _extend_contexts(
        np.broadcast_to(np.uint64(0), words.shape), np.roll(words, 1)
    )
    nodes = np.maximum(trunk.contexts.get_indexer(branches).astype(np.int32), _ROOT)
    positions = np.flatnonzero(nodes != _ROOT)
    for depth in range(2, max_depth + 1):
        branches[positions] = 0
        positions = positions[words[positions - depth + 1] != END_TOKEN]
        branches[positions] = _extend_contexts(
            trunk.contexts.to_numpy()[nodes[positions]], words[positions - depth]
        )
        matches = trunk.contexts.get_indexer(branches[positions])
        positions = positions[matches >= 0]
        nodes[positions] = matches[matches >= 0]
    branches[positions] = 0
    return nodes, branches


class _Paths(NamedTuple):
    """Each token's trunk node, branch and maximum path length within that branch.

    Each step consumes one word of ``history``. ``first_steps`` holds the lookback offset of the
    first step from each trunk node.
    """

    nodes: np.ndarray
    branches: np.ndarray
    lengths: np.ndarray
    history: np.ndarray
    first_steps: np.ndarray
    levels: int

    def spelled(self, positions: np.ndarray) -> Arrays:
        """Return the given tokens' path lengths, then one zero-padded word array per level."""
        lengths = self.lengths[positions]
        starts = positions - self.first_steps[self.nodes[positions]]
        steps = (
            self.history.take(starts - level, mode="wrap")
            for level in range(self.levels)
        )
        return [
            lengths,
            *[words * (lengths > level) for level, words in enumerate(steps)],
        ]

    def sifted(self, bloom_filter: BloomFilter) -> Arrays:
        """Return all paths as in ``spelled``, truncated before the first filtered-out context."""
        lengths = np.zeros_like(self.lengths)
        steps = np.zeros((self.levels, len(lengths)), self.history.dtype)
        positions = np.flatnonzero(
            bloom_filter.passes(self.branches) & (self.lengths > 0)
        )
        contexts = self.branches[positions]
        starts = positions - self.first_steps[self.nodes[positions]]
        for level in range(self.levels):
            lengths[positions], steps[level][positions] = (
                level + 1,
                self.history[starts],
            )
            starts -= 1
            contexts = _extend_contexts(
                contexts, self.history.take(starts, mode="wrap")
            )
            active = np.flatnonzero(
                bloom_filter.passes(contexts) & (self.lengths[positions] > level + 1)
            )
            positions = positions[active]
            contexts = contexts[active]
            starts = starts[active]
        return [lengths, *steps]


def _build_paths(
    trunk: Trunk, vocabulary: Vocabulary, max_depth: int, words: np.ndarray
) -> _Paths:
    """Build each token's context path.

    A path ends at the start of its text, or before a word too rare to be in any candidate.
    """
    nodes, branches = _match_trunk_contexts(trunk, max_depth, words)
    is_frequent = vocabulary.may_hold(words)
    is_word = words != END_TOKEN
    lengths = (-trunk.depths).astype(np.min_scalar_type(-max_depth - 1))[nodes]
    is_active = np.ones(len(words), bool)
    for depth in range(1, max_depth + 1):
        is_active &= np.roll(is_frequent, depth)
        lengths += is_active
        is_active &= np.roll(is_word, depth)
    history = words * is_frequent
    if history.max(initial=0) <= np.iinfo(np.uint32).max:
        history = history.astype(np.uint32)
    return _Paths(
        nodes, branches, lengths, history, trunk.depths + 1, max(max_depth, 1)
    )


def _walk_paths(
    trunk: Trunk, nodes: np.ndarray, lengths: np.ndarray, *steps: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions of the active tokens and their context hashes at each path step."""
    positions = np.arange(len(nodes))
    contexts = trunk.contexts.to_numpy()[nodes]
    for level, preceding_words in enumerate(steps):
        active = np.flatnonzero(lengths[positions] > level)
        positions = positions[active]
        contexts = _extend_contexts(contexts[active], preceding_words[positions])
        yield positions, contexts


def _build_trunk(
    blocks: DataFrame,
    frequent_words: DataFrame,
    ranked_words: pd.Index,
    n_tokens: int,
    n_shards: int,
    settings: TreeSettings,
) -> Trunk:
    """Build an unweighted trunk from the candidates that are too frequent for a branch."""
    hot_threshold = max(
        settings.min_count, settings.shard_tokens // _BRANCHES_PER_SHARD + 1
    )
    columns = [
        np.zeros(1, np.uint64),
        np.array([_ROOT]),
        np.array([0]),
        np.array([n_tokens]),
    ]

    def make_trunk() -> Trunk:
        contexts, parents, depths, totals = columns
        weights = np.zeros(len(contexts))
        return Trunk(
            pd.Index(contexts), parents.astype(np.int32), depths, totals, weights, 0
        )

    # A single-word context has the same count as the word itself.
    hot_contexts = frequent_words.where(F.col("total") >= hot_threshold).select(
        "word", F.lit(_ROOT), "total"
    )
    for depth in range(1, settings.max_depth + 1):
        if depth > 1:
            hot_contexts = _find_hot_contexts(
                blocks, make_trunk(), depth, n_shards, hot_threshold
            )
        collected = hot_contexts.toArrow().sort_by(hot_contexts.columns[0])
        if not len(collected):
            break
        hashes, parents, totals = (column.to_numpy() for column in collected.columns)
        contexts = hashes.view(np.uint64)
        if depth == 1:
            contexts = _extend_contexts(
                np.zeros_like(contexts), _to_token_ids(contexts, ranked_words)
            )
        new_values = [contexts, parents, np.full(len(collected), depth), totals]
        columns = list(map(np.append, columns, new_values))
    return make_trunk()


def _find_hot_contexts(
    blocks: DataFrame, trunk: Trunk, depth: int, n_shards: int, hot_threshold: int
) -> DataFrame:
    """Return the contexts that extend the trunk to ``depth``, with parent nodes and counts."""

    def count_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _unpack_token_blocks(batches):
            nodes, extended_contexts = _match_trunk_contexts(trunk, depth, words)
            # Dropping the last word of a hot context gives the previous token's trunk node.
            is_deepest = (trunk.depths == depth - 1)[nodes]
            positions = np.flatnonzero(
                is_deepest & np.roll(is_deepest, 1) & (extended_contexts != 0)
            )
            codes, contexts = pd.factorize(extended_contexts[positions])
            parents = np.zeros(len(contexts), np.int32)
            parents[codes] = nodes[positions]
            yield partition_into_packets(
                n_shards, contexts % n_shards, contexts, parents, np.bincount(codes)
            )

    def merge_counts(_: int, packets: Iterator[Arrays]) -> Iterator[pa.RecordBatch]:
        contexts, parents, totals = sum_stream_by_key(packets)
        columns = {
            "context": contexts.view(np.int64),
            "parent": parents,
            "total": totals,
        }
        yield pa.record_batch(columns).filter(totals >= hot_threshold)

    return map_shards(
        blocks.mapInArrow(count_contexts, PACKET_SCHEMA),
        n_shards,
        merge_counts,
        _CANDIDATE_SCHEMA,
    )


def _next_word_counts(
    blocks: DataFrame,
    trunk: Trunk,
    build_paths: Callable[[np.ndarray], _Paths],
    n_shards: int,
) -> DataFrame:
    """Return a packet of words, nodes and counts per shard, with token and distinct word totals.

    ``wanted`` maps packet rows to the other shards whose branches depend on them. To avoid skew, a
    word that would fill over a quarter of a shard is salted by context and pre-aggregated across
    all shards, so its own shard receives only partial sums.
    """
    hot_contexts = trunk.contexts[4 * n_shards * trunk.totals > trunk.totals[_ROOT]]

    def count_next_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _unpack_token_blocks(batches):
            nodes, branches, lengths, *_ = build_paths(words)
            # A route encodes a trunk node and a branch shard (``n_shards`` if there is no branch).
            branch_shards = np.where(
                lengths > 0, _shard_ids(branches, n_shards), n_shards
            )
            route_codes, routes = pd.factorize(
                nodes * np.int64(n_shards + 1) + branch_shards
            )
            codes, unique_words = pd.factorize(words)
            pairs, counts = np.unique(codes << 32 | route_codes, return_counts=True)
            next_words = unique_words[pairs >> 32]
            routes = routes[pairs.astype(np.int32)]
            # A word has the same count as its single-word context.
            is_hot = (
                hot_contexts.get_indexer(
                    _extend_contexts(np.zeros_like(unique_words), unique_words)
                )
                >= 0
            )
            salted_keys = next_words + np.where(is_hot[pairs >> 32], routes, 0).astype(
                np.uint64
            )
            yield partition_into_packets(
                n_shards, _shard_ids(salted_keys, n_shards), next_words, routes, counts
            )

    def pre_aggregate(_: int, packets: Iterator[Arrays]) -> Iterator[pa.RecordBatch]:
        words, routes, counts = sum_stream_by_key(packets)
        yield partition_into_packets(n_shards, words % n_shards, words, routes, counts)

    def merge_counts(shard: int, packets: Iterator[Arrays]) -> Iterator[pa.RecordBatch]:
        words, routes, counts = sum_stream_by_key(packets)
        nodes, branch_shards = (
            part.astype(np.int32) for part in np.divmod(routes, n_shards + 1)
        )
        needs_replica = (branch_shards < n_shards) & (branch_shards != shard)
        replica_keys = (pd.factorize(words)[0] << 32 | nodes)[needs_replica]
        # Tokens were counted only under their longest context, so roll up to the shorter suffixes.
        levels = [sum_by_key(words, nodes, counts)]
        while (below_root := levels[-1][1] != _ROOT).any():
            words, nodes, counts = (column[below_root] for column in levels[-1])
            levels.append(sum_by_key(words, trunk.parents[nodes], counts))
        words, nodes, counts = sum_stream_by_key(levels)
        replica_rows = np.searchsorted(
            pd.factorize(words)[0] << 32 | nodes, replica_keys
        )
        row = make_packet_batch([shard], [pack(words, nodes, counts)])
        row = row.append_column(
            "wanted", [pack(replica_rows, branch_shards[needs_replica])]
        )
        row = row.append_column("entries", [len(counts)])
        row = row.append_column("n_tokens", [int(counts[nodes == _ROOT].sum())])
        yield row.append_column("n_words", [int(np.count_nonzero(nodes == _ROOT))])

    empty_packets = make_empty_packets(
        blocks.sparkSession, n_shards, np.uint64, np.int64, np.int64
    )
    schema = (
        f"{PACKET_SCHEMA}, wanted binary, entries long, n_tokens long, n_words long"
    )
    partial_counts = map_shards(
        blocks.mapInArrow(count_next_words, PACKET_SCHEMA),
        n_shards,
        pre_aggregate,
        PACKET_SCHEMA,
    )
    return map_shards(partial_counts, n_shards, merge_counts, schema, empty_packets)


def _fit_trunk_weights(
    trunk: Trunk, tables: DataFrame, settings: TreeSettings
) -> Trunk:
    """Return the trunk with its distinct word count and the weights of retained contexts set."""
    trunk = trunk._replace(n_words=int(_collect_by_shard(tables, "n_words").sum()))
    for depth in range(1, int(trunk.depths.max()) + 1):
        gains = _sum_by_node(
            tables,
            trunk,
            len(MIXTURE_WEIGHTS),
            partial(_trunk_mixture_gains, trunk, depth),
        )
        best_weights = _best_weights(gains, trunk.totals, settings)
        trunk = trunk._replace(
            weights=np.where(trunk.depths == depth, best_weights, trunk.weights)
        )
    return trunk


def _sum_by_node(
    tables: DataFrame,
    trunk: Trunk,
    n_columns: int,
    terms: Callable[..., tuple[np.ndarray, Arrays]],
) -> np.ndarray:
    """Return ``n_columns`` sums per node. ``terms`` maps a shard's table to nodes and values."""
    sum_columns = [f"sum_{column}" for column in range(n_columns)]

    def pre_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, table in unpack_batches(batches):
            nodes, columns = terms(*table)
            codes, unique_nodes = pd.factorize(nodes)
            sums = [np.bincount(codes, column).astype(np.float64) for column in columns]
            yield pa.record_batch([unique_nodes, *sums], ["node", *sum_columns])

    schema = ", ".join(["node int", *[f"{name} double" for name in sum_columns]])
    partial_sums = tables.select("shard", "payload").mapInArrow(pre_aggregate, schema)
    node_sums = (
        partial_sums.groupBy("node")
        .agg(*map(F.sum, sum_columns))
        .toArrow()
        .to_pandas()
        .set_index("node")
    )
    return node_sums.reindex(range(len(trunk.parents)), fill_value=0.0).to_numpy()


def _suffix_counts(
    trunk: Trunk,
    rows: np.ndarray,
    words: np.ndarray,
    nodes: np.ndarray,
    counts: np.ndarray,
) -> Arrays:
    """Return the count of each given row's word after its node and after each shorter suffix.

    The root count is always in the last column, and unused columns before it hold zeros.
    """
    codes, columns = pd.factorize(words)[0] << 32, []
    suffix_rows = np.searchsorted(codes | nodes, codes | trunk.parents[nodes])
    for _ in range(trunk.depths.max()):
        columns.append(counts[rows] * (nodes[rows] != _ROOT))
        rows = suffix_rows[rows]
    return [*columns, counts[rows]]


def _leave_one_out_probability(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return (counts - 1) / np.maximum(totals - 1, 1)


def _mixture_gains(
    counts: np.ndarray, context_probs: np.ndarray, suffix_probs: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each count's leave-one-out log-likelihood gain, one array per mixture weight."""
    relative_diff = context_probs / suffix_probs - 1
    return (counts * np.log1p(weight * relative_diff) for weight in MIXTURE_WEIGHTS)


def _best_weights(
    gains: np.ndarray, totals: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Return the best mixture weight for each context, or zero if it is not retained."""
    diverges = gains.max(axis=1) > settings.min_divergence * totals
    weights = np.take(MIXTURE_WEIGHTS, gains.argmax(axis=1))
    return np.where(diverges & (totals >= settings.min_count), weights, 0.0)


def _trunk_mixture_gains(
    trunk: Trunk, depth: int, words: np.ndarray, nodes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, Arrays]:
    """Compute mixture gains for the trunk counts at ``depth``, where no node has a weight yet."""
    rows = np.flatnonzero(trunk.depths[nodes] == depth)
    suffix_counts = _suffix_counts(trunk, rows, words, nodes, counts)
    suffix_probs = trunk.probability(nodes[rows], suffix_counts, left_out=1)
    context_probs = _leave_one_out_probability(counts[rows], trunk.totals[nodes[rows]])
    return nodes[rows], list(_mixture_gains(counts[rows], context_probs, suffix_probs))


def _fit_branches(
    blocks: DataFrame,
    tables: DataFrame,
    trunk: Trunk,
    build_paths: Callable[[np.ndarray], _Paths],
    n_shards: int,
    settings: TreeSettings,
    shard_group: range,
) -> DataFrame:
    """Fit the branches of each shard in ``shard_group``.

    Each output row holds a shard's table for ``_make_branch_scorer`` and the number of tokens in
    its states. ``leading`` lists the contexts on the path to any state, including the states.
    """

    def partition_trunk_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for (shard, table), replica_map in zip(
                unpack_batches([batch]), batch["wanted"]
            ):
                (rows, partition_ids), (words, nodes, _) = (
                    unpack(replica_map.as_py()),
                    table,
                )
                # Tokens with no state in any branch are scored in their word's shard.
                rows = np.append(rows, np.arange(len(words)))
                partition_ids = (
                    np.append(partition_ids, np.full(len(words), shard))
                    - shard_group.start
                )
                in_group = (partition_ids >= 0) & (partition_ids < len(shard_group))
                rows = rows[in_group]
                partition_ids = partition_ids[in_group]
                counts = _suffix_counts(trunk, rows, *table)
                yield partition_into_packets(
                    len(shard_group), partition_ids, words[rows], nodes[rows], *counts
                )

    def partition_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _unpack_token_blocks(batches):
            paths = build_paths(words)
            partition_ids = _shard_ids(paths.branches, n_shards) - shard_group.start
            positions = np.flatnonzero(
                (paths.lengths > 0)
                & (partition_ids >= 0)
                & (partition_ids < len(shard_group))
            )
            yield partition_into_packets(
                len(shard_group),
                partition_ids[positions],
                words[positions],
                paths.nodes[positions],
                *paths.spelled(positions),
            )

    def fit_shard(
        partition_id: int, packets: Iterator[Arrays]
    ) -> Iterator[pa.RecordBatch]:
        trunk_packets = []
        chunks = [[] for _ in range(_NUM_CHUNKS)]
        for columns in coalesce_packets(packets):
            # The third column has int64 counts in trunk packets, narrower lengths in token packets.
            if columns[2].dtype == np.int64:
                trunk_packets.append(columns)
                continue
            # All tokens of a branch share the same first step, so they land in the same chunk.
            chunk_ids = _shard_ids(columns[3].astype(np.uint64), _NUM_CHUNKS)
            for chunk_id, chunk in enumerate(chunks):
                positions = np.flatnonzero(chunk_ids == chunk_id)
                chunk.append([column[positions] for column in columns])
        empty_columns = [
            np.zeros(0, dtype) for dtype in (np.uint64, np.int32, np.int64)
        ]
        trunk_table = _drain_packets(trunk_packets or [empty_columns])
        table, path_contexts, n_tokens = _fit_branch_chunks(
            trunk, settings, trunk_table, map(_drain_packets, chunks)
        )
        row = make_packet_batch(
            [shard_group[partition_id]], [pack(*table, *trunk_table)]
        )
        row = row.append_column("entries", [len(table[-1]) + len(trunk_table[0])])
        row = row.append_column("n_tokens", [n_tokens])
        yield row.append_column(
            "leading", pa.array([path_contexts.view(np.int64)], pa.list_(pa.int64()))
        )

    dtypes = [np.uint64, np.int32, np.int8, *[np.uint32] * max(settings.max_depth, 1)]
    empty_packets = make_empty_packets(blocks.sparkSession, len(shard_group), *dtypes)
    packets = blocks.mapInArrow(partition_tokens, PACKET_SCHEMA).union(
        tables.mapInArrow(partition_trunk_counts, PACKET_SCHEMA)
    )
    schema = f"{PACKET_SCHEMA}, entries long, n_tokens long, leading array<long>"
    return map_shards(packets, len(shard_group), fit_shard, schema, empty_packets)


def _drain_packets(packets: list[Arrays]) -> Arrays:
    """Concatenate each column across packets, then clear the list to free their memory."""
    columns = list(map(np.concatenate, zip(*packets)))
    packets.clear()
    return columns


def _fit_branch_chunks(
    trunk: Trunk, settings: TreeSettings, trunk_table: Arrays, chunks: Iterable[Arrays]
) -> tuple[Arrays, np.ndarray, int]:
    """Run ``_fit_branch_states`` on each chunk of complete branches and merge the results.

    ``trunk_table`` holds the trunk counts that these branches depend on.
    """
    trunk_index = pd.Index(_trunk_keys(*trunk_table[:2]))
    stride = len(trunk_table[0]) + 1
    leave_one_out_probs = trunk.probability(trunk_table[1], trunk_table[2:], left_out=1)
    tables, n_states, n_tokens = [], 0, 0
    for words, nodes, lengths, *steps in chunks:
        rows = trunk_index.get_indexer(_trunk_keys(words, nodes)).astype(np.int32)
        levels = _count_branch_levels(
            trunk, settings.min_count, stride, rows, nodes, lengths, steps
        )
        table, path_contexts, n_state_tokens = _fit_branch_states(
            settings, stride, n_states, levels, leave_one_out_probs
        )
        tables.append([*table, path_contexts])
        n_states = n_states + len(table[0])
        n_tokens = n_tokens + n_state_tokens
    *state_columns, pairs, counts, path_contexts = _drain_packets(tables)
    # Delta-encode the sorted pairs, which compresses far better than the raw values.
    return [*state_columns, np.diff(pairs, prepend=0), counts], path_contexts, n_tokens


def _trunk_keys(words: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Hash each word and its preceding trunk node into a 64-bit lookup key."""
    return apply_in_chunks(
        lambda token_ids, node_ids: node_ids.astype(np.uint64) * GOLDEN + token_ids,
        words,
        nodes,
    )


class _Level(NamedTuple):
    """The contexts at the same distance from the trunk, with their next-word counts.

    ``pairs`` holds sorted composite keys: the context index times the stride, plus the word's row
    in the trunk counts. ``suffix_pairs`` is each pair's index in the previous level or the trunk.
    """

    contexts: np.ndarray
    totals: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray
    suffix_pairs: np.ndarray


def _count_branch_levels(
    trunk: Trunk,
    min_count: int,
    stride: int,
    rows: np.ndarray,
    nodes: np.ndarray,
    lengths: np.ndarray,
    steps: Arrays,
) -> Iterator[_Level]:
    """Yield per-level counts for complete branches. Each level includes all of its candidates."""
    positions = np.arange(len(rows))
    contexts = trunk.contexts.to_numpy()[nodes]
    pair_indices = rows
    for level, preceding_words in enumerate(steps):
        contexts = _extend_contexts(contexts, preceding_words[positions])
        active = np.flatnonzero(
            _may_reach_min_count(contexts, min_count) & (lengths[positions] > level)
        )
        positions = positions[active]
        contexts = contexts[active]
        pair_indices = pair_indices[active]
        del active
        pairs, unique_contexts = pd.factorize(
            contexts, size_hint=len(contexts) // min_count + 1
        )
        totals = np.bincount(pairs)
        pairs *= stride
        pairs += rows[positions]
        order = fast_argsort(pairs)
        pairs = pairs[order]
        starts = run_starts(pairs)
        pairs = pairs[starts]
        counts = np.diff(starts, append=len(order)).astype(np.int32)
        yield _Level(
            unique_contexts, totals, pairs, counts, pair_indices[order[starts]]
        )
        pair_indices[order] = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        del order, starts


def _may_reach_min_count(hashes: np.ndarray, min_count: int) -> np.ndarray:
    """Flag hashes seen at least ``min_count`` times. Bucket collisions can give false positives."""
    n_buckets = 1 << (len(hashes) // max(min_count // 4, 1)).bit_length()
    buckets = hashes.view(np.int64) & n_buckets - 1
    return (np.bincount(buckets) >= min_count)[buckets]


def _level_weights(
    level: _Level, owners: np.ndarray, suffix_probs: np.ndarray, settings: TreeSettings
) -> np.ndarray:
    """Return the mixture weight of each context. ``owners`` holds each pair's context index.

    Most words follow a context only once. These singletons have equal gains and are added in bulk.
    """
    repeated = np.flatnonzero(level.counts > 1)
    n_contexts = len(level.totals)
    counts, owners = level.counts[repeated], owners[repeated]
    terms = _mixture_gains(
        counts,
        _leave_one_out_probability(counts, level.totals[owners]),
        suffix_probs[repeated],
    )
    gains = np.column_stack([np.bincount(owners, term, n_contexts) for term in terms])
    n_singletons = level.totals - np.bincount(owners, counts, n_contexts)
    gains = gains + np.outer(n_singletons, np.log1p(np.negative(MIXTURE_WEIGHTS)))
    return _best_weights(gains, level.totals, settings)


def _fit_branch_states(
    settings: TreeSettings,
    stride: int,
    state_offset: int,
    levels: Iterable[_Level],
    probs: np.ndarray,
) -> tuple[Arrays, np.ndarray, int]:
    """Fit branch states from level counts and each trunk row's leave-one-out probability.

    Return the states with their pairs, the contexts on the path to any state, and the number of
    tokens that the states cover.
    """
    tables = []
    suffix_links = []
    n_states = state_offset
    n_tokens = 0
    context_indices = np.zeros(len(probs), np.int64)
    has_state = np.zeros(len(probs), bool)
    for level in levels:
        contexts, totals, pairs, counts, suffix_pairs = level
        suffixes = context_indices[
            suffix_pairs[np.searchsorted(pairs, np.arange(len(totals)) * stride)]
        ]
        context_indices = pairs // stride
        suffix_probs = probs[suffix_pairs]
        weights = _level_weights(level, context_indices, suffix_probs, settings)

        pair_weights, is_state = weights[context_indices], weights > 0
        probs = (
            pair_weights * _leave_one_out_probability(counts, totals[context_indices])
            + (1 - pair_weights) * suffix_probs
        )
        is_retained = pair_weights > 0
        suffix_has_state = has_state[suffix_pairs]
        n_tokens += int(counts.sum(where=is_retained & ~suffix_has_state))
        has_state = is_retained | suffix_has_state
        reindexed_pairs = (
            pairs + ((n_states - np.cumsum(~is_state)) * stride)[context_indices]
        )
        n_states += np.count_nonzero(is_state)
        state_columns = [column[is_state] for column in (contexts, weights, totals)]
        tables.append(
            [*state_columns, reindexed_pairs[is_retained], counts[is_retained]]
        )
        suffix_links.append((contexts, is_state, suffixes))

    path_contexts = []
    required_suffixes = np.zeros(0, np.int64)
    for contexts, is_on_path, suffixes in reversed(suffix_links):
        is_on_path[required_suffixes] = True
        path_contexts.append(contexts[is_on_path])
        required_suffixes = suffixes[is_on_path]
    return _drain_packets(tables), np.concatenate(path_contexts), n_tokens


def _make_branch_scorer(
    trunk: Trunk, n_shards: int, *table: np.ndarray
) -> Callable[..., PartialScores]:
    """Return a function that scores tokens by word and path against one shard's branches.

    A word missing from the shard has no count in any state. Its token gets the log of the backoff
    weight left for the trunk, and the rest of its score is computed in the word's own shard.
    """
    contexts, weights, totals, pair_deltas, counts, words, word_nodes, *trunk_counts = (
        table
    )
    trunk_index = pd.Index(_trunk_keys(words, word_nodes))
    state_index = pd.Index(contexts)
    pairs = np.cumsum(pair_deltas)
    stride = len(trunk_index) + 1
    node_states = trunk.states()
    # The last row (index -1) is a sentinel for missing words. No pair refers to it.
    base_scores = np.log10(np.append(trunk.root_probability(trunk_counts[-1]), 1))
    trunk_probs = np.append(trunk.probability(word_nodes, trunk_counts), 1)

    def lookup_counts(keys: np.ndarray) -> np.ndarray:
        order = fast_argsort(keys)
        matched_counts = np.empty(len(keys), counts.dtype)
        keys = keys[order]
        indices = np.searchsorted(pairs[:-1], keys)
        matched_counts[order] = counts[indices] * (pairs[indices] == keys)
        return matched_counts

    def score_tokens(
        query_words: np.ndarray, nodes: np.ndarray, *path: np.ndarray
    ) -> PartialScores:
        rows = trunk_index.get_indexer(_trunk_keys(query_words, nodes))
        probs = trunk_probs[rows]
        for active, step_contexts in _walk_paths(trunk, nodes, *path):
            matches = state_index.get_indexer(step_contexts)
            positions = active[matches >= 0]
            state_ids = matches[matches >= 0]
            context_probs = (
                lookup_counts(state_ids * stride + rows[positions]) / totals[state_ids]
            )
            weight = weights[state_ids]
            probs[positions] = weight * context_probs + (1 - weight) * probs[positions]
        is_matched = rows >= 0
        unmatched = np.flatnonzero(rows < 0)
        count_flags = [is_matched & (query_words == END_TOKEN), is_matched, is_matched]
        values = [*count_flags, base_scores[rows], np.log10(probs)]
        return PartialScores(
            values,
            unmatched,
            _shard_ids(query_words[unmatched], n_shards),
            [query_words[unmatched], node_states[nodes[unmatched]]],
        )

    return score_tokens


def _make_trunk_scorer(
    trunk: Trunk, words: np.ndarray, nodes: np.ndarray, counts: np.ndarray
) -> Callable[..., Arrays]:
    """Return a function that scores tokens by word and state against one shard's trunk counts."""
    codes, unique_words = pd.factorize(words)
    word_index = pd.Index(unique_words)
    pair_index = pd.Index(codes << 32 | nodes)
    word_counts = counts[nodes == _ROOT]
    backoff_states = trunk.states()[trunk.parents]

    def score_tokens(query_words: np.ndarray, states: np.ndarray) -> Arrays:
        query_codes = word_index.get_indexer(query_words)
        base_probs = trunk.root_probability(take_or_default(word_counts, query_codes))
        probs = np.zeros(len(query_words))
        backoff_weights = np.ones(len(query_words))
        while len(positions := np.flatnonzero(states != _ROOT)):
            state_ids = states[positions]
            pair_counts = take_or_default(
                counts, pair_index.get_indexer(query_codes[positions] << 32 | state_ids)
            )
            probs[positions] += (
                backoff_weights[positions]
                * trunk.weights[state_ids]
                * pair_counts
                / trunk.totals[state_ids]
            )
            backoff_weights[positions] *= 1 - trunk.weights[state_ids]
            states[positions] = backoff_states[state_ids]
        scores = np.log10([base_probs, probs + backoff_weights * base_probs])
        return (
            query_words == END_TOKEN,
            np.ones(len(query_words)),
            query_codes >= 0,
            *scores,
        )

    return score_tokens
