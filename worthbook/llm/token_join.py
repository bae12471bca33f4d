"""Score documents against a sharded language model that is too large for one task.

Each token is shuffled to the model shard that holds its counts. The responses are then shuffled
by document and summed, producing one row per document.

Shuffled tokens take more space than the source text. A large corpus is therefore scored in a few
sequential *rounds*, so only one round's shuffle files are on disk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.llm.rows import row_key, stored
from worthbook.llm.shards import (
    PACKET_SCHEMA,
    Arrays,
    ShardFunction,
    partition_into_packets,
    coalesce_packets,
    map_shards,
    run_starts,
    sum_stream_by_key,
)
from worthbook.llm.text import Ragged, mix64, text_blocks, utf8
from worthbook.plans.joins import join_skewed

# Approximate upper bound on the number of responses aggregated by one task.
_RESPONSES_PER_TASK = 1_000_000
# Responses are rounded to multiples of this step so that their sum is order-independent.
_FIXED_POINT_STEP = 2.0**-32
LOT_TOKENS = 50_000_000
# Every round reads the whole model, so past this limit rounds grow in size rather than in number.
_MAX_SHUFFLE_ROUNDS = 8


class ShardedCounts(NamedTuple):
    """Count tables (one packet per shard), per-shard token totals and the number of source texts.

    ``entries`` is the total number of table entries, set only if it grows with the corpus.
    """

    tables: DataFrame
    tokens: np.ndarray
    texts: int
    entries: int = 0

    def expected(self, n_rows: int) -> np.ndarray:
        """Estimate the number of tokens per shard for ``n_rows`` texts."""
        return self.tokens * (n_rows / max(self.texts, 1))


class PartialScores(NamedTuple):
    """One table's contribution to token scores, and the tokens it could not resolve.

    Unresolved tokens are forwarded to ``shards`` and looked up by ``keys``.
    """

    values: Arrays
    unsettled: np.ndarray
    shards: np.ndarray
    keys: Arrays


class PreLookup(NamedTuple):
    """A separately keyed table that resolves most tokens before the main lookup.

    ``relay`` builds a lookup function over those keys from a shard's table.
    """

    counts: ShardedCounts
    relay: Callable[..., Callable[..., PartialScores]]


def shuffle_round_count(n_tokens: int) -> int:
    """Return the number of shuffle rounds to use for ``n_tokens`` tokens."""
    return min(n_tokens // LOT_TOKENS + 1, _MAX_SHUFFLE_ROUNDS)


class _ShardReplicas:
    """Assigns tasks to shards, with more replicas for shards that expect more tokens."""

    def __init__(self, counts: ShardedCounts, n_rows: int, task_tokens: int) -> None:
        self.expected = counts.expected(n_rows)
        self.replicas = (self.expected // task_tokens).astype(np.int32) + 1
        self.first_tasks = np.cumsum(self.replicas, dtype=np.int32) - self.replicas
        self.tasks = int(self.replicas.sum())

    def tasks_of(self, shard_ids: np.ndarray) -> np.ndarray:
        return (self.first_tasks + TaskContext.get().partitionId() % self.replicas)[
            shard_ids
        ]

    def requests(
        self, texts: DataFrame, route_tokens: Callable[..., tuple[Ragged, Arrays]]
    ) -> DataFrame:
        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows, block in text_blocks(batches):
                shard_ids, keys = route_tokens(block)
                sizes, task_ids = np.diff(shard_ids.offsets), self.tasks_of(
                    shard_ids.values
                )
                ids, hashes = (
                    np.repeat(rows[name].to_numpy(), sizes) for name in ("id", "hash")
                )
                yield partition_into_packets(
                    self.tasks, task_ids, ids, hashes.view(np.uint64), *keys
                )

        return texts.mapInArrow(build_requests, PACKET_SCHEMA)

    def serve(
        self,
        requests: DataFrame,
        tables: DataFrame,
        shard_fn: ShardFunction,
        n_extra_tasks: int = 0,
    ) -> DataFrame:
        """Run ``shard_fn`` on the requests and return its packets. Extra tasks receive no table."""
        replicated_tables = _replicate_tables(tables, self.first_tasks, self.replicas)
        return map_shards(
            requests,
            self.tasks + n_extra_tasks,
            shard_fn,
            PACKET_SCHEMA,
            replicated_tables,
        )


def with_token_sums(
    documents: DataFrame,
    counts: ShardedCounts,
    route_tokens: Callable[[Ragged], tuple[Ragged, Arrays]],
    make_scorer: Callable[..., Callable[..., Arrays]],
    names: Sequence[str],
    task_tokens: int,
    detour: PreLookup | None = None,
) -> DataFrame:
    """Replace ``text`` with a token score sum for each of ``names``. Requires a ``doc_id`` column.

    ``route_tokens`` returns the shard and lookup keys of each token in a block of texts.
    ``make_scorer`` takes a shard's table and returns a function that maps those keys to an
    end-of-text flag followed by one score per name. To handle skew from frequent words, shards
    expecting more than ``task_tokens`` tokens are replicated across several tasks. If a pre-lookup
    is passed as ``detour``, ``route_tokens`` must target its table instead.
    """
    n_rows, n_ids = documents.agg(F.count("*"), F.count_distinct("doc_id")).first()
    # Unique ids need no content hash, and the keys compress far better without one.
    key = row_key("doc_id", "text")
    key = key.withField("hash", F.lit(0).cast("long")) if n_ids == n_rows else key
    n_tokens = int(counts.expected(n_rows).sum())
    n_entries = counts.entries + (detour.counts.entries if detour else 0)
    # A round that is smaller than the model would shuffle more counts than tokens.
    n_rounds = min(shuffle_round_count(n_tokens), max(n_tokens // max(n_entries, 1), 1))
    rows_per_round = -(-n_rows // n_rounds)
    model_replicas = _ShardReplicas(counts, rows_per_round, task_tokens)
    texts = documents.select(
        key["id"].alias("id"), key["hash"].alias("hash"), utf8("text")
    )
    n_responses = (
        np.minimum(model_replicas.expected, rows_per_round).sum() + rows_per_round
    )
    if detour is not None:
        pre_replicas = _ShardReplicas(detour.counts, rows_per_round, task_tokens)
        n_responses += np.minimum(pre_replicas.expected, rows_per_round).sum()
    n_document_shards = int(n_responses) // _RESPONSES_PER_TASK + 1
    # Combiner tasks sum the pre-lookup scores alongside the tasks that score unresolved tokens.
    n_combiners = n_document_shards if detour else 0

    def score_requests(
        task_id: int, packets: Iterator[Arrays]
    ) -> Iterator[pa.RecordBatch]:
        if task_id < model_replicas.tasks:
            score = make_scorer(*next(packets))
            responses = (
                _sum_by_document(ids, hashes, score(*keys))
                for ids, hashes, *keys in packets
            )
        else:
            responses = [_merge_responses(packets)]
        for ids, hashes, *scaled_sums in coalesce_packets(responses):
            shard_ids = _document_shard(ids, hashes, n_document_shards)
            yield partition_into_packets(
                n_document_shards, shard_ids, ids, hashes, *scaled_sums
            )

    def aggregate_responses(
        _: int, responses: Iterator[Arrays]
    ) -> Iterator[pa.RecordBatch]:
        ids, hashes, end_counts, *scaled_sums = _merge_responses(responses)
        # Duplicate rows share a key, so divide by the end-of-text count to get per-row sums.
        totals = np.divide(scaled_sums, end_counts)
        yield pa.record_batch(
            [ids, hashes.view(np.int64), *totals], ["id", "hash", *names]
        )

    def score_round(round_index: int) -> DataFrame:
        round_texts = texts.filter(
            F.pmod(F.xxhash64("id", "hash"), F.lit(n_rounds)) == round_index
        )
        if detour is None:
            requests = model_replicas.requests(round_texts, route_tokens)
        else:
            pre_lookup_fn = partial(
                _run_pre_lookup, detour.relay, model_replicas, n_combiners
            )
            requests = pre_replicas.serve(
                pre_replicas.requests(round_texts, route_tokens),
                detour.counts.tables,
                pre_lookup_fn,
            )
        responses = model_replicas.serve(
            requests, counts.tables, score_requests, n_combiners
        )
        schema = ", ".join(
            ["id long", "hash long", *[f"{name} double" for name in names]]
        )
        return stored(
            map_shards(responses, n_document_shards, aggregate_responses, schema),
            "token-sums",
        )

    sums = reduce(lambda acc, df: acc.union(df), map(score_round, range(n_rounds)))
    keyed_sums = sums.select(F.struct("id", "hash").alias("asker"), *names)
    keyed_documents = documents.withColumn("asker", key).drop("text")
    return join_skewed(keyed_documents, keyed_sums, "asker").drop("asker")


def _document_shard(ids: np.ndarray, hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return mix64(ids.view(np.uint64) ^ hashes) % n_shards


def _sum_by_document(ids: np.ndarray, hashes: np.ndarray, values: Arrays) -> Arrays:
    """Return the key and fixed-point sums for each run of consecutive tokens from one document."""
    starts = run_starts(ids, hashes)
    sums = [np.add.reduceat(column, starts, dtype=np.float64) for column in values]
    return [
        ids[starts],
        hashes[starts],
        *np.rint(np.divide(sums, _FIXED_POINT_STEP)).astype(np.int64),
    ]


def _merge_responses(responses: Iterable[Arrays]) -> Arrays:
    """Sum partial responses into one response per document."""
    ids, hashes, sums = sum_stream_by_key(
        (ids, hashes, np.stack(scaled_sums, axis=1, dtype=np.float64))
        for ids, hashes, *scaled_sums in responses
    )
    return [ids, hashes, *sums.T]


def _run_pre_lookup(
    make_lookup: Callable[..., Callable[..., PartialScores]],
    model_replicas: _ShardReplicas,
    n_combiners: int,
    _: int,
    packets: Iterator[Arrays],
) -> Iterator[pa.RecordBatch]:
    """Run one pre-lookup shard, routing scores to combiners and unresolved tokens to the model."""
    lookup = make_lookup(*next(packets))

    def route_outputs() -> Iterator[Arrays]:
        for ids, hashes, *request_keys in coalesce_packets(packets):
            values, unresolved, shard_ids, keys = lookup(*request_keys)
            yield [
                model_replicas.tasks_of(shard_ids),
                ids[unresolved],
                hashes[unresolved],
                *keys,
            ]
            responses = _sum_by_document(ids, hashes, values)
            yield [
                model_replicas.tasks + _document_shard(*responses[:2], n_combiners),
                *responses,
            ]

    return (
        partition_into_packets(model_replicas.tasks + n_combiners, *columns)
        for columns in coalesce_packets(route_outputs())
    )


def _replicate_tables(
    tables: DataFrame, first_tasks: np.ndarray, replicas: np.ndarray
) -> DataFrame:
    """Replicate each shard's table for every task that serves it, with the task id as ``shard``."""
    shard_ids = np.arange(len(replicas), dtype=np.int32)
    last_tasks = first_tasks + replicas - 1
    task_ranges = pa.table(
        {"shard": shard_ids, "first": first_tasks, "last": last_tasks}
    )
    # Safe to broadcast: one row per shard, so never more rows than the stage has tasks.
    joined = tables.join(
        F.broadcast(tables.sparkSession.createDataFrame(task_ranges)), "shard"
    )
    return joined.withColumn("shard", F.explode(F.sequence("first", "last")))
