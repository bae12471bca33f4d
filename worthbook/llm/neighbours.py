"""Approximate nearest neighbour search by cosine similarity, using a small-world graph per shard.

Vectors are hash-partitioned by id and vector into shards of bounded size, which also avoids skew
from many identical vectors. An index is a table of flat arrays with one row per shard, and can be
saved like any other table. Each block of queries runs against every shard, and the per-shard top
results are merged.

A row is excluded if its id is null, or if its vector is null, empty or zero or has a null or
non-finite component. Rows are deduplicated by id and vector. Vectors are compared only with those
of the same dimension. A query never returns its own id, and an id with several vectors is scored
by its nearest one. Ties go to the smaller id. Other columns are ignored, and empty input returns
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.llm.rows import stored
from worthbook.llm.shards import run_starts
from worthbook.llm.small_world import build, sample_levels, search
from worthbook.llm.text import Ragged
from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.ordered import top_per_group

# Node i maps to ids[id_offsets[i]:id_offsets[i + 1]]. The layers are concatenated in
# neighbours, lowest first, each with layer_nodes rows of layer_links entries.
_INDEX_SCHEMA = (
    "dimension int, shard int, ids array<long>, id_offsets array<long>, vectors array<double>, "
    "layer_nodes array<long>, layer_links array<long>, neighbours array<int>"
)
_QUERY_BATCH_SIZE = 512
# Approximate cap on components per shard or block, so each holds fewer high-dimensional vectors.
_MAX_COMPONENTS = 1 << 23


@dataclass(frozen=True)
class GraphSettings:
    """Settings for vectors per shard, links per node, beam widths and queries per task."""

    shard_vectors: int = 8192
    links: int = 16
    build_beam: int = 64
    search_beam: int = 128
    block_queries: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        sizes = (
            self.shard_vectors,
            self.build_beam,
            self.search_beam,
            self.block_queries,
        )
        if self.links < 2 or min(sizes) < 1:
            raise ValueError(f"{self} is out of range")


def build_index(
    vectors: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Build and materialize one graph per shard from ``vec_id`` and ``embedding``."""

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        dimension, shard = key
        # Deduplicate vectors: as separate nodes, duplicates would use up each other's links.
        unique_vectors, row_to_node = np.unique(
            _to_matrix(rows["embedding"]), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(settings.seed).permutation(
            len(unique_vectors)
        )
        unique_vectors = unique_vectors[permutation]
        row_to_node = np.argsort(permutation)[row_to_node]
        levels = np.sort(
            sample_levels(len(unique_vectors), settings.links, settings.seed)
        )[::-1]
        layers = build(
            _l2_normalise(unique_vectors), levels, settings.links, settings.build_beam
        )
        ids = rows["vec_id"].to_numpy()
        node_order = np.lexsort([ids, row_to_node])
        return pa.table(
            {
                "dimension": [dimension],
                "shard": [shard],
                "ids": [ids[node_order]],
                "id_offsets": [
                    np.append(run_starts(row_to_node[node_order]), len(ids))
                ],
                "vectors": [unique_vectors.ravel()],
                "layer_nodes": [[layer.shape[0] for layer in layers]],
                "layer_links": [[layer.shape[1] for layer in layers]],
                "neighbours": [np.concatenate([layer.ravel() for layer in layers])],
            }
        )

    sharded, n_shards = _partition_vectors(vectors, "shard", settings.shard_vectors)
    # Graph construction is expensive for its input size, so partitions must not coalesce by size.
    repartitioned = sharded.repartitionByRange(2 * n_shards, "dimension", "shard")
    return stored(
        repartitioned.groupBy("dimension", "shard").applyInArrow(
            build_shard, _INDEX_SCHEMA
        ),
        "graphs",
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

    The graphs only generate candidates; ``score`` is the cosine similarity of the original vectors
    in double precision.
    """

    def search_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from _search_shard(batch.slice(row, 1), k, settings.search_beam)

    partitioned, _ = _partition_vectors(queries, "block", settings.block_queries)
    blocks = partitioned.groupBy("dimension", "block").agg(
        F.sort_array(F.collect_list(F.struct("vec_id", "embedding"))).alias("queries")
    )
    # Replicate query blocks across shards so that each graph is shuffled only once.
    shard_queries = join_skewed(blocks, index.select("dimension", "shard"), "dimension")
    candidates = join_skewed(
        shard_queries, index.hint("merge"), "dimension", "shard"
    ).mapInArrow(search_shards, "query_id long, vec_id long, score double")
    scored = candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    top_k = top_per_group(scored, ["query_id"], [F.desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _partition_vectors(
    vectors: DataFrame, partition_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Hash-partition the valid, distinct rows of each dimension, about ``target_size`` at a time.

    Returns the rows, with their partition id in ``partition_col``, and the partition count.
    """
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda value: value != 0)
    )
    valid_vectors = vectors.filter(is_valid).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimension"),
    )
    n_partitions = F.ceil(
        F.count("*") / F.least(F.lit(target_size), _MAX_COMPONENTS / F.col("dimension"))
    )
    partition_counts = broadcast_if_small(
        valid_vectors.groupBy("dimension").agg(n_partitions.alias("parts"))
    )
    partition_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.col("parts")).cast("int")
    partitioned = join_skewed(
        valid_vectors.distinct(), partition_counts, "dimension"
    ).withColumn(partition_col, partition_id)
    return (
        partitioned.drop("parts"),
        partition_counts.agg(F.sum("parts")).first()[0] or 1,
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = pc.list_flatten(vectors).to_numpy()
    return flat.astype(np.float64).reshape(len(vectors), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two, which is exact, so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (left * right).sum(axis=1) / np.sqrt(
        (left**2).sum(axis=1) * (right**2).sum(axis=1)
    )


def _search_shard(
    shard_row: pa.RecordBatch, k: int, beam_width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` ids in one shard for each query in one block."""
    ids, id_offsets, vectors, layer_nodes, layer_links, neighbours = (
        shard_row[name][0].values.to_numpy()
        for name in (
            "ids",
            "id_offsets",
            "vectors",
            "layer_nodes",
            "layer_links",
            "neighbours",
        )
    )
    vectors = vectors.reshape(layer_nodes[0], -1)
    flat_layers = np.split(neighbours, np.cumsum(layer_nodes * layer_links)[:-1])
    unit_vectors = _l2_normalise(vectors)
    layers = [flat.reshape(n, -1) for flat, n in zip(flat_layers, layer_nodes)]

    block = shard_row["queries"][0].values
    for batch_start in range(0, len(block), _QUERY_BATCH_SIZE):
        query_ids, queries = block.slice(batch_start, _QUERY_BATCH_SIZE).flatten()
        query_ids = query_ids.to_numpy()
        queries = _to_matrix(queries)
        # Over-fetch: one candidate may be a self-match, and exact scores may rerank the others.
        n_candidates = 2 * k + 2
        candidates = search(
            unit_vectors, layers, _l2_normalise(queries), max(beam_width, n_candidates)
        )[:, :n_candidates]
        query_idx = np.nonzero(candidates >= 0)[0]
        node_idx = candidates[candidates >= 0]
        scores = _cosine_similarity(queries[query_idx], vectors[node_idx])

        ids_per_node = np.minimum(np.diff(id_offsets)[node_idx], k + 1)
        query_idx = np.repeat(query_idx, ids_per_node)
        scores = np.repeat(scores, ids_per_node)
        offsets_in_node = Ragged(
            query_idx, np.append(0, np.cumsum(ids_per_node))
        ).places()
        candidate_ids = ids[
            np.repeat(id_offsets[node_idx], ids_per_node) + offsets_in_node
        ]
        order = np.lexsort([candidate_ids, -scores, query_idx])
        order = order[candidate_ids[order] != query_ids[query_idx[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx[top_k]],
                "vec_id": candidate_ids[top_k],
                "score": scores[top_k],
            }
        )
