"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

The search follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index
Hashing" (2012). Fingerprints within a small Hamming distance are closer still in at least one
segment, so each fingerprint probes a small Hamming ball around each segment and verifies the
candidates. Fingerprints are deduplicated first, so any number of copies becomes a single entry.

Null texts and texts with no words have fingerprint zero and are matched like any other. Every
input row produces an output row, including duplicates. A null ``doc_id`` sorts last. Empty input
produces an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.llm.rows import id_sort_key, row_key, replicate_rows
from worthbook.llm.shards import coalesce_packets
from worthbook.llm.shingles import shingle_hashes
from worthbook.llm.text import Ragged, lower_case, map_text_column
from worthbook.plans.components import connected_components
from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.workspace import checkpoint

HASH_SEED = 42
_VOTES_PER_BYTE = 255
_BYTE_LSB_MASK = 0x0101010101010101
_LINKS_PER_TASK = 500_000


@dataclass(frozen=True)
class SimHash:
    """Similarity and search settings for near-duplicate detection.

    An index bucket is treated as hot if it holds more than ``crowded_bucket`` fingerprints. The
    default is the size at which enumerating all possible matches is cheaper than scanning the
    bucket. Neither ``crowded_bucket`` nor ``segments`` affects the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 2
    crowded_bucket: int | None = None

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.segments <= 64
        ):
            raise ValueError(f"{self} is out of range")


def fingerprint(column: str, shingle_words: int) -> Column:
    """Compute SimHash as the bitwise majority of the XXH64 hashes of lower-cased word shingles."""

    def fingerprint_block(texts: Ragged) -> np.ndarray:
        return _majority_bits(
            shingle_hashes(lower_case(texts), shingle_words, HASH_SEED)
        )

    return map_text_column(column, fingerprint_block)


def _majority_bits(hashes: Ragged) -> np.ndarray:
    """Return the bits set in more than half of each sequence's hashes.

    Each 64-bit sum counts eight bit positions at once, one per byte, over chunks short enough
    to avoid overflow.
    """
    values, offsets = hashes
    bounds = np.union1d(offsets, np.arange(0, len(values), _VOTES_PER_BYTE))
    packed_sums = [
        np.add.reduceat(values >> bit & _BYTE_LSB_MASK, bounds[:-1]) for bit in range(8)
    ]
    votes = np.stack([packed.view(np.uint8) for packed in packed_sums], axis=1).reshape(
        -1, 64
    )
    n_hashes = np.diff(offsets)
    non_empty = np.flatnonzero(n_hashes)
    fingerprints = np.zeros(len(n_hashes), np.int64)
    bit_counts = np.add.reduceat(
        votes, np.searchsorted(bounds, offsets[non_empty]), dtype=np.int64
    )
    fingerprints[non_empty] = np.packbits(
        2 * bit_counts > n_hashes[non_empty, None], bitorder="little"
    ).view(np.int64)
    return fingerprints


def near_duplicate_groups(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Returns ``doc_id``, ``row_key``, ``fingerprint``, ``component_id`` and ``kept``.
    ``component_id`` is the smallest id in the component, and ``kept`` is true for exactly one
    row per component, which has that id. Other input columns are ignored.
    """
    fingerprints = checkpoint(
        documents.select(
            "doc_id",
            row_key("doc_id", "text"),
            fingerprint("text", settings.shingle_words).alias("fingerprint"),
        ).withColumn("serial", F.monotonically_increasing_id())
    )
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(
            F.min(id_sort_key("doc_id", "row_key", "serial")).alias("first")
        )
    )
    roots = connected_components(
        _contract_edges(find_similar_pairs(distinct.select("fingerprint"), settings))
    )
    with_roots = join_skewed(
        distinct,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        how="left",
    ).withColumn("root", F.coalesce("root", "fingerprint"))
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    assignments = join_skewed(with_roots, representatives, "root").select(
        "fingerprint", "leader"
    )
    return join_skewed(fingerprints, assignments, "fingerprint").select(
        "doc_id",
        "row_key",
        "fingerprint",
        F.col("leader.id").alias("component_id"),
        (F.col("serial") == F.col("leader.serial")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Keep one document per near-duplicate group, preserving all columns regardless of name."""
    groups = near_duplicate_groups(documents, settings)
    return replicate_rows(documents, row_key("doc_id", "text"), groups, F.col("kept"))


def find_similar_pairs(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return (``fingerprint``, ``partner``) pairs of distinct fingerprints within ``max_distance``.

    A pair that matches in several segments appears once per matching segment.
    """
    segments = _plan_segments(settings)
    index = fingerprints.select(
        F.col("fingerprint").alias("partner"),
        F.inline(F.array(*[segment.bucket() for segment in segments])),
    )
    thresholds = F.array(*[F.lit(segment.crowded_above) for segment in segments])
    bucket_sizes = index.groupBy("segment", "value").count()
    hot_buckets = broadcast_if_small(
        bucket_sizes.filter(F.col("count") > thresholds[F.col("segment")]).select(
            "segment", "value"
        )
    )
    probes = reduce(
        DataFrame.union, [segment.probes(fingerprints) for segment in segments]
    )
    pruned_index = join_skewed(index, hot_buckets, "segment", "value", how="anti")
    candidates = join_skewed(probes, pruned_index, "segment", "value")
    if not hot_buckets.isEmpty():
        hot_probes = join_skewed(probes, hot_buckets, "segment", "value", how="semi")
        hot_candidates = reduce(
            DataFrame.union, [segment.guesses(hot_probes) for segment in segments]
        )
        candidates = candidates.unionByName(
            join_skewed(
                hot_candidates, fingerprints.toDF("partner"), "partner", how="semi"
            )
        )
    query = F.col("fingerprint")
    partner = F.col("partner")
    is_similar = F.bit_count(query.bitwiseXOR(partner)) <= settings.max_distance
    return candidates.filter(
        is_similar & ((F.col("flips") != 0) | (partner < query))
    ).select(query, partner)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each task's edges into star graphs, preserving connected components.

    This leaves fewer edges and much shorter paths for the passes over the full graph.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for endpoints in coalesce_packets(
            [column.to_numpy() for column in batch.columns] for batch in batches
        ):
            nodes, node_indices = np.unique(endpoints, return_inverse=True)
            pairs = node_indices.reshape(2, -1)
            roots = np.arange(len(nodes))
            while np.diff(roots[pairs], axis=0).any():
                np.minimum.at(roots, roots[pairs].max(axis=0), roots[pairs].min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    edges = checkpoint(edges)
    n_partitions = edges.count() // _LINKS_PER_TASK + 1
    return edges.coalesce(n_partitions).mapInArrow(
        contract_partition, "node long, root long"
    )


@dataclass(frozen=True)
class _Segment:
    """A range of fingerprint bits and the Hamming radius used to probe it."""

    number: int
    bits: range
    radius: int
    method: SimHash

    @property
    def _other_bits(self) -> list[int]:
        return [bit for bit in range(64) if bit not in self.bits]

    @property
    def crowded_above(self) -> int:
        distances = range(self.method.max_distance + 1)
        n_candidates = sum(
            math.comb(len(self._other_bits), distance) for distance in distances
        )
        return self.method.crowded_bucket or n_candidates

    def _value(self) -> Column:
        return F.col("fingerprint").bitwiseAND(F.lit(_bit_mask(self.bits)).cast("long"))

    def bucket(self) -> Column:
        """Return the fingerprint's bucket key in this segment's index."""
        return F.struct(
            F.lit(self.number).alias("segment"), self._value().alias("value")
        )

    def probes(self, fingerprints: DataFrame) -> DataFrame:
        """Generate the bucket keys each fingerprint probes, skipping keys greater than its own."""
        with_flips = fingerprints.withColumn(
            "flips", F.explode(_hamming_ball_masks(self.bits, self.radius))
        )
        probe_key = self._value().bitwiseXOR(F.col("flips"))
        return with_flips.filter(probe_key <= self._value()).withColumns(
            {"segment": F.lit(self.number), "value": probe_key}
        )

    def guesses(self, probes: DataFrame) -> DataFrame:
        """Enumerate each probe's candidate ``partner`` values for lookup without a bucket scan."""
        radii = [
            self.method.max_distance - n_flipped for n_flipped in range(self.radius + 1)
        ]
        hamming_balls = F.array(
            *[_hamming_ball_masks(self._other_bits, radius) for radius in radii]
        )
        flipped_fingerprint = F.col("fingerprint").bitwiseXOR(F.col("flips"))
        return (
            probes.filter(F.col("segment") == self.number)
            .withColumn("partner", F.explode(hamming_balls[F.bit_count("flips")]))
            .withColumn("partner", flipped_fingerprint.bitwiseXOR(F.col("partner")))
        )


def _plan_segments(settings: SimHash) -> list[_Segment]:
    """Choose radii so that every pair within ``max_distance`` matches in at least one segment."""
    radius, remainder = divmod(settings.max_distance, settings.segments)
    bounds = [64 * index // settings.segments for index in range(settings.segments + 1)]
    segments = [
        _Segment(index, range(start, stop), radius - (index > remainder), settings)
        for index, (start, stop) in enumerate(zip(bounds, bounds[1:]))
    ]
    return [segment for segment in segments if segment.radius >= 0]


def _bit_mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _hamming_ball_masks(bits: Sequence[int], radius: int) -> Column:
    """Return an array column of all masks with at most ``radius`` of the given ``bits`` set."""
    masks = [
        _bit_mask(subset)
        for count in range(radius + 1)
        for subset in combinations(bits, count)
    ]
    return F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>")
