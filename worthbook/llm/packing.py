"""Batch sequences into length buckets chosen to minimise padding.

A document longer than the model's context is split into consecutive sequences, so no token is lost
and the length histogram has a bounded size. Dynamic programming over that histogram finds the
optimal bucket boundaries. Every sequence is padded to its bucket's boundary, and each bucket is
split into batches that fill the token budget.

A document with no tokens or a null text produces one zero-length row with no bucket or batch.
Rows that share an id, including null, are distinguished by ``copy``. Empty input returns an empty
result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.llm.text import word_count
from worthbook.plans.ordered import SlicedWindowGroups, choose_window_strategy
from worthbook.plans.workspace import checkpoint


@dataclass(frozen=True)
class BatchSettings:
    """Limits on sequence length, padded tokens per batch and number of buckets."""

    max_length: int = 4096
    token_budget: int = 65_536
    buckets: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if not 1 <= self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(f"{self} is out of range")


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return at most ``max_buckets`` bucket upper bounds that minimise total padding."""
    lengths = np.array([0, *sorted(histogram)], np.int64)
    cumulative_counts = np.cumsum([0, *[histogram[length] for length in lengths[1:]]])
    # cost[i] is the minimum padded size of the sequences up to lengths[i] using the buckets so far.
    cost, backpointers = lengths * cumulative_counts, []
    for _ in range(min(max_buckets, len(histogram)) - 1):
        previous = np.array(
            [
                np.argmin(cost[: i + 1] - length * cumulative_counts[: i + 1])
                for i, length in enumerate(lengths)
            ]
        )
        cost = cost[previous] + lengths * (
            cumulative_counts - cumulative_counts[previous]
        )
        backpointers.append(previous)
    boundary_indices = [len(histogram)]
    for previous in reversed(backpointers):
        boundary_indices.append(previous[boundary_indices[-1]])
    return sorted({int(lengths[i]) for i in boundary_indices if i})


def pack_documents(
    documents: DataFrame,
    settings: BatchSettings = BatchSettings(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return one row per sequence, with its assigned batch and slot.

    The columns are ``doc_id``, ``copy``, ``token_start``, ``n_tokens``, ``bucket``,
    ``padded_length``, ``batch_id`` and ``slot``; all indices are 0-based. ``token_count`` gives a
    document's length under any tokenizer and defaults to its word count. Other columns are ignored.
    """
    length = (
        word_count("text")
        if token_count is None
        else F.greatest(token_count.cast("long"), F.lit(0))
    )
    sequences = _split_into_sequences(
        checkpoint(documents.select("doc_id", length.alias("length"))), settings
    )
    histogram = dict(
        sequences.filter(F.col("n_tokens") > 0).groupBy("n_tokens").count().collect()
    )
    boundaries = optimal_boundaries(histogram, settings.buckets)
    batch_sizes = [settings.token_budget // boundary for boundary in boundaries]
    bucket_sizes = np.zeros(len(boundaries), np.int64)
    np.add.at(
        bucket_sizes,
        np.searchsorted(boundaries, list(histogram)),
        list(histogram.values()),
    )
    batch_counts = [
        -(-count // batch_size) for count, batch_size in zip(bucket_sizes, batch_sizes)
    ]

    lower_boundaries = F.filter(
        _long_array_literal(boundaries), lambda boundary: boundary < F.col("n_tokens")
    )
    key_cols = ["doc_id", "copy", "token_start"]
    bucketed = sequences.withColumns(
        {
            "bucket": F.when(F.col("n_tokens") > 0, F.size(lower_boundaries)),
            "draw": F.xxhash64(F.lit(settings.seed), *key_cols),
        }
    )
    ranked = SlicedWindowGroups(["bucket"], ["draw", *key_cols]).with_sums(
        bucketed, members=F.lit(1)
    )
    bucket = F.col("bucket")
    index_in_bucket = F.col("running_members") - 1
    batch_size = _long_array_literal(batch_sizes)[bucket]
    first_batch = _long_array_literal(np.cumsum([0, *batch_counts]))[bucket]
    return ranked.select(
        *key_cols,
        "n_tokens",
        bucket,
        _long_array_literal(boundaries)[bucket].alias("padded_length"),
        (first_batch + F.call_function("div", index_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (index_in_bucket % batch_size).alias("slot"),
    )


def _split_into_sequences(lengths: DataFrame, settings: BatchSettings) -> DataFrame:
    numbered = choose_window_strategy(lengths, ["doc_id"], ["length"]).with_sums(
        lengths, rows=F.lit(1)
    )
    length = F.col("length")
    max_length = F.lit(settings.max_length).cast("long")
    starts = F.sequence(
        F.lit(0).cast("long"), F.greatest(length - 1, F.lit(0)), max_length
    )
    return checkpoint(
        numbered.withColumn("token_start", F.explode(starts)).select(
            "doc_id",
            (F.col("running_rows") - 1).alias("copy"),
            "token_start",
            F.least(length - F.col("token_start"), max_length).alias("n_tokens"),
        )
    )


def _long_array_literal(values: list[int] | np.ndarray) -> Column:
    return F.array(*[F.lit(int(value)) for value in values]).cast("array<long>")
