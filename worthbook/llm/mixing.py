"""Mix sources to target weights using weighted fair queueing.

Each source queues its documents in a shuffled order, once per epoch. A document's virtual finish
time is the source's cumulative word count up to and including it, divided by the source's weight.
Sorting by that time keeps the sources in proportion at every point, and an exhausted source's
share is redistributed to the others. The mix ends at the total budget. Both running sums are
range-partitioned across many tasks, so the corpus can be arbitrarily skewed towards one source.

A null text has size zero, and a null source is treated as a separate source. Rows with null ids
and duplicate rows are ordinary documents, with one result row each. Empty input returns an empty
result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.llm.rows import row_key, replicate_rows
from worthbook.llm.text import word_count
from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.ordered import SlicedWindowGroups, choose_window_strategy
from worthbook.plans.workspace import checkpoint


@dataclass(frozen=True)
class MixSettings:
    """Settings for mixing sources.

    ``budget`` is a multiple of the corpus word count, and ``epochs`` is the maximum number of
    times a document is used. ``weights`` is either a mapping from source to weight, which excludes
    unlisted sources, or a sequence assigned round-robin to all sources sorted by name, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.epochs < 1:
            raise ValueError(f"{self} is out of range")


class Mix(NamedTuple):
    """The sampling schedule and per-document statistics of a mix.

    ``schedule`` has one row per use of a document: 1-based ``position``, ``doc_id``, ``source``,
    ``epoch``, ``size`` and ``finish_time``. ``documents`` has one row per input row: ``doc_id``,
    ``size``, its source's ``source_size`` and ``target``, ``taken`` (words sampled), ``source``,
    ``copies`` and ``row_key``.
    """

    schedule: DataFrame
    documents: DataFrame


def mix_sources(documents: DataFrame, settings: MixSettings) -> Mix:
    """Mix whole documents. Columns other than ``doc_id``, ``text`` and ``source`` are ignored."""
    # Wrap the source in a struct to get a null-safe join key.
    doc_sizes = checkpoint(
        documents.select(
            "doc_id",
            _document_key(),
            F.struct("source").alias("queue"),
            word_count("text").alias("size"),
        ).withColumn("serial", F.monotonically_increasing_id())
    )
    sources = checkpoint(
        doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    )
    budget = settings.budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    sources = checkpoint(_with_weights(sources, settings))
    sources = broadcast_if_small(_with_targets(sources, budget, settings.epochs))
    queued = join_skewed(doc_sizes, sources, "queue")

    scheduled = _filter_within_budget(
        queued.filter(F.col("weight") > 0), budget, settings
    )
    copy_counts = scheduled.groupBy("serial").agg(F.count("*").alias("copies"))
    with_copies = queued.join(copy_counts, "serial", "left").fillna({"copies": 0})
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return Mix(
        scheduled.select(
            "position", "doc_id", "queue.source", "epoch", "size", "finish_time"
        ),
        with_copies.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "queue.source",
            "copies",
            "row_key",
        ),
    )


def mixed_documents(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each document once per use in the mix, preserving all columns regardless of name."""
    return replicate_rows(
        documents,
        _document_key(),
        mix_sources(documents, settings).documents,
        F.col("copies"),
    )


def _document_key() -> Column:
    return row_key("doc_id", "text", "source")


def _with_weights(sources: DataFrame, settings: MixSettings) -> DataFrame:
    source_name = F.col("queue.source")
    if isinstance(settings.weights, Mapping):
        weights = {source: float(weight) for source, weight in settings.weights.items()}
        lookup = sources.sparkSession.createDataFrame(
            weights.items(), "source string, weight double"
        )
        weighted = sources.join(
            F.broadcast(lookup), source_name.eqNullSafe(F.col("source")), "left"
        )
        return weighted.drop("source").fillna({"weight": 0.0})
    weight_cycle = F.array(*[F.lit(float(weight)) for weight in settings.weights])
    window = choose_window_strategy(sources, [], [source_name.asc_nulls_last()])
    weight_index = ((F.col("running_sources") - 1) % len(settings.weights)).cast("int")
    return window.with_sums(sources, sources=F.lit(1)).select(
        *sources.columns, weight_cycle[weight_index].alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing what a source cannot supply in its epochs.

    This is water-filling: sources are exhausted in order of supply per unit weight. Assuming that
    all sources before a given one are exhausted yields a candidate level of words per unit weight,
    and the maximum candidate is the actual level.
    """
    supply = F.col("source_size") * epochs
    weight = F.col("weight")
    weighted = sources.filter(weight > 0)
    window = choose_window_strategy(weighted, [], [supply / weight, "queue"])
    running_totals = window.with_sums(weighted, supply=supply, weight=weight)
    remaining_budget = F.lit(float(budget)) - (F.col("running_supply") - supply)
    remaining_weight = F.col("total_weight") - F.col("running_weight") + weight
    words_per_weight = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    return sources.withColumn(
        "target", F.least(supply.cast("double"), weight * words_per_weight)
    )


def _filter_within_budget(
    queued: DataFrame, budget: float, settings: MixSettings
) -> DataFrame:
    """Return the (document, epoch) rows that fit the budget when ordered by finish time."""
    epochs = F.explode(F.sequence(F.lit(1), F.lit(settings.epochs))).alias("epoch")
    doc_epochs = queued.select(
        "serial", "doc_id", "queue", "weight", "size", "row_key", epochs
    )
    doc_epochs = doc_epochs.withColumn(
        "draw", F.xxhash64(F.lit(settings.seed), "epoch", "row_key")
    )
    queue_order = ["epoch", "draw", "serial"]
    with_finish_times = checkpoint(
        SlicedWindowGroups(["queue"], queue_order)
        .with_sums(doc_epochs.drop("row_key"), words=F.col("size"))
        .withColumn("finish_time", F.col("running_words") / F.col("weight"))
        .drop("running_words", "total_words", "weight")
    )
    interleaved = SlicedWindowGroups(
        [], ["finish_time", "queue", *queue_order]
    ).with_sums(with_finish_times, words=F.col("size"), uses=F.lit(1))
    within_budget = interleaved.filter(F.col("running_words") <= budget)
    return within_budget.withColumnRenamed("running_uses", "position")
