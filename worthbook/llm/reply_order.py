"""Depth-first ordering for reply trees of any size and depth.

Short threads are collected into one row and sorted by root-to-message path. Long threads get the
same order from an Euler tour, which enters a message, visits its replies oldest first, then exits.
Each step points to its predecessor, and pointer doubling computes prefix sums over the tour in a
logarithmic number of joins. Every step has at most one successor, so there are no hot keys, and a
long thread never has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.ordered import choose_window_strategy
from worthbook.plans.workspace import checkpoint

# Maximum number of messages collected into a single row.
SHORT_THREAD_THRESHOLD = 256


def with_reply_order(
    replies: DataFrame, size_threshold: int = SHORT_THREAD_THRESHOLD
) -> DataFrame:
    """Add zero-based ``position`` and ``depth``, given ``thread``, ``number`` and ``parent``.

    Messages must be numbered consecutively from 1 in each thread, and every message except the
    first must have a lower-numbered parent.
    """
    # This message number occurs exactly once in each long thread and never in a short one.
    long_threads = broadcast_if_small(
        replies.filter(F.col("number") == size_threshold + 1).select("thread")
    )
    short_thread_rows = join_skewed(replies, long_threads, "thread", how="anti")
    long_thread_rows = join_skewed(replies, long_threads, "thread", how="semi")
    return _order_by_paths(short_thread_rows).unionByName(
        _order_by_euler_tour(long_thread_rows)
    )


def _order_by_paths(replies: DataFrame) -> DataFrame:
    def append_path(paths: Column, message: Column) -> Column:
        parent_path = F.coalesce(
            F.get(paths, (message["parent"] - 1).cast("int")), F.array()
        )
        return F.array_append(
            paths, F.array_append(parent_path, message["number"].cast("int"))
        )

    message = F.struct("number", *replies.drop("thread", "number").columns)
    threads = replies.groupBy("thread").agg(
        F.sort_array(F.collect_list(message)).alias("messages")
    )
    paths = F.aggregate("messages", F.array().cast("array<array<int>>"), append_path)

    def to_ordered_message(path: Column, position: Column) -> Column:
        return (
            F.element_at("messages", F.element_at(path, -1))
            .withField("position", position.cast("long"))
            .withField("depth", F.size(path).cast("long") - 1)
        )

    return threads.select(
        "thread", F.inline(F.transform(F.sort_array(paths), to_ordered_message))
    )


def _order_by_euler_tour(replies: DataFrame) -> DataFrame:
    number = F.col("number")
    thread_stats = replies.groupBy("thread").agg(
        F.max(number).alias("size"),
        F.bool_or(F.col("parent") != number - 1).alias("branches"),
    )
    branching_threads = checkpoint(thread_stats.filter("branches"))
    max_thread_size = branching_threads.agg(F.max("size")).first()[0]
    # Linear threads, where each message replies to the previous one, are already ordered.
    if max_thread_size is None:
        return replies.withColumns({"position": number - 1, "depth": number - 1})

    nodes = join_skewed(
        replies.select("thread", "number", "parent"), branching_threads, "thread"
    )
    entry_steps = _rank_tour(
        _build_euler_tour(checkpoint(nodes)), max_thread_size
    ).filter(F.col("step") > 0)
    positions = entry_steps.select(
        "thread", F.col("step").alias("number"), "entered", "descent"
    )
    return (
        replies.join(positions, ["thread", "number"], "left")
        .withColumn("position", F.coalesce("entered", number) - 1)
        .withColumn("depth", F.coalesce("descent", number) - 1)
        .drop("entered", "descent")
    )


def _build_euler_tour(replies: DataFrame) -> DataFrame:
    """Build each thread's Euler tour as a linked list of steps.

    Step ``n`` enters message ``n``, step ``-n`` exits it, and ``before`` is the predecessor.
    """
    sibling_window = choose_window_strategy(replies, ["thread", "parent"], ["number"])
    last_replies = replies.groupBy("thread", F.col("parent").alias("answered")).agg(
        F.max("number").alias("last_reply")
    )
    messages = sibling_window.with_previous(replies, "number").join(
        last_replies.withColumnRenamed("answered", "number"),
        ["thread", "number"],
        "left",
    )
    number = F.col("number")
    entry_fields = [
        number,
        F.coalesce(-F.col("previous.number"), "parent"),
        F.lit(1),
        F.lit(1),
    ]
    exit_fields = [
        -number,
        F.coalesce(-F.col("last_reply"), number),
        F.lit(0),
        F.lit(-1),
    ]
    step_type = "struct<step: long, before: long, entered: long, descent: long>"
    steps = F.array(
        F.struct(*entry_fields).cast(step_type), F.struct(*exit_fields).cast(step_type)
    )
    return messages.select("thread", "size", F.inline(steps))


def _rank_tour(tour: DataFrame, max_thread_size: int) -> DataFrame:
    """Return all steps, with prefix sums of ``entered`` and ``descent`` on the entry steps.

    Fully summed tours drop out of the loop, so shorter threads skip the remaining iterations.
    """
    completed, span = tour.limit(0), 1
    while span < 2 * max_thread_size - 2:
        tour = checkpoint(tour)
        is_complete = 2 * F.col("size") - 2 <= span
        completed = completed.union(tour.filter(is_complete))
        tour = _jump_pointers(tour.filter(~is_complete))
        span = 2 * span
    return completed.union(tour)


def _jump_pointers(tour: DataFrame) -> DataFrame:
    """Run one pointer-doubling round: each step adds its target's sums and copies its pointer."""
    target_state = F.struct("before", "entered", "descent").alias("to")
    targets = tour.select("thread", F.col("step").alias("target"), target_state)
    is_complete = F.isnull("before")
    # Completed steps join to themselves, since a null join key would skew them into one task.
    joined = tour.withColumn("target", F.coalesce("before", "step")).join(
        targets, ["thread", "target"]
    )
    sums = {
        name: F.col(name) + F.when(is_complete, 0).otherwise(F.col(f"to.{name}"))
        for name in ("entered", "descent")
    }
    return joined.withColumns(sums | {"before": F.col("to.before")}).select(
        *tour.columns
    )
