"""Point-in-time asset state, by event time and by arrival time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.history.changelog import LOG_ORDER, opening_register
from worthbook.model import ASSET_FIELDS
from worthbook.plans.ordered import first_per_group, choose_window_strategy
from worthbook.plans.portions import KeySizes


def version_history(updates: DataFrame) -> DataFrame:
    """Build each asset's SCD Type 2 history, with validity intervals ``[valid_from, valid_to)``.

    A version is valid until a field changes or the asset is removed. Only the last of the updates
    with the same timestamp is kept, so no interval is empty.
    """
    by_asset = choose_window_strategy(updates, ["asset_id"], LOG_ORDER)
    states = updates.select(
        "asset_id",
        *LOG_ORDER,
        F.when(~F.col("removed"), F.struct(*ASSET_FIELDS)).alias("state"),
    )
    deduplicated = by_asset.with_following(states, "changed_at").filter(
        "following.changed_at IS DISTINCT FROM changed_at"
    )
    changes = by_asset.with_previous(deduplicated.drop("following"), "state").filter(
        "previous.state IS DISTINCT FROM state"
    )
    versions = by_asset.with_following(changes.drop("previous"), "changed_at").filter(
        "state IS NOT NULL"
    )
    return by_asset.with_sums(versions, versions=F.lit(1)).select(
        "asset_id",
        F.col("running_versions").cast("int").alias("version_no"),
        "state.*",
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
    )


def day_end_states(
    assets: DataFrame, updates: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each asset's end-of-day ``state`` for the inclusive day ranges ``since`` to ``until``.

    Days are zero-based offsets from ``first_day``. ``previous`` is the preceding state. A state is
    null while the asset is not in the register.
    """
    num_days = (last_day - first_day).days + 1
    state = F.struct(*ASSET_FIELDS)
    day_offset = F.greatest(
        F.datediff(F.col("changed_at").cast("date"), F.lit(first_day)), F.lit(0)
    )
    period_updates = updates.withColumn("since", day_offset).filter(
        F.col("since") < num_days
    )
    if not KeySizes.of(updates, "asset_id").portions:
        # Reuse one shuffle for all steps below. Skewed keys must be reduced to a row per day first.
        period_updates = period_updates.repartition("asset_id")
    latest_per_day = first_per_group(
        period_updates, ["asset_id", "since"], [*map(F.desc, LOG_ORDER)]
    )
    change = F.struct("since", F.when(~F.col("removed"), state).alias("state"))
    # The array is bounded at one entry per day, however often the asset changed.
    changes = latest_per_day.groupBy("asset_id").agg(
        F.sort_array(F.collect_list(change)).alias("changes")
    )
    opening_states = opening_register(assets).select("asset_id", state.alias("state"))
    history = F.concat(
        F.array(F.struct(F.lit(0).alias("since"), "state")),
        F.coalesce("changes", F.array()),
    )
    return (
        opening_states.join(changes, "asset_id", "full")
        .select("asset_id", history.alias("history"))
        .select("*", F.posexplode("history").alias("place", "entry"))
        .selectExpr(
            "asset_id",
            "entry.*",
            f"coalesce(get(history, place + 1).since, {num_days}) - 1 AS until",
            "get(history, place - 1).state AS previous",
        )
        .filter("since <= until")
    )


def late_restatements(updates: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compare known and actual state at each cutoff for assets whose latest update arrived late.

    Each cutoff is midnight at the start of the given date.
    """

    def is_before_cutoff(timestamp_col: str) -> Column:
        return F.col(timestamp_col).cast("date") < F.col("cutoff")

    value = F.when(~F.col("removed"), F.col("market_value")).alias("value")
    update = F.struct(*LOG_ORDER, value, "removed")
    return (
        updates.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .filter(is_before_cutoff("changed_at"))
        .groupBy("cutoff", "asset_id")
        .agg(
            F.max(update).alias("actual"),
            F.max(F.when(is_before_cutoff("received_at"), update)).alias("known"),
        )
        .filter("known.update_id IS DISTINCT FROM actual.update_id")
        .selectExpr(
            "cutoff",
            "asset_id",
            "known.update_id AS known_update_id",
            "actual.update_id AS true_update_id",
            "known.value AS known_value",
            "actual.value AS true_value",
            "actual.removed AS true_removed",
        )
    )
