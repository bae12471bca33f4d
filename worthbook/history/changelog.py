"""Change log processing.

An asset's updates are applied in order of ``changed_at``, then ``update_id``, regardless of arrival
order. An update may be delivered more than once, so updates are deduplicated.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.model import ASSET_SCHEMA, RATED_CLASSES
from worthbook.plans.joins import join_skewed
from worthbook.plans.ordered import first_per_group, choose_window_strategy

LOG_ORDER = ("changed_at", "update_id")


def opening_register(assets: DataFrame) -> DataFrame:
    """Deduplicate by asset id, preferring latest date, highest value, then lowest owner and class."""
    dedup_order = [
        F.desc_nulls_last("date_market_value"),
        F.desc_nulls_last("market_value"),
        F.asc_nulls_last("client_id"),
        F.asc_nulls_last("asset"),
    ]
    return first_per_group(
        assets.filter(F.isnotnull("asset_id")), ["asset_id"], dedup_order
    )


def latest_updates(updates: DataFrame, *tiebreakers: str) -> DataFrame:
    """Return the latest update per asset, resolving duplicates by the highest ``tiebreakers``."""
    return first_per_group(
        updates, ["asset_id"], [F.desc(name) for name in (*LOG_ORDER, *tiebreakers)]
    )


def live_assets(updates: DataFrame) -> DataFrame:
    """Filter out deletes and project the remaining updates to the asset schema."""
    return updates.filter(~F.col("removed")).select(*ASSET_SCHEMA.names)


def apply_updates(assets: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the latest upserts and deletes, replacing all existing rows of each updated asset."""
    unchanged = join_skewed(assets, latest.select("asset_id"), "asset_id", how="anti")
    return unchanged.unionByName(live_assets(latest))


def with_previous_update(updates: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate updates and add the asset's preceding update as a ``previous`` struct.

    The struct holds ``update_id`` and ``columns``. Duplicates are adjacent in the window order, so
    dropping them needs no extra shuffle.
    """
    asset_window = choose_window_strategy(updates, ["asset_id"], LOG_ORDER)
    paired = asset_window.with_previous(updates, "update_id", *columns)
    return paired.filter(~F.col("previous.update_id").eqNullSafe(F.col("update_id")))


def appraisal_pairs(updates: DataFrame) -> DataFrame:
    """Return reappraisals with their ``previous_value`` and ``elapsed_days``.

    An update is a reappraisal if neither it nor the preceding update is a delete, both have the
    same rated class and positive values, and it is dated at least a day after the preceding one.
    """
    paired = with_previous_update(
        updates, "asset", "market_value", "date_market_value", "removed"
    )
    return (
        paired.withColumns(
            {
                "previous_value": F.col("previous.market_value"),
                "elapsed_days": F.datediff(
                    "date_market_value", "previous.date_market_value"
                ),
            }
        )
        .filter("NOT removed AND NOT previous.removed AND asset = previous.asset")
        .filter("market_value > 0 AND previous_value > 0 AND elapsed_days >= 1")
        .filter(F.col("asset").isin(*RATED_CLASSES))
        .drop("previous", "removed")
    )


def split_by_day(
    df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive batches covering equal date ranges of ``timestamp_col``.

    Rows with a null timestamp go in the last batch. The split is deterministic.
    """
    day = F.col(timestamp_col).cast("date")
    min_date, max_date = df.agg(F.min(day), F.max(day)).first()
    if min_date is None:
        return [df.limit(0)] * (num_batches - 1) + [df]
    num_days = (max_date - min_date).days + 1
    batches, remaining = [], df
    for batch_number in range(1, num_batches):
        cutoff = min_date + timedelta(num_days * batch_number // num_batches)
        batches.append(remaining.filter(day < cutoff))
        remaining = df.filter(day.isNull() | (day >= cutoff))
    return [*batches, remaining]
