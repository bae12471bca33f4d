"""Joins that are robust to key skew and inaccurate size estimates."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.plans.workspace import checkpoint

BROADCAST_ROWS = 500_000
# A saturated Bloom filter gives more false positives, but never false negatives.
_MAX_FILTER_SLOTS = 1 << 20


def join_skewed(
    df: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key across tasks.

    Spark only splits a skewed partition when both sides come directly from their own shuffle and
    no downstream step relies on the join's partitioning. Grouping the lookup by the join key, or
    grouping by it afterwards, silently disables that. A null-safe comparison hashes the keys
    differently from any grouping, which avoids both cases. Null keys still never match, and Spark
    still broadcasts a lookup that it measures as small.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    for key in keys:
        lookup = lookup.filter(F.col(key).isNotNull())
        if how in ("inner", "semi"):
            df = df.filter(F.col(key).isNotNull())
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Semi-join ``df`` to ``keys_df``, which must be distinct. Return all rows if it is None."""
    return (
        df
        if keys_df is None
        else join_skewed(df, keys_df, *keys_df.columns, how="semi")
    )


def key_hash(*keys: str) -> Column:
    """Hash the key columns as strings, so that type widening does not change the hash."""
    return F.xxhash64(*[F.col(name).cast("string") for name in keys])


def build_bloom_filter(
    keys_df: DataFrame, num_keys: int
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that drops most rows with no match in ``keys_df``, without a shuffle.

    The Bloom filter is a broadcast table of 64-bit slots sized for ``num_keys``, in which each key
    sets three bits.
    """
    hashed = key_hash(*keys_df.columns)
    slot = F.pmod(hashed, F.lit(min(num_keys // 4 + 1, _MAX_FILTER_SLOTS)))
    one, mask = F.lit(1).cast("long"), F.lit(0)
    for shift in (46, 52, 58):
        bit_index = F.shiftright(hashed, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    slots = checkpoint(
        keys_df.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (slot == F.col("_slot")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return lambda df: df.join(F.broadcast(slots), might_contain, "semi")


def broadcast_if_small(summary: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow aggregate and add a broadcast hint if it has at most ``max_rows`` rows.

    Spark estimates an aggregate to be as large as its input, so it would shuffle the other side of
    a join before learning the actual size. A larger aggregate falls back to a shuffle join.
    """
    summary = checkpoint(summary)
    return F.broadcast(summary) if summary.count() <= max_rows else summary
