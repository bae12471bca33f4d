"""Deterministic pseudorandom values derived from a seed and a row key.

``rand(seed)`` changes with partitioning and task retries. A hash of the seed, a salt and the row
key does not, and values generated with different salts are independent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def draw(seed: int, salt: str, key: Column) -> Column:
    """Return a uniformly distributed 64-bit integer."""
    return F.xxhash64(F.lit(f"{seed}:{salt}"), key)


def random_int(seed: int, salt: str, key: Column, low: int, high: int) -> Column:
    """Return a uniformly distributed integer between ``low`` and ``high``, inclusive."""
    return F.pmod(draw(seed, salt, key), F.lit(high - low + 1)) + low


def random_choice(seed: int, salt: str, key: Column, labels: Sequence[str]) -> Column:
    """Choose one of ``labels`` uniformly at random."""
    if not labels:
        raise ValueError(f"there is no {salt} label to draw from")
    index = random_int(seed, salt, key, 1, len(labels)).cast("int")
    return F.element_at(F.lit(list(labels)), index)
