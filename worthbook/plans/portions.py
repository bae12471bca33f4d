"""Key salting to bound partition size, for aggregates that are far wider than their input rows."""

from __future__ import annotations

import math
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.plans.workspace import shuffle_partitions

PORTION_ROWS = 500_000
_SAMPLE_FRACTION = 0.01
# The sample cannot reliably estimate the size of keys with fewer rows than this.
_MIN_ROWS_PER_SALT = 1000


def repartition_with_salt(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Repartition by ``key`` and a new ``portion`` salt; return the rows and the partition count.

    Spark sizes tasks by compressed bytes, which is a poor estimate of aggregation memory. These
    partitions are sized by row count, and grouping by both columns needs no further shuffle.
    Only hot keys are salted. They are detected by sampling, which only affects partitioning.
    """
    sample_counts = (
        rows.select(key).sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    estimated_rows = F.col("count") / _SAMPLE_FRACTION
    hot_keys_expr = F.collect_list(
        F.when(estimated_rows > PORTION_ROWS / 4, F.col(key))
    )
    total_rows, hot_keys = sample_counts.agg(
        F.sum(estimated_rows), hot_keys_expr
    ).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(parallelism, int(total_rows or 0) // PORTION_ROWS + 1)
    needs_salt = F.col(key).isin(hot_keys) | F.isnull(key)
    salt = F.when(
        needs_salt, F.pmod(F.xxhash64(*rows.columns), F.lit(num_tasks))
    ).otherwise(0)
    return (
        rows.withColumn("portion", salt).repartition(num_tasks, key, "portion"),
        num_tasks,
    )


class KeySizes(NamedTuple):
    """A table's estimated row count and the number of salt buckets for each hot key."""

    rows: int
    portions: dict[object, int]

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeySizes:
        """Estimate sizes from a sample of the non-null keys. Use only to plan data distribution.

        A salt bucket is a quarter of a shuffle partition, which bounds the number of hot keys.
        """
        max_hot_keys = 4 * shuffle_partitions(rows.sparkSession)
        sampled_keys = rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0)
        sizes = sampled_keys.rollup(key).agg(
            (F.count("*") / _SAMPLE_FRACTION).alias("size")
        )
        top_sizes = dict(sizes.orderBy(F.desc("size")).take(max_hot_keys + 1))
        total_rows = top_sizes.pop(None, 0)
        limit = max(_MIN_ROWS_PER_SALT, total_rows / max_hot_keys)
        salt_counts = {
            k: math.ceil(size / limit) for k, size in top_sizes.items() if size > limit
        }
        return cls(int(total_rows), salt_counts)

    def portion(self, key: str, spread_by: str) -> Column:
        """Return each row's salt bucket, or null if its key is not salted."""
        if not self.portions:
            return F.lit(None).cast("long")
        salt_counts = F.create_map(*map(F.lit, chain(*self.portions.items())))
        salt = F.pmod(F.xxhash64(spread_by), salt_counts[F.col(key)])
        return F.when(F.col(key).isin(*self.portions), salt)
