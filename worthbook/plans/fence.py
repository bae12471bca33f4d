"""A predicate pushdown barrier that stops the optimizer from duplicating expensive expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Block predicate pushdown by passing each row unchanged through a single-row generator.

    Spark pushes filters, including a join's inferred not-null check, below a projection by inlining
    the projection's expressions. That would re-parse a line for every field reference. Filters on
    a generator's output are not pushed down, and nothing is shuffled or persisted.
    ``partition_cols`` are selected first and bypass the generator to preserve the partitioning.
    """
    barrier_cols = [name for name in df.columns if name not in partition_cols]
    return df.select(*partition_cols, F.inline(F.array(F.struct(*barrier_cols))))
