"""Exact medians that, unlike Spark's ``median``, never collect a group's values in one task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.ordered import SlicedWindowGroups

_SKETCH_ACCURACY = 2_000
# Allow ten times the sketch's rank error bound on either side of the median.
_BRACKET_QUANTILES = (0.5 - 10 / _SKETCH_ACCURACY, 0.5 + 10 / _SKETCH_ACCURACY)


def flag_median_rows(
    df: DataFrame, keys: Sequence[str], column: str, weight: str
) -> DataFrame:
    """Add an ``is_middle`` flag, treating ``weight`` as the frequency of each value of ``column``.

    Flags the one or two rows per group whose mean is the group's median. Values must not be null.
    """
    cumulative = SlicedWindowGroups(keys, [column]).with_sums(df, values=F.col(weight))
    running_count = F.col("running_values")
    total = F.col("total_values")
    is_middle = (2 * running_count >= total) & (
        2 * (running_count - F.col(weight)) <= total
    )
    return cumulative.select(*df.columns, is_middle.alias("is_middle"))


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the ``median`` of a finite, non-null double column per group. Keys must not be null.

    A quantile sketch first bounds each median. For values out of bounds only the side matters, so
    they collapse to two counts before the shuffle, and only about 1% of the rows are sorted.
    """
    bounds = df.groupBy(*keys).agg(
        F.percentile_approx(column, _BRACKET_QUANTILES, _SKETCH_ACCURACY).alias(
            "_bracket"
        )
    )
    collapsed_value = (
        F.when(F.col(column) < F.col("_bracket")[0], -math.inf)
        .when(F.col(column) > F.col("_bracket")[1], math.inf)
        .otherwise(F.col(column))
    )
    value_counts = (
        join_skewed(df, broadcast_if_small(bounds), *keys)
        .groupBy(*keys, collapsed_value.alias(column))
        .count()
    )
    bounds_error = F.raise_error(
        "a median lies outside the bracket that its sketch guaranteed"
    )
    median = F.when(F.abs(F.avg(column)) < math.inf, F.avg(column)).otherwise(
        bounds_error
    )
    median_rows = flag_median_rows(value_counts, keys, column, "count").filter(
        "is_middle"
    )
    return median_rows.groupBy(*keys).agg(median.alias("median"))
