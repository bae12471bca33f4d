"""Window functions for groups of any size, including a whole table.

A Spark window sorts each group in one task. ``SlicedWindowGroups`` instead range-partitions the
rows into slices of similar size, runs the window within each slice, and propagates a small summary
between slices. ``WindowGroups`` implements the same interface with a standard window, and
``choose_window_strategy`` selects between the two by sampling the data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from worthbook.plans.workspace import checkpoint, shuffle_partitions

# Groups up to this size are never worth slicing. Set to zero to slice every window.
MIN_HOT_ROWS_SETTING = "spark.worthbook.minHotGroupRows"
_MIN_HOT_ROWS = 10_000
_SAMPLE_FRACTION = 0.01

Order = Sequence[Column | str]


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies limits of up to 1,000 before the shuffle, so a skewed group shuffles at most
    ``limit`` rows from each task.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= limit
    )


def first_per_group(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order, 1, "_place").drop("_place")


@dataclass(frozen=True)
class WindowGroups:
    """A window partitioned by ``keys`` and sorted by ``order``, for groups that fit in one task."""

    keys: Sequence[str]
    order: Order

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add a ``previous`` struct of the prior row's ``columns``, null on a group's first row."""
        return rows.withColumn("previous", F.lag(F.struct(*columns)).over(self._window))

    def with_following(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add a ``following`` struct of the next row's ``columns``, null on a group's last row."""
        return rows.withColumn(
            "following", F.lead(F.struct(*columns)).over(self._window)
        )

    def with_sums(self, rows: DataFrame, /, **terms: Column) -> DataFrame:
        """Add ``running_<name>`` and ``total_<name>`` for each term, which must not be null."""
        running_frame = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_frame = self._window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return rows.withColumns(
            {
                f"running_{name}": F.sum(term).over(running_frame)
                for name, term in terms.items()
            }
            | {
                f"total_{name}": F.sum(term).over(full_frame)
                for name, term in terms.items()
            }
        )


@dataclass(frozen=True)
class SlicedWindowGroups:
    """The ``WindowGroups`` interface for groups that may be too large for one task.

    With no keys, the whole table is one group. For lag and lead, ``order`` must contain plain
    column names; sums accept any sort order. Callers that check their running sums for overflow
    themselves can pass ``try_sum`` as ``add_up``.
    """

    keys: Sequence[str]
    order: Order
    add_up: Callable[[Column | str], Column] = F.sum

    def with_previous(self, rows: DataFrame, *columns: str) -> DataFrame:
        padded = self._lend_edge_rows(self._slice(rows), F.max_by, F.lead)
        return _drop_boundary_rows(self._within_slices.with_previous(padded, *columns))

    def with_following(self, rows: DataFrame, *columns: str) -> DataFrame:
        padded = self._lend_edge_rows(self._slice(rows), F.min_by, F.lag)
        return _drop_boundary_rows(self._within_slices.with_following(padded, *columns))

    def with_sums(self, rows: DataFrame, /, **terms: Column) -> DataFrame:
        schema = WindowGroups(self.keys, self.order).with_sums(rows, **terms).schema
        sliced = self._slice(rows)
        slice_keys = ["_slice", *self.keys]
        partial_sums = sliced.groupBy(*slice_keys).agg(
            *[self.add_up(term).alias(name) for name, term in terms.items()]
        )
        # A group has at most one row per slice here.
        slice_window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding_frame = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        offsets = partial_sums.select(
            *slice_keys,
            *[
                self.add_up(name).over(preceding_frame).alias(f"running_{name}")
                for name in terms
            ],
            *[
                self.add_up(name).over(full_frame).alias(f"total_{name}")
                for name in terms
            ],
        )
        # Within each slice, a group starts with an offset row holding its sums from earlier slices.
        increments = sliced.withColumns(
            {f"running_{name}": term for name, term in terms.items()}
        )
        window = (
            Window.partitionBy(*slice_keys)
            .orderBy(F.desc_nulls_last("_lent"), *self.order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        summed = _with_boundary_rows(increments, offsets).withColumns(
            {
                f"running_{name}": self.add_up(f"running_{name}").over(window)
                for name in terms
            }
            | {f"total_{name}": F.first(f"total_{name}").over(window) for name in terms}
        )
        return _drop_boundary_rows(summed).select(
            *[F.col(c.name).cast(c.dataType) for c in schema]
        )

    @property
    def _within_slices(self) -> WindowGroups:
        return WindowGroups(["_slice", *self.keys], [*self.order, "_origin"])

    def _slice(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows and record each partition id in ``_slice``.

        The source partition id breaks ties, so even a large run of duplicates is split. Range
        boundaries are sampled, so the checkpoint ensures that every consumer sees the same slices.
        """
        partitioned = rows.withColumn(
            "_origin", F.spark_partition_id()
        ).repartitionByRange(*self.keys, *self.order, "_origin")
        return checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))

    def _lend_edge_rows(
        self,
        sliced: DataFrame,
        agg_fn: Callable[..., Column],
        offset_fn: Callable[..., Column],
    ) -> DataFrame:
        """Copy one boundary row from each slice into the adjacent slice."""
        sort_key = F.struct(*self.keys, *self.order, "_origin")
        row = F.struct(*sliced.drop("_slice").columns)
        boundary_rows = sliced.groupBy("_slice").agg(agg_fn(row, sort_key).alias("row"))
        adjacent_slice = (
            offset_fn("_slice").over(Window.orderBy("_slice")).alias("_slice")
        )
        return _with_boundary_rows(
            sliced, boundary_rows.select("row.*", adjacent_slice)
        )


def _with_boundary_rows(sliced: DataFrame, boundary: DataFrame) -> DataFrame:
    """Union in the boundary rows with one partition per slice; hashed slice ids would collide."""
    padded = sliced.unionByName(
        boundary.withColumn("_lent", F.lit(True)), allowMissingColumns=True
    )
    return padded.repartitionById(shuffle_partitions(sliced.sparkSession), "_slice")


def _drop_boundary_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("_lent").isNull()).drop("_lent", "_slice", "_origin")


def choose_window_strategy(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> WindowGroups | SlicedWindowGroups:
    """Choose the cheaper safe window strategy for ``rows`` and any subset of them.

    Samples the keys to detect groups that would add more than 50% to an average task's workload.
    Both strategies give the same result, so sampling only affects performance.
    """
    min_hot_rows = int(
        rows.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(_MIN_HOT_ROWS))
    )
    if not min_hot_rows:
        return SlicedWindowGroups(keys, order)
    sample_counts = (
        rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    stats = sample_counts.agg(F.max("count"), F.sum("count")).first()
    max_size, total_rows = ((count or 0) / _SAMPLE_FRACTION for count in stats)
    is_skewed = max_size > max(
        min_hot_rows, total_rows / shuffle_partitions(rows.sparkSession) / 2
    )
    return SlicedWindowGroups(keys, order) if is_skewed else WindowGroups(keys, order)
