"""Streaming totals. Map-side aggregation reduces a high-volume client to one row per task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType
from pyspark.sql.streaming import StreamingQuery

from worthbook.functions.money import (
    MONEY,
    to_report_amounts,
    in_range,
    or_zero,
    sum_amounts,
    to_double,
)
from worthbook.functions.valuation import asset_class
from worthbook.history.stored import StoredAssets
from worthbook.model import ASSET_SCHEMA, REPORT_SCHEMA, UPDATE_SCHEMA, Terms, schema
from worthbook.operators.report import (
    REPORT_KEY,
    finish_report,
    join_client_listings,
    report_exposures,
    prepare_report_quotes,
    valued_totals,
)
from worthbook.plans.workspace import checkpoint, kept_on_disk, run_concurrently
from worthbook.sources.config import pin_terms
from worthbook.sources.keyed_table import KeyedTable, KeySet
from worthbook.streaming.copies import UpdateDeduplicator
from worthbook.streaming.job import UpsertingJob

POSITION_KEY = ("client_id", "asset_class")
POSITION_SCHEMA = schema(
    client_id=LongType(),
    asset_class=StringType(),
    asset_rows=LongType(),
    recorded_value=MONEY,
)
ACTIVITY_KEY = ("activity_day", "asset_class")
ACTIVITY_SCHEMA = schema(
    activity_day=DateType(),
    asset_class=StringType(),
    updates=LongType(),
    removals=LongType(),
    late_updates=LongType(),
    appraised_value=MONEY,
)


class LiveReportJob(UpsertingJob):
    """The client report over arriving assets, with clients and quotes at rest.

    The stream's state is each owner's exposures, which stay the same size however much is owned.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        store: str,
        investors: DataFrame,
        stocks: DataFrame,
        terms: Terms,
    ) -> None:
        super().__init__(spark, landing, store)
        self._investors = investors
        self._stocks = stocks
        self._terms = terms
        self.table = KeyedTable(spark, self.table_folder, REPORT_SCHEMA, REPORT_KEY)

    def start(self, interval: str | None = None) -> StreamingQuery:
        pin_terms(self.spark, self.store, self._terms)
        return super().start(interval)

    def _stream(self) -> DataFrame:
        return report_exposures(
            self._landed(ASSET_SCHEMA), self._stocks, self._terms.as_of
        )

    def _apply(self, version: int, batch: DataFrame) -> None:
        clients = KeySet.of(batch, "client_id").select(
            self._investors.select(*REPORT_KEY)
        )
        client_exposures = join_client_listings(batch, clients)
        totals = valued_totals(
            client_exposures, prepare_report_quotes(self._stocks), self._terms
        )
        self.table.change(version, finish_report(totals))


class ClientPositionsJob(UpsertingJob):
    """Maintains the row count and recorded value per client and asset class.

    Positions start from a static asset register and are adjusted by streaming updates. An update
    retracts the rows it replaces, so only the affected positions are written.
    """

    def __init__(
        self, spark: SparkSession, landing: str, store: str, assets: DataFrame
    ) -> None:
        super().__init__(spark, landing, store)
        self._opening = assets
        self._assets = StoredAssets(spark, f"{store}/assets")
        self.table = KeyedTable(spark, self.table_folder, POSITION_SCHEMA, POSITION_KEY)

    def start(self, interval: str | None = None) -> StreamingQuery:
        run_concurrently(
            self.spark,
            lambda: self._assets.create(self._opening),
            lambda: self.table.create(
                _aggregate_positions(self._opening.withColumn("sign", F.lit(1)))
            ),
        )
        return super().start(interval)

    def read(self) -> DataFrame:
        return self.table.read().select(
            *POSITION_KEY, "asset_rows", *to_report_amounts("recorded_value")
        )

    def _stream(self) -> DataFrame:
        return self._landed(UPDATE_SCHEMA)

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply the batch without staging, as a stateless stream keeps adaptive query execution."""
        with kept_on_disk(batch):
            self._apply(batch_id + 1, batch)

    def _apply(self, version: int, batch: DataFrame) -> None:
        self._assets.merge_and_follow(version, batch, partial(self._add, version))

    def _add(self, version: int, signed_assets: DataFrame) -> None:
        deltas = checkpoint(
            _aggregate_positions(signed_assets).filter(
                "asset_rows != 0 OR recorded_value != 0"
            )
        )
        affected_keys = KeySet.of(deltas, *POSITION_KEY).loosely()
        updated_positions = _apply_deltas_to_latest(
            self.table.written(version, affected_keys), deltas, POSITION_KEY
        )
        self.table.change(version, updated_positions, deleted=F.col("asset_rows") == 0)


def _apply_deltas(
    stored_totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to the stored totals and return the updated totals for the affected keys."""
    sum_exprs = [F.sum(name).alias(name) for name in deltas.columns if name not in keys]
    combined = stored_totals.unionByName(
        deltas.withColumn("changed", F.lit(True)), allowMissingColumns=True
    )
    return in_range(
        combined.groupBy(*keys)
        .agg(*sum_exprs, F.max("changed").alias("changed"))
        .filter("changed")
    )


def _apply_deltas_to_latest(
    versioned_totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like ``_apply_deltas``, but also select each key's latest version in the same shuffle.

    A key has at most one delta and a few versions, so map-side aggregation would gain nothing.
    """
    is_delta = F.isnull("_version")

    def build_total_expr(name: str) -> Column:
        latest_value = F.max_by(F.when(~F.col("_deleted"), F.col(name)), "_version")
        return (or_zero(latest_value) + F.max(F.when(is_delta, F.col(name)))).alias(
            name
        )

    total_exprs = [
        build_total_expr(name) for name in deltas.columns if name not in keys
    ]
    combined = versioned_totals.unionByName(
        deltas, allowMissingColumns=True
    ).repartition(*keys)
    totals = combined.groupBy(*keys).agg(*total_exprs, F.max(is_delta).alias("changed"))
    return in_range(totals.filter("changed"))


def _aggregate_positions(signed_assets: DataFrame) -> DataFrame:
    return (
        signed_assets.filter(F.isnotnull("client_id"))
        .groupBy("client_id", asset_class(F.col("asset")).alias("asset_class"))
        .agg(
            F.sum("sign").alias("asset_rows"),
            sum_amounts("sign * market_value").alias("recorded_value"),
        )
    )


class DailyActivityJob(UpsertingJob):
    """Aggregates updates by event date and asset class, and counts those over 24 hours late."""

    def __init__(self, spark: SparkSession, landing: str, store: str) -> None:
        super().__init__(spark, landing, store)
        self._seen = UpdateDeduplicator(spark, f"{store}/seen")
        # The table's size is bounded by the number of days, so one bucket is enough.
        self.table = KeyedTable(
            spark, self.table_folder, ACTIVITY_SCHEMA, ACTIVITY_KEY, buckets=1
        )

    def read(self) -> DataFrame:
        return self.table.read().withColumn(
            "appraised_value", to_double("appraised_value")
        )

    def _stream(self) -> DataFrame:
        return self._landed(UPDATE_SCHEMA).select(
            "update_id",
            "changed_at",
            asset_class(F.col("asset")).alias("asset_class"),
            "removed",
            F.expr("received_at > changed_at + INTERVAL 24 HOURS AS is_late"),
            "market_value",
        )

    def _apply(self, version: int, batch: DataFrame) -> None:
        new_updates = self._seen.unseen(version, batch)
        deltas = new_updates.groupBy(
            F.col("day").alias("activity_day"), "asset_class"
        ).agg(
            F.count("*").alias("updates"),
            F.count_if("removed").alias("removals"),
            F.count_if("is_late").alias("late_updates"),
            sum_amounts("market_value", where="NOT removed").alias("appraised_value"),
        )
        daily_totals = _apply_deltas(
            self.table.read(before=version), deltas, ACTIVITY_KEY
        )
        run_concurrently(
            self.spark,
            lambda: self._seen.note(version, new_updates),
            lambda: self.table.change(version, daily_totals),
        )
