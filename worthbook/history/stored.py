"""Tables updated incrementally from the change log, at a cost that scales with the batch size.

Batches are numbered from 1. Each step reads the tables as they were before its batch and writes a
numbered version, so batches are idempotent and can be retried after a failure at any point.
A removed asset is kept as a tombstone row, so an out-of-order update cannot reinsert it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from worthbook.functions.money import MONEY, null_safe_add, in_range
from worthbook.history.changelog import (
    LOG_ORDER,
    latest_updates,
    live_assets,
    opening_register,
)
from worthbook.model import (
    ASSET_SCHEMA,
    RATED_CLASSES,
    REPORT_SCHEMA,
    UPDATE_SCHEMA,
    Book,
    Terms,
    schema,
)
from worthbook.operators.exposures import exposure_sums, class_column_name
from worthbook.operators.report import (
    REPORT_KEY,
    finish_report,
    join_client_listings,
    prepare_report_assets,
    prepare_report_quotes,
    valued_totals,
)
from worthbook.plans.ordered import first_per_group
from worthbook.plans.workspace import checkpoint, kept_on_disk, run_concurrently
from worthbook.sources.config import pin_terms
from worthbook.sources.keyed_table import KeyedTable, KeySet

_OWNER_GROUPS = 1 << 15
# Distinguishes updates from opening rows. Filter pushdown skips Parquet files with no matches.
_IS_UPDATE = "_version > 0 OR update_id IS NOT NULL"
# Track a count of non-null inputs per total, to tell an empty sum (null) from a zero sum.
_TERMS = {"basis": "basis_terms", "rated_basis": "rated_terms"}
_EXPOSURES = schema(
    **dict.fromkeys(["holdings", "stock_units", *_TERMS.values()], LongType()),
    **dict.fromkeys(
        [*_TERMS, *[class_column_name(name, "basis_days") for name in RATED_CLASSES]],
        MONEY,
    ),
)


class StoredAssets:
    """Asset table keyed by id. Rows with duplicate ids remain until an update replaces them all."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(spark, folder, UPDATE_SCHEMA, ["asset_id"])

    def create(self, assets: DataFrame) -> None:
        """Create the table from the rows with a non-null id, unless it already exists."""
        null_metadata = dict.fromkeys(
            ["update_id", "changed_at", "received_at"], F.lit(None)
        )
        opening_rows = assets.filter(F.isnotnull("asset_id")).withColumn(
            "removed", F.lit(False)
        )
        self._table.create(opening_rows.withColumns(null_metadata))

    def merge(self, version: int, batch: DataFrame) -> None:
        """Upsert or soft-delete the assets whose latest update is in ``batch``."""
        existing = self._known(version, KeySet.of(batch, "asset_id").loosely())
        self._table.change(version, _filter_newer_updates(existing, batch))

    def merge_and_follow(
        self, version: int, batch: DataFrame, on_changes: Callable[[DataFrame], None]
    ) -> None:
        """Merge a batch and concurrently pass the changed rows to ``on_changes``.

        The ``sign`` column is 1 for added rows and -1 for retracted rows.
        """
        batch_keys = KeySet.of(batch, "asset_id")
        updates = checkpoint(
            _filter_newer_updates(self._known(version, batch_keys.loosely()), batch)
        )
        # An asset's first update retracts its opening rows; later ones retract ``replaced``.
        first_update_keys = batch_keys.narrowed_to(
            updates.filter(F.isnull("replaced")).select("asset_id")
        )
        opening_rows = self._known(version, first_update_keys).filter(
            ~F.expr(_IS_UPDATE)
        )
        retracted = live_assets(opening_rows).unionByName(
            live_assets(updates.select("replaced.*"))
        )
        added = live_assets(updates).withColumn("sign", F.lit(1))
        run_concurrently(
            batch.sparkSession,
            lambda: self._table.change(version, updates),
            lambda: on_changes(
                added.unionByName(retracted.withColumn("sign", F.lit(-1)))
            ),
        )

    def has(self, version: int) -> bool:
        """Return whether batch ``version`` has been merged."""
        return self._table.has(version)

    def read(self) -> DataFrame:
        """Return the active assets with ``last_update_id``, which is null if never updated."""
        active = self._table.read().filter(~F.col("removed"))
        return active.select(
            *ASSET_SCHEMA.names, F.col("update_id").alias("last_update_id")
        )

    def _known(self, version: int, assets: KeySet) -> DataFrame:
        """Read all rows written for ``assets`` before ``version``, including superseded rows."""
        if not self._table.has(0):
            raise ValueError(f"{self._table.folder} holds no register to merge into")
        return self._table.written(before=version, only=assets)


def _filter_newer_updates(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return each asset's latest update in the batch, if it is newer than any stored update.

    The ``replaced`` struct holds the superseded update, or null if there was none.
    """
    latest_stored = first_per_group(
        existing.filter(_IS_UPDATE), ["asset_id"], [F.desc("_version")]
    )
    replaced_columns = [*ASSET_SCHEMA.names, "removed", *LOG_ORDER]
    replaced = latest_stored.select(
        "asset_id", F.struct(*replaced_columns).alias("replaced")
    )
    is_newer = F.struct(*LOG_ORDER) > F.struct(
        *[f"replaced.{name}" for name in LOG_ORDER]
    )
    # Both sides are already partitioned and sorted by asset, so the join needs no shuffle.
    return (
        latest_updates(batch.select(*UPDATE_SCHEMA.names))
        .join(replaced, "asset_id", "left")
        .filter(F.isnull("replaced.update_id") | is_newer)
    )


class StoredRegister(StoredAssets):
    """The asset register with one row per asset id."""

    def create(self, assets: DataFrame) -> None:
        """Create the table from the opening register, unless it already exists."""
        super().create(opening_register(assets))


class StoredReport:
    """Incrementally maintained client report for a fixed valuation date.

    Each row also stores its exposures. These are additive, so a batch only adds its new rows and
    subtracts the ones it replaces, without rescanning the client's other assets.
    """

    def __init__(self, book: Book, terms: Terms, folder: str) -> None:
        self._book = book
        self._terms = terms
        self._folder = folder
        self._spark = book.assets.sparkSession
        self._assets = StoredAssets(self._spark, f"{folder}/assets")
        table_schema = StructType([*REPORT_SCHEMA, *_EXPOSURES])
        self._table = KeyedTable(
            self._spark, f"{folder}/report", table_schema, REPORT_KEY
        )

    def create(self) -> None:
        """Write the initial register and its report, unless they already exist."""
        pin_terms(self._spark, self._folder, self._terms)
        investors, assets, _ = self._book

        def create_report() -> None:
            if not self._table.has(0):
                # Partial aggregates are far wider than asset rows, so shuffle before aggregating.
                # Rebalance on a hash of the id, not the id, so Spark can split a skewed client.
                rebalanced = assets.withColumn(
                    "owner", F.xxhash64("client_id") % _OWNER_GROUPS
                )
                rebalanced = rebalanced.hint("rebalance", "owner")
                exposures = self._exposures(rebalanced.withColumn("sign", F.lit(1)))
                self._table.create(
                    self._valued(
                        join_client_listings(exposures, investors[list(REPORT_KEY)])
                    )
                )

        run_concurrently(
            self._spark, lambda: self._assets.create(assets), create_report
        )

    def refresh(self, version: int, batch: DataFrame) -> None:
        """Revalue only the new and previous owners of the assets changed by ``batch``."""
        self.create()
        if not (self._table.has(version) and self._assets.has(version)):
            with kept_on_disk(batch):
                self._assets.merge_and_follow(
                    version, batch, partial(self._add, version)
                )

    def read(self) -> DataFrame:
        return self._table.read().select(*REPORT_SCHEMA.names)

    def _add(self, version: int, signed_assets: DataFrame) -> None:
        deltas = checkpoint(self._exposures(signed_assets))
        client_keys = KeySet.of(deltas, "client_id")
        changes = join_client_listings(
            deltas, client_keys.select(self._book.investors.select(*REPORT_KEY))
        )
        exposures = _apply_exposure_deltas(
            self._table.written(version, client_keys), changes
        )
        revalued = self._valued(in_range(exposures))
        self._table.change(version, revalued, deleted=F.col("holdings") == 0)

    def _exposures(self, signed_assets: DataFrame) -> DataFrame:
        basis_sign = F.when(F.isnotnull("basis_units"), F.col("sign"))
        rated_sign = F.when(F.col("asset").isin(*RATED_CLASSES), basis_sign)
        counts = F.sum(basis_sign).alias("basis_terms"), F.sum(rated_sign).alias(
            "rated_terms"
        )
        weighted = prepare_report_assets(
            signed_assets, self._book.stocks, self._terms.as_of
        )
        return weighted.groupBy("client_id").agg(*exposure_sums("sign"), *counts)

    def _valued(self, exposures: DataFrame) -> DataFrame:
        totals = {
            total: F.when(F.col(count) > 0, F.col(total))
            for total, count in _TERMS.items()
        }
        quotes = prepare_report_quotes(self._book.stocks)
        columns = exposures.columns
        return finish_report(
            valued_totals(exposures.withColumns(totals), quotes, self._terms, columns)
        )


def _apply_exposure_deltas(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Add each report row's delta to its latest stored exposures, using a single shuffle.

    Each key has a few stored versions and at most one delta, whose null version sorts first.
    """
    newest_first = Window.partitionBy(*REPORT_KEY).orderBy(
        F.desc_nulls_first("_version")
    )
    updates_existing = F.isnull("_version") & ~F.lead("_deleted").over(newest_first)
    totals = {
        name: null_safe_add(
            F.col(name), F.when(updates_existing, F.lead(name).over(newest_first))
        )
        for name in _EXPOSURES.names
    }
    return (
        existing.unionByName(changes, allowMissingColumns=True)
        .withColumns(totals | {"place": F.row_number().over(newest_first)})
        .filter("place = 1 AND _deleted IS NOT TRUE")
        .select(*changes.columns)
    )
