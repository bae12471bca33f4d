"""Deduplication of redelivered updates, no matter how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from worthbook.model import schema
from worthbook.plans.workspace import checkpoint
from worthbook.sources.keyed_table import KeyedTable, KeySet

_SEEN_UPDATES_SCHEMA = schema(day=DateType(), update_id=LongType())


class UpdateDeduplicator:
    """Tracks the IDs of all processed updates in a table rather than in executor state.

    Duplicates are identical in every column, so a batch only looks up the days on which its own
    updates were made. Duplicates within a batch are dropped map-side, before any shuffle.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, folder, _SEEN_UPDATES_SCHEMA, _SEEN_UPDATES_SCHEMA.names
        )

    def unseen(self, version: int, batch: DataFrame) -> DataFrame:
        """Return the distinct updates not recorded by an earlier version, with a ``day`` column."""
        batch_with_day = batch.withColumn("day", F.to_date("changed_at"))
        seen_ids = self._table.read(
            before=version, only=KeySet.of(batch_with_day, "day").roughly()
        )
        return checkpoint(
            batch_with_day.distinct().join(seen_ids, _SEEN_UPDATES_SCHEMA.names, "anti")
        )

    def note(self, version: int, new_updates: DataFrame) -> None:
        self._table.append(version, new_updates)
