"""Value jump alerts and review sessions for notifications, revised when late updates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType, TimestampNTZType

from worthbook.functions.money import times, to_money
from worthbook.history.changelog import with_previous_update
from worthbook.model import UPDATE_SCHEMA, schema
from worthbook.plans.workspace import run_concurrently
from worthbook.sources.keyed_table import KeyedTable, KeySet
from worthbook.streaming.copies import UpdateDeduplicator
from worthbook.streaming.job import UpsertingJob

JUMP_PERCENT = 25
SESSION_GAP = "30 minutes"

APPRAISAL_KEY = ("asset_id", "update_id")
APPRAISAL_SCHEMA = schema(
    update_id=LongType(),
    asset_id=LongType(),
    client_id=LongType(),
    changed_at=TimestampNTZType(),
    market_value=DoubleType(),
)
ALERT_SCHEMA = StructType(
    [
        *APPRAISAL_SCHEMA,
        *schema(previous_update_id=LongType(), previous_value=DoubleType()),
    ]
)
SESSION_KEY = ("client_id", "session_start")
SESSION_SCHEMA = schema(
    client_id=LongType(),
    session_start=TimestampNTZType(),
    session_end=TimestampNTZType(),
    updates=LongType(),
    removals=LongType(),
)


def detect_value_jumps(
    appraisals: DataFrame, threshold_pct: int = JUMP_PERCENT
) -> DataFrame:
    """Return appraisals that change an asset's previous value by over ``threshold_pct`` percent."""
    approx_change_pct = 100 * F.abs(
        F.try_divide("market_value", "previous.market_value") - 1
    )
    value = to_money("market_value")
    previous_value = to_money("previous.market_value")
    # Exact arithmetic is only needed for changes close to the threshold.
    is_jump = F.when(
        F.abs(approx_change_pct - threshold_pct) > 1e-9,
        approx_change_pct > threshold_pct,
    ).otherwise(
        times(F.abs(value - previous_value), 100) > times(previous_value, threshold_pct)
    )
    return (
        with_previous_update(appraisals, "market_value")
        .filter(is_jump)
        .selectExpr(
            *APPRAISAL_SCHEMA.names,
            "previous.update_id AS previous_update_id",
            "previous.market_value AS previous_value",
        )
    )


class ValueJumpAlertsJob(UpsertingJob):
    """Maintains a table of alerts for jumps in an asset's value.

    A late update may fall between any two earlier ones, so all appraisals are retained in a table
    rather than in executor memory. Each batch recomputes the alerts for the assets it affects.
    """

    def __init__(self, spark: SparkSession, landing: str, store: str) -> None:
        super().__init__(spark, landing, store)
        self._appraisals = KeyedTable(
            spark, f"{store}/appraisals", APPRAISAL_SCHEMA, APPRAISAL_KEY
        )
        self.table = KeyedTable(spark, self.table_folder, ALERT_SCHEMA, APPRAISAL_KEY)

    def _stream(self) -> DataFrame:
        appraisals = self._landed(UPDATE_SCHEMA).filter(
            "NOT removed AND market_value > 0"
        )
        return appraisals.select(*APPRAISAL_SCHEMA.names)

    def _apply(self, version: int, batch: DataFrame) -> None:
        affected_keys = KeySet.of(batch, "asset_id")
        alerts = detect_value_jumps(
            self._appraisals.read(before=version, only=affected_keys).unionByName(batch)
        )
        run_concurrently(
            self.spark,
            lambda: self._appraisals.append(version, batch.distinct()),
            lambda: self.table.replace(
                version, self.table.read(version, affected_keys), alerts
            ),
        )


def preaggregate_sessions(updates: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Aggregate each client's updates into partial sessions, in tumbling windows of length ``gap``.

    Updates in the same window always belong to the same session. Pre-aggregating bounds a client's
    row count by the number of windows, however many updates the client has.
    """
    windowed_updates = updates.groupBy("client_id", F.window("changed_at", gap))
    return windowed_updates.agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        F.count("*").alias("updates"),
        F.count_if("removed").alias("removals"),
    ).drop("window")


def merge_sessions(sessions: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Merge each client's sessions that overlap or are at most ``gap`` apart."""
    client_window = Window.partitionBy("client_id").orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap",
            F.col("session_start") > max_prior_end + F.expr(f"INTERVAL {gap}"),
        )
        .withColumn("session", F.count_if("after_gap").over(client_window))
        .groupBy("client_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("updates").alias("updates"),
            F.sum("removals").alias("removals"),
        )
        .drop("session")
    )


class ReviewSessionsJob(UpsertingJob):
    """Sessionizes each client's updates so that one notification can cover a whole session."""

    def __init__(self, spark: SparkSession, landing: str, store: str) -> None:
        super().__init__(spark, landing, store)
        self._seen = UpdateDeduplicator(spark, f"{store}/seen")
        self.table = KeyedTable(spark, self.table_folder, SESSION_SCHEMA, SESSION_KEY)

    def _stream(self) -> DataFrame:
        return (
            self._landed(UPDATE_SCHEMA)
            .filter(F.isnotnull("client_id"))
            .select("update_id", "client_id", "changed_at", "removed")
        )

    def _apply(self, version: int, batch: DataFrame) -> None:
        new_updates = self._seen.unseen(version, batch)
        stored_sessions = self.table.read(
            before=version, only=KeySet.of(new_updates, "client_id")
        )
        run_concurrently(
            self.spark,
            lambda: self._seen.note(version, new_updates),
            lambda: self.table.replace(
                version,
                stored_sessions,
                merge_sessions(
                    stored_sessions.unionByName(preaggregate_sessions(new_updates))
                ),
            ),
        )
