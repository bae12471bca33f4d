"""Queries that replay stored tables through the streaming jobs and return the final output.

The input is split into several batches, and the job is stopped and resumed between them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthbook.history.changelog import split_by_day
from worthbook.model import YEAR_END
from worthbook.plans.workspace import scratch_folder
from worthbook.sources import archive
from worthbook.sources.csv_files import ASSET_FILES
from worthbook.sources.tables import read_book, read_table, read_tables
from worthbook.streaming.intake import AssetFileIngestionJob, QuoteMatchJob
from worthbook.streaming.job import StreamJob
from worthbook.streaming.notices import ReviewSessionsJob, ValueJumpAlertsJob
from worthbook.streaming.totals import (
    ClientPositionsJob,
    DailyActivityJob,
    LiveReportJob,
)

NUM_REPLAY_BATCHES = 3


def stream_portfolio_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the year-end report incrementally as assets arrive."""
    investors, assets, stocks = read_book(spark, data_dir)
    job = LiveReportJob(spark, *_create_job_folders(spark), investors, stocks, YEAR_END)
    return _replay(job, assets, "date_market_value")


def stream_client_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate by client and asset class, retracting replaced, transferred and removed assets."""
    job = ClientPositionsJob(
        spark, *_create_job_folders(spark), read_table(spark, data_dir, "assets")
    )
    return _replay_updates(job, data_dir)


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate asset updates by day and asset class, revising totals as late updates arrive."""
    return _replay_updates(
        DailyActivityJob(spark, *_create_job_folders(spark)), data_dir
    )


def stream_value_jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updates that change an asset's value by more than 25%."""
    return _replay_updates(
        ValueJumpAlertsJob(spark, *_create_job_folders(spark)), data_dir
    )


def stream_review_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's updates, starting a new session after a gap of over 30 minutes."""
    return _replay_updates(
        ReviewSessionsJob(spark, *_create_job_folders(spark)), data_dir
    )


def stream_asset_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived asset files in two batches and return their control totals."""
    lines = read_table(spark, data_dir, "asset_lines")
    job = AssetFileIngestionJob(
        spark, *_create_job_folders(spark), archive.restored_file_name()
    )
    in_first_batch = F.hash("file_name") < 0
    for batch_filter in (in_first_batch, ~in_first_batch):
        archive.restore_csv_files(lines.filter(batch_filter), job.landing, ASSET_FILES)
        job.catch_up()
    return job.control_totals()


def stream_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stock holdings to their basis. Quotes arrive newest first, so both sides must buffer."""
    assets, stocks = read_tables(spark, data_dir, "assets", "stocks")
    job = QuoteMatchJob(
        spark, *_create_job_folders(spark), scratch_folder(spark, "landing")
    )
    for holdings, quotes in zip(
        split_by_day(assets, "date_market_value", NUM_REPLAY_BATCHES),
        reversed(split_by_day(stocks, "quote_date", NUM_REPLAY_BATCHES)),
    ):
        holdings.write.mode("append").parquet(job.landing)
        quotes.write.mode("append").parquet(job.quote_landing)
        job.catch_up()
    return job.read()


def _create_job_folders(spark: SparkSession) -> tuple[str, str]:
    return scratch_folder(spark, "landing"), scratch_folder(spark, "store")


def _replay_updates(job: StreamJob, data_dir: str) -> DataFrame:
    return _replay(job, read_table(job.spark, data_dir, "asset_updates"), "received_at")


def _replay(job: StreamJob, df: DataFrame, arrival_col: str) -> DataFrame:
    for batch in split_by_day(df, arrival_col, NUM_REPLAY_BATCHES):
        batch.write.mode("append").parquet(job.landing)
        job.catch_up()
    return job.read()
