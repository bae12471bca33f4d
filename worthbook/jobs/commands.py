"""CLI command handlers. Docstrings serve as help text, and a truthy return value means failure."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthbook.catalog import discover_queries
from worthbook.generators import datasets, files
from worthbook.history.changelog import appraisal_pairs
from worthbook.history.stored import StoredRegister, StoredReport
from worthbook.jobs.backfill import ReportHistory, month_ends
from worthbook.jobs.session import locate_file
from worthbook.jobs.valuation import InputFiles, run_valuation
from worthbook.learning.appraisals import to_rates, fit_class_rates
from worthbook.model import REPORT_SCHEMA, UPDATE_SCHEMA, Rates, Terms
from worthbook.operators.report import client_report
from worthbook.plans.workspace import checkpoint
from worthbook.quality.quarantine import quarantine_asset_lines
from worthbook.quality.regression import compare_with_stored
from worthbook.sources import csv_files, json_files
from worthbook.sources.config import read_rates, write_rates
from worthbook.sources.tables import (
    read_book,
    read_table,
    read_tables,
    materialize_table,
    table_path,
)
from worthbook.streaming.intake import AssetFileIngestionJob, QuoteMatchJob
from worthbook.streaming.job import StreamJob
from worthbook.streaming.notices import ReviewSessionsJob, ValueJumpAlertsJob
from worthbook.streaming.totals import (
    ClientPositionsJob,
    DailyActivityJob,
    LiveReportJob,
)


def value(spark: SparkSession, args: Namespace) -> None:
    """Value the input files and write the client report as CSV."""
    config_path = locate_file(args.config) if args.config else None
    run_valuation(
        spark, _resolve_input_files(args), args.output, args.as_of, config_path
    )


def check_report(spark: SparkSession, args: Namespace) -> bool:
    """Value the input files and compare with an earlier report; fails if any row differs."""
    report = client_report(_resolve_input_files(args).read(spark), _terms(spark, args))
    comparison = compare_with_stored(report, args.expected, REPORT_SCHEMA)
    if not comparison.passed:
        comparison.differences.show(truncate=False)
    return not comparison.passed


def generate_clients(spark: SparkSession, args: Namespace) -> None:
    """Write client files in which no full name comes twice."""
    names = _load_vocabulary(spark, args.names, datasets.NAMES)
    surnames = _load_vocabulary(spark, args.surnames, datasets.SURNAMES)
    files.write_client_files(names, surnames, args.count, args.seed, args.output)


def generate_stocks(spark: SparkSession, args: Namespace) -> None:
    """Write quote files for the days that end on the valuation day."""
    files.write_quote_files(
        spark, args.count, args.as_of, args.seed, args.output, args.news
    )


def generate_assets(spark: SparkSession, args: Namespace) -> None:
    """Write asset files whose owners and dates fit the existing client and quote files."""
    inputs = _resolve_input_files(args)
    clients = inputs.read_clients(spark)
    quotes = json_files.read_quotes(spark, inputs.stocks)
    files.write_asset_files(
        clients, quotes, args.count, args.as_of, args.seed, args.output, args.classes
    )


def load(spark: SparkSession, args: Namespace) -> None:
    """Store the input files as the typed tables investors, assets and stocks."""
    for name, df in _resolve_input_files(args).read(spark)._asdict().items():
        materialize_table(df, table_path(args.tables, name))


def export(spark: SparkSession, args: Namespace) -> None:
    """Write the three tables as input files."""
    book = read_book(spark, args.tables)
    folders = InputFiles.within(args.output)
    csv_files.write_csv(book.investors, folders.clients, csv_files.INVESTOR_FILES)
    csv_files.write_csv(book.assets, folders.assets, csv_files.ASSET_FILES)
    json_files.write_quotes(book.stocks, folders.stocks)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Split the asset files into the tables accepted and rejected."""
    lines = csv_files.read_numbered_lines(spark, _resolve_input_files(args).assets)
    quarantine_asset_lines(lines, f"{args.output}/accepted", f"{args.output}/rejected")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Store the month-end reports of a year that are still missing."""
    book = read_book(spark, args.tables)
    days = month_ends(args.year)
    ReportHistory(spark, args.output).backfill(book, days, _load_rates(spark, args))


def rebuild_day(spark: SparkSession, args: Namespace) -> None:
    """Replace one day of the stored reports."""
    book = read_book(spark, args.tables)
    ReportHistory(spark, args.output).rebuild(
        book, [args.as_of], _load_rates(spark, args)
    )


def merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge a numbered batch of updates into the stored register, creating it if need be."""
    register = StoredRegister(spark, args.store)
    register.create(read_table(spark, args.tables, "assets"))
    register.merge(args.number, spark.read.schema(UPDATE_SCHEMA).parquet(args.batch))


def refresh_report(spark: SparkSession, args: Namespace) -> None:
    """Apply a numbered batch of updates to the stored report, creating it if need be."""
    report = StoredReport(
        read_book(spark, args.tables), _terms(spark, args), args.store
    )
    report.refresh(args.number, spark.read.schema(UPDATE_SCHEMA).parquet(args.batch))


def fit_rates(spark: SparkSession, args: Namespace) -> None:
    """Learn the daily rates from the change log and write them as a config file."""
    pairs = checkpoint(appraisal_pairs(read_table(spark, args.tables, "asset_updates")))
    write_rates(spark, to_rates(fit_class_rates(pairs), Rates()), args.output)


def stream_intake(spark: SparkSession, args: Namespace) -> None:
    """Load asset CSV files as they land."""
    _run_streaming_job(AssetFileIngestionJob(spark, args.landing, args.store), args)


def stream_quote_match(spark: SparkSession, args: Namespace) -> None:
    """Match arriving stock holdings with arriving quotes."""
    _run_streaming_job(
        QuoteMatchJob(spark, args.landing, args.store, args.quote_landing), args
    )


def stream_report(spark: SparkSession, args: Namespace) -> None:
    """Keep the client report current as assets land."""
    investors, stocks = read_tables(spark, args.tables, "investors", "stocks")
    terms = _terms(spark, args)
    _run_streaming_job(
        LiveReportJob(spark, args.landing, args.store, investors, stocks, terms), args
    )


def stream_positions(spark: SparkSession, args: Namespace) -> None:
    """Keep totals per client and class current as updates land."""
    assets = read_table(spark, args.tables, "assets")
    _run_streaming_job(
        ClientPositionsJob(spark, args.landing, args.store, assets), args
    )


def stream_activity(spark: SparkSession, args: Namespace) -> None:
    """Count updates per day and class as they land."""
    _run_streaming_job(DailyActivityJob(spark, args.landing, args.store), args)


def stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise and revise alerts on jumps in value as updates land."""
    _run_streaming_job(ValueJumpAlertsJob(spark, args.landing, args.store), args)


def stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Group updates into review sessions as they land."""
    _run_streaming_job(ReviewSessionsJob(spark, args.landing, args.store), args)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables and store its result as Parquet."""
    materialize_table(discover_queries()[args.name](spark, args.tables), args.output)


def _resolve_input_files(args: Namespace) -> InputFiles:
    paths = [
        f"{args.input}/{name}" for name in (args.clients, args.assets, args.stocks)
    ]
    return InputFiles(*paths, multiline_names=args.multiline_names)


def _load_rates(spark: SparkSession, args: Namespace) -> Rates:
    return read_rates(spark, locate_file(args.config)) if args.config else Rates()


def _terms(spark: SparkSession, args: Namespace) -> Terms:
    return Terms(args.as_of, _load_rates(spark, args))


def _load_vocabulary(
    spark: SparkSession, path: str | None, default: Sequence[str]
) -> DataFrame:
    return spark.read.text(path) if path else spark.tvf.explode(F.lit(list(default)))


def _run_streaming_job(job: StreamJob, args: Namespace) -> None:
    job.start(args.every).awaitTermination()
