"""Queries that write synthetic files sized to match a real book and read them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthbook.generators import files
from worthbook.jobs.valuation import InputFiles, run_valuation
from worthbook.model import YEAR_END
from worthbook.plans.workspace import scratch_folder
from worthbook.sources import csv_files, json_files
from worthbook.sources.csv_files import ASSET_FILES, INVESTOR_FILES, REPORT_FILES
from worthbook.sources.tables import read_book, read_table

SEED = 2024


def generate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many clients as the source table has, recombining its names and surnames."""
    output_dir = scratch_folder(spark, "generated-clients")
    _write_clients_like(read_table(spark, data_dir, "investors"), output_dir)
    return csv_files.read_written_csv(spark, output_dir, INVESTOR_FILES)


def generate_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate as many days of quotes as the source table has, ending at year end."""
    output_dir = scratch_folder(spark, "generated-quotes")
    _write_quotes_like(read_table(spark, data_dir, "stocks"), output_dir)
    return json_files.parse_raw_quotes(
        json_files.read_documents(spark, output_dir)
    ).select(
        F.col("quote_date").cast("date"),
        F.col("stock_price").cast("long"),
        "news",
        "interest_rate",
    )


def generate_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate assets, taking the number of rows, owners and days from the source book."""
    investors, assets, stocks = read_book(spark, data_dir)
    output_dir = scratch_folder(spark, "generated-assets")
    files.write_asset_files(
        investors, stocks, assets.count(), YEAR_END.as_of, SEED, output_dir
    )
    return csv_files.read_written_csv(spark, output_dir, ASSET_FILES)


def generate_and_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: generate all three inputs at the source book's size, then value them."""
    investors, assets, stocks = read_book(spark, data_dir)
    output_dir = scratch_folder(spark, "generated-book")
    inputs = InputFiles.within(output_dir, multiline_names=True)
    report_dir = f"{output_dir}/report"
    _write_clients_like(investors, inputs.clients)
    _write_quotes_like(stocks, inputs.stocks)
    files.write_asset_files(
        inputs.read_clients(spark),
        json_files.read_quotes(spark, inputs.stocks),
        assets.count(),
        YEAR_END.as_of,
        SEED,
        inputs.assets,
    )
    run_valuation(spark, inputs, report_dir, YEAR_END.as_of)
    return csv_files.read_written_csv(spark, report_dir, REPORT_FILES)


def _write_clients_like(investors: DataFrame, output_dir: str) -> None:
    count = _distinct_count(investors, "client_id")
    names = investors.select("name")
    surnames = investors.select("surname")
    files.write_client_files(names, surnames, count, SEED, output_dir)


def _write_quotes_like(stocks: DataFrame, output_dir: str) -> None:
    days = _distinct_count(stocks, "quote_date")
    files.write_quote_files(stocks.sparkSession, days, YEAR_END.as_of, SEED, output_dir)


def _distinct_count(df: DataFrame, column: str) -> int:
    return df.agg(F.count_distinct(column)).first()[0]
