"""Year-end valuation queries over a data directory, with intermediate steps for tracing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthbook.model import CARS, PROPERTY, SAVINGS, STOCKS, YEAR_END
from worthbook.operators import holdings, quotes, report
from worthbook.sources.tables import read_book, read_table, read_tables


def portfolio_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's cost basis, current value, and absolute and percentage change."""
    return report.client_report(read_book(spark, data_dir), YEAR_END)


def join_client_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join assets to investors to add the owner's name."""
    return holdings.with_owner(*read_tables(spark, data_dir, "assets", "investors"))


def join_valuation_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner-join client assets to quotes on the asset's valuation date."""
    stocks = read_table(spark, data_dir, "stocks")
    return holdings.with_quote(join_client_assets(spark, data_dir), stocks)


def project_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with only the columns needed for valuation."""
    return holdings.holdings(read_book(spark, data_dir))


def cost_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with their cost basis: the quote for stocks, otherwise the recorded value."""
    return holdings.with_basis(project_holdings(spark, data_dir))


def holding_age_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdings with the number of days since their last valuation."""
    return holdings.with_age(project_holdings(spark, data_dir), YEAR_END.as_of)


def latest_stock_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote as of year end, used to value stock holdings."""
    return quotes.latest_quote(read_table(spark, data_dir, "stocks"), YEAR_END.as_of)


def revalue_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue each holding by asset class, giving the row-level detail for the client totals."""
    return holdings.revalued_holdings(read_book(spark, data_dir), YEAR_END)


def value_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock holdings marked to the latest price."""
    return revalue_holdings(spark, data_dir).filter(F.col("asset") == STOCKS)


def value_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return savings holdings adjusted for inflation."""
    return revalue_holdings(spark, data_dir).filter(F.col("asset") == SAVINGS)


def value_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return car holdings after straight-line depreciation."""
    return revalue_holdings(spark, data_dir).filter(F.col("asset") == CARS)


def value_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return property holdings after straight-line appreciation."""
    return revalue_holdings(spark, data_dir).filter(F.col("asset") == PROPERTY)


def client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's total cost basis and current value before rounding."""
    return report.shown(_load_client_totals(spark, data_dir))


def round_current_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's totals rounded to cents."""
    return report.shown(
        report.with_rounded_totals(_load_client_totals(spark, data_dir))
    )


def absolute_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's gain or loss as an amount."""
    measure = "absolute_assets_value_fluctuation"
    return portfolio_fluctuation(spark, data_dir).select(*report.REPORT_KEY, measure)


def percentage_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's gain or loss as a percentage of the cost basis."""
    measure = "percentage_assets_value_fluctuation"
    return portfolio_fluctuation(spark, data_dir).select(*report.REPORT_KEY, measure)


def _load_client_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.client_totals(read_book(spark, data_dir), YEAR_END)
