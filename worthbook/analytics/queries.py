"""Year-end analytics queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthbook.analytics import (
    ageing,
    composition,
    ranking,
    relations,
    returns,
    risk,
    sampling,
    scenarios,
    sketches,
    statements,
    totals,
)
from worthbook.model import LAST_QUARTER_START, YEAR_END, YEAR_START
from worthbook.plans.workspace import scratch_folder
from worthbook.sources.tables import (
    read_book,
    read_table,
    read_tables,
    materialize_table,
)

SAMPLE_SEED = 2024


def rate_scenario_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue every portfolio under each stored rate scenario."""
    configs = read_table(spark, data_dir, "rate_configs")
    return scenarios.rate_scenarios(read_book(spark, data_dir), configs, YEAR_END)


def stock_shock_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress test the book against stock price shocks and count clients who move into a loss."""
    return scenarios.stock_shocks(read_book(spark, data_dir), YEAR_END)


def rate_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sensitivity of each client's portfolio value to each rate and the stock price."""
    return scenarios.rate_sensitivity(read_book(spark, data_dir), YEAR_END)


def compound_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each client's straight-line valuation with a daily compounded valuation."""
    return scenarios.compound_valuation(read_book(spark, data_dir), YEAR_END)


def portfolio_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's maximum drawdown during the last quarter."""
    return risk.drawdowns(read_book(spark, data_dir), LAST_QUARTER_START, YEAR_END)


def portfolio_value_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's ten-day 95% VaR and expected shortfall from the year's prices."""
    return risk.value_at_risk(read_book(spark, data_dir), YEAR_START, YEAR_END)


def implied_daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's money-weighted daily growth factor."""
    return returns.implied_daily_returns(read_book(spark, data_dir), YEAR_END)


def class_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's asset class allocation and concentration."""
    return composition.class_allocation(read_book(spark, data_dir), YEAR_END)


def fluctuation_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each client's reported value change to asset classes."""
    return composition.fluctuation_attribution(read_book(spark, data_dir), YEAR_END)


def largest_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's top three holdings by value, with their portfolio weights."""
    return composition.largest_holdings(read_book(spark, data_dir), YEAR_END)


def client_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all client statement pages as JSON and return the page index."""
    pages = statements.statement_pages(read_book(spark, data_dir), YEAR_END)
    stored_pages = statements.write_statements(
        pages, scratch_folder(spark, "statements")
    )
    return statements.page_index(stored_pages)


def daily_book_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the book's total value by asset class for each day of the year."""
    return totals.daily_book_value(read_book(spark, data_dir), YEAR_START, YEAR_END)


def book_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the book by asset class and last valuation month, with all subtotals."""
    return totals.book_rollup(read_book(spark, data_dir), YEAR_END)


def news_day_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stock holding returns by the news on each holding's recorded date."""
    return totals.news_day_outcomes(read_book(spark, data_dir), YEAR_END.as_of)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 largest gains and the 100 largest losses."""
    return ranking.top_movers(read_book(spark, data_dir), YEAR_END)


def wealth_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all clients by current wealth, with the rank change caused by revaluation."""
    return ranking.wealth_ranking(read_book(spark, data_dir), YEAR_END)


def wealth_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top clients' wealth shares and the Gini coefficient, by asset class and overall."""
    return ranking.wealth_concentration(read_book(spark, data_dir), YEAR_END)


def fluctuation_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of clients' percentage changes in bins of five percentage points."""
    return ranking.fluctuation_histogram(read_book(spark, data_dir), YEAR_END)


def savings_interest_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's savings with interest at quoted rates, before and after inflation."""
    return ageing.savings_interest(
        *read_tables(spark, data_dir, "assets", "stocks"), YEAR_END
    )


def car_write_off_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when cars fully depreciate and how much negative values understate the book."""
    return ageing.car_write_offs(read_table(spark, data_dir, "assets"), YEAR_END)


def stale_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List clients with valuations more than 90 days old."""
    return ageing.stale_valuations(
        read_table(spark, data_dir, "assets"), YEAR_END.as_of
    )


def approx_distinct_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct holders by asset class and month."""
    return sketches.distinct_holders(read_table(spark, data_dir, "assets"))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of gain and loss per holding for each asset class."""
    return sketches.change_quantiles(read_book(spark, data_dir), YEAR_END)


def approx_heavy_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: clients who account for a large share of the asset rows."""
    return sketches.heavy_holders(read_table(spark, data_dir, "assets"))


def sampled_book_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the book's value by asset class from a materialized 5% sample of the holdings."""
    sample = sampling.sample_holdings(read_book(spark, data_dir), YEAR_END, SAMPLE_SEED)
    return sampling.estimate_book(
        materialize_table(sample, scratch_folder(spark, "sampled-holdings"))
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample assets for audit with probability proportional to their recorded value."""
    return sampling.audit_sample(read_table(spark, data_dir, "assets"))


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find related parties: groups of clients connected by asset transfers."""
    return relations.transfer_groups(
        *read_tables(spark, data_dir, "assets", "asset_updates")
    )


def duplicate_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group likely duplicate client ids, which would split one person's portfolio in the report."""
    return relations.duplicate_client_groups(read_table(spark, data_dir, "investors"))


def consolidated_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's totals, merging portfolios across their likely duplicate client ids."""
    book = read_book(spark, data_dir)
    duplicate_groups = relations.duplicate_client_groups(book.investors)
    return relations.consolidated_fluctuation(book, duplicate_groups, YEAR_END)
