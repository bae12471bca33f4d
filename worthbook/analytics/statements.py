"""Paginated client statements that list every valued holding, with running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import to_report_amounts, in_range, sum_money
from worthbook.model import Book, Terms
from worthbook.operators.holdings import valued_holdings
from worthbook.plans.ordered import SlicedWindowGroups
from worthbook.sources.storage import get_overwrite_writer

PAGE_SIZE = 100
PAGE_HEADER_COLUMNS = ("client_id", "page_no", "page_count")


def statement_pages(book: Book, terms: Terms, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one row per client and page, with ``holdings`` sorted by asset id and value.

    No collected array exceeds one page, so a client's statement can be spread across many tasks.
    """
    value = F.col("current")
    holdings = valued_holdings(book, terms).select(
        "client_id", "asset_id", "asset", "date_market_value", "market_value", value
    )
    sort_keys = [
        F.asc_nulls_last("asset_id"),
        value,
        "asset",
        "date_market_value",
        "market_value",
    ]
    line_item = F.struct(
        F.col("running_lines").alias("line_no"),
        "asset_id",
        "asset",
        "date_market_value",
        F.col("market_value").alias("basis"),
        *to_report_amounts(current_value=value),
    )

    def to_page_no(line_no_col: str) -> Column:
        return F.ceil(F.col(line_no_col) / page_size).cast("int")

    running_total = F.max_by("running_value", "running_lines")
    return (
        SlicedWindowGroups(["client_id"], sort_keys, add_up=F.try_sum)
        .with_sums(holdings, lines=F.lit(1), value=value)
        .transform(in_range)
        .withColumns(
            {
                "page_no": to_page_no("running_lines"),
                "page_count": to_page_no("total_lines"),
            }
        )
        .groupBy(*PAGE_HEADER_COLUMNS)
        .agg(
            *to_report_amounts(
                page_value=sum_money(value), running_value=running_total
            ),
            F.sort_array(F.collect_list(line_item)).alias("holdings"),
        )
    )


def write_statements(pages: DataFrame, output_dir: str) -> DataFrame:
    """Write the pages as JSON Lines, one page per line, and read them back."""
    get_overwrite_writer(pages, output_dir).json(output_dir, ignoreNullFields=False)
    return pages.sparkSession.read.json(output_dir, pages.schema)


def page_index(pages: DataFrame) -> DataFrame:
    """Return the asset ids and totals for each page."""
    asset_ids = F.col("holdings.asset_id").alias("asset_ids")
    return pages.select(*PAGE_HEADER_COLUMNS, asset_ids, "page_value", "running_value")
