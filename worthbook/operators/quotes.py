"""Daily price and rate lookups.

Quotes may be duplicated, conflicting, missing or null. An as-of lookup uses the latest non-null
value on or before the given day, taking the maximum if that date has several. Quotes are first
aggregated to one row per date, so result sizes are bounded by the number of calendar days.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worthbook.functions.money import float_to_double_sql, money_literal, to_money

# The quote price as a double, without float representation error.
PRICE = float_to_double_sql("stock_price")


def latest_quote(stocks: DataFrame, as_of: date) -> DataFrame:
    """Return the date and price of the latest quote as of ``as_of`` (at most one row)."""
    return (
        stocks.filter(F.col("stock_price").isNotNull() & (F.col("quote_date") <= as_of))
        .select("quote_date", "stock_price")
        .orderBy(F.desc("quote_date"), F.desc("stock_price"))
        .limit(1)
    )


def latest_price(stocks: DataFrame, as_of: date) -> Column:
    """Return the price as of ``as_of`` as a MONEY scalar subquery, null if there is none."""
    return latest_quote(stocks, as_of).select(to_money(PRICE)).scalar()


def max_per_date(stocks: DataFrame, column: str) -> DataFrame:
    """Return the maximum of ``column`` per ``quote_date``, skipping null dates and values."""
    non_null_quotes = stocks.filter(
        F.col("quote_date").isNotNull() & F.col(column).isNotNull()
    )
    return non_null_quotes.groupBy("quote_date").agg(F.max(column).alias(column))


def forward_fill(
    stocks: DataFrame, column: str, end_date: date | None = None
) -> DataFrame:
    """Forward-fill ``column`` to one row per ``day``, starting at its first non-null value.

    The series ends at ``end_date`` if given, otherwise at the last non-null value.
    """
    daily = max_per_date(stocks, column)
    last_day = F.col("quote_date")
    if end_date is not None:
        daily = daily.filter(F.col("quote_date") <= end_date)
        last_day = F.lit(end_date)
    # An unpartitioned window is safe here because there is only one row per date.
    next_date = F.lead("quote_date").over(Window.orderBy("quote_date"))
    intervals = daily.withColumn(
        "until", F.coalesce(F.date_sub(next_date, 1), last_day)
    )
    return intervals.select(
        F.explode(F.sequence("quote_date", "until")).alias("day"), column
    )


def with_prices_on(
    df: DataFrame, stocks: DataFrame, /, **date_cols: Column
) -> DataFrame:
    """Add a MONEY column per keyword with the price as of that date, null if there is none."""
    prices = F.broadcast(
        forward_fill(stocks, "stock_price").select("day", to_money(PRICE))
    )
    latest_date = max_per_date(stocks, "stock_price").agg(F.max("quote_date")).scalar()
    for name, day in date_cols.items():
        keyed_df = df.withColumn(
            "_day", F.when(day.isNotNull(), F.least(day, latest_date))
        )
        df = keyed_df.join(prices.toDF("_day", name), "_day", "left").drop("_day")
    return df


def price_history(
    stocks: DataFrame, start_date: date, end_date: date
) -> list[Decimal | None]:
    """Return the as-of price for each day in a date range. Collects at most one row per day."""
    if end_date < start_date:
        raise ValueError(
            f"the period ends on {end_date}, before its start on {start_date}"
        )
    price_by_date = dict(
        max_per_date(stocks.filter(F.col("quote_date") <= end_date), "stock_price")
        .groupBy(F.greatest("quote_date", F.lit(start_date)))
        .agg(F.max_by(F.expr(PRICE), "quote_date"))
        .collect()
    )
    prices, price = [], None
    for offset in range((end_date - start_date).days + 1):
        price = price_by_date.get(start_date + timedelta(offset), price)
        prices.append(None if price is None else Decimal(repr(price)))
    return prices


def price_array(prices: Iterable[Decimal | None]) -> Column:
    """Build a MONEY array literal for looking up daily prices without a join."""
    return F.expr(f"array({', '.join(map(money_literal, prices))})")
