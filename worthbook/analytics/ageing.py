"""Asset ageing reports. These use raw asset rows, with or without a matching quote."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worthbook.functions.dates import month_of
from worthbook.functions.money import to_report_amounts, sum_amounts, times
from worthbook.model import CARS, SAVINGS, STOCKS, Terms
from worthbook.operators.holdings import with_age
from worthbook.operators.quotes import forward_fill, max_per_date
from worthbook.plans.ordered import first_per_group

DAYS_PER_YEAR = 365
STALE_AFTER_DAYS = 90
AGE_BANDS = {
    "value_91_180": "age_days BETWEEN 91 AND 180",
    "value_181_365": "age_days BETWEEN 181 AND 365",
    "value_over_365": "age_days > 365",
}


def savings_interest(assets: DataFrame, stocks: DataFrame, terms: Terms) -> DataFrame:
    """Compute each client's nominal and inflation-adjusted savings balance.

    Quoted interest rates compound daily. The growth factor from each day to the valuation date is
    computed once per calendar day. No interest accrues before the first quoted rate.
    """
    daily_factor = 1 + F.col("interest_rate") / DAYS_PER_YEAR
    growth_factors = forward_fill(stocks, "interest_rate", terms.as_of).select(
        "day",
        F.product(daily_factor).over(Window.orderBy(F.desc("day"))).alias("growth"),
    )
    first_rate_date = (
        max_per_date(stocks, "interest_rate").agg(F.min("quote_date")).scalar()
    )
    accounts = (
        assets.filter(
            (F.col("asset") == SAVINGS) & (F.col("date_market_value") <= terms.as_of)
        )
        .filter(F.isnotnull("client_id") & F.isnotnull("market_value"))
        .withColumn(
            "day", F.greatest(F.date_add("date_market_value", 1), first_rate_date)
        )
    )
    balance = F.col("market_value") * F.coalesce("growth", F.lit(1.0))
    purchasing_power = 1 - float(terms.rates.inflation) * F.col("age_days")
    # Safe to broadcast: the lookup has only one row per calendar day.
    return (
        with_age(accounts.join(F.broadcast(growth_factors), "day", "left"), terms.as_of)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("accounts"),
            *to_report_amounts(deposited=sum_amounts("market_value")),
            F.sum(balance).alias("balance"),
            F.sum(balance * purchasing_power).alias("real_balance"),
        )
    )


def car_write_offs(assets: DataFrame, terms: Terms) -> DataFrame:
    """Aggregate cars with a positive market value by the month in which they depreciate to zero.

    ``floored_value`` is their total current value with each car floored at zero.
    """
    depreciation = terms.rates.depreciation
    if depreciation <= 0:
        raise ValueError(f"cars never reach zero at a depreciation of {depreciation}")
    useful_life_days = math.ceil(1 / depreciation)
    cars = assets.filter(
        (F.col("asset") == CARS)
        & (F.col("market_value") > 0)
        & F.isnotnull("date_market_value")
    )

    def sum_depreciated_value(condition: str | None = None) -> Column:
        value_loss = times(
            sum_amounts("market_value", condition, weight="age_days"), depreciation
        )
        return sum_amounts("market_value", condition) - value_loss

    return (
        with_age(cars, terms.as_of)
        .groupBy(
            month_of(F.date_add("date_market_value", useful_life_days)).alias(
                "zero_month"
            )
        )
        .agg(
            F.count("*").alias("cars"),
            F.count_distinct("client_id").alias("owners"),
            *to_report_amounts(
                market_value=sum_amounts("market_value"),
                current_market_value=sum_depreciated_value(),
                floored_value=sum_depreciated_value(f"age_days < {useful_life_days}"),
            ),
        )
    )


def stale_valuations(assets: DataFrame, as_of: date) -> DataFrame:
    """Return clients with assets due for reappraisal, with the stale values summed by age band.

    Assets are deduplicated to the latest row per id. Stocks are excluded because they are revalued
    from quotes.
    """
    appraisals = assets.filter(~F.col("asset").eqNullSafe(STOCKS)).dropna(
        subset=["asset_id", "client_id", "date_market_value"]
    )
    latest_first = [
        F.desc("date_market_value"),
        F.desc_nulls_last("market_value"),
        "client_id",
    ]
    value_by_age = {
        name: sum_amounts("market_value", condition)
        for name, condition in AGE_BANDS.items()
    }
    return (
        with_age(first_per_group(appraisals, ["asset_id"], latest_first), as_of)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("asset_count"),
            F.count_if(F.col("age_days") > STALE_AFTER_DAYS).alias("stale_count"),
            *to_report_amounts(**value_by_age),
            F.min(F.struct("date_market_value", "asset_id"))["asset_id"].alias(
                "oldest_asset_id"
            ),
            F.max("age_days").alias("oldest_days"),
        )
        .filter(F.col("stale_count") > 0)
    )
