"""Scenario analysis: portfolio values under alternative rates and prices.

The assets table is scanned once. Scenarios are applied to each client's exposures, not to holdings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import (
    to_report_amounts,
    or_zero,
    sum_money,
    times,
    to_double,
)
from worthbook.functions.valuation import when_asset_class, factor_sign
from worthbook.model import CARS, PROPERTY, RATED_CLASSES, SAVINGS, STOCKS, Book, Terms
from worthbook.operators.exposures import (
    client_exposures,
    exposure_sums,
    class_column_name,
    value_and_change_columns,
    with_current_value,
)
from worthbook.operators.quotes import latest_price
from worthbook.operators.weights import (
    positive_basis,
    quote_days,
    sum_per_client,
    valued_assets,
)
from worthbook.plans.joins import join_skewed

SHOCK_PERCENTS = (-50, -30, -20, -10, 0, 10, 20)
SCENARIOS_PER_BATCH = 1_000


def rate_scenarios(
    book: Book,
    rate_configs: DataFrame,
    terms: Terms,
    per_pack: int = SCENARIOS_PER_BATCH,
) -> DataFrame:
    """Compute each client's totals under each rate config. Null rates fall back to ``terms``."""
    signed_rates = []
    current = or_zero("rated_basis") + F.col("stocks_value")
    for asset, (name, sign) in RATED_CLASSES.items():
        rate = sign * F.coalesce(name, F.lit(float(getattr(terms.rates, name))))
        signed_rates.append(_as_decimals(rate).alias(name))
        basis_days = class_column_name(asset, "basis_days")
        rate_struct = F.col(name)
        current += F.coalesce(
            times(basis_days, rate_struct["small"]),
            times(basis_days, rate_struct["large"]),
        )
    scenario = F.struct("config_name", *signed_rates)
    return (
        _explode_scenarios(
            client_exposures(book, terms), rate_configs, scenario, per_pack
        )
        .withColumn("current", current)
        .select("config_name", "client_id", *value_and_change_columns())
    )


def _as_decimals(rate: Column) -> Column:
    """Cast a rate to two decimal types, since no single type can represent all rates.

    The ``small`` field holds magnitudes below 1 and ``large`` covers the rest.
    """
    overflow_error = F.raise_error(
        "a daily rate of 1e21 or more cannot be applied exactly"
    )
    large = F.coalesce(rate.try_cast("decimal(37, 16)"), overflow_error)
    return F.struct(
        rate.try_cast("decimal(38, 38)").alias("small"), large.alias("large")
    )


def _explode_scenarios(
    df: DataFrame, configs: DataFrame, scenario: Column, per_pack: int
) -> DataFrame:
    """Repeat each row for every scenario by exploding an array within the row's partition.

    A single batch of up to ``per_pack`` scenarios is sent to the executors as a scalar subquery.
    Larger sets are split into batches and joined on the batch id.
    """
    num_batches = math.ceil(configs.count() / per_pack)
    if num_batches <= 1:
        batched_df = df.withColumn(
            "scenarios", configs.agg(F.collect_list(scenario)).scalar()
        )
    else:
        batch_id = F.pmod(F.hash("config_name"), F.lit(num_batches)).alias("pack")
        batched_df = join_skewed(
            df.withColumn(
                "pack", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1)))
            ),
            configs.groupBy(batch_id).agg(F.collect_list(scenario).alias("scenarios")),
            "pack",
        )
    return batched_df.select(*df.columns, F.inline("scenarios"))


def stock_shocks(
    book: Book, terms: Terms, percents: Sequence[int] = SHOCK_PERCENTS
) -> DataFrame:
    """Compute the book's value and the number of clients below basis for each stock price shock."""
    current = F.col("current")
    stocks_value = F.col("stocks_value")
    baseline_loss = F.col("basis") - current

    def evaluate_shock(percent: int) -> Column:
        shock = Decimal(percent) / 100
        loss = baseline_loss - times(stocks_value, shock)
        book_value = sum_money(current) + times(sum_money(stocks_value), shock)
        return F.struct(
            F.lit(percent).alias("shock_percent"),
            *to_report_amounts(book_value=book_value),
            F.count_if(loss > 0).alias("clients_in_loss"),
            F.count_if((loss > 0) & (baseline_loss <= 0)).alias("newly_in_loss"),
            *to_report_amounts(total_loss=sum_money(F.when(loss > 0, loss))),
        )

    outcomes = F.array(*map(evaluate_shock, percents)).alias("outcomes")
    return client_exposures(book, terms).agg(outcomes).select(F.inline("outcomes"))


def rate_sensitivity(
    book: Book,
    terms: Terms,
    rate_step: Decimal = Decimal("0.0001"),
    price_step: Decimal = Decimal("0.01"),
) -> DataFrame:
    """Compute each client's value change for a one-step rise in each rate or the stock price."""

    def compute_rate_effect(asset: str) -> Column:
        _, sign = RATED_CLASSES[asset]
        return times(class_column_name(asset, "basis_days"), sign * rate_step)

    return client_exposures(book, terms).select(
        "client_id",
        *to_report_amounts(
            current_market_value=F.col("current"),
            inflation_effect=compute_rate_effect(SAVINGS),
            depreciation_effect=compute_rate_effect(CARS),
            revaluation_effect=compute_rate_effect(PROPERTY),
            stock_effect=times("stocks_value", price_step),
        ),
    )


def compound_valuation(book: Book, terms: Terms) -> DataFrame:
    """Compare each client's linear valuation with daily compounding at the same rates.

    ``negative_holdings`` counts holdings with a positive basis and a negative linear value.
    """
    factors = {name: float(1 + rate) for name, rate in terms.rates.signed().items()}
    growth = F.pow(when_asset_class(F.col("asset"), factors), F.col("age_days"))
    positive_prices = quote_days(book.stocks, positive_basis)
    totals = sum_per_client(
        valued_assets(book, terms.as_of).join(positive_prices, "date_market_value"),
        book.investors,
        *exposure_sums(),
        or_zero(F.sum(F.col("rough_basis") * growth)).alias("compounded"),
        or_zero(F.sum(_count_turned_negative(book.stocks, terms))).alias(
            "negative_holdings"
        ),
    )
    compound_value = F.col("compounded") + to_double("stocks_value")
    return with_current_value(totals, book.stocks, terms).select(
        "client_id",
        to_double("current").alias("linear_value"),
        compound_value.alias("compound_value"),
        "negative_holdings",
    )


def _count_turned_negative(stocks: DataFrame, terms: Terms) -> Column:
    """Count a row's holdings with a positive basis and a negative value, by an exact sign check."""
    asset = F.col("asset")
    sign = factor_sign(asset, F.col("age_days"), terms.rates)
    is_linear_negative = (F.col("rough_basis") > 0) & (sign < 0)
    is_price_negative = (asset == STOCKS) & (latest_price(stocks, terms.as_of) < 0)
    return F.when(is_linear_negative, F.col("holdings")).when(
        is_price_negative, F.col("prices")
    )
