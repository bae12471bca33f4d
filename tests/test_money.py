"""Tests that money arithmetic matches Decimal for typical, high-precision and large amounts."""

from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import row_multiset, settings, make_book, table, update
from worthbook import Rates, Terms, client_report, revalued_holdings
from worthbook.analytics import returns
from worthbook.analytics.composition import largest_holdings
from worthbook.analytics.scenarios import rate_scenarios
from worthbook.analytics.statements import statement_pages
from worthbook.analytics.totals import daily_book_value, news_day_outcomes
from worthbook.functions.money import (
    float_to_double_sql,
    sum_amounts,
    to_cents,
    to_double,
    to_money,
)
from worthbook.model import RATE_CONFIG_SCHEMA, UPDATE_SCHEMA
from worthbook.streaming.notices import detect_value_jumps

TODAY = date(2024, 12, 31)
EARLIER = TODAY - timedelta(10)
LAST_YEAR = TODAY - timedelta(365)


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(request, spark):
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def generate_mixed_magnitude_amounts():
    rng = Random(0)
    amounts = [
        0.0,
        1.005,
        -1.005,
        2.675,
        0.00004,
        -0.00005,
        1e14,
        10_000_000_000_000.01,
        100 / 3,
    ]
    return amounts + [
        round(rng.uniform(-1, 1) * 10 ** (n % 15), n % 11) for n in range(3000)
    ]


def make_single_asset_client_book(
    spark, assets, prices=((TODAY, 1), (EARLIER, 1), (LAST_YEAR, 1))
):
    """Build a book with one client per asset."""
    rows = [
        (asset_id, asset_id, *asset) for asset_id, asset in enumerate(assets, start=1)
    ]
    return make_book(spark, [(row[0], None, None) for row in rows], rows, prices)


def test_conversions_preserve_decimal_digits(spark):
    df = table(
        spark,
        "amount double",
        [(amount,) for amount in generate_mixed_magnitude_amounts()],
    )
    money_col = to_money("amount")
    converted_df = df.select(
        "amount", to_cents("amount"), money_col, to_double(money_col)
    )
    for amount, cents, scaled_amount, round_tripped in converted_df.collect():
        assert cents == float(
            Decimal(repr(amount)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        assert (
            scaled_amount == Decimal(repr(amount)).scaleb(10)
            and round_tripped == amount
        )


def test_float_to_double_uses_shortest_decimal_representation(spark):
    rng = Random(2)
    prices = [19.99, 10.125, 0.0039, 0.0, -1300.0, 131072.1, 3e38]
    prices += [round(rng.random() * 10 ** (n % 7), n % 5) for n in range(1000)]
    df = table(spark, "price float", [(price,) for price in prices])
    for price, converted in df.selectExpr(
        "price", float_to_double_sql("price")
    ).collect():
        shortest = float(str(np.float32(price)))
        assert np.float32(converted) == np.float32(price)
        assert len(repr(converted)) == len(repr(shortest))


def test_sums_are_exact_beyond_64_bits(spark):
    terms = [
        (amount, n % 4000 - 99)
        for n, amount in enumerate(generate_mixed_magnitude_amounts())
    ]
    terms += [(9_999_999_999.99, 3_000_000)] * 99
    df = table(spark, "amount double, weight int", [*terms, (None, 1), (1e-9, None)])
    sum_exprs = sum_amounts("amount"), sum_amounts("amount", weight="weight")

    unweighted_sum, weighted_sum, empty_sum = (
        df.repartition(4).agg(*sum_exprs, sum_amounts("amount", "false")).first()
    )

    with localcontext(prec=50):
        exact_terms = [
            (Decimal(repr(amount)).scaleb(10), weight) for amount, weight in terms
        ]
        assert unweighted_sum == sum(amount for amount, _ in exact_terms) + 10
        assert weighted_sum == sum(amount * weight for amount, weight in exact_terms)
    assert empty_sum == 0


def test_holdings_are_revalued_without_rounding(spark, either_ansi_mode):
    cars = [("Cars", amount, EARLIER) for amount in (0.00004, 1.23456, 1e14)]
    book = make_single_asset_client_book(
        spark, [*cars, ("Stocks", None, EARLIER)], [(EARLIER, 10.125), (TODAY, 0.0039)]
    )
    expected = [
        (0.00004, 0.0000384),
        (1.23456, 1.1851776),
        (1e14, 9.6e13),
        (10.125, 0.0039),
    ]

    revalued_df = revalued_holdings(book, Terms(TODAY))
    assert row_multiset(
        revalued_df.select("market_value", "current_market_value")
    ) == row_multiset(expected)
    largest_df = largest_holdings(book, Terms(TODAY)).select(
        "current_market_value", "portfolio_share"
    )
    assert row_multiset(largest_df) == row_multiset((value, 1) for _, value in expected)


def test_client_report_rounds_inputs_to_cents(spark, either_ansi_mode):
    assets = [
        ("Cars", 1.23456, EARLIER),
        ("Cars", 1e14, EARLIER),
        ("Stocks", None, EARLIER),
    ]
    book = make_single_asset_client_book(
        spark, assets, [(EARLIER, 10.125), (TODAY, 0.0039)]
    )
    assert [row[3:] for row in sorted(client_report(book, Terms(TODAY)).collect())] == [
        (1.23, 1.18, -0.05, -4.065),
        (1e14, 9.6e13, -4e12, -4),
        (10.13, 0, -10.13, -100),
    ]


def test_extreme_rates_are_not_rounded_or_clipped(spark, either_ansi_mode):
    book = make_single_asset_client_book(
        spark, [("Cars", 100, EARLIER), ("Savings", 1e12, LAST_YEAR)]
    )
    configs_df = table(
        spark, RATE_CONFIG_SCHEMA, [("extreme", 0.02 / 365, 1.0, 1e-300)]
    )
    expected = row_multiset([(-900,), (9.8e11,)])

    scenario_df = rate_scenarios(book, configs_df, Terms(TODAY))
    assert row_multiset(scenario_df.select("current_market_value")) == expected
    for valuation_fn in (client_report, revalued_holdings):
        valued_df = valuation_fn(book, Terms(TODAY, Rates(0.02 / 365, 1.0, 1e-300)))
        assert row_multiset(valued_df.select("current_market_value")) == expected


def test_amount_overflow_raises_only_when_included_in_report(spark, either_ansi_mode):
    book = make_single_asset_client_book(
        spark, [("Cars", 5, TODAY), ("Cars", 1e300, EARLIER)]
    )
    with pytest.raises(Exception, match="cannot be held exactly"):
        client_report(book, Terms(TODAY)).collect()
    filtered_book = book._replace(investors=book.investors.filter("client_id = 1"))
    assert client_report(filtered_book, Terms(TODAY)).collect() == [
        (1, None, None, 5, 5, 0, 0)
    ]


def test_running_total_raises_on_overflow(spark, either_ansi_mode):
    days = [EARLIER + timedelta(offset) for offset in range(2)]
    book = make_single_asset_client_book(
        spark, [("Cars", 9e20, day) for day in days], [(day, 1) for day in days]
    )
    terms = Terms(days[-1], Rates(0, 0, 0))
    with pytest.raises(Exception, match="cannot be held exactly"):
        daily_book_value(book, EARLIER, terms).select("market_value").collect()


def test_statements_and_news_totals_raise_on_overflow(spark, either_ansi_mode):
    days = [LAST_YEAR + timedelta(offset) for offset in range(12)]
    prices = [*[(day, 1) for day in days], (TODAY, 9e20)]
    book = make_single_asset_client_book(
        spark, [("Stocks", None, day) for day in days], prices
    )
    single_owner_book = book._replace(
        assets=book.assets.withColumn("client_id", F.lit(1))
    )
    with pytest.raises(Exception, match="cannot be held exactly"):
        statement_pages(single_owner_book, Terms(TODAY), page_size=1).collect()
    with pytest.raises(Exception, match="cannot be held exactly"):
        news_day_outcomes(book, TODAY).collect()


def test_jump_detection_uses_unrounded_values(spark, either_ansi_mode):
    value_pairs = [
        (100, 125.00004),
        (100, 125),
        (0.08, 0.1),
        (100, 125.00000000000001),
        (1, 1e300),
    ]
    updates = [
        update(2 * asset_id + step, asset_id, step, value)
        for asset_id, pair in enumerate(value_pairs)
        for step, value in enumerate(pair)
    ]
    alerts_df = detect_value_jumps(table(spark, UPDATE_SCHEMA, updates))
    assert sorted(row.asset_id for row in alerts_df.collect()) == [0, 3, 4]


def test_implied_returns_handle_tiny_holdings_and_raise_on_non_convergence(
    spark, monkeypatch
):
    book = make_single_asset_client_book(
        spark, [("Cars", 0.00004, EARLIER), ("Property", 5, LAST_YEAR)]
    )
    factors_df = returns.implied_daily_returns(book, Terms(TODAY)).orderBy("client_id")
    assert factors_df.first().daily_factor == pytest.approx(0.96**0.1)

    monkeypatch.setattr(returns, "_MAX_STEPS", 1)
    single_owner_book = book._replace(
        assets=book.assets.withColumn("client_id", F.lit(1))
    )
    with pytest.raises(Exception, match="has not converged"):
        returns.implied_daily_returns(single_owner_book, Terms(TODAY)).collect()
