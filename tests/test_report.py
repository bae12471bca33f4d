"""Tests for the client report against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import row_multiset, data_dir, final_plan, make_book
from worthbook import Rates, Terms, client_report, read_book
from worthbook.model import REPORT_SCHEMA
from worthbook.operators.report import totals_by_client_id

TODAY = date(2022, 12, 12)


def days_ago(days):
    return TODAY - timedelta(days)


def compute_client_measures(
    spark, holdings, prices=None, terms=Terms(TODAY), listings=1
):
    """Return the four report measures for one client with the given (class, value, age) holdings."""
    assets = [(1, 1, asset, value, days_ago(age)) for asset, value, age in holdings]
    if prices is None:
        prices = [(days_ago(age), 200.0) for age in {age for *_, age in holdings}]
    book = make_book(spark, [(1, "Ada", "Lind")] * listings, assets, prices)
    return [row[3:] for row in client_report(book, terms).collect()]


def test_client_report_matches_hand_calculated_example(spark):
    clients = [
        (1, "Michael", "Murphy"),
        (2, "Oliver", "Johnson"),
        (3, "James", "Williams"),
        (4, "Harry", "Adams"),
    ]
    assets = [
        (1, 2, "Stocks", None, days_ago(6)),
        (2, 1, "Stocks", None, days_ago(7)),
        (3, 1, "Property", 80568, days_ago(6)),
        (4, 4, "Stocks", None, days_ago(6)),
        (5, 2, "Property", 13973, days_ago(3)),
        (6, 4, "Property", 93379, days_ago(3)),
        (7, 4, "Stocks", None, days_ago(5)),
        (8, 4, "Savings", 39007, days_ago(3)),
        (9, 4, "Cars", 24746, days_ago(5)),
        (10, 1, "Cars", 9962, days_ago(6)),
        (11, 2, "Property", 74027, days_ago(4)),
        (12, 3, "Savings", 53537, days_ago(4)),
    ]
    prices = [
        (days_ago(2), 50000),
        (days_ago(3), 49338),
        (days_ago(4), 50296),
        (days_ago(5), 49721),
        (days_ago(6), 48968),
    ]

    report = client_report(make_book(spark, clients, assets, prices), Terms(TODAY))

    assert report.schema == REPORT_SCHEMA
    assert row_multiset(report) == row_multiset(
        [
            (1, "Michael", "Murphy", 90530.0, 91016.02, 486.02, 0.5369),
            (2, "Oliver", "Johnson", 136968.0, 138507.04, 1539.04, 1.1236),
            (3, "James", "Williams", 53537.0, 53530.58, -6.42, -0.012),
            (4, "Harry", "Adams", 255821.0, 257053.77, 1232.77, 0.4819),
        ]
    )


CASES = {
    "an unknown class is lost": (
        [("Art", 100, 0), ("Savings", 100, 0)],
        (200, 100, -100, -50),
    ),
    "classes match exactly": (
        [("savings", 100, 0), (None, 1, 0)],
        (101, None, None, None),
    ),
    "a stock's own value is ignored": ([("Stocks", 1, 0)], (200, 200, 0, 0)),
    "a car reaches zero": ([("Cars", 1000, 250)], (1000, 0, -1000, -100)),
    "a car passes zero": ([("Cars", 1000, 300)], (1000, -200, -1200, -120)),
    "a future date reverses the rate": ([("Cars", 1000, -10)], (1000, 1040, 40, 4)),
    "only totals are rounded": (
        [("Savings", 100, 1)] * 2,
        (200, 199.99, -0.01, -0.005),
    ),
    "half a cent rounds up": ([("Savings", 500, 1)], (500, 499.99, -0.01, -0.002)),
    "half a cent rounds away from zero": (
        [("Savings", -500, 1)],
        (-500, -499.99, 0.01, -0.002),
    ),
    "inputs round to cents": ([("Savings", 1.005, 0)] * 2, (2.02, 2.02, 0, 0)),
    "a tied percentage rounds away from zero": (
        [("Savings", 19500, 0), ("Savings", 500, 1)],
        (20000, 19999.99, -0.01, -0.0001),
    ),
    "zero basis": ([("Cars", 0, 5)], (0, 0, 0, None)),
    "no value": ([("Cars", None, 5)], (None, None, None, None)),
}


@pytest.mark.parametrize("holdings, expected", CASES.values(), ids=CASES)
def test_single_portfolio_measures(spark, holdings, expected):
    assert compute_client_measures(spark, holdings) == [expected]


def test_valuation_date_and_rates_are_configurable(spark):
    terms = Terms(days_ago(-20), Rates(property_revaluation=0.000000123456))
    actual = compute_client_measures(spark, [("Property", 1e9, 0)], terms=terms)
    assert actual == [(1e9, 1000002469.12, 2469.12, 0.0002)]


def test_valuation_date_defaults_to_today():
    assert abs(Terms().as_of - date.today()) <= timedelta(1)


def test_latest_price_skips_null_and_future_quotes_and_takes_max_on_ties(spark):
    prices = [(days_ago(9), 100), (days_ago(2), 150), (days_ago(2), 160)]
    prices += [(days_ago(-1), 999), (days_ago(1), None), (None, 5)]
    assert compute_client_measures(spark, [("Stocks", None, 9)], prices) == [
        (100, 160, 60, 60)
    ]


def test_asset_without_matching_quote_is_dropped_regardless_of_class(spark):
    assert (
        compute_client_measures(
            spark, [("Savings", 100, 3)], [(days_ago(4), 1), (days_ago(2), 1)]
        )
        == []
    )


def test_duplicate_quotes_and_clients_multiply_totals(spark):
    prices = [(TODAY, 10), (TODAY, 30)]
    holdings = [("Cars", 100, 0), ("Stocks", None, 0)]
    assert compute_client_measures(spark, holdings, prices, listings=3) == [
        (720, 780, 60, 8.3333)
    ]


def test_excludes_null_or_unmatched_client_ids_and_clients_without_assets(spark):
    assets = [(1, None, "Cars", 1, TODAY), (2, 9, "Cars", 1, TODAY)]
    book = make_book(
        spark, [(None, "No", "Id"), (1, "Ada", "Lind")], assets, [(TODAY, 1)]
    )
    assert client_report(book, Terms(TODAY)).collect() == []


def test_rates_preserve_decimal_precision():
    assert Rates(inflation=0.00003) == Rates()
    assert Rates(inflation=0.02 / 365).inflation == Decimal("0.00005479452054794521")
    assert Rates(inflation=1.0, depreciation=-350).signed()["Cars"] == 350


@pytest.mark.parametrize("rate", [1e21, float("inf"), float("nan"), "0.1", None, True])
def test_invalid_rates_are_rejected(rate):
    with pytest.raises(ValueError, match="depreciation"):
        Rates(depreciation=rate)


def test_assets_are_scanned_once_and_aggregated_before_client_join(spark, as_if_large):
    plan = final_plan(
        client_report(read_book(spark, data_dir("sf0.001")), Terms(TODAY))
    )
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "market_value" in line
    ]
    assert "asset_id" not in scan and "PushedFilters: [IsNotNull(client_id)" in scan
    assert plan.index("SortMergeJoin") < plan.index("partial_sum") < plan.index(scan)
    assert not any(
        operator in plan for operator in ("Python", "Cartesian", "NestedLoop")
    )


def test_totals_by_client_id_round_only_the_sums_and_ignore_names(spark):
    assets = [(n, 1, "Savings", 1.004, TODAY) for n in (1, 2)] + [
        (3, 2, "Art", 5, TODAY)
    ]
    clients = [(1, "Ada", "Lind"), (1, "Ada", "Lund"), (2, None, None), (3, None, None)]
    totals = totals_by_client_id(
        make_book(spark, clients, assets, [(TODAY, 1)]), Terms(TODAY)
    )
    assert sorted(totals.collect()) == [(1, 4.02, 4.02), (2, 5, None)]
