"""Tests for realised gains and time-weighted returns against hand-computed values."""

import re
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    row_multiset,
    final_plan,
    make_book,
    collect_stage_metrics,
    table,
)
from worthbook.history.performance import realised_gains, time_weighted_returns
from worthbook.model import UPDATE_SCHEMA, Rates, Terms
from worthbook.plans.portions import KeySizes

RATES = Rates(inflation=0, depreciation=0.1, property_revaluation=0.25)


def day(offset):
    return date(2024, 12, 31) + timedelta(offset)


def change(
    update_id,
    asset_id,
    day_offset,
    client_id,
    asset="Savings",
    value=100.0,
    removed=False,
):
    timestamp = datetime.combine(day(day_offset), datetime.max.time())
    return (
        update_id,
        asset_id,
        client_id,
        asset,
        value,
        day(day_offset),
        removed,
        timestamp,
        timestamp,
    )


def tables(spark, assets, updates, prices):
    book = make_book(
        spark, [], assets, [(day(offset), price) for offset, price in prices]
    )
    return book.assets, table(spark, UPDATE_SCHEMA, updates), book.stocks


def test_realised_gain_uses_first_and_last_state_of_holding_period(spark):
    assets = [(1, 1, "Cars", 1.23456, day(-1)), (2, 1, "Stocks", None, day(-3))]
    assets += [(3, 1, "Stocks", 5.0, None), (4, 1, "Art", 1e30, day(0))]
    updates = [
        change(1, 1, 1, client_id=None),
        change(2, 1, 2, 1, "Cars", 2.0),
        *[change(3, 1, 4, 2, "Property", 8.0)] * 3,
        change(4, 1, 6, None, removed=True),
        change(5, 1, 7, 2, removed=True),
        change(6, 1, 8, 2),
        *[change(5 + asset_id, asset_id, 9, 3) for asset_id in (2, 3, 4)],
    ]
    prices = [(-5, 10.125), (-3, None), (2, 19.5), (2, 19.99)]

    assert row_multiset(
        realised_gains(*tables(spark, assets, updates, prices), RATES)
    ) == row_multiset(
        [
            (3, 1, 1, day(4), "transferred", 1.23456, 1.6, 0.36544),
            (4, 1, 2, day(6), "removed", 8.0, 12.0, 4.0),
            (7, 2, 1, day(9), "transferred", 10.125, 19.99, 9.865),
            (8, 3, 1, day(9), "transferred", None, 19.99, None),
            (9, 4, 1, day(9), "transferred", None, None, None),
        ]
    )


def test_returns_exclude_external_flows_and_days_without_value(spark):
    assets = [
        (1, 1, "Cars", 100.0, day(-5)),
        (2, 2, "Cars", -100.0, day(-5)),
        (3, 3, "Stocks", None, None),
        (4, 4, "Property", 0.00004, day(0)),
        (5, 4, "Savings", 1e14, day(0)),
        (6, 6, "Savings", 100.0, day(0)),
        (None, 7, "Savings", 100.0, day(0)),
        (8, 8, "Savings", 100.0, None),
    ]
    updates = [
        change(1, 5, 2, 5, value=1e14),
        change(2, 6, 3, 9),
        change(3, 6, 3, 6, value=150.0),
        change(4, 6, 5, 6, removed=True),
        change(5, 6, 7, 6, value=2.0),
        change(6, 6, 8, 6, "Stocks"),
        change(7, 6, 11, 6, value=1.0),
    ]
    prices = [(1, 10.0), (3, 20.0), (4, 0.0), (6, 4.0), (10, 6.0)]

    returns_df = time_weighted_returns(
        *tables(spark, assets, updates, prices), day(0), Terms(day(10), RATES)
    )

    expected = {
        1: (4, 1 / 5),
        2: (4, 5),
        3: (6, 2 * 1.5),
        4: (10, 3.5 / 1.25),
        5: (8, 1),
    }
    expected[6] = (7, 1.5 * 3)
    assert {
        client_id: pytest.approx(tuple(metrics), rel=1e-12)
        for client_id, *metrics in returns_df.collect()
    } == (expected)


def compute_returns(spark, assets, updates):
    prices = [(0, 10.0), (5, 20.0)]
    return time_weighted_returns(
        *tables(spark, assets, updates, prices), day(0), Terms(day(8), RATES)
    )


def shuffle_keys(df):
    partition_exprs = re.findall(r"Exchange hashpartitioning\((.*?)\)", final_plan(df))
    # Spark folds an always-null key into a constant named "null", so exclude it.
    return set(re.findall(r"(\w+)#", " ".join(partition_exprs))) - {"null"}


def test_returns_shuffle_each_update_once_by_asset_and_once_by_client(spark):
    updates = [
        change(n, n // 8, n % 8, n // 8, value=2.0 ** (n % 8)) for n in range(4000)
    ]
    returns_df = compute_returns(spark, [], updates)

    shuffle_records = sum(
        stage.shuffleWriteRecords()
        for stage in collect_stage_metrics(spark, returns_df.collect)
    )

    assert shuffle_records // len(updates) == 2
    assert sorted(returns_df.collect()) == [(n, 8, 128) for n in range(500)]


@pytest.mark.parametrize(
    "clients, further_keys", [(1000, set()), (1, {"portion", "day"})]
)
def test_returns_salt_only_skewed_clients(spark, clients, further_keys):
    assets = [(n, n % clients, "Property", 1.0, day(0)) for n in range(5000)]
    returns_df = compute_returns(spark, assets, [change(1, 0, 4, 0, removed=True)])

    assert shuffle_keys(returns_df) == {"asset_id", "client_id"} | further_keys
    assert sorted(returns_df.collect()) == [
        (n, 8, pytest.approx(3, rel=1e-12)) for n in range(clients)
    ]


def test_skewed_asset_updates_are_preaggregated_to_one_per_day(spark):
    returns_df = compute_returns(
        spark, [], [change(n, 1, n % 2, 1, value=1.0 + n % 2) for n in range(5000)]
    )

    assert "since" in shuffle_keys(returns_df)
    assert returns_df.collect() == [(1, 8, 2.0)]


@pytest.mark.parametrize("portions", [{}, {1: 7, 2: 3, 3: 2}])
def test_salting_preserves_returns_with_nulls_and_duplicates(
    spark, monkeypatch, portions
):
    monkeypatch.setattr(KeySizes, "of", lambda df, key: KeySizes(0, portions))
    assets = [(1, 1, "Property", 10.0, day(0))] * 2 + [(1, 2, "Cars", 99.0, day(-1))]
    assets += [(n, 1, "Stocks", None, None) for n in (2, 3, 4)]
    assets += [(None, 1, "Cars", 5.0, day(0)), (5, None, "Cars", 5.0, day(0))]
    assets += [
        (6, 3, None, 5.0, day(0)),
        (7, 3, "", 5.0, day(0)),
        (8, 3, "Cars", None, day(0)),
    ]
    updates = [change(1, 5, 2, 2)] * 2 + [
        change(2, 5, 4, 2, value=150.0),
        change(3, 5, 7, None),
    ]

    assert row_multiset(compute_returns(spark, assets, updates)) == row_multiset(
        [(1, 8, 90 / 40), (2, 4, 1.5)]
    )


def test_empty_book_has_no_returns(spark):
    assert compute_returns(spark, [], []).collect() == []
