"""Test optimized algorithms against brute force, and approximations against exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations_with_replacement, product
from random import Random

import pytest

from tests.support import (
    assert_matches_sql,
    row_multiset,
    data_dir,
    run_sql,
    make_book,
    table,
)
from worthbook.analytics import (
    queries,
    ranking,
    relations,
    returns,
    risk,
    sampling,
    scenarios,
    sketches,
)
from worthbook.analytics.statements import statement_pages, write_statements
from worthbook.definitions import load_sql_definition
from worthbook.model import ASSET_CLASSES, ASSET_SCHEMA, INVESTOR_SCHEMA, YEAR_END
from worthbook.sources.tables import read_book, read_table

TODAY = YEAR_END.as_of


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def sorted_values_by_class(folder, measure):
    """Evaluate ``measure`` on the valued holdings and return its sorted values per asset class."""
    statement = f"""
        SELECT asset, list_sort(list(({measure})::DOUBLE))
        FROM ({load_sql_definition("valued_holdings")}) GROUP BY asset
    """
    return dict(zip(*run_sql(statement, folder).to_pydict().values()))


@pytest.mark.parametrize("seed", range(40))
def test_drawdown_candidates_include_every_max_drawdown(seed):
    rng = Random(seed)
    prices = [Decimal(rng.randint(0, 6)) for _ in range(rng.randint(1, 14))]
    day_pairs = combinations_with_replacement(range(len(prices)), 2)
    all_drops = [
        risk.PriceDrop(peak, trough, prices[peak] - prices[trough])
        for peak, trough in day_pairs
    ]

    for units, drift in product([0, 1, 2, 6], range(-7, 8)):
        sort_keys = {
            price_drop: (
                drift * price_drop.days - units * price_drop.drop,
                price_drop.trough,
                price_drop.peak,
            )
            for price_drop in all_drops
        }
        assert min(risk.drawdown_candidates(prices), key=sort_keys.get) == min(
            all_drops, key=sort_keys.get
        )


def test_batched_scenario_join_matches_sql(spark, odd_dir):
    configs = read_table(spark, odd_dir, "rate_configs")
    result = scenarios.rate_scenarios(
        read_book(spark, odd_dir), configs, YEAR_END, per_pack=1
    )
    assert_matches_sql(
        result, load_sql_definition("rate_scenario_fluctuation"), odd_dir
    )


def test_gini_matches_pairwise_definition(spark):
    wealth = [1, 5, 5, 5, 20, 300]
    assets = [(n, n, "Cars", value, TODAY) for n, value in enumerate(wealth)]
    book = make_book(spark, [(n, "", "") for n in range(6)], assets, [(TODAY, 1)])
    gini = sum(abs(a - b) for a, b in product(wealth, wealth)) / (
        2 * len(wealth) * sum(wealth)
    )
    result = ranking.wealth_concentration(book, YEAR_END).select("asset", "gini")
    assert dict(result.collect()) == pytest.approx({"Cars": gini, "All": gini})


def test_implied_return_converges_for_extreme_holding_periods(spark):
    holdings = [
        ("Property", 0.01, 700_000),
        ("Property", 1e9, 1),
        ("Savings", 5.0, 9_000),
    ]
    assets = [
        (1, 1, asset, value, TODAY - timedelta(age)) for asset, value, age in holdings
    ]
    book = make_book(spark, [(1, "", "")], assets, [(row[-1], 1) for row in assets])
    (result,) = returns.implied_daily_returns(book, YEAR_END).collect()
    compounded_value = sum(
        value * result.daily_factor**age for _, value, age in holdings
    )
    assert compounded_value == pytest.approx(result.current_market_value, rel=1e-11)


def test_statement_pages_list_their_holdings(spark, tmp_path):
    day = TODAY - timedelta(25)
    assets = [
        (None, 1, "Cars", 10, day),
        (2, 1, "Stocks", 99, day),
        (1, 1, "Cars", 100, day),
    ]
    book = make_book(spark, [(1, "", "")], assets, [(day, 7)])

    stored = write_statements(
        statement_pages(book, YEAR_END, page_size=2), str(tmp_path)
    )

    assert sorted(stored.collect()) == [
        (1, 1, 2, 97, 97, [(1, 1, "Cars", day, 100, 90), (2, 2, "Stocks", day, 7, 7)]),
        (1, 2, 2, 9, 106, [(3, None, "Cars", day, 10, 9)]),
    ]


def test_audit_sample_selects_asset_ending_on_interval_boundary(spark):
    values = [5, 9.99, 0.004, 0.01, 25, -7]
    assets = table(
        spark, ASSET_SCHEMA, [(n, 1, "", value, None) for n, value in enumerate(values)]
    )
    sample = sampling.audit_sample(assets, interval=10)
    assert row_multiset(sample) == row_multiset(
        [(0, 5, 5, 1), (3, 0.01, 15, 1), (4, 25, 40, 2)]
    )


def test_duplicate_clients_match_on_surnames_within_edit_distance_one(spark):
    long_name = "abc" * 700
    pairs = [
        ("lind", "lnid", False),
        ("ab", "ba", False),
        ("a", "b", True),
        ("a", "𠮷a", True),
        ("zoë", "zoe\N{COMBINING DIAERESIS}", False),
        (long_name + "x", long_name + "y", True),
        (long_name + "xx", long_name + "yy", False),
        (long_name + long_name, long_name + "-" + long_name, True),
    ]
    rows = [(n, f"name {n // 2}", pairs[n // 2][n % 2]) for n in range(2 * len(pairs))]
    groups = relations.duplicate_client_groups(table(spark, INVESTOR_SCHEMA, rows))
    assert row_multiset(groups) == row_multiset(
        (n, n - n % 2, 2) for n, *_ in rows if pairs[n // 2][2]
    )


def test_approx_distinct_holders_are_within_tolerance(spark, folder):
    owners = defaultdict(list)
    for _, client_id, asset, _, day in read_table(spark, folder, "assets").collect():
        if client_id is not None and day is not None:
            classes = [asset if asset in ASSET_CLASSES else "Other", "All"]
            for key in product(classes, [f"{day:%Y-%m}", "All"]):
                owners[key].append(client_id)

    estimates = queries.approx_distinct_holders(spark, folder).collect()

    assert row_multiset(row[:3] for row in estimates) == row_multiset(
        (*key, len(owners[key])) for key in owners
    )
    for row in estimates:
        assert row.holders == pytest.approx(len(set(owners[row[:2]])), rel=0.05, abs=2)


def test_approx_change_quantiles_are_within_rank_error(spark, folder):
    changes = sorted_values_by_class(folder, "worth - basis")
    quantiles = queries.approx_change_quantiles(spark, folder).collect()

    assert row_multiset(row[:2] for row in quantiles) == row_multiset(
        product(changes, sketches.PERCENTILES)
    )
    for asset, percentile, count, change in quantiles:
        min_rank = bisect_left(changes[asset], change - 1e-6) + 1
        max_rank = bisect_right(changes[asset], change + 1e-6)
        tolerance = count / 1_000 + 1
        assert count == len(changes[asset]) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_heavy_holders_are_detected_in_long_tailed_data(spark):
    owner_expr = """
        CASE WHEN id % 3 = 0 THEN -1 WHEN id % 330 = 1 THEN -2 WHEN id % 1200 = 2 THEN -3
        ELSE id END
    """
    assets = spark.range(600_000, numPartitions=7).selectExpr(
        f"nullif({owner_expr}, 5) AS client_id"
    )

    heavy_hitters = sketches.heavy_holders(assets).collect()

    assert {row.total_rows for row in heavy_hitters} == {599_999}
    assert dict(row[:2] for row in heavy_hitters) == pytest.approx(
        {-1: 200_000, -2: 1_819}, abs=599
    )


def test_approx_heavy_holders_respect_frequency_bounds(spark, folder):
    counts = Counter(
        row.client_id for row in read_table(spark, folder, "assets").collect()
    )
    del counts[None]
    heavy_hitters = {
        row.client_id for row in queries.approx_heavy_holders(spark, folder).collect()
    }
    assert heavy_hitters >= {
        client_id
        for client_id, count in counts.items()
        if 500 * count >= counts.total()
    }
    assert all(
        1_000 * counts[client_id] >= counts.total() for client_id in heavy_hitters
    )


def test_sampled_estimate_is_within_error_bounds(spark, folder):
    values = sorted_values_by_class(folder, "worth")
    estimates = queries.sampled_book_estimate(spark, folder).collect()

    assert [row.asset for row in estimates] == list(ASSET_CLASSES)
    for asset, sample_size, estimate, _ in estimates:
        expected_size = len(values[asset]) / 20
        sum_squares = sum(value**2 for value in values[asset])
        assert abs(sample_size - expected_size) <= 5 * math.sqrt(expected_size) + 1
        assert abs(estimate - sum(values[asset])) <= 6 * math.sqrt(19 * sum_squares)


def test_holdings_of_duplicate_client_are_sampled_independently(spark):
    assets = [(n, 1, "Cars", 1, TODAY) for n in range(4_000)] + [
        (-1, 2, "Cars", 1, TODAY)
    ] * 50
    book = make_book(spark, [(1, "Ada", "Lind")] * 2, assets, [(TODAY, 1)])

    sample_counts = row_multiset(
        sampling.sample_holdings(book, YEAR_END, seed=1, one_in=2).select("asset_id")
    )

    assert Counter(sample_counts.values()) == pytest.approx(
        {1: 2_000, 2: 1_000}, rel=0.1
    )


def test_estimate_book_computes_total_and_standard_error(spark):
    sample = table(
        spark, "asset string, current_market_value double", [("Cars", 3), ("Cars", -4)]
    )
    estimates = {row.asset: row[1:] for row in sampling.estimate_book(sample).collect()}
    assert estimates["Cars"] == pytest.approx((2, -20, math.sqrt(380 * 25)))
    assert estimates["Stocks"] == (0, 0, 0)
