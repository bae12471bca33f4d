"""Test that generated books match their specification and are deterministic for a given seed."""

import re
from collections import Counter
from datetime import date
from itertools import product

import pytest

from tests.support import row_multiset, settings, table
from worthbook.generators import datasets, files, queries
from worthbook.model import ASSET_CLASSES
from worthbook.sources.tables import read_book

AS_OF = date(2024, 12, 31)


def words(spark, texts):
    return table(spark, "word string", [(text,) for text in texts])


@pytest.mark.parametrize(
    "names, surnames", [("abcd", "uvwxyz"), ("abc", "xyz"), ("a", "xy")]
)
def test_generated_clients_can_cover_all_name_combinations(spark, names, surnames):
    count = len(names) * len(surnames)
    vocabulary = words(spark, [*names, *names, "", None])
    clients = datasets.generate_clients(
        vocabulary, words(spark, surnames), count, seed=1
    ).collect()
    assert sorted(client.client_id for client in clients) == list(range(1, count + 1))
    assert row_multiset(client[1:] for client in clients) == row_multiset(
        product(names, surnames)
    )


def test_too_many_clients_raises_before_writing(spark, tmp_path):
    vocabulary = words(spark, "ab")
    assert files.write_client_files(vocabulary, vocabulary, 4, 1, str(tmp_path)) == 4
    files_before = sorted(tmp_path.iterdir())
    with pytest.raises(ValueError, match="5 clients"):
        files.write_client_files(vocabulary, vocabulary, 5, 1, str(tmp_path))
    assert sorted(tmp_path.iterdir()) == files_before


@pytest.mark.parametrize("clients, quotes", [(0, 3), (3, 0)])
def test_generate_assets_requires_clients_and_quotes(spark, clients, quotes):
    with pytest.raises(ValueError, match="clients and quotes"):
        datasets.generate_assets(
            spark.range(clients), spark.range(quotes), 5, AS_OF, seed=1
        )


def test_generated_asset_fields_are_uniform_and_independent(spark):
    clients, quotes = spark.range(3), spark.range(2)
    assets = datasets.generate_assets(clients, quotes, 24_000, AS_OF, seed=1).collect()
    group_counts = Counter(
        (owner, asset, (AS_OF - day).days) for _, owner, asset, _, day in assets
    )
    values = [row.market_value for row in assets if row.asset != "Stocks"]

    assert sorted(row.asset_id for row in assets) == list(range(1, 24_001))
    assert group_counts.keys() == set(product([1, 2, 3], ASSET_CLASSES, [1, 2]))
    assert all(850 < count < 1_150 for count in group_counts.values())
    assert {row.market_value for row in assets if row.asset == "Stocks"} == {None}
    assert all(value.is_integer() for value in values)
    assert 100 <= min(values) < 200 and 99_900 < max(values) <= 100_000


def test_generated_rows_depend_on_seed_not_partitioning(spark, monkeypatch):
    def generate(seed):
        vocabulary = words(spark, map(str, range(40)))
        return [
            row_multiset(datasets.generate_clients(vocabulary, vocabulary, 90, seed)),
            row_multiset(datasets.generate_quotes(spark, 90, AS_OF, seed)),
            row_multiset(
                datasets.generate_assets(vocabulary, vocabulary, 90, AS_OF, seed)
            ),
        ]

    baseline = generate(seed=1)
    monkeypatch.setattr(datasets, "ROWS_PER_TASK", 3)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert generate(seed=1) == baseline
    assert all(left != right for left, right in zip(baseline, generate(seed=2)))


def test_generated_clients_match_source_count_and_vocabulary(spark, odd_dir):
    investors = read_book(spark, odd_dir).investors.collect()
    clients = queries.generate_clients(spark, odd_dir).collect()

    assert len(clients) == len({row.client_id for row in investors} - {None})
    assert len({client[1:] for client in clients}) == len(clients)
    for column in ("name", "surname"):
        assert {row[column] for row in clients} == {
            row[column] for row in investors
        } - {None, ""}


def test_generated_quotes_match_source_date_count_and_have_valid_values(spark, odd_dir):
    days = {row.quote_date for row in read_book(spark, odd_dir).stocks.collect()} - {
        None
    }
    quotes = sorted(queries.generate_stocks(spark, odd_dir).collect(), reverse=True)

    assert [(AS_OF - quote.quote_date).days for quote in quotes] == list(
        range(len(days))
    )
    assert {quote.news for quote in quotes} == set(datasets.NEWS)
    for age, (_, price, _, rate) in enumerate(quotes):
        assert price in {50_000 + age * step for step in range(-1_000, 1_001)}
        assert re.fullmatch(r"-?0\.\d{4}", rate) and -0.005 <= float(rate) <= 0.045


def test_generated_book_valuation_matches_python_reference(spark, odd_dir):
    clients = {
        row.client_id: row for row in queries.generate_clients(spark, odd_dir).collect()
    }
    prices = {
        row[0]: row[1] for row in queries.generate_stocks(spark, odd_dir).collect()
    }
    count = queries.generate_assets(spark, odd_dir).count()
    placeholder_dfs = spark.range(len(clients)), spark.range(len(prices))
    rates = {"Savings": -0.00003, "Cars": -0.004, "Property": 0.0015}
    expected_basis = Counter()
    expected_current = Counter()
    assets = datasets.generate_assets(*placeholder_dfs, count, AS_OF, queries.SEED)
    for _, owner, asset, value, day in assets.collect():
        if day in prices:
            expected_basis[clients[owner]] += value or prices[day]
            current_value = (
                value * (1 + rates[asset] * (AS_OF - day).days) if value else 50_000
            )
            expected_current[clients[owner]] += current_value

    report = queries.generate_and_value(spark, odd_dir).collect()

    assert count == read_book(spark, odd_dir).assets.count()
    assert {row[:3]: row.market_value for row in report} == expected_basis
    actual_current = {row[:3]: row.current_market_value for row in report}
    assert actual_current == pytest.approx(expected_current, abs=0.0051)
