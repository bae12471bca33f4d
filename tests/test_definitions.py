"""Test that every query expressible in SQL matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import product

import pytest

from tests.odd_tables import (
    HOT_ASSET,
    HOT_CLIENT,
    generate_edge_case_tables,
    write_tables,
)
from tests.support import assert_matches_sql, data_dir, settings
from worthbook.catalog import discover_queries
from worthbook.definitions import load_sql_definition
from worthbook.model import YEAR_END

QUERIES = discover_queries()

# Maps query names to SQL definition names where the two differ.
SQL_DEFINITION_NAMES = {
    "scan_clients_csv": "loaded_investors",
    "load_investor_files": "loaded_investors",
    "scan_assets_csv": "loaded_assets",
    "load_asset_files": "loaded_assets",
    "cast_stock_columns": "loaded_quotes",
    "load_stock_files": "loaded_quotes",
    "export_investors_csv": "exported_investors",
    "export_assets_csv": "exported_assets",
    "write_dataset_csv": "exported_assets",
    "write_report_csv": "exported_report",
    "export_stocks_json": "yearly_quote_arrays",
    "write_stocks_json": "exported_quotes",
    "stream_portfolio_fluctuation": "portfolio_fluctuation",
    "stream_asset_file_intake": "file_control_totals",
    "stream_quote_match": "quote_matches",
    "stream_client_positions": "client_positions",
    "stream_daily_activity": "daily_activity",
    "stream_value_jump_alerts": "value_jump_alerts",
    "stream_review_sessions": "review_sessions",
}

# These return random, approximate or ML results, or raw text; their own test modules cover them.
QUERIES_WITHOUT_SQL = {
    "scan_stocks_json",
    "generate_clients",
    "generate_stocks",
    "generate_assets",
    "generate_and_value",
    "approx_distinct_holders",
    "approx_change_quantiles",
    "approx_heavy_holders",
    "sampled_book_estimate",
    "predict_next_appraisal",
    "infer_asset_class",
    "impute_market_values",
    "disposal_propensity",
    "client_segments",
    "portfolio_forecast",
}

# These use floating-point division or exponentiation. All other queries must match exactly.
FLOATING_POINT = {
    "compound_valuation",
    "portfolio_value_at_risk",
    "implied_daily_return",
    "class_allocation",
    "fluctuation_attribution",
    "largest_holdings",
    "news_day_outcomes",
    "wealth_concentration",
    "savings_interest_accrual",
    "time_weighted_return",
    "appraisal_backtest",
    "fit_class_rates",
}

QUERIES_WITH_SQL = sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL)

EMPTY_TABLE_QUERIES = [
    "valuation_job",
    "input_profile",
    "quote_calendar_gaps",
    "stock_shock_stress",
    "transfer_groups",
    "realised_gains",
    "time_weighted_return",
]
EDGE_CASE_PRICE_QUERIES = [
    "portfolio_fluctuation",
    "compound_valuation",
    "largest_holdings",
    "daily_book_value",
    "portfolio_drawdown",
    "portfolio_value_at_risk",
    "news_day_outcomes",
    "valuation_bridge",
    "realised_gains",
    "time_weighted_return",
]
HEAVY_DUPLICATE_QUERIES = [
    "portfolio_fluctuation",
    "report_control_totals",
    "repeated_keys",
    "largest_holdings",
    "client_statements",
    "asset_version_history",
    "realised_gains",
    "time_weighted_return",
]
CASES = [
    *product(QUERIES_WITH_SQL, ["sample", "odd"]),
    *product(EMPTY_TABLE_QUERIES, ["empty"]),
    *product(EDGE_CASE_PRICE_QUERIES, ["no_price", "negative_price"]),
    *product(HEAVY_DUPLICATE_QUERIES, ["copies"]),
]


def check(spark, name, folder):
    statement = load_sql_definition(SQL_DEFINITION_NAMES.get(name, name))
    tolerance = 1e-10 if name in FLOATING_POINT else 0
    assert_matches_sql(QUERIES[name](spark, folder), statement, folder, tolerance)


def tables_with_constant_price(price, since):
    """Return edge-case tables with every quote from ``since`` through year end set to ``price``."""
    tables = generate_edge_case_tables(seed=2)
    year_end = YEAR_END.as_of
    tables["stocks"] = [
        (day, price if day and since <= day <= year_end else original_price, *rest)
        for day, original_price, *rest in [
            *tables["stocks"],
            (year_end, None, None, None),
        ]
    ]
    return tables


def tables_with_heavy_duplicates():
    """Return edge-case tables in which a third of the rows are duplicates of a single row."""
    tables = generate_edge_case_tables(seed=3)
    day = date(2024, 11, 30)
    rows_to_duplicate = {
        "investors": (HOT_CLIENT, "Ada", "Lind"),
        "assets": (HOT_ASSET, 1, "Cars", 99.5, day),
        "stocks": (day, 120.0, "Good", 0.01),
        "asset_updates": tables["asset_updates"][0],
    }
    for name, row in rows_to_duplicate.items():
        tables[name] += [row] * (len(tables[name]) // 2)
    return tables


@pytest.fixture(scope="module")
def folders(tmp_path_factory, odd_dir):
    datasets = {
        "empty": {},
        "copies": tables_with_heavy_duplicates(),
        "no_price": tables_with_constant_price(None, since=date.min),
        "negative_price": tables_with_constant_price(-40.0, since=YEAR_END.as_of),
    }
    paths = {
        name: write_tables(tmp_path_factory.mktemp(name), datasets[name])
        for name in datasets
    }
    return {"sample": data_dir("sf0.001"), "odd": odd_dir, **paths}


@pytest.fixture(scope="module")
def outcomes(request, spark, folders):
    """Run the selected cases concurrently, because a small query leaves most cores idle."""
    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    futures = {}
    # Run streaming queries serially, as PySpark's setup for the first one is not thread-safe.
    with ThreadPoolExecutor(max_workers=4) as batch_pool, ThreadPoolExecutor(
        max_workers=1
    ) as stream_pool:
        for name, tables in selected:
            pool = stream_pool if name.startswith("stream_") else batch_pool
            futures[name, tables] = pool.submit(check, spark, name, folders[tables])
    return futures


@pytest.mark.parametrize("name, tables", CASES)
def test_query_matches_sql(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize(
    "name",
    [
        "portfolio_fluctuation",
        "client_statements",
        "wealth_ranking",
        "wealth_concentration",
        "audit_sample",
        "news_day_outcomes",
        "asset_version_history",
        "ownership_transfers",
        "realised_gains",
        "fit_class_rates",
    ],
)
def test_query_matches_sql_on_large_table_code_paths(spark, odd_dir, as_if_large, name):
    check(spark, name, odd_dir)


@pytest.mark.parametrize(
    "name", ["valuation_job", "book_rollup", "late_update_restatement"]
)
def test_query_matches_sql_with_non_default_session_config(spark, odd_dir, name):
    overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/Santiago",
    }
    with settings(spark, overrides):
        check(spark, name, odd_dir)
