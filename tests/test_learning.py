"""Tests that the models beat simple baselines on held-out data without data leakage."""

import math
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import row_multiset, data_dir, run_sql, make_book, table
from worthbook.definitions import load_sql_definition
from worthbook.learning import forecast, queries
from worthbook.learning.appraisals import AppraisalModel, to_rates, huber_slopes
from worthbook.learning.segments import SHARES, Segments
from worthbook.model import (
    ASSET_CLASSES,
    ASSET_SCHEMA,
    HALF_YEAR_END,
    QUOTE_SCHEMA,
    YEAR_END,
    Rates,
)
from worthbook.sources.tables import read_table

TODAY = YEAR_END.as_of


def sql_frame(statement, scale="sf0.01"):
    return run_sql(statement, data_dir(scale)).to_pandas()


def sql_rows(statement, tables_dir):
    return row_multiset(
        row.values() for row in run_sql(statement, tables_dir).to_pylist()
    )


def test_huber_slopes_match_hand_computed_values(spark):
    cases = {
        "one pair": ([(10, 0.5)], 0.05),
        "least squares within the threshold": ([(1, 0.01), (2, 0.04)], 0.018),
        "an entry error pulls no harder than the threshold": (
            [(1, 0), (1, 0), (1, 1e12)],
            0.025,
        ),
        "a tie takes the middle": ([(2, 0), (1, 1), (1, 3)], (0.025 + 0.95) / 2),
    }
    rows = [
        (name, *sample) for name, (samples, _) in cases.items() for sample in samples
    ]
    input_df = table(spark, "asset string, elapsed_days int, growth double", rows)
    slopes = dict(huber_slopes(input_df, F.col("growth")).collect())
    assert slopes == pytest.approx({name: slope for name, (_, slope) in cases.items()})


def test_appraisal_model_round_trips_through_save_and_load(spark, tmp_path):
    schema = (
        "asset string, elapsed_days int, previous_value double, market_value double"
    )
    AppraisalModel.fit(table(spark, schema, [("Cars", 10, 100, 90)])).save(
        str(tmp_path)
    )
    test_df = table(
        spark, schema, [("Cars", 20, 100, None), ("Savings", 20, 100, None)]
    )
    predictions_df = AppraisalModel.load(spark, str(tmp_path)).predict(test_df)
    predicted_values = dict(predictions_df.select("asset", "predicted_value").collect())
    assert predicted_values == pytest.approx({"Cars": 81, "Savings": 100})


def test_appraisal_model_beats_configured_rates_baseline(spark):
    pdf = (
        queries.predict_next_appraisal(spark, data_dir("sf0.01")).toArrow().to_pandas()
    )
    rates = pdf.asset.map({"Savings": -0.00003, "Cars": -0.004, "Property": 0.0015})

    def median_relative_error(prediction):
        return (prediction / pdf.actual_value - 1).abs().median()

    assert len(pdf) >= 1_000
    assert median_relative_error(pdf.predicted_value) <= 0.9 * median_relative_error(
        pdf.previous_value
    )
    baseline = pdf.previous_value * (1 + rates * pdf.elapsed_days)
    assert median_relative_error(pdf.predicted_value) <= 0.9 * median_relative_error(
        baseline
    )


def test_asset_classifier_beats_majority_class_baseline(spark):
    pdf = queries.infer_asset_class(spark, data_dir("sf0.01")).toArrow().to_pandas()
    pdf = pdf[pdf.asset.isin(ASSET_CLASSES)]
    baseline = np.where(pdf.market_value.isna(), "Stocks", "Savings")
    assert len(pdf) >= 1_000
    assert (pdf.predicted_class != pdf.asset).sum() <= 0.35 * (
        baseline != pdf.asset
    ).sum()


def test_value_imputation_beats_class_median_baseline(spark):
    pdf = queries.impute_market_values(spark, data_dir("sf0.01")).toArrow().to_pandas()
    pdf = pdf[pdf.market_value > 0]
    train_pdf = sql_frame(
        "SELECT DISTINCT * FROM assets WHERE market_value > 0 AND date_market_value < '2024-12-01'"
    )
    medians = train_pdf.groupby("asset").market_value.median()

    def mean_abs_log_error(estimate):
        return np.log(estimate / pdf.market_value).abs().mean()

    assert len(pdf) >= 5_000
    assert mean_abs_log_error(pdf.estimated_value) <= 0.97 * mean_abs_log_error(
        pdf.asset.map(medians)
    )


def test_disposal_propensity_beats_class_rate_baseline(spark):
    pdf = queries.disposal_propensity(spark, data_dir("sf0.1")).toArrow().to_pandas()
    class_rate_sql = """
        SELECT asset_id, avg(left_early::INTEGER) OVER (PARTITION BY asset) AS class_rate
        FROM (SELECT asset_id, min(asset) AS asset, asset_id IN (
                  SELECT asset_id FROM asset_updates WHERE removed AND changed_at < '2025-04-01'
              ) AS left_early FROM assets WHERE asset_id IS NOT NULL GROUP BY asset_id)
        QUALIFY NOT left_early
    """
    pdf = pdf.merge(
        sql_frame(class_rate_sql, "sf0.1"), how="outer", validate="one_to_one"
    )

    def roc_auc(score):
        num_removed = pdf.removed_later.sum()
        return (score.rank()[pdf.removed_later].mean() - (num_removed + 1) / 2) / (
            len(pdf) - num_removed
        )

    assert pdf.notna().all(axis=None) and pdf.score.between(0, 1).all()
    assert roc_auc(pdf.score) > roc_auc(pdf.class_rate) + 0.02


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_segment_clustering_converges(spark, odd_dir, scale):
    tables_dir = odd_dir if scale == "odd" else data_dir(scale)
    pdf = queries.client_segments(spark, tables_dir).toArrow().to_pandas()
    shares = pdf[list(SHARES)]

    def inertia(labels):
        return (
            ((shares - shares.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = shares.groupby(pdf.segment).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert inertia(pdf.segment) <= inertia(shares.idxmax(axis=1))
    assert (centroids.index[distances.argmin(axis=1)] == pdf.segment).mean() >= 0.99


def test_saved_centroids_equal_segment_means(spark, tmp_path):
    rows = [(0.75, 0.25, 0.0, 0.0), (1.0, 0.0, 0.0, 0.0), (0.0, 0.0, 0.25, 0.75)]
    shares_df = table(spark, ", ".join(f"{name} double" for name in SHARES), rows)
    Segments.fit(shares_df).save(spark, f"{tmp_path}/centres.json")
    centroids = Segments.load(spark, f"{tmp_path}/centres.json").centres
    assert centroids[0] == [0.875, 0.125, 0, 0] and centroids[3] == [0, 0, 0.25, 0.75]


def test_to_rates_does_not_round_or_clip_fitted_rates(spark):
    fitted_df = table(
        spark,
        "asset string, daily_rate double",
        [("Cars", -1.5), ("Savings", 1e-4 / 3)],
    )
    assert to_rates(fitted_df, Rates()) == Rates(inflation=-1e-4 / 3, depreciation=1.5)


def test_segment_shares_use_only_positive_cost_bases(spark, odd_dir):
    shares_sql = ",".join(
        f"sum(if(asset = '{name}', basis, 0)) / sum(basis)" for name in ASSET_CLASSES
    )
    expected_sql = f"""
        SELECT client_id, {shares_sql} FROM ({load_sql_definition("year_end_holdings")})
        WHERE basis > 0 AND asset IN {ASSET_CLASSES} GROUP BY client_id
    """
    segments_df = queries.client_segments(spark, odd_dir)
    assert row_multiset(segments_df.drop("segment")) == sql_rows(expected_sql, odd_dir)


@pytest.fixture(scope="module")
def other_answers_dir(tmp_path_factory):
    """Write the edge-case tables with altered held-out market values to detect target leakage."""
    tables = generate_edge_case_tables(seed=1)
    tables["assets"] = [
        (
            (*row[:3], value and 3 * value, day)
            if not day or day >= queries.ASSET_CUTOFF
            else row
        )
        for row in tables["assets"]
        for value, day in [row[3:]]
    ]
    return write_tables(tmp_path_factory.mktemp("other-answers"), tables)


def test_value_imputation_covers_edge_cases_without_target_leakage(
    spark, odd_dir, other_answers_dir
):
    holdout_sql = """
        SELECT DISTINCT * FROM assets WHERE asset IN ('Savings', 'Cars', 'Property')
        AND (market_value > 0 AND date_market_value < '2024-12-01') IS NOT TRUE
    """
    rows = queries.impute_market_values(spark, odd_dir).collect()
    perturbed_rows = queries.impute_market_values(spark, other_answers_dir).collect()

    assert row_multiset(row[:-1] for row in rows) == sql_rows(holdout_sql, odd_dir)
    assert all(0 < row.estimated_value < math.inf for row in rows)
    perturbed_estimates = {row[:3]: row.estimated_value for row in perturbed_rows}
    assert {row[:3]: row.estimated_value for row in rows} == pytest.approx(
        perturbed_estimates
    )


def test_asset_classifier_covers_edge_cases_without_target_leakage(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["assets"] += [
        (-1, 7, asset, 100.0, TODAY) for asset in [*ASSET_CLASSES, None]
    ]
    tables_dir = write_tables(tmp_path, tables)
    holdout_sql = f"""
        SELECT DISTINCT * FROM assets
        WHERE (asset IN {ASSET_CLASSES} AND date_market_value < '2024-12-01') IS NOT TRUE
    """
    rows = queries.infer_asset_class(spark, tables_dir).collect()

    assert row_multiset(row[: len(ASSET_SCHEMA)] for row in rows) == sql_rows(
        holdout_sql, tables_dir
    )
    assert {row.predicted_class for row in rows} <= set(ASSET_CLASSES)
    assert len({row.predicted_class for row in rows if row.asset_id == -1}) == 1


def test_future_updates_do_not_leak_into_scores_or_appraisal_rates(
    spark, odd_dir, tmp_path
):
    tables = generate_edge_case_tables(seed=1)
    tables["asset_updates"] += [
        (
            -n,
            asset_id,
            1,
            "Savings",
            10.0**n,
            date(2025, 8, n),
            n == 5,
            *[datetime(2025, 8, n)] * 2,
        )
        for asset_id in [
            next(row[0] for row in tables["assets"] if row[0] in range(200))
        ]
        for n in range(1, 6)
    ]
    tables_dirs = odd_dir, write_tables(tmp_path, tables)

    scores, updated_scores = (
        queries.disposal_propensity(spark, path).collect() for path in tables_dirs
    )
    predictions, updated_predictions = (
        row_multiset(queries.predict_next_appraisal(spark, path))
        for path in tables_dirs
    )

    assert sum(row[-1] for row in updated_scores) == sum(row[-1] for row in scores) + 1
    assert dict(row[:2] for row in scores) == pytest.approx(
        dict(row[:2] for row in updated_scores)
    )
    assert predictions and predictions < updated_predictions


def test_price_model_learns_mean_reversion_with_calibrated_interval(spark):
    rng, level, quotes = Random(0), 0.0, []
    for offset in range(-2_000, 1_500):
        level = 0.9 * level + rng.gauss(0, 0.01)
        quotes.append((TODAY + timedelta(offset), 100 * math.exp(level), "Good", 0.02))
    stocks_df = table(spark, QUOTE_SCHEMA, quotes)
    future_prices = {day - timedelta(30): price for day, price, *_ in quotes}

    model = forecast.PriceModel.fit(stocks_df, TODAY)
    holdout_df = forecast.daily_signals(stocks_df, max(future_prices)).where(
        F.col("day") > TODAY
    )
    pdf = model.predict(holdout_df).toArrow().to_pandas()

    actual = pdf.day.map(future_prices)
    naive_forecast = (pdf.day - timedelta(30)).map(future_prices)
    assert (pdf.expected - actual).abs().mean() < 0.85 * (
        naive_forecast - actual
    ).abs().mean()
    assert 0.83 < actual.between(pdf["lower"], pdf["upper"]).mean() < 0.97


def test_forecast_applies_class_rates_and_stock_price_model(spark):
    assets = [
        (1, 1, "Cars", 1_000, TODAY),
        (2, 1, "Stocks", None, TODAY),
        (3, 2, "Cars", 100, TODAY),
    ]
    book = make_book(spark, [(1, "", ""), (2, "", "")], assets, [(TODAY, 50)])
    doubling_model = forecast.PriceModel(
        30, math.log(2), [0, 0, 0], [-math.log(4), math.log(3)]
    )

    first, second = sorted(
        forecast.forecast_portfolios(book, YEAR_END, doubling_model).collect()
    )

    assert first.forecast_day == date(2025, 1, 30)
    assert first[2:] == pytest.approx((1_050, 980, 905, 1_180))
    assert second[2:] == (100, 88, 88, 88)
    single_quote_model = forecast.PriceModel.fit(book.stocks, TODAY)
    with pytest.raises(Exception, match="needs over 30 days of prices"):
        forecast.forecast_portfolios(book, YEAR_END, single_quote_model).collect()


def test_short_price_history_yields_prediction_interval(spark):
    quotes = [(TODAY - timedelta(lag), 100 + lag % 7, None, None) for lag in range(40)]
    lower, upper = forecast.PriceModel.fit(
        table(spark, QUOTE_SCHEMA, quotes), TODAY
    ).error_bounds
    assert -0.1 < lower < 0 < upper < 0.1


def test_price_model_fit_collects_one_row_to_driver(spark, monkeypatch):
    quotes = [(TODAY - timedelta(lag), 100 + lag % 7, None, None) for lag in range(400)]
    stocks_df = table(spark, QUOTE_SCHEMA, quotes)
    row_counts = []

    def track_row_count(action):
        def wrapper(df):
            result = action(df)
            row_counts.append(len(result))
            return result

        return wrapper

    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(
            type(stocks_df), name, track_row_count(getattr(type(stocks_df), name))
        )
    assert forecast.PriceModel.fit(stocks_df, TODAY).error_bounds[1] > 0
    assert sum(row_counts) == 1


def test_prediction_interval_covers_out_of_sample_prices(spark):
    stocks_df = read_table(spark, data_dir("sf0.001"), "stocks")
    signals_df = forecast.daily_signals(stocks_df, HALF_YEAR_END.as_of)
    actuals_df = signals_df.select(
        F.date_sub("day", 30).alias("day"), F.exp("log_price").alias("price")
    )

    def interval_coverage(fit_date):
        holdout_df = signals_df.where(
            F.col("day").between(fit_date, fit_date + timedelta(151))
        )
        predictions_df = forecast.PriceModel.fit(stocks_df, fit_date).predict(
            holdout_df
        )
        pdf = predictions_df.join(actuals_df, "day").toArrow().to_pandas()
        return pdf.price.between(pdf["lower"], pdf["upper"]).mean()

    half_year_coverages = [
        interval_coverage(TODAY - timedelta(183 * lag)) for lag in range(5)
    ]
    assert np.mean(half_year_coverages) >= 0.9
    # The 2025 data spans only five independent horizons, so allow two standard errors.
    assert half_year_coverages[0] >= 0.9 - 2 * math.sqrt(0.9 * 0.1 / 5)


def test_forecast_covers_every_valued_client(spark, odd_dir):
    rows = queries.portfolio_forecast(spark, odd_dir).collect()
    clients_sql = f"SELECT client_id FROM ({load_sql_definition('valued_clients')})"
    assert row_multiset(row[:1] for row in rows) == sql_rows(clients_sql, odd_dir)
    assert all(
        row.lower_bound <= row.forecast_value <= row.upper_bound < math.inf
        for row in rows
    )
