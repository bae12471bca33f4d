"""Queries that fit each model on earlier data, save it, and apply it to later data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worthbook.history.changelog import appraisal_pairs
from worthbook.learning import appraisals, disposals, forecast, segments
from worthbook.learning.classes import ClassModel
from worthbook.learning.values import ValueModel
from worthbook.model import ASSET_CLASSES, RATED_CLASSES, YEAR_END
from worthbook.plans.workspace import checkpoint, scratch_folder
from worthbook.sources.config import write_rates
from worthbook.sources.tables import (
    read_book,
    read_table,
    read_tables,
    materialize_table,
)

# Exclusive end date of the training data for each type of model.
ASSET_CUTOFF = date(2024, 12, 1)
DISPOSAL_CUTOFF = date(2025, 4, 1)
APPRAISAL_CUTOFF = date(2025, 5, 1)


def fit_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily rates from appraisals and write them as a config for the valuation job."""
    fitted_rates = checkpoint(
        appraisals.fit_class_rates(_load_appraisal_pairs(spark, data_dir))
    )
    config_path = f"{scratch_folder(spark, 'fitted-rates')}/rates.json"
    write_rates(spark, appraisals.to_rates(fitted_rates, YEAR_END.rates), config_path)
    return fitted_rates


def predict_next_appraisal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted values for appraisals from May on, training on earlier ones."""
    train, test = _train_test_split(
        _load_appraisal_pairs(spark, data_dir),
        F.to_date("changed_at") < APPRAISAL_CUTOFF,
    )
    model = appraisals.AppraisalModel.fit(train).save(
        scratch_folder(spark, "appraisal-model")
    )
    actual = F.col("market_value").alias("actual_value")
    return model.predict(test).select(
        "update_id",
        "asset",
        "elapsed_days",
        "previous_value",
        actual,
        "predicted_value",
    )


def infer_asset_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the class of assets without a known one, and of the newest assets as a holdout."""
    assets = _materialize_distinct(read_table(spark, data_dir, "assets"))
    train, test = _train_test_split(
        assets, F.col("asset").isin(*ASSET_CLASSES) & _is_before_cutoff()
    )
    return (
        ClassModel.fit(train).save(scratch_folder(spark, "class-model")).predict(test)
    )


def impute_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the value of assets without a valid one, and of the newest assets as a holdout."""
    rated = read_table(spark, data_dir, "assets").filter(
        F.col("asset").isin(*RATED_CLASSES)
    )
    train, test = _train_test_split(
        _materialize_distinct(rated), (F.col("market_value") > 0) & _is_before_cutoff()
    )
    return (
        ValueModel.fit(train).save(scratch_folder(spark, "value-model")).predict(test)
    )


def disposal_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disposal score and actual outcome of each asset still registered after Q1."""
    assets, updates = read_tables(spark, data_dir, "assets", "asset_updates")
    lifecycles = checkpoint(disposals.asset_lifecycles(assets, updates))
    model = disposals.DisposalModel.fit(lifecycles, DISPOSAL_CUTOFF)
    scored = model.save(scratch_folder(spark, "disposal-model")).predict(
        lifecycles, DISPOSAL_CUTOFF
    )
    return scored.select(
        "asset_id", "score", F.isnotnull("removed_on").alias("removed_later")
    )


def client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's asset allocation and its assignment to one of four k-means segments."""
    shares = checkpoint(segments.class_shares(read_book(spark, data_dir), YEAR_END))
    path = f"{scratch_folder(spark, 'segments')}/centres.json"
    segments.Segments.fit(shares).save(spark, path)
    return segments.Segments.load(spark, path).assign(shares)


def portfolio_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each client's value 30 days after year end, with a 90% prediction interval."""
    book = read_book(spark, data_dir)
    path = f"{scratch_folder(spark, 'price-model')}/model.json"
    forecast.PriceModel.fit(book.stocks, YEAR_END.as_of).save(spark, path)
    return forecast.forecast_portfolios(
        book, YEAR_END, forecast.PriceModel.load(spark, path)
    )


def _load_appraisal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = appraisal_pairs(read_table(spark, data_dir, "asset_updates"))
    columns = (
        "update_id",
        "changed_at",
        "asset",
        "elapsed_days",
        "previous_value",
        "market_value",
    )
    return checkpoint(pairs.select(*columns))


def _materialize_distinct(assets: DataFrame) -> DataFrame:
    """Deduplicate and store as a table, so fitting and predicting benefit from column pruning."""
    return materialize_table(
        assets.distinct(), scratch_folder(assets.sparkSession, "distinct-assets")
    )


def _is_before_cutoff() -> Column:
    return F.col("date_market_value") < ASSET_CUTOFF


def _train_test_split(
    df: DataFrame, is_training: Column
) -> tuple[DataFrame, DataFrame]:
    """Split into rows where ``is_training`` is true and rows where it is false or null."""
    return df.filter(is_training), df.filter(~is_training.eqNullSafe(True))
