"""Backtest values predicted by the daily rates against subsequent appraisals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import (
    to_report_amounts,
    sum_amounts,
    sum_money,
    to_double,
    to_money,
)
from worthbook.functions.valuation import rated_value
from worthbook.history.changelog import appraisal_pairs
from worthbook.model import Rates
from worthbook.plans.medians import exact_medians
from worthbook.plans.workspace import checkpoint

_GROUP = ["asset", "horizon"]


def appraisal_backtest(updates: DataFrame, rates: Rates) -> DataFrame:
    """Compute the rates' median percentage error by asset class and time between appraisals."""
    predictions = checkpoint(_backtest_pairs(updates, rates))
    totals = predictions.groupBy(*_GROUP).agg(
        F.count("*").alias("pairs"),
        sum_money("predicted").alias("predicted_value"),
        sum_amounts("market_value").alias("appraised_value"),
    )
    return totals.join(_median_errors(predictions), _GROUP).select(
        *_GROUP,
        "pairs",
        "median_error",
        "median_absolute_error",
        *to_report_amounts("predicted_value", "appraised_value"),
    )


def _backtest_pairs(updates: DataFrame, rates: Rates) -> DataFrame:
    days = F.col("elapsed_days")
    appraised = F.col("market_value")
    horizon = F.when(days <= 7, "week").when(days <= 30, "month").otherwise("longer")
    error = 100 * to_double(F.col("predicted") - to_money("market_value")) / appraised
    return (
        appraisal_pairs(updates)
        .withColumn(
            "predicted", rated_value(F.col("asset"), "previous_value", days, rates)
        )
        .select(
            "asset",
            horizon.alias("horizon"),
            "predicted",
            appraised,
            error.alias("error"),
        )
    )


def _median_errors(predictions: DataFrame) -> DataFrame:
    """Compute both medians in one search by treating signed and absolute errors as separate groups."""
    errors = F.posexplode(F.array("error", F.abs("error"))).alias(
        "is_absolute", "error"
    )
    medians = exact_medians(
        predictions.select(*_GROUP, errors), [*_GROUP, "is_absolute"], "error"
    )
    return medians.groupBy(*_GROUP).agg(
        F.min_by("median", "is_absolute").alias("median_error"),
        F.max_by("median", "is_absolute").alias("median_absolute_error"),
    )
