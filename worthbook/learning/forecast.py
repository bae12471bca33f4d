"""Forecast portfolio values. Rates are taken as given; only the stock price is forecast."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from worthbook.functions.money import or_zero, times, to_double
from worthbook.functions.valuation import when_asset_class
from worthbook.model import Book, Terms
from worthbook.operators.exposures import (
    class_basis_sums,
    client_exposures,
    daily_drift,
)
from worthbook.operators.quotes import forward_fill
from worthbook.sources.storage import read_text, write_text

NEWS_SENTIMENT_SCORES = {"excellent": 2.0, "good": 1.0, "bad": -1.0, "awful": -2.0}
SIGNALS = ("above_trend", "mood", "interest_rate")
HORIZON_DAYS = 30
COVERAGE = 0.9

_TREND_DAYS = 365
_SENTIMENT_DAYS = 7
# Regularisation towards a zero return has the weight of this many horizons of data.
_PRIOR_HORIZONS = 4


def daily_signals(stocks: DataFrame, end_date: date) -> DataFrame:
    """Return the log of the latest positive price and the point-in-time signals for each day.

    With one row per day, the data is small enough for unpartitioned windows.
    """
    sentiment = when_asset_class(F.lower(F.trim("news")), NEWS_SENTIMENT_SCORES)
    daily_sentiment = stocks.groupBy(F.col("quote_date").alias("day")).agg(
        F.avg(sentiment).alias("mood")
    )
    log_price = F.log("stock_price")

    def trailing_mean(signal: Column, days: int) -> Column:
        return F.avg(signal).over(Window.orderBy("day").rowsBetween(1 - days, 0))

    return (
        forward_fill(stocks.filter(F.col("stock_price") > 0), "stock_price", end_date)
        .join(forward_fill(stocks, "interest_rate", end_date), "day", "left")
        .join(daily_sentiment, "day", "left")
        .select(
            "day",
            log_price.alias("log_price"),
            (log_price - trailing_mean(log_price, _TREND_DAYS)).alias("above_trend"),
            or_zero(trailing_mean(F.col("mood"), _SENTIMENT_DAYS)).alias("mood"),
            or_zero("interest_rate").alias("interest_rate"),
        )
    )


@dataclass(frozen=True)
class PriceModel:
    """A ridge regression of the log return over the horizon on the day's ``SIGNALS``.

    The prediction interval comes from walk-forward errors: each past day is forecast by a fit to
    only the returns known on that day. Returns less than a horizon apart overlap, so the conformal
    quantile is raised to reflect the smaller effective sample size.
    """

    horizon: int
    intercept: float
    weights: list[float]
    error_bounds: list[float | None]

    @classmethod
    def fit(
        cls, stocks: DataFrame, as_of: date, horizon: int = HORIZON_DAYS
    ) -> PriceModel:
        """Fit on quotes up to ``as_of``, collecting only the coefficients and the error margin.

        A price history shorter than the horizon yields no forecast errors. The resulting model has
        no bounds, and using it to forecast a portfolio that holds stocks raises an error.
        """
        by_day = Window.orderBy("day")
        log_return = F.lead("log_price", horizon).over(by_day) - F.col("log_price")
        history = daily_signals(stocks, as_of).withColumn("log_return", log_return)
        signals = [F.lit(1.0), *map(F.col, SIGNALS)]
        fitted = _with_expanding_fit(
            history.filter(F.isnotnull("log_return")),
            signals,
            _PRIOR_HORIZONS * horizon,
        )
        lagged_coefs = F.lag("fit", horizon).over(by_day)
        expected = or_zero(
            sum(signal * lagged_coefs[i] for i, signal in enumerate(signals))
        )
        errors = fitted.withColumn("error", F.abs(F.col("log_return") - expected))

        n_errors = F.count("*").over(Window.partitionBy())
        quantile = F.least(COVERAGE * (1 + horizon / n_errors), F.lit(1.0))
        rank = F.row_number().over(Window.orderBy("error")) - 1
        covered_error = F.when(
            rank <= F.ceil(quantile * (n_errors - 1)), F.col("error")
        )
        ranked = errors.withColumn("covered", covered_error)
        latest_coefs, margin = ranked.agg(
            F.max_by("fit", "day"), F.max("covered")
        ).first()
        if latest_coefs is None:
            return cls(horizon, 0.0, [0.0] * len(SIGNALS), [None, None])
        intercept, *weights = latest_coefs
        return cls(horizon, intercept, weights, [-margin, margin])

    def predict(self, signals: DataFrame) -> DataFrame:
        """Forecast the price and bounds one horizon after each ``day`` of ``daily_signals``."""
        contributions = [
            weight * F.col(name) for name, weight in zip(SIGNALS, self.weights)
        ]
        expected = sum(contributions, F.col("log_price") + self.intercept)
        errors = dict(zip(("expected", "lower", "upper"), (0.0, *self.error_bounds)))
        prices = [
            F.exp(expected + F.lit(error)).alias(name) for name, error in errors.items()
        ]
        return signals.select("day", *prices)

    def save(self, spark: SparkSession, path: str) -> None:
        write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> PriceModel:
        return cls(**json.loads(read_text(spark, path)))


def _with_expanding_fit(
    history: DataFrame, signals: list[Column], prior_days: int
) -> DataFrame:
    """Add ``fit``: each day's expanding-window ridge coefficients, computed from running sums.

    Each signal's penalty is scaled by its variance to date, making the fit scale-invariant.
    """
    n_signals = len(signals)

    def solve_ridge(xtx: pa.Array, xty: pa.Array) -> pa.Array:
        xtx = xtx.flatten().to_numpy().reshape(-1, n_signals, n_signals)
        xty = xty.flatten().to_numpy().reshape(-1, n_signals, 1)
        # The first signal is the intercept term, so its sum of squares is the number of days.
        means = xtx / xtx[:, :1, :1]
        variances = np.diagonal(means, axis1=1, axis2=2) - means[:, 0] ** 2
        penalties = prior_days * np.where(variances > 1e-12, variances, 1.0)
        coefs = np.linalg.solve(xtx + penalties[:, None] * np.eye(n_signals), xty)
        return pa.array(coefs[..., 0].tolist(), pa.list_(pa.float64()))

    expanding_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)

    def running_sums(*factors: Column) -> Column:
        return F.array(
            *[F.sum(x * y).over(expanding_window) for x in signals for y in factors]
        )

    sums = {
        "products": running_sums(*signals),
        "moments": running_sums(F.col("log_return")),
    }
    return history.withColumns(sums).withColumn(
        "fit", F.arrow_udf(solve_ridge, "array<double>")(*sums)
    )


def forecast_portfolios(book: Book, terms: Terms, model: PriceModel) -> DataFrame:
    """Return each client's current and forecast value, with a 90% prediction interval."""
    current_signals = daily_signals(book.stocks, terms.as_of).filter(
        F.col("day") == terms.as_of
    )
    drift = times(daily_drift(terms.rates.signed()), model.horizon)
    rated_value = to_double(F.col("current") - F.col("stocks_value") + drift)
    units = F.col("stock_units")
    short_history_error = F.raise_error(
        f"forecasting stocks needs over {model.horizon} days of prices"
    )

    def value_at(price_field: str) -> Column:
        unit_value = F.coalesce(F.col("prices")[price_field], short_history_error)
        return rated_value + F.when(units > 0, units * unit_value).otherwise(0)

    return (
        client_exposures(book, terms, *class_basis_sums())
        .withColumn(
            "prices", model.predict(current_signals).select(F.struct("*")).scalar()
        )
        .select(
            "client_id",
            F.lit(terms.as_of + timedelta(model.horizon)).alias("forecast_day"),
            to_double("current").alias("current_market_value"),
            value_at("expected").alias("forecast_value"),
            value_at("lower").alias("lower_bound"),
            value_at("upper").alias("upper_bound"),
        )
    )
