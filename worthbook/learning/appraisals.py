"""Daily rates fitted to consecutive appraisals by Huber regression, robust to data entry errors."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import or_zero
from worthbook.learning.tables import TableModel
from worthbook.model import RATED_CLASSES, Rates
from worthbook.plans.ordered import SlicedWindowGroups

HUBER_THRESHOLD = 0.05


def huber_slopes(
    pairs: DataFrame, growth: Column, threshold: float = HUBER_THRESHOLD
) -> DataFrame:
    """Fit ``daily_rate`` per class, minimizing the Huber loss of ``growth - rate * elapsed_days``.

    A pair's gradient is proportional to its residual within the threshold and constant beyond it.
    The total negative gradient is therefore piecewise linear and non-increasing in the rate, with
    breakpoints where a pair enters or leaves the quadratic region. Running sums over the
    breakpoints give every segment in one pass, and the exact minimum is where the gradient is zero.
    If it is zero over an interval, the midpoint is used.
    """
    days = F.col("days")
    rate = F.col("rate")
    curvature = F.col("running_stiffness")
    segments = SlicedWindowGroups(["asset"], [rate, F.desc("enters")]).with_sums(
        _huber_breakpoints(pairs, growth, threshold),
        days=days,
        stiffness=F.col("stiffness"),
        moment=F.col("moment"),
    )
    # Pairs yet to enter the quadratic region add to the negative gradient; those past it subtract.
    # Each pair has two breakpoints, so halve the total.
    net_days = F.col("total_days") / 2 - F.col("running_days")
    intercept = threshold * net_days + F.col("running_moment")

    is_plateau_start = (curvature == 0) & (net_days == 0)
    is_plateau_end = (curvature == F.col("stiffness")) & (net_days + days == 0)
    plateau_midpoint = F.avg(F.when(is_plateau_start | is_plateau_end, rate))
    descent_position = F.when(intercept >= rate * curvature, F.col("running_days"))
    gradient_root = F.max_by(F.try_divide(intercept, curvature), descent_position)
    optimal_rate = F.coalesce(plateau_midpoint, gradient_root)
    return segments.groupBy("asset").agg(optimal_rate.alias("daily_rate"))


def _huber_breakpoints(pairs: DataFrame, growth: Column, threshold: float) -> DataFrame:
    """Return each pair's entry and exit breakpoints with their gradient coefficient deltas."""
    days = F.col("elapsed_days").cast("long")
    is_entry = F.col("enters")

    def negate_on_exit(term: Column) -> Column:
        return F.when(is_entry, term).otherwise(-term)

    return pairs.withColumn("enters", F.explode(F.lit([True, False]))).select(
        "asset",
        is_entry,
        days.alias("days"),
        ((growth - negate_on_exit(F.lit(threshold))) / days).alias("rate"),
        negate_on_exit(days * days).alias("stiffness"),
        # Use a decimal so an outlier cancels exactly from the running sum at its exit breakpoint.
        negate_on_exit((days * growth).cast("decimal(36, 16)")).alias("moment"),
    )


def fit_class_rates(pairs: DataFrame, threshold: float = HUBER_THRESHOLD) -> DataFrame:
    """Fit a signed linear rate per rated class and return it with the pair count and mean loss."""
    growth = F.col("market_value") / F.col("previous_value") - 1
    error = F.abs(growth - F.col("daily_rate") * F.col("elapsed_days"))
    loss = F.when(error <= threshold, error * error / 2).otherwise(
        threshold * (error - threshold / 2)
    )
    # Small enough to broadcast: one row per rated class.
    slopes = F.broadcast(huber_slopes(pairs, growth, threshold))
    return (
        pairs.join(slopes, "asset")
        .groupBy("asset")
        .agg(
            F.count("*").alias("pairs"),
            F.first("daily_rate").alias("daily_rate"),
            F.avg(loss).alias("mean_loss"),
        )
    )


def to_rates(fitted_rates: DataFrame, defaults: Rates) -> Rates:
    """Convert fitted rates to ``Rates`` for valuation, using the defaults for missing classes."""
    overrides = {}
    for asset, daily_rate in fitted_rates.select("asset", "daily_rate").take(
        len(RATED_CLASSES)
    ):
        name, sign = RATED_CLASSES[asset]
        overrides[name] = sign * daily_rate
    return replace(defaults, **overrides)


@dataclass(frozen=True)
class AppraisalModel(TableModel):
    """Predicts an appraisal from the previous one using a compounding daily rate per class."""

    drifts: DataFrame

    @classmethod
    def fit(cls, pairs: DataFrame) -> AppraisalModel:
        return cls(huber_slopes(pairs, F.log("market_value") - F.log("previous_value")))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_value``, using only the asset class, previous value and elapsed days."""
        log_growth = or_zero("daily_rate") * F.col("elapsed_days")
        compounded = F.when(log_growth == 0, F.col("previous_value")).otherwise(
            F.exp(F.log("previous_value") + log_growth)
        )
        # Clamp the prediction so it stays finite and positive on double overflow or underflow.
        predicted = F.least(
            F.greatest(compounded, F.lit(math.ulp(0))), F.lit(sys.float_info.max)
        )
        # Small enough to broadcast: one row per rated class.
        pairs_with_rates = pairs.join(F.broadcast(self.drifts), "asset", "left")
        return pairs_with_rates.select(
            *pairs.columns, predicted.alias("predicted_value")
        )
