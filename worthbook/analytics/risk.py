"""Portfolio risk metrics: maximum drawdown, value at risk and expected shortfall.

All clients hold the same stock, and all other assets change linearly over time. A portfolio's path
therefore depends only on its stock units and daily drift, so the price history is analyzed once and
clients are never exploded to one row per day.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date, timedelta
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import to_report_amounts, money_literal, times, to_double
from worthbook.model import Book, Terms
from worthbook.operators.exposures import (
    class_basis_sums,
    client_exposures,
    daily_drift,
)
from worthbook.operators.quotes import price_array, price_history


class PriceDrop(NamedTuple):
    """A price drop between two days, given as offsets from the start of the period."""

    peak: int
    trough: int
    drop: Decimal

    @property
    def days(self) -> int:
        return self.trough - self.peak


def drawdown_candidates(prices: Sequence[Decimal]) -> list[PriceDrop]:
    """Return a small set of peak-trough pairs that includes every portfolio's maximum drawdown.

    A portfolio loses ``units * drop - drift * days``. This is linear, so its maximum lies on the
    upper convex hull of the largest drops for each duration. A portfolio without stocks declines
    over the whole period or not at all.
    """
    hull: list[PriceDrop] = []
    for days in range(len(prices)):
        drops = [earlier - later for earlier, later in zip(prices, prices[days:])]
        peak = drops.index(max(drops))
        max_drop = PriceDrop(peak, peak + days, drops[peak])
        while len(hull) > 1 and _is_below_line(hull[-1], hull[-2], max_drop):
            hull.pop()
        hull.append(max_drop)
    return hull


def _is_below_line(point: PriceDrop, left: PriceDrop, right: PriceDrop) -> bool:
    rise = right.drop - left.drop
    run = right.days - left.days
    return (point.drop - left.drop) * run < rise * (point.days - left.days)


def drawdowns(book: Book, start_date: date, terms: Terms) -> DataFrame:
    """Compute each client's maximum drawdown between ``start_date`` and the valuation date.

    Only assets held on ``start_date`` are included. Ties are broken by earliest trough, then by
    earliest peak.
    """
    prices = price_history(book.stocks, start_date, terms.as_of)
    if prices[0] is None:
        # Stock holdings cannot be valued on the start date, so they are excluded.
        prices = [Decimal(0)] * len(prices)
    opening_book = book._replace(
        assets=book.assets.filter(F.col("date_market_value") <= start_date)
    )
    candidates = [
        F.struct(
            F.lit(candidate.peak).alias("peak"),
            F.lit(candidate.trough).alias("trough"),
            F.expr(money_literal(candidate.drop)).alias("drop"),
        )
        for candidate in drawdown_candidates(prices)
    ]

    def compute_gain(price_change: Column, days: Column) -> Column:
        return times(price_change, F.col("stock_units")) + times("drift", days)

    def evaluate_candidate(candidate: Column) -> Column:
        change = compute_gain(
            -candidate["drop"], candidate["trough"] - candidate["peak"]
        ).alias("change")
        return F.struct(
            change, candidate["trough"].alias("trough"), candidate["peak"].alias("peak")
        )

    peak = F.col("deepest.peak")
    gain_to_peak = compute_gain(
        price_array(price - prices[0] for price in prices)[peak], peak
    )
    return (
        client_exposures(
            opening_book, Terms(start_date, terms.rates), *class_basis_sums()
        )
        .withColumn("drift", daily_drift(terms.rates.signed()))
        .withColumn(
            "deepest",
            F.array_min(F.transform(F.array(*candidates), evaluate_candidate)),
        )
        .select(
            "client_id",
            F.date_add(F.lit(start_date), peak).alias("peak_day"),
            F.date_add(F.lit(start_date), F.col("deepest.trough")).alias("trough_day"),
            *to_report_amounts(
                peak_value=F.col("current") + gain_to_peak,
                drawdown=-F.col("deepest.change"),
            ),
        )
    )


def worst_unit_losses(
    prices: Sequence[Decimal | None], horizon: int, tail_percent: int
) -> list[float]:
    """Return the tail losses over ``horizon`` for one unit at the latest price, largest first."""
    price_ratios = [
        later / earlier
        for earlier, later in zip(prices, prices[horizon:])
        if earlier is not None and earlier > 0 and later > 0
    ]
    losses = sorted(
        (float(prices[-1] * (1 - ratio)) for ratio in price_ratios), reverse=True
    )
    return losses[: math.ceil(len(losses) * tail_percent / 100)]


def value_at_risk(
    book: Book, start_date: date, terms: Terms, horizon: int = 10, tail_percent: int = 5
) -> DataFrame:
    """Compute each client's value at risk and expected shortfall by historical simulation.

    Each day from ``start_date`` to the valuation date contributes its return over the preceding
    ``horizon`` days. Value at risk is the smallest tail loss and expected shortfall is the mean
    tail loss. Both are null if no window has positive prices at both ends.
    """
    prices = price_history(book.stocks, start_date - timedelta(horizon), terms.as_of)
    tail_losses = worst_unit_losses(prices, horizon, tail_percent)
    unit_losses = {
        "value_at_risk": tail_losses[-1] if tail_losses else None,
        "expected_shortfall": (
            math.fsum(tail_losses) / len(tail_losses) if tail_losses else None
        ),
    }
    drift_gain = to_double(times(daily_drift(terms.rates.signed()), horizon))
    return client_exposures(book, terms, *class_basis_sums()).select(
        "client_id",
        *[
            (F.col("stock_units") * F.lit(loss).cast("double") - drift_gain).alias(name)
            for name, loss in unit_losses.items()
        ],
    )
