"""Column expressions for valuing a single holding."""

from __future__ import annotations

import math
from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from worthbook.functions.money import (
    UNITS_PER_AMOUNT,
    times,
    to_double,
    to_money,
    whole_units_sql,
)
from worthbook.model import ASSET_CLASSES, OTHER, STOCKS, Rates

# Doubles exactly represent every integer below this limit, and powers of ten well beyond it.
_MAX_SAFE_INTEGER = 2**53
# Exceeds the number of days between any two dates.
_UNBOUNDED_DAYS = 2**40


def asset_class(asset: Column) -> Column:
    """Return the asset class for reporting, mapping unknown classes to ``Other``."""
    return F.when(asset.isin(*ASSET_CLASSES), asset).otherwise(OTHER)


def when_asset_class(
    asset: Column, values_by_class: Mapping[str, Column | Decimal | float]
) -> Column:
    """Build a CASE expression that maps each asset class to its value; null if unmapped."""
    (first_class, first_value), *remaining = values_by_class.items()
    case_expr = F.when(asset == first_class, first_value)
    for class_name, value in remaining:
        case_expr = case_expr.when(asset == class_name, value)
    return case_expr


def age_in_days(valued_on: Column, as_of: date) -> Column:
    """Return the calendar days from ``valued_on`` to ``as_of``; negative for a future date."""
    return F.datediff(F.lit(as_of), valued_on)


def cost_basis(asset: Column, recorded_value: Column, quoted_price: Column) -> Column:
    """Return a holding's value on its recorded date: the stock quote, else the recorded value."""
    return F.when(asset == STOCKS, quoted_price).otherwise(recorded_value)


def rated_value(asset: Column, basis: str, days: Column, rates: Rates) -> Column:
    """Compute ``basis * (1 + rate * days)`` as MONEY, unclamped; null if the class has no rate."""
    factors = {name: 1 + F.lit(rate) * days for name, rate in rates.signed().items()}
    return times(to_money(basis), when_asset_class(asset, factors))


def rated_amount(asset: Column, basis: str, days: Column, rates: Rates) -> Column:
    """Compute ``rated_value`` as the nearest double.

    Most values are a ratio of two integers that are exact as doubles, so they skip decimal math.
    """
    decimal_fallback = to_double(rated_value(asset, basis, days, rates))
    scale = 10 ** max(-rate.as_tuple().exponent for rate in rates.signed().values())
    if scale >= _MAX_SAFE_INTEGER:
        return decimal_fallback
    scaled_rate = when_asset_class(
        asset, {name: float(rate * scale) for name, rate in rates.signed().items()}
    )
    units = F.expr(whole_units_sql(basis))
    growth = scaled_rate * days
    is_exact = F.abs(units) * (scale + F.abs(growth)) < _MAX_SAFE_INTEGER
    # Adding zero normalizes -0.0 to 0.0.
    fast_path = units * (scale + growth) / float(scale * UNITS_PER_AMOUNT) + 0.0
    return F.when(is_exact, fast_path).otherwise(decimal_fallback)


def factor_sign(asset: Column, days: Column, rates: Rates) -> Column:
    """Compute the exact sign of ``1 + rate * days`` without decimals; null if there is no rate."""

    def get_sign(rate: Decimal) -> Column:
        if not rate:
            return F.lit(1.0)
        zero_crossing = -1 / Fraction(rate)
        threshold = (math.floor(zero_crossing) + math.ceil(zero_crossing)) / 2
        return F.signum((days - threshold) * math.copysign(1, rate))

    return when_asset_class(
        asset, {name: get_sign(rate) for name, rate in rates.signed().items()}
    )


def positive_value_age_range(
    asset: Column, basis: Column, rates: Rates
) -> tuple[Column, Column]:
    """Return the min and max age at which ``rated_value`` is positive; nulls if it never is."""

    def get_age_bounds(rate: Decimal) -> Column:
        if not rate:
            return F.when(basis > 0, F.lit([-_UNBOUNDED_DAYS, _UNBOUNDED_DAYS]))
        zero_crossing = max(-_UNBOUNDED_DAYS, min(_UNBOUNDED_DAYS, -1 / Fraction(rate)))
        trend = basis if rate > 0 else -basis
        return F.when(
            trend > 0, F.lit([math.floor(zero_crossing) + 1, _UNBOUNDED_DAYS])
        ).when(trend < 0, F.lit([-_UNBOUNDED_DAYS, math.ceil(zero_crossing) - 1]))

    bounds = when_asset_class(
        asset, {name: get_age_bounds(rate) for name, rate in rates.signed().items()}
    )
    return bounds[0], bounds[1]
