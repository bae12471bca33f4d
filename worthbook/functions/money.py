"""Exact arithmetic on monetary amounts stored as doubles.

Floating-point sums depend on row order and can round to the wrong cent. Amounts are therefore
converted to ``MONEY`` using their decimal representation.

``MONEY`` is a ``decimal(38, 6)`` holding the amount scaled by 1e10. Spark reduces the scale of any
result whose precision could exceed 38, but never below 6, so this type preserves 16 decimal places
of an amount through every sum and product. That covers every digit of any double from 1 upwards.
Values of 1e21 or more raise an error, regardless of the session's ANSI setting.

Decimal addition is about ten times slower than integer addition, so amounts in large tables are
*split*: the fast path stores a 64-bit count of *units* of 0.0001, and only amounts that are too
precise or too large for that fall back to a decimal *remainder*.

Arguments of type ``str`` are column names or SQL expressions.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 6)
# The smallest double that does not round to zero as MONEY.
MIN_AMOUNT = 5e-17
UNITS_PER_AMOUNT = 10_000

_SCALE_DIGITS = 10
_PER_UNIT = 10**_SCALE_DIGITS // UNITS_PER_AMOUNT
# Leave one digit of headroom so a few values can be added without another overflow check.
_RANGE_CHECK_TYPE = "decimal(37, 6)"
# Placeholder for an out-of-range value; defers the error until the value is known to be used.
_OVERFLOW_SENTINEL = f"{'9' * 32}.000000"
_OVERFLOW_ERROR_SQL = (
    "raise_error('an amount or a total of 1e21 or more cannot be held exactly')"
)
_LOW_BITS = 20
_LOW_MASK = (1 << _LOW_BITS) - 1
# Below this magnitude, doubles can distinguish all amounts with four decimal places.
_PRECISE_BELOW = 1e10


def to_cents(amount: str) -> Column:
    """Round a floating-point amount to cents (half away from zero), returning a double."""
    as_double = f"double({amount})"
    return F.expr(
        f"if(rint({as_double} * 100) / 100 = {as_double}, {as_double}, round({as_double}, 2))"
    )


def float_to_double_sql(price: str) -> str:
    """Build SQL that widens a float via its shortest decimal string, so 19.99 stays 19.99."""
    is_exact_integer = f"{price} = rint({price}) AND abs({price}) < {2**24}"
    return f"if({is_exact_integer}, double({price}), double(string({price})))"


def whole_units_sql(amount: str, quantity: str = "1") -> str:
    """Build SQL for ``amount * quantity`` in units, as a double; null outside the fast path."""
    units = f"rint(({amount}) * {UNITS_PER_AMOUNT})"
    is_small = f"abs({amount}) * {quantity} < {_PRECISE_BELOW}"
    return f"if({units} / {UNITS_PER_AMOUNT} = ({amount}) AND {is_small}, {units} * {quantity}, NULL)"


def _scaled_decimal_sql(amount: str) -> str:
    return f"try_cast({amount} AS decimal(37, 16)) * {10**_SCALE_DIGITS}BD"


def split(amount: str, quantity: str = "1") -> tuple[str, str]:
    """Split ``amount * quantity`` into SQL for units and remainder (null on the fast path)."""
    units = whole_units_sql(amount, quantity)
    is_not_null = f"({amount}) * {quantity} IS NOT NULL"
    remainder = f"coalesce(try_multiply({_scaled_decimal_sql(amount)}, {quantity}), {_OVERFLOW_SENTINEL})"
    return (
        f"coalesce(bigint({units}), if({is_not_null}, 0, NULL))",
        f"if({units} IS NULL AND {is_not_null}, {remainder}, NULL)",
    )


def to_money(amount: str) -> Column:
    """Convert a double to MONEY."""
    fast_path = f"bigint({whole_units_sql(amount)}) * {_PER_UNIT}BD"
    return F.expr(
        f"coalesce({fast_path}, {_scaled_decimal_sql(amount)}, if(isnull({amount}), NULL, {_OVERFLOW_ERROR_SQL}))"
    )


def money_literal(amount: Decimal | None) -> str:
    """Build a SQL literal of type MONEY."""
    literal = "NULL" if amount is None else f"'{amount:f}E{_SCALE_DIGITS}'"
    return f"CAST({literal} AS {MONEY.simpleString()})"


def to_double(money: Column | str) -> Column:
    """Convert MONEY to the nearest double."""
    return F.concat(_to_column(money).cast("string"), F.lit(f"E-{_SCALE_DIGITS}")).cast(
        "double"
    )


def sum_split_amounts(
    units: str, remainder: str, weight: str | None = None, where: str | None = None
) -> Column:
    """Aggregate split amounts into an exact MONEY sum, with an optional integer ``weight``.

    Like ``sum``, this ignores nulls and returns null if no values remain. A full book would
    overflow a single 64-bit sum, so the low 20 bits and the high bits are summed separately.
    Overflow errors are deferred to ``in_range``, since the total may still be filtered out.
    """
    high = f"shiftright({units}, {_LOW_BITS})"
    low = f"(({units}) & {_LOW_MASK})"
    row_filter = f" FILTER (WHERE {where})" if where else ""
    predicates = [f"{term} IS NOT NULL" for term in (remainder, weight) if term] + [
        f"({where or True})"
    ]
    remainder_filter = f" FILTER (WHERE {' AND '.join(predicates)})"
    if weight:
        high = f"{high} * ({weight}) + shiftright({low} * ({weight}), {_LOW_BITS})"
        low = f"({low} * ({weight})) & {_LOW_MASK}"
        remainder = (
            f"coalesce(try_multiply({remainder}, {weight}), {_OVERFLOW_SENTINEL})"
        )
    units_sum = f"sum({high}){row_filter} * {_PER_UNIT << _LOW_BITS}BD + sum({low}){row_filter} * {_PER_UNIT}BD"
    no_remainders = f"count(*){remainder_filter} = 0"
    total = f"try_add({units_sum}, if({no_remainders}, 0, try_sum({remainder}){remainder_filter}))"
    return F.expr(f"coalesce({total}, if({no_remainders}, NULL, {_OVERFLOW_SENTINEL}))")


def sum_remainders(remainder: str) -> Column:
    """Aggregate the remainders of split amounts into a single remainder."""
    return F.expr(
        f"if(count({remainder}) = 0, NULL, coalesce(try_sum({remainder}), {_OVERFLOW_SENTINEL}))"
    )


def sum_amounts(
    amount: str, where: str | None = None, weight: str | None = None
) -> Column:
    """Aggregate non-null doubles into an exact MONEY sum, or zero if there are none."""
    return _cast_money_or_raise(
        or_zero(sum_split_amounts(*split(amount), weight, where))
    )


def sum_money(money: Column | str) -> Column:
    """Sum MONEY values, returning zero if there are none. Intended for pre-aggregated rows."""
    return F.when(F.count(money) > 0, _cast_money_or_raise(F.try_sum(money))).otherwise(
        0
    )


def sum_money_over_window(money: str, window: WindowSpec) -> Column:
    """Sum MONEY values over a window, returning null if there are none."""
    return F.when(
        F.count(money).over(window) > 0,
        _cast_money_or_raise(F.try_sum(money).over(window)),
    )


def times(money: Column | str, factor: Column | Decimal | int) -> Column:
    """Multiply MONEY by an integer or decimal factor."""
    if isinstance(money, str) and not isinstance(factor, Column):
        return F.expr(
            _check_overflow_sql(f"try_multiply({money}, {Decimal(factor):f}BD)", money)
        )
    money, factor = _to_column(money), F.lit(factor)
    product = _cast_money_or_raise(F.try_multiply(money, factor))
    return F.when(money.isNotNull() & factor.isNotNull(), product)


def _check_overflow_sql(result: str, operand: str) -> str:
    checked = f"coalesce(try_cast({result} AS {_RANGE_CHECK_TYPE}), if({operand} IS NULL, NULL, {_OVERFLOW_ERROR_SQL}))"
    return f"CAST({checked} AS {MONEY.simpleString()})"


def _cast_money_or_raise(money: Column) -> Column:
    return F.coalesce(
        money.try_cast(_RANGE_CHECK_TYPE), F.expr(_OVERFLOW_ERROR_SQL)
    ).cast(MONEY)


def in_range(totals: DataFrame, factor: str | None = None) -> DataFrame:
    """Multiply MONEY columns by an optional integer ``factor`` and raise an error on overflow."""

    def build_range_check(name: str) -> str:
        money = (
            f"if({factor} = 1, {name}, try_multiply({name}, {factor}))"
            if factor
            else name
        )
        return f"{_check_overflow_sql(money, name)} AS {name}"

    return totals.selectExpr(
        *[
            build_range_check(field.name) if field.dataType == MONEY else field.name
            for field in totals.schema
        ]
    )


def _to_column(expr: Column | str) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def or_zero(number: Column | str) -> Column:
    """Replace null with zero, preserving the column's type."""
    return F.coalesce(number, F.lit(0))


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two columns with ``sum`` semantics: the result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def round_to_cents(money: Column) -> Column:
    """Round MONEY to cents (half away from zero)."""
    return F.round(money, 2 - _SCALE_DIGITS).cast(MONEY)


def percentage(part: Column, total: Column) -> Column:
    """Return a MONEY amount as a percentage of ``total``, to four places; null for a zero total."""
    return F.try_divide(part, total) * 100


def to_report_amounts(*names: str, **columns: Column) -> list[Column]:
    """Convert MONEY columns to doubles for reporting: ``names`` first, then ``columns``."""
    report_columns = {name: F.col(name) for name in names} | columns
    return [to_double(column).alias(name) for name, column in report_columns.items()]
