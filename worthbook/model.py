"""Core data model: asset classes, table schemas and valuation parameters."""

from __future__ import annotations

from dataclasses import dataclass, field, fields
from datetime import date
from decimal import Context, Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Asset classes as stored in the assets table. Matching is case- and whitespace-sensitive.
SAVINGS = "Savings"
CARS = "Cars"
STOCKS = "Stocks"
PROPERTY = "Property"
ASSET_CLASSES = (SAVINGS, CARS, STOCKS, PROPERTY)

# Asset classes revalued at a daily rate, mapped to the rate's name and sign.
RATED_CLASSES = {
    SAVINGS: ("inflation", -1),
    CARS: ("depreciation", -1),
    PROPERTY: ("property_revaluation", 1),
}
# Spark's decimal limits: a maximum precision and scale of 38.
_SPARK_DECIMAL_CONTEXT = Context(prec=38, Emin=-1)
# At this daily rate, an amount of 1 overflows the range of exact arithmetic in a single day.
RATE_LIMIT = 10**21

# Report labels for unknown asset classes and for subtotals.
OTHER = "Other"
ALL = "All"


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INVESTOR_SCHEMA = schema(client_id=LongType(), name=StringType(), surname=StringType())
ASSET_SCHEMA = schema(
    asset_id=LongType(),
    client_id=LongType(),
    asset=StringType(),
    market_value=DoubleType(),
    date_market_value=DateType(),
)
QUOTE_SCHEMA = schema(
    quote_date=DateType(),
    stock_price=FloatType(),
    news=StringType(),
    interest_rate=DoubleType(),
)
UPDATE_SCHEMA = schema(
    update_id=LongType(),
    **{column.name: column.dataType for column in ASSET_SCHEMA},
    removed=BooleanType(),
    changed_at=TimestampNTZType(),
    received_at=TimestampNTZType(),
)
RATE_CONFIG_SCHEMA = schema(
    config_name=StringType(),
    inflation=DoubleType(),
    depreciation=DoubleType(),
    property_revaluation=DoubleType(),
)
LINE_SCHEMA = schema(file_name=StringType(), line_no=LongType(), raw_line=StringType())
DOCUMENT_SCHEMA = schema(file_name=StringType(), body=StringType())
REPORT_SCHEMA = schema(
    client_id=LongType(),
    name=StringType(),
    surname=StringType(),
    market_value=DoubleType(),
    current_market_value=DoubleType(),
    absolute_assets_value_fluctuation=DoubleType(),
    percentage_assets_value_fluctuation=DoubleType(),
)

# Asset columns that an update can modify.
ASSET_FIELDS = ("client_id", "asset", "market_value", "date_market_value")


class Book(NamedTuple):
    """The three input tables of a valuation."""

    investors: DataFrame
    assets: DataFrame
    stocks: DataFrame


@dataclass(frozen=True)
class Rates:
    """Simple (non-compounding) daily rates. Floats are converted to ``Decimal`` via ``str``."""

    inflation: Decimal = Decimal("0.00003")
    depreciation: Decimal = Decimal("0.004")
    property_revaluation: Decimal = Decimal("0.0015")

    def __post_init__(self) -> None:
        for rate in fields(self):
            object.__setattr__(
                self, rate.name, _validate_rate(rate.name, getattr(self, rate.name))
            )

    def signed(self) -> dict[str, Decimal]:
        """Return the signed daily rate of each rated class. Negative rates reduce value."""
        return {
            asset: sign * getattr(self, name)
            for asset, (name, sign) in RATED_CLASSES.items()
        }


def _validate_rate(name: str, value: object) -> Decimal:
    if isinstance(value, bool) or not isinstance(value, (int, float, Decimal)):
        raise ValueError(f"{name} must be a number, not {value!r}")
    rate = Decimal(str(value))
    if not rate.is_finite() or abs(rate) >= RATE_LIMIT:
        raise ValueError(f"{name} cannot be applied exactly at {value}")
    return Decimal(f"{_SPARK_DECIMAL_CONTEXT.normalize(rate):f}")


@dataclass(frozen=True)
class Terms:
    """Valuation parameters: the as-of date and the rates to apply."""

    as_of: date = field(default_factory=date.today)
    rates: Rates = Rates()


# Reporting dates for the built-in queries: the cutoffs of the assets table and the change log.
YEAR_START = date(2024, 1, 1)
LAST_QUARTER_START = date(2024, 10, 1)
YEAR_END = Terms(date(2024, 12, 31))
HALF_YEAR_END = Terms(date(2025, 6, 30))
