"""Strict ingestion of asset files: load valid records and quarantine the rest."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worthbook.functions.valuation import asset_class
from worthbook.model import ASSET_SCHEMA, LINE_SCHEMA, OTHER, STOCKS
from worthbook.plans.fence import with_pushdown_barrier
from worthbook.sources.csv_files import (
    filter_data_lines,
    field_count,
    cast_fields,
    with_fields,
)
from worthbook.sources.tables import materialize_table


class ValidationResult(NamedTuple):
    """Accepted and rejected records. Every record is in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame


def validate_asset_lines(numbered_lines: DataFrame) -> ValidationResult:
    """Split lines into typed valid records and raw rejected lines with their first failed check."""
    records = with_fields(
        filter_data_lines(numbered_lines), ASSET_SCHEMA.names
    ).withColumns(
        cast_fields(ASSET_SCHEMA)
        | {"value_text": F.coalesce("market_value", F.lit(""))}
    )
    allows_null_value = (F.col("asset") == STOCKS) & (F.col("value_text") == "")
    reason = (
        F.when(field_count(F.col("raw_line")) != len(ASSET_SCHEMA), "field_count")
        .when(F.isnull("asset_id"), "asset_id")
        .when(F.isnull("client_id"), "client_id")
        .when(asset_class(F.col("asset")) == OTHER, "asset")
        .when(F.isnull("market_value") & ~allows_null_value, "market_value")
        .when(F.isnull("date_market_value"), "date_market_value")
    )
    validated = with_pushdown_barrier(records).withColumn("reason", reason)
    return ValidationResult(
        validated.filter(F.isnull("reason")).select(*ASSET_SCHEMA.names),
        validated.filter(F.isnotnull("reason")).select(*LINE_SCHEMA.names, "reason"),
    )


def quarantine_asset_lines(
    numbered_lines: DataFrame, table_path: str, quarantine_path: str
) -> ValidationResult:
    """Write accepted records to ``table_path`` and rejected lines to ``quarantine_path``."""
    accepted, rejected = validate_asset_lines(numbered_lines)
    return ValidationResult(
        materialize_table(accepted, table_path),
        materialize_table(rejected, quarantine_path),
    )
