"""Regression checks that require a report to match a stored baseline exactly."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worthbook.plans.workspace import checkpoint
from worthbook.sources import storage
from worthbook.sources.csv_files import CsvLayout, read_written_csv, write_csv

log = logging.getLogger(__name__)

_SCHEMA_FILE = "_schema.ddl"


class SchemaMismatch(ValueError):
    """Raised when two reports differ in column names, order, types or nullability."""


@dataclass(frozen=True)
class Comparison:
    """The differing rows, each labeled with its ``side``. ``passed`` is true if there are none."""

    differences: DataFrame
    passed: bool


def store_expected(report: DataFrame, folder: str) -> None:
    """Save a report as CSV with a sidecar schema file, as the baseline for later runs."""
    write_csv(report, folder, CsvLayout(report.schema, report.columns))
    storage.write_text(
        report.sparkSession, f"{folder}/{_SCHEMA_FILE}", report.schema.toDDL()
    )


def compare_with_stored(
    actual: DataFrame, folder: str, schema: StructType | None = None
) -> Comparison:
    """Compare ``actual`` with the CSV baseline in ``folder``, using ``schema`` or the stored one.

    CSV cannot distinguish an empty string from null, so the two are treated as equal.
    """
    spark = actual.sparkSession
    schema = schema or _read_stored_schema(spark, folder)
    check_schema(schema, actual.schema)
    expected = read_written_csv(spark, folder, CsvLayout(schema, schema.names))
    empty_to_null = {
        name: F.nullif(name, F.lit(""))
        for name, dtype in actual.dtypes
        if dtype == "string"
    }
    differences = checkpoint(diff_rows(expected, actual.withColumns(empty_to_null)))
    diff_count = differences.count()
    if diff_count:
        log.warning(
            "check failed: %d rows differ from the report in %s", diff_count, folder
        )
    else:
        log.info("check passed: the report equals the one in %s", folder)
    return Comparison(differences, passed=not diff_count)


def check_schema(expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaMismatch`` unless the schemas match column by column."""
    column_specs = [
        [
            (field.name, field.dataType.simpleString(), field.nullable)
            for field in schema
        ]
        for schema in (expected, actual)
    ]
    mismatches = [
        f"column {position} should be {expected_spec} but is {actual_spec}"
        for position, (expected_spec, actual_spec) in enumerate(
            zip_longest(*column_specs), start=1
        )
        if expected_spec != actual_spec
    ]
    if mismatches:
        raise SchemaMismatch("; ".join(mismatches))


def diff_rows(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return rows that occur more often on one side, with that ``side``. Nulls compare equal."""
    weighted = expected.withColumn("_vote", F.lit(-1)).union(
        actual.withColumn("_vote", F.lit(1))
    )
    net_count = F.sum("_vote")
    side = F.when(net_count < 0, "expected").when(net_count > 0, "actual")
    return (
        weighted.groupBy(*actual.columns)
        .agg(side.alias("side"))
        .filter(F.isnotnull("side"))
    )


def _read_stored_schema(spark: SparkSession, folder: str) -> StructType:
    return StructType.fromDDL(storage.read_text(spark, f"{folder}/{_SCHEMA_FILE}"))
