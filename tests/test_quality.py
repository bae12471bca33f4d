"""Tests for column profiling, report regression checks, record validation and data cleansing."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from tests.support import row_multiset, final_plan, make_book, table
from worthbook.model import Book
from worthbook.quality.profiling import profile_columns
from worthbook.quality.quarantine import validate_asset_lines
from worthbook.quality.regression import (
    SchemaMismatch,
    check_schema,
    compare_with_stored,
    store_expected,
)
from worthbook.quality.repairs import cleansed_assets
from worthbook.sources.tables import read_book, read_table

COLUMNS = "id long NOT NULL, name string, total double"
ROWS = [(1, 'a,"b"\n', 0.1 + 0.2), (2, None, None), (3, "", 1e15)]


def test_profile_columns_reads_one_column_per_scan(spark, tmp_path):
    rows = [(1, " "), (1, ""), (1, "a"), (2, "A"), (None, "a"), (None, None)]
    table(spark, "count long, value string", rows).write.parquet(f"{tmp_path}/rows")

    profile = profile_columns(spark.read.parquet(f"{tmp_path}/rows"))

    assert row_multiset(profile) == row_multiset(
        [("count", 6, 2, 0, 2, 3), ("value", 6, 1, 2, 4, 2)]
    )
    scans = [line for line in final_plan(profile).splitlines() if "FileScan" in line]
    assert {scan.split("struct")[-1] for scan in scans} == {
        "<count:bigint>",
        "<value:string>",
    }


def test_report_matches_stored_baseline(spark, tmp_path):
    store_expected(table(spark, COLUMNS, ROWS), str(tmp_path))
    comparison = compare_with_stored(table(spark, COLUMNS, ROWS[::-1]), str(tmp_path))
    assert comparison.passed and comparison.differences.isEmpty()


def test_comparison_fails_on_changed_new_and_duplicate_rows(spark, tmp_path):
    store_expected(table(spark, COLUMNS, ROWS), str(tmp_path))
    unexpected = [(1, 'a,"b"\n', 0.3), (2, None, None), (4, "new", 0.0)]

    comparison = compare_with_stored(
        table(spark, COLUMNS, ROWS[1:] + unexpected), str(tmp_path)
    )

    assert not comparison.passed
    expected_diff = [(*ROWS[0], "expected"), *[(*row, "actual") for row in unexpected]]
    assert row_multiset(comparison.differences) == row_multiset(expected_diff)


@pytest.mark.parametrize(
    "columns", ["a int", "b int, a int", "a int, b long", "a int, b int NOT NULL"]
)
def test_check_schema_requires_exact_match(spark, columns):
    with pytest.raises(SchemaMismatch):
        check_schema(StructType.fromDDL("a int, b int"), StructType.fromDDL(columns))


def test_every_record_is_either_accepted_or_rejected_unchanged(spark, odd_dir):
    lines = read_table(spark, odd_dir, "asset_lines")
    records = row_multiset(
        row for row in lines.collect() if row.line_no > 1 and row.raw_line.strip()
    )
    accepted, rejected = validate_asset_lines(lines)
    rejected_lines = row_multiset(rejected.drop("reason"))
    assert rejected_lines < records
    assert accepted.count() == (records - rejected_lines).total()


def test_cleansed_assets_are_deduplicated(spark, odd_dir):
    book = read_book(spark, odd_dir)
    cleansed = row_multiset(cleansed_assets(book))
    assert (
        row_multiset(cleansed_assets(Book(*[df.union(df) for df in book]))) == cleansed
    )
    assert len({asset_id for asset_id, *_ in cleansed}) == cleansed.total()


def test_cleansing_normalizes_only_ascii_case_and_surrounding_spaces(spark):
    day = date(2024, 1, 1)
    spellings = ["  cARS ", "Stoc\N{KELVIN SIGN}s", "\tCars", "Ca rs"]
    assets = [
        (asset_id, 1, spelling, 5, day) for asset_id, spelling in enumerate(spellings)
    ]
    book = make_book(spark, [(1, "Ada", "Lind")], assets, [(day, 1)])
    assert cleansed_assets(book).collect() == [(0, 1, "Cars", 5, day)]
