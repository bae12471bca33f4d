"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from worthbook.model import ASSET_SCHEMA, INVESTOR_SCHEMA, QUOTE_SCHEMA, Book
from worthbook.sources import storage


def data_dir(scale_factor: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def start_session(folder: Path, cores: str = "*") -> SparkSession:
    """Start a local SparkSession with its checkpoints and warehouse under ``folder``."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(folder / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(folder / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def arrow_table(schema: StructType, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow so no Python workers are needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def make_book(spark: SparkSession, investors: list, assets: list, prices: list) -> Book:
    """Build a Book from literal rows, with quotes given as (date, price) pairs."""
    return Book(
        table(spark, INVESTOR_SCHEMA, investors),
        table(spark, ASSET_SCHEMA, assets),
        table(spark, QUOTE_SCHEMA, [(day, price, None, None) for day, price in prices]),
    )


def update(
    update_id: int,
    asset_id: int,
    minute: int,
    value: float | None = 100.0,
    client_id: int | None = 1,
    removed: bool = False,
) -> tuple:
    """Build a change log row for a car, changed and received ``minute`` minutes into 2025."""
    timestamp = at_minute(minute)
    return (
        update_id,
        asset_id,
        client_id,
        "Cars",
        value,
        timestamp.date(),
        removed,
        timestamp,
        timestamp,
    )


def at_minute(minute: int) -> datetime:
    return datetime(2025, 1, 1) + timedelta(minutes=minute)


def final_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]


def shuffle_files(spark: SparkSession) -> dict[Path, int]:
    """Return the size in bytes of each shuffle file a local session has on disk."""
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    sizes = {}
    for folder in block_manager.getLocalDiskDirs():
        for file in Path(folder).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
    return sizes


def shuffled_bytes(spark: SparkSession) -> int:
    """Return a local session's total shuffle write bytes, including files since deleted."""
    sc = spark.sparkContext._jsc.sc()
    # The totals are updated when the executor's last running task ends.
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows that ``action`` reads from files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for order-insensitive comparison."""
    return Counter(
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    )


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Override the session config within the block and restore it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stop_before_commit(folder: str) -> Iterator[None]:
    """Inject and expect a failure after data is written under ``folder`` but before its commit."""
    write_text = storage.write_text

    def failing_write_text(spark: SparkSession, path: str, text: str) -> None:
        if path.startswith(folder):
            raise OSError("stopped by the test")
        write_text(spark, path, text)

    with patch.object(storage, "write_text", failing_write_text):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in ``folder``."""
    with duckdb.connect() as conn:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return conn.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame, statement: str, folder: str, tolerance: float = 0
) -> None:
    """Assert that columns, types and rows match the SQL result, exactly unless given a tolerance."""
    actual = result.toArrow()
    expected = run_sql(statement, folder)
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert row == expected_row or all(
            map(_make_comparator(tolerance), row, expected_row)
        ), (row, expected_row)


def _make_comparator(tolerance: float):
    def is_close(actual: object, expected: object) -> bool:
        if isinstance(actual, float) and isinstance(expected, float):
            return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
        return actual == expected

    return is_close


def _column_types(pa_table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in pa_table.schema
    ]


def _sorted_rows(pa_table: pa.Table) -> list[tuple]:
    """Sort rows by the non-float columns first, so rounding error cannot change the order."""
    sort_columns = [
        column for column in pa_table.schema if not pa.types.is_nested(column.type)
    ]
    sort_columns.sort(key=lambda column: pa.types.is_floating(column.type))
    sorted_table = pa_table.sort_by(
        [(column.name, "ascending") for column in sort_columns]
    )
    return list(zip(*[column.to_pylist() for column in sorted_table.columns]))
