"""Parquet table I/O. Explicit schemas avoid triggering a Spark job for schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from worthbook import model
from worthbook.sources.storage import get_overwrite_writer

TABLE_SCHEMAS = {
    "investors": model.INVESTOR_SCHEMA,
    "assets": model.ASSET_SCHEMA,
    "stocks": model.QUOTE_SCHEMA,
    "asset_updates": model.UPDATE_SCHEMA,
    "rate_configs": model.RATE_CONFIG_SCHEMA,
    "investor_lines": model.LINE_SCHEMA,
    "asset_lines": model.LINE_SCHEMA,
    "stock_files": model.DOCUMENT_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_book(spark: SparkSession, data_dir: str) -> model.Book:
    """Read the client list, asset register and quotes from ``data_dir``."""
    return model.Book(*read_tables(spark, data_dir, *model.Book._fields))


def materialize_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    get_overwrite_writer(df, folder).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
