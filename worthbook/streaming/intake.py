"""Streaming ingestion jobs that append incoming assets to tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from worthbook import model
from worthbook.functions.fields import decoded_path
from worthbook.functions.money import to_report_amounts, sum_amounts
from worthbook.model import ASSET_SCHEMA, QUOTE_SCHEMA, STOCKS
from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.workspace import run_concurrently
from worthbook.sources.csv_files import read_data_lines, parse_records
from worthbook.sources.keyed_table import KeyedTable, KeySet
from worthbook.streaming.job import AppendingJob, UpsertingJob

MATCH_SCHEMA = model.schema(
    asset_id=LongType(),
    client_id=LongType(),
    date_market_value=DateType(),
    basis=DoubleType(),
)


class AssetFileIngestionJob(AppendingJob):
    """Ingests each asset CSV file exactly once, as typed records with their source file name."""

    schema = StructType([StructField("file_name", StringType()), *ASSET_SCHEMA])

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        store: str,
        file_name: Column | None = None,
    ) -> None:
        super().__init__(spark, landing, store)
        self._file_name = (
            decoded_path("_metadata.file_name") if file_name is None else file_name
        )

    def control_totals(self) -> DataFrame:
        """Return control totals per ingested file, for reconciliation with the sender."""
        has_null_key = (
            F.isnull("asset_id") | F.isnull("client_id") | F.isnull("date_market_value")
        )
        grouped_by_file = self.read().groupBy("file_name")
        return grouped_by_file.agg(
            F.count("*").alias("records"),
            F.count_if(has_null_key).alias("keyless_records"),
            *to_report_amounts(value_total=sum_amounts("market_value")),
            F.min("date_market_value").alias("first_date"),
            F.max("date_market_value").alias("last_date"),
        )

    def _stream(self) -> DataFrame:
        lines = read_data_lines(
            self._reader(), self.landing, self._file_name.alias("file_name")
        )
        return parse_records(lines, ASSET_SCHEMA, "file_name")


class QuoteMatchJob(UpsertingJob):
    """Joins stock holdings to quotes by date, assigning the basis as soon as both have arrived.

    Both sides are retained indefinitely, because a second quote for a date matches its holdings
    again. They are stored in tables partitioned by date, so a new quote only reads holdings with
    nearby dates.
    """

    def __init__(
        self, spark: SparkSession, landing: str, store: str, quote_landing: str
    ) -> None:
        super().__init__(spark, landing, store)
        self.quote_landing = quote_landing
        date_key = ["date_market_value"]
        self._holdings = KeyedTable(
            spark, f"{store}/holdings", MATCH_SCHEMA[:3], date_key
        )
        self._quotes = KeyedTable(
            spark, f"{store}/quotes", MATCH_SCHEMA[2:], date_key, buckets=1
        )
        self.table = KeyedTable(spark, self.table_folder, MATCH_SCHEMA, date_key)

    def _stream(self) -> DataFrame:
        holdings = self._landed(ASSET_SCHEMA).filter(F.col("asset") == STOCKS)
        quotes = self._reader().schema(QUOTE_SCHEMA).parquet(self.quote_landing)
        tagged_quotes = quotes.selectExpr(
            "quote_date AS date_market_value",
            "double(stock_price) AS basis",
            "true AS is_new_quote",
        )
        combined = holdings.select(*self._holdings.schema.names).unionByName(
            tagged_quotes, True
        )
        return combined.filter(F.isnotnull("date_market_value"))

    def _apply(self, version: int, batch: DataFrame) -> None:
        join_key = "date_market_value"
        new_holdings = batch.filter(F.isnull("is_new_quote")).select(
            *self._holdings.schema.names
        )
        new_quotes = batch.filter("is_new_quote").select(
            join_key, "basis", "is_new_quote"
        )
        quotes = broadcast_if_small(
            new_quotes.unionByName(self._quotes.read(before=version), True)
        )
        stored_holdings = self._holdings.read(
            before=version, only=KeySet.of(new_quotes, join_key).roughly()
        )
        matches = join_skewed(new_holdings, quotes, join_key).unionByName(
            join_skewed(stored_holdings, quotes.filter("is_new_quote"), join_key)
        )
        run_concurrently(
            self.spark,
            lambda: self._holdings.append(version, new_holdings),
            lambda: self._quotes.append(version, new_quotes),
            lambda: self.table.append(version, matches),
        )
