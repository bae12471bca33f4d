"""Read and write quote files. Each file is one JSON array of objects, newest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType

from worthbook.functions.fields import JSON_NUMBER, format_four_decimals, parse_field
from worthbook.plans.fence import with_pushdown_barrier
from worthbook.sources.storage import get_overwrite_writer

# Maps each quote column to its JSON key.
QUOTE_KEYS = {
    "quote_date": "Date",
    "stock_price": "Stock_Price",
    "news": "News",
    "interest_rate": "Interest_Rate",
}

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_BYTE_ORDER_MARK = "\ufeff"


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Read typed quotes from a JSON file or directory."""
    return cast_quotes(parse_raw_quotes(read_documents(spark, path)))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one ``file_name`` and ``body`` row, as a JSON array is not splittable."""
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("body")
    )


def parse_raw_quotes(documents: DataFrame) -> DataFrame:
    """Return one row per JSON object, with ``file_name``, ``array_position`` and string values.

    Sources send both quoted and unquoted numbers, which a typed JSON schema would turn into nulls.
    A document that is not a complete array yields no rows, even if a prefix of it is parseable.
    """
    body = F.btrim(F.col("body"), F.lit(f" \t\r\n{_BYTE_ORDER_MARK}"))
    # Spark's parser stops after the first value and returns strings and objects in the same form.
    # So also parse a copy with its strings emptied, which must be followed directly by a sentinel.
    masked = F.concat(
        F.lit("["), F.regexp_replace(body, _STRING_PATTERN, '""'), F.lit(',["end"]]')
    )
    arrays = F.col("arrays")
    is_complete = (F.size(arrays) == 2) & (F.get(arrays, 1) == F.array(F.lit("end")))
    elements = F.arrays_zip(
        F.from_json(body, "array<string>", _STRICT_JSON_OPTIONS).alias("element"),
        F.get(arrays, 0).alias("outline"),
    )
    string_schema = ", ".join(f"{key} string" for key in QUOTE_KEYS.values())
    return (
        documents.withColumn(
            "arrays", F.from_json(masked, "array<array<string>>", _STRICT_JSON_OPTIONS)
        )
        .select(
            "file_name",
            F.posexplode(F.when(is_complete, elements)).alias("offset", "item"),
        )
        .filter(F.col("item.outline").startswith("{"))
        .withColumn("quote", F.from_json("item.element", string_schema))
        .select(
            "file_name",
            (F.col("offset") + 1).alias("array_position"),
            *[F.col("quote")[key].alias(name) for name, key in QUOTE_KEYS.items()],
        )
    )


def cast_quotes(raw_quotes: DataFrame) -> DataFrame:
    """Cast the date, price and interest rate. A malformed value nulls only its own column."""
    typed = raw_quotes.select(
        parse_field(F.col("quote_date"), DateType()).alias("quote_date"),
        parse_field(F.col("stock_price"), FloatType(), JSON_NUMBER).alias(
            "stock_price"
        ),
        "news",
        parse_field(F.col("interest_rate"), DoubleType(), JSON_NUMBER).alias(
            "interest_rate"
        ),
    )
    return with_pushdown_barrier(typed)


def write_quotes(stocks: DataFrame, folder: str) -> None:
    """Write one JSON array per year, plus one for undated quotes, overwriting existing output.

    Each object is written as a text line with its adjacent brackets or comma, so an array is
    streamed to its file and never held in memory. The interest rate is written as a string.
    """
    year_window = Window.partitionBy("year").orderBy(
        F.desc_nulls_last("quote_date"),
        F.desc_nulls_last("stock_price"),
        F.asc_nulls_last("news"),
        F.asc_nulls_last("interest_rate"),
    )
    columns = {name: F.col(name) for name in QUOTE_KEYS}
    columns["interest_rate"] = format_four_decimals(F.col("interest_rate"))
    quote = F.struct(*[columns[name].alias(key) for name, key in QUOTE_KEYS.items()])
    line = F.concat(
        F.when(F.col("position") == 1, "[\n").otherwise(""),
        F.to_json(quote, {"ignoreNullFields": "false"}),
        F.when(F.col("is_last"), "\n]").otherwise(","),
    )
    lines = (
        stocks.withColumn("year", F.year("quote_date"))
        .withColumn("position", F.row_number().over(year_window))
        .withColumn("is_last", F.lead("position").over(year_window).isNull())
        .sortWithinPartitions("year", "position")
        .select("year", line)
    )
    get_overwrite_writer(lines, folder).option("maxRecordsPerFile", 0).partitionBy(
        "year"
    ).text(folder)


def read_written_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``write_quotes`` output with file year and array position, keeping rates as strings."""
    year = F.regexp_extract("file_name", r"/year=(-?[0-9]+)/[^/]*\z", 1)
    return parse_raw_quotes(read_documents(spark, folder)).select(
        year.try_cast("int").alias("file_year"),
        "array_position",
        F.col("quote_date").cast("date"),
        F.col("stock_price").cast("float"),
        "news",
        "interest_rate",
    )
