"""Read and write client, asset and report CSV files.

The dialect is RFC 4180: a header line, comma delimiters, double quotes around fields that need
them, embedded quotes escaped by doubling, and no backslash escapes. Null is an empty field.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType
from pyspark.sql.streaming import DataStreamReader

from worthbook.functions.fields import decoded_path, parse_field, format_plain_number
from worthbook.model import ASSET_SCHEMA, INVESTOR_SCHEMA, REPORT_SCHEMA
from worthbook.plans.fence import with_pushdown_barrier
from worthbook.plans.ordered import SlicedWindowGroups
from worthbook.sources.storage import get_overwrite_writer


@dataclass(frozen=True)
class CsvLayout:
    """A CSV file's schema, matched to fields by position, and the header to write."""

    schema: StructType
    header: Sequence[str]


INVESTOR_FILES = CsvLayout(INVESTOR_SCHEMA, ("Id", "Name", "Surname"))
ASSET_FILES = CsvLayout(
    ASSET_SCHEMA, ("Id", "Client_Id", "Asset", "Market_Value", "Date_Market_Value")
)
REPORT_FILES = CsvLayout(
    REPORT_SCHEMA,
    (
        "Client_Id",
        "Name",
        "Surname",
        "Market_Value",
        "Current_Market_Value",
        "Absolute_Assets_Value_Fluctuation",
        "Percentage_Assets_Value_Fluctuation",
    ),
)

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf",({_QUOTED_FIELD_PATTERN}(?![^,])|[^,]*)"


def write_csv(df: DataFrame, folder: str, layout: CsvLayout) -> None:
    """Write CSV part files with headers in parallel, overwriting existing output."""
    columns = [
        (
            format_plain_number(field.name)
            if field.dataType == DoubleType()
            else F.col(field.name)
        )
        for field in layout.schema
    ]
    get_overwrite_writer(df.select(*columns).toDF(*layout.header), folder).options(
        **_CSV_OPTIONS,
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    ).csv(folder)


def read_written_csv(spark: SparkSession, folder: str, layout: CsvLayout) -> DataFrame:
    """Read ``write_csv`` output. Fields may contain line breaks, so files are not splittable."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(folder, layout.schema)


def read_csv(spark: SparkSession, path: str, layout: CsvLayout) -> DataFrame:
    """Read an input CSV file or directory with one record per line.

    Large files are split across tasks. A malformed field becomes null and the record is kept.
    """
    return parse_records(read_data_lines(spark.read, path), layout.schema)


def read_data_lines(
    reader: DataFrameReader | DataStreamReader, path: str, *file_columns: Column
) -> DataFrame:
    """Read lines as ``raw_line`` without a shuffle, skipping blanks and each file's first line.

    Spark's CSV reader would treat the first non-blank line as the header and drop lines of control
    characters. ``file_columns`` must be named and may reference the scan's ``_metadata``.
    """

    def drop_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Drop the first row of each file's first split. Tasks read their splits sequentially."""
        prev_split_id = 0
        for batch in filter(len, batches):
            split_ids = batch["_first_piece"].to_numpy()
            is_header = (split_ids != 0) & (
                split_ids != np.append(prev_split_id, split_ids[:-1])
            )
            prev_split_id = split_ids[-1]
            lines = batch.drop_columns("_first_piece")
            yield lines.filter(~is_header) if is_header.any() else lines

    is_first_split = F.col("_metadata.file_block_start") == 0
    first_split_id = F.when(
        is_first_split, F.xxhash64("_metadata.file_path").bitwiseOR(1)
    ).otherwise(0)
    lines = reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        *file_columns,
        F.col("value").alias("raw_line"),
        first_split_id.alias("_first_piece"),
    )
    return lines.mapInArrow(drop_headers, lines.schema[:-1]).filter(
        _is_non_blank_line()
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line's ``file_name``, ``line_no`` and ``raw_line``, numbering across splits."""
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        decoded_path("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("raw_line"),
    )
    numbered = SlicedWindowGroups(["file_name"], ["block", "read_order"]).with_sums(
        lines, lines=F.lit(1)
    )
    return numbered.select(
        "file_name", F.col("running_lines").alias("line_no"), "raw_line"
    )


def filter_data_lines(numbered_lines: DataFrame) -> DataFrame:
    """Drop each file's header (line 1) and any blank lines."""
    return numbered_lines.filter((F.col("line_no") > 1) & _is_non_blank_line())


def _is_non_blank_line() -> Column:
    return F.col("raw_line").rlike(r"\S")


def with_fields(lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add the leading fields of ``raw_line``, unquoted, as the string columns ``names``.

    Only lines containing a double quote need the regex; the rest use a faster comma split.
    """
    line = F.col("raw_line")
    record = F.col("_record")
    is_quoted = F.col("_is_quoted")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_PATTERN)
    )

    def unquote(name: str) -> Column:
        unescaped = f"""replace(substr({name}, 2, length({name}) - 2), '""', '"')"""
        return F.expr(f"""if(_is_quoted AND {name} LIKE '"%"', {unescaped}, {name})""")

    return (
        lines.withColumns(
            {"_record": line_without_cr, "_is_quoted": line.contains('"')}
        )
        .withColumn(
            "_fields", F.when(is_quoted, regex_fields).otherwise(F.split(record, ","))
        )
        .withColumns(
            {name: F.get("_fields", position) for position, name in enumerate(names)}
        )
        .withColumns({name: unquote(name) for name in names})
        .drop("_record", "_is_quoted", "_fields")
    )


def field_count(line: Column) -> Column:
    """Count the fields in a CSV line."""
    stripped = F.when(
        line.contains('"'), F.regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    ).otherwise(line)
    return (
        F.octet_length(stripped) - F.octet_length(F.replace(stripped, F.lit(","))) + 1
    )


def cast_fields(schema: StructType) -> dict[str, Column]:
    """Map each field in ``schema`` to an expression that parses the string column of that name."""
    return {
        field.name: parse_field(F.col(field.name), field.dataType) for field in schema
    }


def parse_records(
    lines: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    """Parse lines into typed rows, with ``passthrough_cols`` first. Extra fields are ignored."""
    typed = with_fields(lines, schema.names).withColumns(cast_fields(schema))
    return with_pushdown_barrier(typed.select(*passthrough_cols, *schema.names))
