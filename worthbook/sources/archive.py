"""Restore archived input files so they can be replayed through the file-based jobs.

The archive stores CSV files as one row per line and JSON files as one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worthbook.sources.csv_files import CsvLayout

LINES_PER_PART = 1_000_000


def restore_csv_files(
    lines: DataFrame,
    folder: str,
    layout: CsvLayout,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Append each archived file to ``folder``, split into part files with headers for parallelism.

    The first part keeps the original first line. Parts are partitioned by the hex-encoded file
    name, which is safe on any file system; ``restored_file_name`` decodes it.
    """
    line_no = F.col("line_no")
    line = F.col("raw_line")
    is_part_start = (
        F.row_number().over(Window.partitionBy("file", "part").orderBy(line_no)) == 1
    )
    with_header = F.concat(F.lit(",".join(layout.header) + "\n"), line)
    parts = (
        lines.withColumn("file", F.concat(F.lit("x"), F.hex("file_name")))
        .withColumn("part", F.floor(line_no / lines_per_part))
        .withColumn(
            "raw_line",
            F.when(is_part_start & (line_no > 1), with_header).otherwise(line),
        )
        .sortWithinPartitions("file", "part", "line_no")
        .select("file", "part", "raw_line")
    )
    writer = parts.write.mode("append").option("maxRecordsPerFile", 0)
    writer.partitionBy("file", "part").text(folder)


def restored_file_name() -> Column:
    """Decode the original file name from the path of the restored part file being scanned."""
    encoded = F.regexp_extract(
        "_metadata.file_path", r"/file=x([0-9A-F]*)/part=[^/]*/[^/]*\z", 1
    )
    return F.unhex(encoded).cast("string")


def restore_documents(documents: DataFrame, folder: str) -> None:
    """Append each archived document to ``folder`` as a separate file."""
    documents.select("body").write.mode("append").option("maxRecordsPerFile", 1).text(
        folder
    )
