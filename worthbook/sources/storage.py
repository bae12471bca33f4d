"""File utilities built on the Hadoop FileSystem API, so they work on any cluster storage."""

from __future__ import annotations

import re
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from worthbook.plans.workspace import scratch_folder

# Entries Spark writes to an output folder: part files, partition folders, markers and checksums.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*|\w+=.*|_.*|\..*\.crc|\.spark-staging-.*")
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file, such as a config file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8-sig")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating parent folders as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def change_extensions(
    spark: SparkSession, folder: str, old_ext: str, new_ext: str
) -> None:
    """Rename newly written Spark part files so that their extension matches their actual format."""
    fs, _ = _get_filesystem_and_path(spark, folder)
    path_cls = getattr(spark._jvm, _HADOOP_PATH_CLASS)

    def rename(name: str) -> None:
        if not fs.rename(
            path_cls(folder, name),
            path_cls(folder, name.removesuffix(old_ext) + new_ext),
        ):
            raise OSError(f"could not rename {name} in {folder}")

    with ThreadPoolExecutor() as pool:
        list(
            pool.map(
                rename,
                [
                    name
                    for name in list_entry_names(spark, folder)
                    if name.endswith(old_ext)
                ],
            )
        )


def read_or_create_marker(spark: SparkSession, path: str, text: str) -> str:
    """Return the marker file's contents, initializing it with ``text`` if missing or empty."""
    existing_text = read_text(spark, path) if exists(spark, path) else ""
    if not existing_text:
        write_text(spark, path, text)
    return existing_text or text


def get_overwrite_writer(rows: DataFrame, folder: str) -> DataFrameWriter:
    """Return an overwrite-mode writer after checking that ``folder`` contains only Spark output.

    Overwriting empties the folder first, so a mistyped path would otherwise delete unrelated data.
    """
    names = list_entry_names(rows.sparkSession, folder)
    unexpected_names = [
        name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected_names:
        raise FileExistsError(
            f"{folder} holds {unexpected_names[0]}, which is not output of an earlier run"
        )
    return rows.write.mode("overwrite")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a uniquely named folder on shared storage and delete it on exit."""
    folder = scratch_folder(spark, label)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)
