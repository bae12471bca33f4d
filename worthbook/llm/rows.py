"""Helpers for computing decisions on narrow projections and joining them back to full-text rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.ordered import choose_window_strategy
from worthbook.plans.workspace import releasing_shuffles, scratch_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage, for results too large to checkpoint."""
    return materialize_to_folder(df, scratch_folder(df.sparkSession, label))


def materialize_to_folder(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to a new folder as compressed Parquet, release its shuffles and read it back."""
    # Check the writer's buffer size after every row, since a single row may hold megabytes.
    write_options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
    }
    with releasing_shuffles(df.sparkSession):
        df.write.options(**write_options).parquet(folder, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def row_key(id_column: str, *columns: str) -> Column:
    """Build an (id, content hash) key that distinguishes rows even with null or duplicate ids."""
    hash_columns = [id_column, *columns]
    content_hash = F.xxhash64(*hash_columns, *[F.isnull(name) for name in hash_columns])
    numeric_id = F.coalesce(F.col(id_column).cast("long"), F.lit(0))
    return F.struct(numeric_id.alias("id"), content_hash.alias("hash")).alias("row_key")


def id_sort_key(id_column: str, *tiebreakers: str) -> Column:
    """Build a struct that sorts by its ``id`` field, nulls last, then by ``tiebreakers``."""
    return F.struct(
        F.isnull(id_column).alias("missing"), F.col(id_column).alias("id"), *tiebreakers
    )


def replicate_rows(
    df: DataFrame, key: Column, decisions: DataFrame, copies: Column
) -> DataFrame:
    """Repeat or drop each row of ``df`` according to ``decisions``, preserving all columns.

    ``decisions`` has a ``row_key`` for every input row, and ``copies`` is a count or boolean
    expression over it. Only keys whose row count changes are joined. Rows that share a key are
    interchangeable: their total output count is the sum of ``copies`` for that key.
    """
    totals = decisions.groupBy("row_key").agg(
        F.count("*").alias("present"), F.sum(copies.cast("long")).alias("wanted")
    )
    changes = broadcast_if_small(
        totals.filter(F.col("wanted") != F.col("present")).select(
            "row_key",
            F.expr("wanted div present").alias("each"),
            (F.col("wanted") % F.col("present")).alias("left_over"),
        )
    )
    keyed = df.select(F.struct("*").alias("row"), key)
    joined = join_skewed(keyed, changes, "row_key", how="left")
    repeats = F.explode(
        F.array_repeat(F.lit(0), F.coalesce("each", F.lit(1)).cast("int"))
    )
    result = joined.select("row", repeats).select("row.*")
    remainders = changes.filter(F.col("left_over") > 0)
    if remainders.isEmpty():
        return result
    duplicates = join_skewed(keyed, remainders, "row_key")
    window = choose_window_strategy(
        duplicates, ["row_key"], [F.xxhash64(F.col("row").cast("string"))]
    )
    numbered = window.with_sums(duplicates, twins=F.lit(1))
    return result.union(numbered.filter("running_twins <= left_over").select("row.*"))
