"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are compared after collapsing each run of whitespace to a single space. The first two stages
shuffle only a few numbers per document. Only documents that are still duplicate candidates after
both are hashed in full.

A null text equals an empty one. A null ``doc_id`` sorts last. Of rows with the same id and text,
exactly one is kept. An empty input produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.llm.rows import id_sort_key, stored
from worthbook.llm.text import WHITESPACE_PATTERN
from worthbook.plans.joins import join_skewed
from worthbook.plans.workspace import checkpoint

PREFIX_CHARACTERS = 64
# Maximum size, in 64-bit words, of the bitmap of candidate ids that need a full hash.
_BITMAP_WORDS = 1 << 20


def normalised(text: str) -> Column:
    """Normalise a text column for comparison: treat null as empty and collapse whitespace."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_PATTERN, " ")


def full_hash(text: str) -> Column:
    """Return the SHA-256 hex digest of the normalised text."""
    return F.sha2(normalised(text), 256)


def mark_duplicates(
    documents: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with ``keep_id``, ``group_size`` and ``kept``.

    The smallest id in each duplicate group is kept. ``full_hash`` is null where it was not needed.
    Other input columns are ignored.
    """
    return _mark_duplicate_rows(
        documents.select("doc_id", "text"), prefix_characters
    ).select("row.*", "keep_id", "group_size", "kept", "full_hash")


def drop_duplicates(
    documents: DataFrame, prefix_characters: int = PREFIX_CHARACTERS
) -> DataFrame:
    """Deduplicate documents, preserving all input columns regardless of their names."""
    return (
        _mark_duplicate_rows(documents, prefix_characters)
        .filter("kept")
        .select("row.*")
    )


def _mark_duplicate_rows(documents: DataFrame, prefix_characters: int) -> DataFrame:
    fingerprints = checkpoint(
        documents.select("doc_id", normalised("text").alias("text")).select(
            "doc_id",
            F.octet_length("text").alias("length"),
            F.xxhash64(F.substring("text", 1, prefix_characters)).alias("prefix_hash"),
        )
    )
    candidates = _filter_duplicate_keys(
        _filter_duplicate_keys(fingerprints, "length"), "length", "prefix_hash"
    )
    candidate_rows, unique_rows = _split_by_id_bitmap(
        documents.select(F.struct("*").alias("row")), candidates
    )
    singletons = unique_rows.select(
        "row",
        F.col("row.doc_id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        F.lit(None).cast("string").alias("full_hash"),
    )
    return singletons.unionByName(_mark_by_full_hash(candidate_rows))


def _filter_duplicate_keys(fingerprints: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = (
        fingerprints.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys)
    )
    return join_skewed(fingerprints, duplicate_keys, *keys, how="semi")


def _split_by_id_bitmap(
    rows: DataFrame, candidates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible ``candidates`` and the rest, without shuffling them.

    The bitmap's size is bounded. A false positive costs one unnecessary hash and ends up in a
    singleton group.
    """

    def bitmap_position(id_col: str) -> list[Column]:
        slot = F.pmod(F.xxhash64(id_col), F.lit(64 * _BITMAP_WORDS))
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")
        )
        return [F.shiftright(slot, 6).alias("word"), bit.alias("bit")]

    bitmap = checkpoint(
        candidates.select(*bitmap_position("doc_id"))
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
    )
    joined = rows.select("row", *bitmap_position("row.doc_id")).join(
        F.broadcast(bitmap), "word", "left"
    )
    is_set = F.coalesce("bits", F.lit(0)).bitwiseAND(F.col("bit")) != 0
    return joined.filter(is_set).select("row"), joined.filter(~is_set).select("row")


def _mark_by_full_hash(candidate_rows: DataFrame) -> DataFrame:
    hashed = stored(
        candidate_rows.withColumns(
            {
                "full_hash": full_hash("row.text"),
                "serial": F.monotonically_increasing_id(),
            }
        ),
        "duplicate-suspects",
    )
    groups = hashed.groupBy("full_hash").agg(
        F.min(id_sort_key("row.doc_id", "serial")).alias("first"),
        F.count("*").alias("group_size"),
    )
    return join_skewed(hashed, groups, "full_hash").select(
        "row",
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("serial") == F.col("first.serial")).alias("kept"),
        "full_hash",
    )
