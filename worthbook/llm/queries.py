"""Queries that run the corpus operators on a table directory with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthbook.llm import (
    exact_dedup,
    mixing,
    neighbours,
    packing,
    prefix_free,
    quality,
    quotations,
    simhash,
    suffix_tree,
    warc,
)
from worthbook.plans.workspace import checkpoint, scratch_folder
from worthbook.sources.tables import table_path

TRAINING_MIX = mixing.MixSettings(weights=(3, 1, 2), budget=1.5, epochs=2)
# Vectors whose id is a multiple of this value form the query set.
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table_name))


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into sequences and assign each a length bucket and batch position."""
    return packing.pack_documents(read_corpus_table(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the digest of its normalised text."""
    marked = exact_dedup.mark_duplicates(read_corpus_table(spark, data_dir))
    digest = F.coalesce("full_hash", exact_dedup.full_hash("text"))
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents and flag the documents to keep."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return quality.classify_quality(documents, labels).drop("row_key")


def threaded_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip quoted text from each message and add its position in reply order."""
    return quotations.thread_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate-span statistics and the digest of its deduplicated text."""
    return prefix_free.remove_duplicate_spans(
        read_corpus_table(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contribution to the training mix, in words."""
    mix = mixing.mix_sources(read_corpus_table(spark, data_dir), TRAINING_MIX)
    return mix.documents.drop("row_key")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of each query vector among all embeddings."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(
        neighbours.build_index(embeddings), queries, NUM_NEIGHBOURS
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained on 6/7 of the corpus."""
    documents = read_corpus_table(spark, data_dir)
    # The null-safe comparison puts documents with a null id in the training set.
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = suffix_tree.fit_suffix_tree(documents.filter(~is_held_out))
    return suffix_tree.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(int(model.counts.tokens.sum())).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to deduplicated WARC archives, read them back and return per-page metadata."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_stats = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = (
        warc.read_archives(spark, archive_dir)
        .withColumns(payload_stats)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(checkpoint(records), *payload_stats).select(
        "page_id", *payload_stats, "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")
