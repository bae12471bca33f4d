"""Build training batches from raw documents: quality filter, exact and near dedup, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns, regardless of their names.
Empty input produces empty output at every stage, and texts are never truncated.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from worthbook.jobs.session import start_session
from worthbook.llm import exact_dedup, mixing, packing, quality, simhash
from worthbook.llm.queries import TRAINING_MIX, read_corpus_table
from worthbook.llm.rows import stored


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a language model trained on trusted documents.

    Null and blank texts are dropped, as are texts that repeat one word. A null language has its own
    thresholds, documents exactly at a threshold are kept, and duplicate rows get the same result.
    """
    return quality.drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id.

    Null text is treated as empty, null ids sort last, and duplicate rows collapse to one.
    """
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each connected component of similar SimHash fingerprints.

    Null and blank texts form one component, null ids sort last, and duplicate rows collapse to one.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match each source's target weight.

    Null is treated as a separate source. Null and blank texts have zero weight, duplicate rows are
    counted separately, and ties in scheduled finish time are broken by source order.
    """
    return mixing.mixed_documents(docs, TRAINING_MIX)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into sequences and assign each a slot in a length-bucketed batch.

    A null or blank text yields one row with no batch. Rows that share an id, including null,
    get distinct copy numbers, and sequences of equal length share a bucket.
    """
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", filter_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), stage.__name__)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training batches."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the table of batches")
    args = parser.parse_args()
    with start_session("corpus pipeline") as spark:
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
