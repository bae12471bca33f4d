"""Filter out documents with high perplexity under a language model trained on trusted text.

Perplexities are not comparable across languages, so each language has its own threshold: a
quantile of its held-out trusted documents, plus a margin. Low-quality documents cannot raise it,
however many there are. If none of a language's trusted documents was held out, the threshold falls
back to a quantile of its distinct texts. Both quantiles come from histograms of all scores.

Perplexity misses one case: a run of the same word backs off to that word's unigram probability,
which is as high as that of ordinary prose. The percentage of consecutive repeated words
(``echo_percent``) is therefore also checked against the language's trusted quantile.

A document with no words or a null text is rejected and excluded from the quantiles. A null
language is treated as a separate language. A language with no trusted text has no thresholds, as
there is no baseline for its clean text. A null id matches no label. A document is trusted if all
its labels mark it as good quality and none as toxic; null labels are ignored. Duplicate rows get
the same result, and a document exactly at the threshold is kept. Empty input returns an empty
result.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.llm.kneser_ney import (
    NgramSettings,
    fit_ngram_model,
    with_log_probability,
)
from worthbook.llm.rows import row_key, replicate_rows
from worthbook.llm.text import repeated_word_count
from worthbook.plans.joins import broadcast_if_small, join_skewed, filter_by_keys
from worthbook.plans.workspace import checkpoint

# Histogram bins per factor of ten in perplexity.
_BINS_PER_DECADE = 1000


@dataclass(frozen=True)
class QualityFilter:
    """Settings for the n-gram model, the threshold quantiles and the training sample.

    ``corpus_quantile`` is the fallback when ``trusted_quantile`` has no held-out text. ``margin``
    multiplies either threshold, and word repetition up to ``harmless_echo_percent`` is allowed in
    every language. One in ``hold_out_one_in`` trusted documents is held out. The model is trained
    on a seeded sample of at most ``max_training_documents`` of the rest.
    """

    ngrams: NgramSettings = NgramSettings()
    corpus_quantile: float = 0.8
    trusted_quantile: float = 0.99
    margin: float = 1.5
    harmless_echo_percent: int = 25
    max_training_documents: int = 20_000
    hold_out_one_in: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        quantiles = (self.corpus_quantile, self.trusted_quantile)
        if (
            min(quantiles) < 0
            or max(quantiles) > 1
            or self.margin <= 0
            or self.hold_out_one_in < 2
        ):
            raise ValueError(f"{self} is out of range")


def classify_quality(
    documents: DataFrame, labels: DataFrame, settings: QualityFilter = QualityFilter()
) -> DataFrame:
    """Classify every document, given ``labels`` with ``doc_id``, ``quality`` and ``toxic``.

    The output columns are ``doc_id``, ``lang``, ``n_tokens``, ``perplexity``, ``max_perplexity``,
    ``echo_percent``, ``max_echo_percent``, ``kept`` and ``row_key``. Other input columns are
    ignored.
    """
    trusted = checkpoint(_trusted_ids(labels, settings))
    sample = (
        trusted.filter("NOT held_out")
        .orderBy("draw")
        .limit(settings.max_training_documents)
    )
    training_docs = documents.join(
        F.broadcast(sample.select("doc_id")), "doc_id", "semi"
    )
    model = fit_ngram_model(training_docs, settings.ngrams)

    derived_cols = (
        repeated_word_count("text").alias("echoes"),
        F.xxhash64("text").alias("text_hash"),
        _document_key(),
    )
    scored = with_log_probability(
        documents.select("doc_id", "lang", "text", *derived_cols), model
    )
    log_perplexity = -F.col("log10_probability") / F.col("n_tokens")
    binned = checkpoint(
        scored.select(
            "doc_id",
            "row_key",
            "text_hash",
            "n_tokens",
            # Wrap the language in a struct to get a null-safe join key.
            F.struct("lang").alias("language"),
            F.pow(F.lit(10), log_perplexity).alias("perplexity"),
            F.when(
                F.col("n_tokens") > 1, F.ceil(log_perplexity * _BINS_PER_DECADE)
            ).alias("bin"),
            F.expr("100 * echoes div n_tokens AS echo_percent"),
        )
    )
    thresholds = broadcast_if_small(
        _language_thresholds(binned, trusted.drop("draw"), settings)
    )
    is_within_thresholds = F.expr(
        "(bin > max_bin OR echo_percent > max_echo_percent) IS NOT TRUE"
    )
    return join_skewed(binned, thresholds, "language", how="left").select(
        "doc_id",
        "language.lang",
        "n_tokens",
        "perplexity",
        F.pow(F.lit(10), F.col("max_bin") / _BINS_PER_DECADE).alias("max_perplexity"),
        "echo_percent",
        "max_echo_percent",
        (F.isnotnull("bin") & is_within_thresholds).alias("kept"),
        "row_key",
    )


def drop_low_quality(
    documents: DataFrame, labels: DataFrame, settings: QualityFilter = QualityFilter()
) -> DataFrame:
    """Return the documents that pass the filter, preserving all columns regardless of name."""
    classified = classify_quality(documents, labels, settings)
    return replicate_rows(documents, _document_key(), classified, F.col("kept"))


def _document_key() -> Column:
    return row_key("doc_id", "text", "lang")


def _trusted_ids(labels: DataFrame, settings: QualityFilter) -> DataFrame:
    worst_labels = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("toxic").alias("toxic")
    )
    is_trusted = (
        F.isnotnull("doc_id") & (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    sample_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    is_held_out = F.pmod(sample_hash, F.lit(settings.hold_out_one_in)) == 0
    return worst_labels.filter(is_trusted).select(
        "doc_id", sample_hash.alias("draw"), is_held_out.alias("held_out")
    )


def _language_thresholds(
    binned: DataFrame, trusted: DataFrame, settings: QualityFilter
) -> DataFrame:
    """Compute the maximum perplexity bin and repeated-word percentage allowed for each language.

    Exact percentiles are cheap here: each task counts distinct values, and there are only a few
    thousand bins.
    """

    def held_out_quantile(col_name: str) -> Column:
        return F.percentile(
            F.when(F.col("held_out"), F.col(col_name)), settings.trusted_quantile
        )

    def clamp_min(minimum: Column, threshold: Column) -> Column:
        return F.when(threshold.isNotNull(), F.greatest(minimum, threshold))

    max_repetition_percent = clamp_min(
        F.lit(settings.harmless_echo_percent),
        held_out_quantile("echo_percent") * settings.margin,
    )
    labelled = join_skewed(binned.filter(F.isnotnull("bin")), trusted, "doc_id")
    thresholds = checkpoint(
        labelled.groupBy("language").agg(
            held_out_quantile("bin").alias("trusted_bin"),
            max_repetition_percent.alias("max_echo_percent"),
        )
    )
    fallback_languages = broadcast_if_small(
        thresholds.filter(F.isnull("trusted_bin")).select("language")
    )
    distinct_texts = (
        filter_by_keys(binned, fallback_languages)
        .select("language", "text_hash", "bin")
        .distinct()
    )
    fallback_thresholds = distinct_texts.groupBy("language").agg(
        F.percentile("bin", settings.corpus_quantile).alias("corpus_bin")
    )
    margin_bins = math.log10(settings.margin) * _BINS_PER_DECADE
    max_bin = (F.coalesce("trusted_bin", "corpus_bin") + margin_bins).alias("max_bin")
    with_fallbacks = join_skewed(
        thresholds, fallback_thresholds, "language", how="left"
    )
    return with_fallbacks.select("language", max_bin, "max_echo_percent")
