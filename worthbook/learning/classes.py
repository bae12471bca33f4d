"""Predict an asset's class from its owner and market value."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worthbook.functions.money import or_zero
from worthbook.learning.tables import TableModel
from worthbook.model import ASSET_CLASSES
from worthbook.plans.joins import join_skewed

# Asset count at which an owner's class distribution has the same weight as the book-wide one.
OWNER_PRIOR_ASSETS = 3.0
_SIZE_BANDS_PER_DOUBLING = 2
_SMOOTHING = 0.5


def _feature_columns() -> dict[str, Column]:
    """Return low-cardinality value features. The range of doubles bounds the size buckets."""
    value = F.col("market_value")
    size = F.floor(_SIZE_BANDS_PER_DOUBLING * F.log2(1 + F.abs(value)))
    roundness = (
        F.when(value % 100 == 0, 2).when(value % 1 == 0, 1).when(value.isNotNull(), 0)
    )
    return {"size": F.coalesce(size, F.lit(-1)), "roundness": roundness.cast("long")}


def _class_counts() -> list[Column]:
    return [F.count_if(F.col("asset") == name).alias(name) for name in ASSET_CLASSES]


@dataclass(frozen=True)
class ClassModel(TableModel):
    """Naive Bayes classifier on value size and roundness, with a per-owner class prior."""

    trait_counts: DataFrame
    owner_counts: DataFrame

    @classmethod
    def fit(cls, labelled: DataFrame) -> ClassModel:
        features = _feature_columns()
        levels = labelled.withColumns(features).unpivot(
            "asset", list(features), "trait", "level"
        )
        return cls(
            levels.dropna().groupBy("trait", "level").agg(*_class_counts()),
            labelled.filter(F.isnotnull("client_id"))
            .groupBy("client_id")
            .agg(*_class_counts()),
        )

    def predict(self, assets: DataFrame) -> DataFrame:
        """Add ``predicted_class``, ignoring the row's existing class label."""
        features = _feature_columns()
        enriched = assets
        for feature, level in features.items():
            log_likelihoods = self._log_likelihoods(feature).toDF(
                f"{feature}_level", feature
            )
            enriched = enriched.withColumn(f"{feature}_level", level).join(
                F.broadcast(log_likelihoods), f"{feature}_level", "left"
            )
        owners = self.owner_counts.select(
            "client_id", F.struct(*ASSET_CLASSES).alias("owned")
        )
        enriched = join_skewed(enriched, owners, "client_id", how="left")
        enriched = enriched.withColumn("mix", self._book_mix())

        def score_class(name: str) -> Column:
            prior = (
                or_zero(F.col("owned")[name]) + OWNER_PRIOR_ASSETS * F.col("mix")[name]
            )
            log_odds = sum(
                (or_zero(F.col(feature)[name]) for feature in features), F.log(prior)
            )
            return F.struct(log_odds.alias("log_odds"), F.lit(name).alias("name"))

        predicted_class = F.greatest(*map(score_class, ASSET_CLASSES))["name"]
        return enriched.select(
            *assets.columns, predicted_class.alias("predicted_class")
        )

    def _log_likelihoods(self, feature: str) -> DataFrame:
        def log_likelihood(name: str) -> Column:
            count = F.col(name) + _SMOOTHING
            return F.log(count / F.sum(count).over(Window.partitionBy("trait"))).alias(
                name
            )

        counts = self.trait_counts.filter(F.col("trait") == feature)
        return counts.select("level", F.struct(*map(log_likelihood, ASSET_CLASSES)))

    def _book_mix(self) -> Column:
        """Return the overall class distribution, using ``size`` as every training row has one."""
        counts = {name: or_zero(F.sum(name)) + _SMOOTHING for name in ASSET_CLASSES}
        total = sum(counts.values())
        class_priors = F.struct(
            *[(count / total).alias(name) for name, count in counts.items()]
        )
        return (
            self.trait_counts.filter(F.col("trait") == "size")
            .agg(class_priors)
            .scalar()
        )
