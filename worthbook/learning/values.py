"""Impute a missing market value from the asset's class and its owner's other assets."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import or_zero
from worthbook.learning.tables import TableModel
from worthbook.plans.joins import broadcast_if_small, join_skewed
from worthbook.plans.workspace import checkpoint

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_MIN_SPREAD = 0.01
# Clip residuals to this many standard deviations to limit the impact of data entry errors.
_CLIP = 3.0


@dataclass(frozen=True)
class ValueModel(TableModel):
    """A random-effects model of log value: a class effect plus an owner effect.

    Owners with fewer or noisier assets have their effect shrunk further towards zero.
    """

    classes: DataFrame
    owners: DataFrame

    @classmethod
    def fit(cls, assets: DataFrame) -> ValueModel:
        """Fit on ``assets``, which must all have a positive market value."""
        classes = broadcast_if_small(_class_levels(assets))
        owners = checkpoint(
            _owner_residual_stats(join_skewed(assets, classes, "asset"))
        )
        between_owner_variance = (
            owners.filter(F.col("assets") > 1).agg(F.avg("covariance")).scalar()
        )
        variance = F.greatest(between_owner_variance, F.lit(0.0))
        owner_effect = variance * F.col("signal") / (1 + variance * F.col("weight"))
        return cls(
            classes, owners.select("client_id", owner_effect.alias("owner_level"))
        )

    def predict(self, assets: DataFrame) -> DataFrame:
        """Add ``estimated_value``. Unseen owners and classes fall back to the average effect."""
        enriched = join_skewed(assets, self.classes, "asset", how="left")
        enriched = join_skewed(enriched, self.owners, "client_id", how="left")
        mean_class_effect = self.classes.agg(F.avg("class_level")).scalar()
        log_value = or_zero(F.coalesce("class_level", mean_class_effect)) + or_zero(
            "owner_level"
        )
        return enriched.select(
            *assets.columns, F.exp(log_value).alias("estimated_value")
        )


def _class_levels(assets: DataFrame) -> DataFrame:
    """Return each class's median and spread of log values, using quartiles to resist outliers."""
    quartiles = F.percentile_approx(F.log("market_value"), [0.25, 0.5, 0.75], 1_000)
    q1, median, q3 = (F.col("quartiles")[i] for i in range(3))
    spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    by_class = assets.groupBy("asset").agg(quartiles.alias("quartiles"))
    return by_class.select("asset", median.alias("class_level"), spread.alias("spread"))


def _owner_residual_stats(enriched: DataFrame) -> DataFrame:
    """Aggregate each owner's precision-weighted residuals and their pairwise covariance."""
    spread = F.col("spread")
    z_score = (F.log("market_value") - F.col("class_level")) / spread
    weighted_residual = (
        F.greatest(F.least(z_score, F.lit(_CLIP)), F.lit(-_CLIP)) / spread
    )
    weight = 1 / (spread * spread)

    def sum_pair_products(term: Column) -> Column:
        return F.sum(term) * F.sum(term) - F.sum(term * term)

    return (
        enriched.filter(F.isnotnull("client_id"))
        .groupBy("client_id")
        .agg(
            F.count("*").alias("assets"),
            F.sum(weighted_residual).alias("signal"),
            F.sum(weight).alias("weight"),
            F.try_divide(
                sum_pair_products(weighted_residual), sum_pair_products(weight)
            ).alias("covariance"),
        )
    )
