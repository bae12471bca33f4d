"""Predict which assets are likely to be removed from the register next."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.valuation import age_in_days
from worthbook.learning.tables import TableModel
from worthbook.plans.joins import join_skewed
from worthbook.plans.workspace import checkpoint

# The effect of a prior update is estimated from removals in this window before the cutoff.
ACTIVITY_WINDOW = timedelta(days=45)
# Shrinkage: at this many expected removals, a factor is halfway between 1 and the observed ratio.
PRIOR_REMOVALS = 5.0


def asset_lifecycles(assets: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each registered asset's class, valuation date, and first update and removal dates."""
    change_date = F.to_date("changed_at")
    registered = (
        assets.filter(F.isnotnull("asset_id"))
        .groupBy("asset_id")
        .agg(
            F.min("asset").alias("asset"), F.max("date_market_value").alias("valued_on")
        )
    )
    events = updates.groupBy("asset_id").agg(
        F.min(F.when(~F.col("removed"), change_date)).alias("updated_on"),
        F.min(F.when(F.col("removed"), change_date)).alias("removed_on"),
    )
    return registered.join(events, "asset_id", "left")


def happened_before(date_col: str, cutoff: date) -> Column:
    """Return whether ``date_col`` is before ``cutoff``, or false if it is null."""
    return F.coalesce(F.col(date_col) < cutoff, F.lit(False))


def _feature_columns(cutoff: date, activity_cutoff: date) -> dict[str, Column]:
    """Return the asset features. Wrapping the class in a struct makes null a regular level."""
    age = F.greatest(age_in_days(F.col("valued_on"), cutoff), F.lit(1))
    return {
        "kind": F.struct("asset"),
        "age_band": F.floor(2 * F.log2(age)),
        "active": happened_before("updated_on", activity_cutoff),
    }


@dataclass(frozen=True)
class DisposalModel(TableModel):
    """Proportional hazards model: a base rate times factors for class, age and update activity."""

    base: DataFrame
    kind: DataFrame
    age_band: DataFrame
    active: DataFrame

    @classmethod
    def fit(cls, lifecycles: DataFrame, cutoff: date) -> DisposalModel:
        """Fit on events before ``cutoff``; later events do not leak into the model."""
        window_start = cutoff - ACTIVITY_WINDOW
        features = _feature_columns(cutoff, window_start)
        removed, removed_before_window = (
            happened_before("removed_on", day) for day in (cutoff, window_start)
        )
        strata = checkpoint(
            lifecycles.withColumns(features)
            .groupBy(*features)
            .agg(
                F.count("*").alias("assets"),
                F.count_if(removed).alias("removals"),
                F.count_if(~removed_before_window).alias("later_assets"),
                F.count_if(removed & ~removed_before_window).alias("later_removals"),
            )
        )
        class_factors = _hazard_factors(
            strata, "kind", F.col("removals"), F.col("assets")
        )
        adjusted = join_skewed(strata, class_factors, "kind")
        factor = F.col("kind_factor")
        return cls(
            strata.agg(((F.sum("removals") + 1) / (F.sum("assets") + 2)).alias("rate")),
            class_factors,
            _hazard_factors(
                adjusted, "age_band", F.col("removals"), F.col("assets") * factor
            ),
            _hazard_factors(
                adjusted,
                "active",
                F.col("later_removals"),
                F.col("later_assets") * factor,
            ),
        )

    def predict(self, lifecycles: DataFrame, cutoff: date) -> DataFrame:
        """Return assets not removed before ``cutoff``, with a point-in-time disposal ``score``."""
        features = _feature_columns(cutoff, cutoff)
        at_risk = lifecycles.filter(~happened_before("removed_on", cutoff)).withColumns(
            features
        )
        hazard = self.base.scalar()
        for feature in features:
            at_risk = join_skewed(at_risk, getattr(self, feature), feature, how="left")
            hazard = hazard * F.coalesce(f"{feature}_factor", F.lit(1.0))
        return at_risk.select(*lifecycles.columns, (-F.expm1(-hazard)).alias("score"))


def _hazard_factors(
    strata: DataFrame, feature: str, removals: Column, exposure: Column
) -> DataFrame:
    """Return the smoothed ratio of observed to expected removals for each level of a feature."""
    overall_rate = strata.agg(F.try_divide(F.sum(removals), F.sum(exposure))).scalar()
    levels = strata.groupBy(feature).agg(
        F.sum(removals).alias("seen"), F.sum(exposure).alias("exposure")
    )
    factor = (F.col("seen") + PRIOR_REMOVALS) / (
        F.col("exposure") * overall_rate + PRIOR_REMOVALS
    )
    return levels.select(feature, factor.alias(f"{feature}_factor"))
