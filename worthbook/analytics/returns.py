"""Money-weighted returns for comparing portfolios valued on different dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import to_report_amounts
from worthbook.model import Book, Terms
from worthbook.operators.exposures import exposure_sums, with_current_value
from worthbook.operators.weights import positive_basis, sum_per_client, valued_assets

PLAUSIBLE_FACTORS = (0.9, 1.1)
_MAX_STEPS = 64
_TOLERANCE = 1e-13


def implied_daily_returns(book: Book, terms: Terms) -> DataFrame:
    """Compute the daily growth factor that compounds each client's bases to their current value.

    Only holdings with a positive basis and age are included. The factor is null if it falls outside
    ``PLAUSIBLE_FACTORS``.
    """
    eligible_df = valued_assets(book, terms.as_of, positive_basis).filter(
        F.col("age_days") > 0
    )
    totals = sum_per_client(eligible_df, book.investors, *exposure_sums())
    log_growth = F.col("log_growth")
    factor = F.col("factor")
    log_factor = _solve_log_return(
        deposits=F.col("deposits"),
        log_target=F.log("deposited") + log_growth,
        start=log_growth / F.col("mean_age"),
    )
    low, high = PLAUSIBLE_FACTORS
    is_plausible = factor.between(low - _TOLERANCE, high + _TOLERANCE)
    return (
        with_current_value(totals, book.stocks, terms)
        .join(_deposits_by_age(eligible_df), "client_id")
        .withColumn("log_growth", F.expr("ln(double(current) / double(basis))"))
        .withColumn("factor", F.exp(log_factor))
        .select(
            "client_id",
            "holdings",
            *to_report_amounts(current_market_value=F.col("current")),
            F.when(is_plausible, factor).alias("daily_factor"),
        )
    )


def _deposits_by_age(assets: DataFrame) -> DataFrame:
    """Collect each client's bases, pre-aggregated by age to cap the array at one entry per day."""
    amount = F.col("amount")
    return (
        assets.groupBy("client_id", "age_days")
        .agg(F.sum("rough_basis").alias("amount"))
        .groupBy("client_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("age_days", amount))).alias(
                "deposits"
            ),
            F.sum(amount).alias("deposited"),
            (F.sum(amount * F.col("age_days")) / F.sum(amount)).alias("mean_age"),
        )
    )


def _solve_log_return(deposits: Column, log_target: Column, start: Column) -> Column:
    """Solve ``log(sum(amount * exp(x * age_days))) = log_target`` for ``x``.

    The left side is increasing and convex, so Newton's method converges from any initial guess, and
    quickly from the rate implied by the mean age. Subtracting the maximum exponent (log-sum-exp)
    avoids overflow. The result is null if ``start`` is null.
    """
    min_age, max_age = (F.element_at(deposits, index)["age_days"] for index in (1, -1))

    def make_state(x: Column, step: Column) -> Column:
        return F.struct(x.alias("x"), step.alias("step"))

    def make_sums(value: Column, derivative: Column) -> Column:
        return F.struct(value.alias("worth"), derivative.alias("slope"))

    def iterate(state: Column, _: Column) -> Column:
        x = state["x"]
        max_exponent = F.greatest(x * min_age, x * max_age)

        def add_deposit(acc: Column, deposit: Column) -> Column:
            value = deposit["amount"] * F.exp(x * deposit["age_days"] - max_exponent)
            return make_sums(
                acc["worth"] + value, acc["slope"] + value * deposit["age_days"]
            )

        def newton_step(acc: Column) -> Column:
            step = (
                (F.log(acc["worth"]) + max_exponent - log_target)
                * acc["worth"]
                / acc["slope"]
            )
            return make_state(x - step, step)

        next_state = F.aggregate(
            deposits, make_sums(F.lit(0.0), F.lit(0.0)), add_deposit, newton_step
        )
        return F.when(F.abs(state["step"]) > _TOLERANCE, next_state).otherwise(state)

    def extract_solution(state: Column) -> Column:
        error = F.raise_error(
            f"an implied return has not converged in {_MAX_STEPS} steps"
        )
        return F.when(F.abs(state["step"]) > _TOLERANCE, error).otherwise(state["x"])

    iterations = F.sequence(F.lit(1), F.lit(_MAX_STEPS))
    return F.aggregate(
        iterations, make_state(start, F.lit(1.0)), iterate, extract_solution
    )
