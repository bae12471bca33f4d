"""Client performance: realised gains on disposals and time-weighted returns on holdings."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from worthbook.functions.money import (
    to_report_amounts,
    or_zero,
    sum_money_over_window,
    sum_money,
    times,
    to_double,
)
from worthbook.functions.valuation import positive_value_age_range, rated_value
from worthbook.history.changelog import LOG_ORDER, opening_register
from worthbook.history.timeline import day_end_states
from worthbook.model import ASSET_CLASSES, RATED_CLASSES, STOCKS, Rates, Terms
from worthbook.operators.quotes import price_array, price_history, with_prices_on
from worthbook.plans.fence import with_pushdown_barrier
from worthbook.plans.ordered import choose_window_strategy
from worthbook.plans.portions import PORTION_ROWS, KeySizes

# Halved because each update changes its owner's totals on two days.
_STATES_PER_TASK = PORTION_ROWS // 2


def realised_gains(
    assets: DataFrame, updates: DataFrame, stocks: DataFrame, rates: Rates
) -> DataFrame:
    """Compute the gain on each disposal, booked on the update that removed or transferred the asset.

    The basis is the value of the first state under that owner, as of that state's date. The exit
    value is the value of the last state on the disposal date. States without an owner are ignored,
    updates are deduplicated, and an amount is null if any of its inputs is missing.
    """
    owner = F.when(~F.col("removed"), F.col("client_id")).alias("owner")
    state = F.struct("asset", "market_value", "date_market_value").alias("state")
    # Register rows have a null changed_at, so they sort before all updates.
    states = (
        opening_register(assets)
        .withColumn("removed", F.lit(False))
        .unionByName(updates, allowMissingColumns=True)
        .filter("removed OR client_id IS NOT NULL")
        .select("asset_id", *LOG_ORDER, owner, state)
    )
    asset_window = choose_window_strategy(updates, ["asset_id"], LOG_ORDER)
    ownership_changes = (
        asset_window.with_previous(states, "owner", "state")
        .filter("owner IS DISTINCT FROM previous.owner")
        .withColumnRenamed("previous", "ended")
    )
    disposals = (
        asset_window.with_previous(ownership_changes, "state")
        .filter("ended.owner IS NOT NULL")
        .withColumn("disposed_on", F.col("changed_at").cast("date"))
    )
    acquired_on = F.col("previous.state.date_market_value")
    disposed_on = F.col("disposed_on")
    priced = with_prices_on(
        disposals, stocks, first_price=acquired_on, last_price=disposed_on
    )
    valued = priced.withColumns(
        {
            "basis": _value("previous.state", acquired_on, F.col("first_price"), rates),
            "exit_value": _value(
                "ended.state", disposed_on, F.col("last_price"), rates
            ),
        }
    )
    return valued.select(
        "update_id",
        "asset_id",
        F.col("ended.owner").alias("client_id"),
        "disposed_on",
        F.expr("if(owner IS NULL, 'removed', 'transferred') AS reason"),
        *to_report_amounts(
            "basis", "exit_value", realised_gain=F.col("exit_value") - F.col("basis")
        ),
    )


def time_weighted_returns(
    assets: DataFrame,
    updates: DataFrame,
    stocks: DataFrame,
    opening_date: date,
    terms: Terms,
) -> DataFrame:
    """Compute each client's growth net of flows, from ``opening_date`` close to the valuation date.

    Each daily factor covers the assets that belong to the client and have a positive value on both
    that day and the previous day. ``growth_factor`` is the product of the ``counted_days`` factors.
    Clients with no factors are omitted.

    Assets and clients are never exploded to one row per day. While the set of eligible assets is
    unchanged, the product of the factors equals the last total divided by the first, so totals are
    only needed on days when that set changes.
    """
    prices = price_history(stocks, opening_date, terms.as_of)
    last_day = len(prices) - 1
    states = day_end_states(assets, updates, opening_date, terms.as_of)
    key_sizes = KeySizes.of(
        assets.select("client_id").union(updates.select("client_id")), "client_id"
    )
    sign, day = F.col("sign"), F.col("day")
    deltas = (
        _positive_value_spans(
            _partition_by_owner(states, key_sizes), prices, opening_date, terms.rates
        )
        .withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn("day", F.expr("if(sign > 0, start, stop)"))
        .filter(day < last_day)
        .groupBy("client_id", "portion", "day")
        .agg(
            F.sum(sign).alias("counted"),
            F.sum(sign * F.col("units")).alias("units"),
            sum_money(F.expr("if(sign > 0, level, -level)")).alias("level"),
            sum_money(F.expr("if(sign > 0, slope, -slope)")).alias("slope"),
        )
    )
    # These rows are pre-aggregated, so partial aggregation before the shuffle would waste memory.
    merged = (
        _aggregate_unsplit_clients(deltas, prices)
        .repartition("client_id", "day")
        .groupBy("client_id", "day")
        .agg(
            *[F.max(name).alias(name) for name in ("settled_days", "settled_factor")],
            *[F.sum(name).alias(name) for name in ("counted", "units")],
            *[sum_money(name).alias(name) for name in ("level", "slope")],
        )
    )
    # A client has at most one row per day here.
    window = Window.partitionBy("client_id").orderBy("day")
    return (
        _with_factors(merged, prices, window)
        .groupBy("client_id")
        .agg(
            F.sum(F.coalesce("settled_days", "days")).cast("int").alias("counted_days"),
            F.product(F.coalesce("settled_factor", "factor")).alias("growth_factor"),
        )
        .filter(F.isnotnull("counted_days"))
    )


def _partition_by_owner(states: DataFrame, key_sizes: KeySizes) -> DataFrame:
    """Repartition states that have an owner by ``client_id``, salting skewed keys with ``portion``.

    States are much narrower than their exact values, so they are shuffled before valuation, with
    only the fields their class needs. ``previous`` has null fields unless it had the same owner.
    """
    classes = F.lit(list(ASSET_CLASSES))

    def flatten_state(prefix: str, state: Column) -> list[Column]:
        is_rated = state["asset"].isin(*RATED_CLASSES)
        return [
            (F.array_position(classes, state["asset"]) - 1)
            .cast("int")
            .alias(f"{prefix}_class"),
            F.when(is_rated, state["market_value"]).alias(f"{prefix}_value"),
            F.when(is_rated, state["date_market_value"]).alias(f"{prefix}_date"),
        ]

    def rebuild_state(prefix: str) -> Column:
        return F.struct(
            F.get(classes, f"{prefix}_class").alias("asset"),
            F.col(f"{prefix}_value").alias("market_value"),
            F.col(f"{prefix}_date").alias("date_market_value"),
        )

    projected = states.filter("state.client_id IS NOT NULL").select(
        "since",
        "until",
        *flatten_state(
            "previous",
            F.expr("if(previous.client_id = state.client_id, previous, NULL)"),
        ),
        *flatten_state("state", F.col("state")),
        "state.client_id",
        key_sizes.portion("state.client_id", spread_by="asset_id").alias("portion"),
    )
    parallelism = states.sparkSession.sparkContext.defaultParallelism
    keys = ["client_id", "portion"] if key_sizes.portions else ["client_id"]
    partitioned = projected.repartition(
        max(parallelism, key_sizes.rows // _STATES_PER_TASK + 1), *keys
    )
    return partitioned.withColumns(
        {name: rebuild_state(name) for name in ("state", "previous")}
    )


def _aggregate_unsplit_clients(
    deltas: DataFrame, prices: Sequence[Decimal | None]
) -> DataFrame:
    """Reduce each unsalted client to ``settled_days`` and ``settled_factor`` without a shuffle.

    Salted clients keep their daily deltas, which still need to be merged across partitions.
    """
    window = Window.partitionBy("client_id", "portion").orderBy("day")
    is_unsalted = F.isnull("portion")
    delta_columns = deltas.drop("client_id", "portion").columns
    aggregates = {"settled_days": F.sum("days"), "settled_factor": F.product("factor")}
    return (
        _with_factors(deltas, prices, window)
        .withColumns({name: expr.over(window) for name, expr in aggregates.items()})
        .filter(~is_unsalted | (F.col("next_change") == len(prices) - 1))
        .select(
            "client_id",
            *[F.when(is_unsalted, F.col(name)).alias(name) for name in aggregates],
            *[F.when(~is_unsalted, F.col(name)).alias(name) for name in delta_columns],
        )
    )


def _with_factors(
    deltas: DataFrame, prices: Sequence[Decimal | None], window: WindowSpec
) -> DataFrame:
    """Add ``days`` until ``next_change`` and their growth ``factor``; nulls if no asset qualifies."""
    periods = deltas.withColumns(
        {f"held_{name}": F.sum(name).over(window) for name in ("counted", "units")}
        | {
            f"held_{name}": sum_money_over_window(name, window)
            for name in ("level", "slope")
        }
        | {"next_change": F.lead("day", default=len(prices) - 1).over(window)}
    )

    def get_portfolio_value(day_index: Column) -> Column:
        stocks_value = or_zero(
            times(F.get(price_array(prices), day_index), F.col("held_units"))
        )
        return to_double(
            F.col("held_level") + times("held_slope", day_index) + stocks_value
        )

    day = F.col("day")
    end = F.col("next_change")
    has_assets = F.col("held_counted") > 0
    factor = F.try_divide(get_portfolio_value(end), get_portfolio_value(day))
    return periods.withColumns(
        {"days": F.when(has_assets, end - day), "factor": F.when(has_assets, factor)}
    )


def _value(state_col: str, as_of: Column, price: Column, rates: Rates) -> Column:
    """Value the asset in the ``state_col`` struct at the given date and stock price, as MONEY."""
    asset = F.col(f"{state_col}.asset")
    age = F.datediff(as_of, f"{state_col}.date_market_value")
    return F.when(asset == STOCKS, price).when(
        asset.isin(*RATED_CLASSES) & age.isNotNull(),
        rated_value(asset, f"{state_col}.market_value", age, rates),
    )


def _positive_value_spans(
    states: DataFrame,
    prices: Sequence[Decimal | None],
    opening_date: date,
    rates: Rates,
) -> DataFrame:
    """Return day ranges (``start`` to ``stop``) where an asset has one owner and a positive value.

    Within each range, the asset's value is ``level + slope * day + units * price``.
    """
    asset = F.col("state.asset")
    start = F.col("start")
    opening_age = F.datediff(F.lit(opening_date), "state.date_market_value")
    min_age, max_age = positive_value_age_range(
        asset, F.col("state.market_value"), rates
    )
    runs = F.when(asset == STOCKS, _positive_price_runs(prices)).otherwise(
        F.array(F.array(min_age - opening_age, max_age - opening_age))
    )
    # A null run represents the one-day transition from the previous state to this one.
    spans = (
        states.withColumn("run", F.explode(F.concat(runs, F.array(F.lit(None)))))
        .selectExpr(
            "client_id",
            "portion",
            "state",
            "if(run IS NULL, previous, state) AS origin",
            "if(run IS NULL, since - 1, greatest(run[0], since)) AS start",
            "if(run IS NULL, since, least(run[1], until)) AS stop",
        )
        .filter("0 <= start AND start < stop AND origin.asset IS NOT NULL")
        .withColumns({name: F.col(name).cast("int") for name in ("start", "stop")})
    )

    def get_asset_value(state_col: str, day_index: Column) -> Column:
        price = F.get(price_array(prices), day_index)
        return _value(
            state_col, F.date_add(F.lit(opening_date), day_index), price, rates
        )

    valued = spans.select(
        "client_id",
        "portion",
        "start",
        "stop",
        ((asset == STOCKS) & (F.col("origin.asset") == STOCKS))
        .cast("int")
        .alias("units"),
        get_asset_value("origin", start).alias("before"),
        get_asset_value("state", start + 1).alias("after"),
    )
    return (
        with_pushdown_barrier(valued, "client_id", "portion")
        .filter("before > 0 AND after > 0")
        .withColumn("slope", F.expr("if(units = 0, after - before, 0)"))
        .withColumn("level", F.expr("if(units = 0, before, 0)") - times("slope", start))
    )


def _positive_price_runs(prices: Sequence[Decimal | None]) -> Column:
    """Return the first and last day of each run of positive prices as an array literal."""
    by_sign = groupby(range(len(prices)), lambda day: (prices[day] or 0) > 0)
    runs = [list(days) for is_positive, days in by_sign if is_positive]
    return F.lit([[run[0], run[-1]] for run in runs]).cast("array<array<long>>")
