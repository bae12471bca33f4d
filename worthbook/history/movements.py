"""Reports on portfolio inflows, outflows and transfers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worthbook.functions.money import (
    to_report_amounts,
    or_zero,
    sum_amounts,
    sum_money,
    times,
)
from worthbook.history.changelog import (
    LOG_ORDER,
    latest_updates,
    opening_register,
    apply_updates,
    with_previous_update,
)
from worthbook.model import Book, Terms
from worthbook.operators.exposures import (
    class_basis_sums,
    client_exposures,
    daily_drift,
    stock_total,
)
from worthbook.operators.quotes import latest_price
from worthbook.plans.joins import join_skewed

# Entry types. For an updated asset, _HELD carries the opening value and _APPRAISED the closing one.
_UNTOUCHED, _DISPOSED, _GIVEN, _HELD, _RECEIVED, _ADDED, _APPRAISED = range(7)


def client_roll_forward(assets: DataFrame, updates: DataFrame) -> DataFrame:
    """Reconcile each owner's opening recorded value with the closing value after all updates.

    Transfers are booked at the opening value, and reappraisals are attributed to the closing owner.
    A null owner forms its own group. Each asset produces one entry, or up to three if updated.
    Entries are aggregated once by owner and type, and the line items are derived from those totals.
    """
    state = F.struct("client_id", or_zero("market_value").alias("value"))
    opening = opening_register(assets).select("asset_id", state.alias("opening"))
    latest = latest_updates(updates).select(
        "asset_id", "removed", state.alias("closing")
    )
    removed = F.col("removed")
    existed = F.isnotnull("opening")
    same_owner = F.equal_null("opening.client_id", "closing.client_id")
    opening_kind = (
        F.when(removed.isNull(), _UNTOUCHED)
        .when(removed, _DISPOSED)
        .when(same_owner, _HELD)
    )

    def build_entry(kind: Column, owner_struct: str, value_struct: str) -> Column:
        return F.struct(
            kind.alias("kind"), f"{owner_struct}.client_id", f"{value_struct}.value"
        )

    def sum_entries(*kinds: int) -> Column:
        return sum_money(F.when(F.col("kind").isin(*kinds), F.col("total")))

    entries = F.array(
        build_entry(
            F.when(existed, opening_kind.otherwise(_GIVEN)), "opening", "opening"
        ),
        build_entry(
            F.when(~removed & existed & ~same_owner, _RECEIVED), "closing", "opening"
        ),
        build_entry(
            F.when(~removed & existed, _APPRAISED).when(~removed, _ADDED),
            "closing",
            "closing",
        ),
    )
    line_items = to_report_amounts(
        opening_value=sum_entries(_UNTOUCHED, _DISPOSED, _GIVEN, _HELD),
        added=sum_entries(_ADDED),
        disposed=sum_entries(_DISPOSED),
        transferred_in=sum_entries(_RECEIVED),
        transferred_out=sum_entries(_GIVEN),
        reappraised=sum_entries(_APPRAISED) - sum_entries(_HELD, _RECEIVED),
        closing_value=sum_entries(_UNTOUCHED, _ADDED, _APPRAISED),
    )
    return (
        opening.join(latest, "asset_id", "full")
        .select(F.inline(entries))
        .filter(F.isnotnull("kind"))
        .groupBy("client_id", "kind")
        .agg(sum_amounts("value").alias("total"))
        .groupBy("client_id")
        .agg(*line_items)
    )


def valuation_bridge(
    book: Book, updates: DataFrame, opening_date: date, terms: Terms
) -> DataFrame:
    """Break down each client's change in value between ``opening_date`` and the valuation date.

    Opening holdings are first aged at the daily rates (``time_effect``) and marked to the new
    price (``price_effect``). The remaining change is attributed to updates (``update_effect``).
    """
    current = F.col("current")
    stocks_value = F.col("stocks_value")
    time_effect = times(
        daily_drift(terms.rates.signed()), (terms.as_of - opening_date).days
    )
    opening_stocks_value = or_zero(stock_total(latest_price(book.stocks, opening_date)))
    baseline = client_exposures(book, terms, *class_basis_sums()).select(
        "client_id",
        current.alias("kept_value"),
        time_effect.alias("time_effect"),
        (stocks_value - opening_stocks_value).alias("price_effect"),
    )
    updated_book = book._replace(
        assets=apply_updates(book.assets, latest_updates(updates))
    )
    closing = client_exposures(updated_book, terms).select(
        "client_id", current.alias("closing_value")
    )

    baseline_value, time_delta, price_delta, closing_value = map(
        or_zero, ("kept_value", "time_effect", "price_effect", "closing_value")
    )
    return baseline.join(closing, "client_id", "full").select(
        "client_id",
        *to_report_amounts(
            opening_value=baseline_value - time_delta - price_delta,
            time_effect=time_delta,
            price_effect=price_delta,
            update_effect=closing_value - baseline_value,
            closing_value=closing_value,
        ),
    )


def ownership_transfers(assets: DataFrame, updates: DataFrame) -> DataFrame:
    """Aggregate ownership transfers by source and destination client.

    An asset's first owner is its lowest ``client_id`` in the register. Deletes and null owners
    are ignored.
    """
    owned_updates = updates.filter(~F.col("removed") & F.isnotnull("client_id")).select(
        "asset_id", "client_id", "market_value", *LOG_ORDER
    )
    first_owners = assets.groupBy("asset_id").agg(
        F.min("client_id").alias("first_owner")
    )
    return (
        join_skewed(
            with_previous_update(owned_updates, "client_id"),
            first_owners,
            "asset_id",
            how="left",
        )
        .withColumn("from_client", F.coalesce("previous.client_id", "first_owner"))
        .filter(F.col("from_client") != F.col("client_id"))
        .groupBy("from_client", F.col("client_id").alias("to_client"))
        .agg(
            F.count("*").alias("transfers"),
            F.count_distinct("asset_id").alias("asset_count"),
            *to_report_amounts(recorded_value=sum_amounts("market_value")),
            F.min("changed_at").alias("first_at"),
            F.max("changed_at").alias("last_at"),
        )
    )
