"""Tests for stored tables with late, replayed and interrupted update batches."""

from datetime import date
from functools import partial

import pytest

from tests.support import (
    row_multiset,
    final_plan,
    count_rows_read,
    make_book,
    stop_before_commit,
    table,
    update,
)
from worthbook.history import stored
from worthbook.history.changelog import split_by_day
from worthbook.history.movements import client_roll_forward
from worthbook.history.stored import StoredAssets, StoredRegister, StoredReport
from worthbook.model import ASSET_SCHEMA, UPDATE_SCHEMA, Terms
from worthbook.sources import keyed_table
from worthbook.sources.tables import read_table, materialize_table

DAY = date(2025, 1, 1)


def batch(spark, *updates):
    return table(spark, UPDATE_SCHEMA, updates)


def test_merge_ignores_stale_and_replayed_updates(spark, tmp_path):
    register = StoredRegister(spark, str(tmp_path))
    register.create(
        table(spark, ASSET_SCHEMA, [(n, 1, "Cars", 1, DAY) for n in (1, 2, 3)])
    )
    removals = [update(6, 2, 10, removed=True), update(7, 4, 10, removed=True)]
    newer_batch = batch(spark, update(5, 1, 10, 50), *removals)
    older_batch = batch(spark, update(4, 1, 10, 40), update(8, 2, 9), update(9, 4, 9))

    for version, updates in [
        (1, newer_batch),
        (2, older_batch),
        (2, older_batch),
        (3, newer_batch),
    ]:
        register.merge(version, updates)

    assert row_multiset(register.read()) == row_multiset(
        [(1, 1, "Cars", 50, DAY, 5), (3, 1, "Cars", 1, DAY, None)]
    )


@pytest.mark.parametrize("broadcast_rows, max_pieces", [(100, 16), (0, 1)])
def test_merge_retracts_only_current_rows(
    spark, tmp_path, monkeypatch, broadcast_rows, max_pieces
):
    monkeypatch.setattr(keyed_table, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(
        stored, "KeyedTable", partial(stored.KeyedTable, max_pieces=max_pieces)
    )
    assets = StoredAssets(spark, str(tmp_path))
    opening_values = [(1, 1), (1, 1), (2, 2), (3, 3), (None, 4)]
    assets.create(
        table(
            spark,
            ASSET_SCHEMA,
            [(n, 1, "Cars", value, DAY) for n, value in opening_values],
        )
    )

    def merge_and_get_deltas(version, *updates):
        delta_dfs = []
        assets.merge_and_follow(version, batch(spark, *updates), delta_dfs.append)
        return sorted(row.sign * row.market_value for row in delta_dfs[0].collect())

    first_update = update(1, 1, 10, 11, client_id=None)
    removal = update(2, 2, 10, removed=True)
    null_id_updates = [update(3, None, 10, 13), update(None, 5, 10, 15)]
    assert merge_and_get_deltas(
        1, first_update, first_update, removal, *null_id_updates
    ) == [-2, -1, -1, 11, 13, 15]
    assert merge_and_get_deltas(
        2, first_update, update(4, 2, 9, 22), update(5, 5, 9, 25)
    ) == [-15, 25]
    assert merge_and_get_deltas(3) == []
    later_updates = [update(10 + n, n, 10, 30 + n) for n in (1, 2, 3, 5)]
    assert merge_and_get_deltas(4, *later_updates) == [-25, -11, -3, 31, 32, 33, 35]


def test_refresh_writes_only_affected_clients_and_recovers_from_interruption(
    spark, tmp_path
):
    assets = [(n, n, "Cars", 10 * n, DAY) for n in (1, 2, 3)]
    book = make_book(spark, [(n, "Ada", None) for n in (1, 2, 3)], assets, [(DAY, 1)])
    report = StoredReport(book, Terms(DAY), str(tmp_path))
    transfer_batch = batch(
        spark, update(1, asset_id=1, minute=0, value=11, client_id=2)
    )

    def read_cost_bases():
        return row_multiset(report.read().select("client_id", "market_value"))

    report.create()
    with stop_before_commit(f"{tmp_path}/report"):
        report.refresh(1, transfer_batch)
    assert read_cost_bases() == row_multiset([(1, 10), (2, 20), (3, 30)])

    report.refresh(1, transfer_batch)
    report.refresh(1, transfer_batch)
    report.refresh(2, transfer_batch)
    assert read_cost_bases() == row_multiset([(2, 31), (3, 30)])
    changes_df = spark.read.parquet(
        *map(str, tmp_path.glob("report/*-changes-*/*/*.parquet"))
    )
    assert {row.client_id for row in changes_df.collect()} == {1, 2}


def test_interruption_between_report_and_register_commits_does_not_double_count(
    spark, tmp_path
):
    book = make_book(spark, [(1, "Ada", None)], [(1, 1, "Cars", 10, DAY)], [(DAY, 1)])
    report = StoredReport(book, Terms(DAY), str(tmp_path))
    first_batch = batch(spark, update(1, 1, 0, 11))
    report.create()
    with stop_before_commit(f"{tmp_path}/assets"):
        report.refresh(1, first_batch)

    report.refresh(1, first_batch)
    report.refresh(2, batch(spark, update(2, 1, 5, 13)))

    assert report.read().collect() == [(1, "Ada", None, 13, 13, 0, 0)]


def test_refresh_does_not_rescan_opening_register(spark, tmp_path):
    assets = [
        (1, 1, "Cars", 10, DAY),
        (2, 1, "Cars", 20, DAY),
        (None, 1, "Cars", 40, DAY),
    ]
    book = make_book(spark, [(1, "Ada", None)], assets, [(DAY, 1)])
    StoredReport(book, Terms(DAY), str(tmp_path)).create()

    unreadable_df = book.assets.filter("raise_error('the register was read') IS NULL")
    report = StoredReport(
        book._replace(assets=unreadable_df), Terms(DAY), str(tmp_path)
    )
    report.refresh(1, batch(spark, update(1, asset_id=1, minute=0, value=11)))

    assert report.read().collect() == [(1, "Ada", None, 71, 71, 0, 0)]


def test_refresh_scans_batch_and_stored_report_once(spark, tmp_path):
    ids = range(500)
    assets = [(n, n, "Cars", 1, DAY) for n in ids]
    book = make_book(spark, [(n, "Ada", None) for n in ids], assets, [(DAY, 1)])
    report = StoredReport(book, Terms(DAY), f"{tmp_path}/store")
    report.refresh(1, batch(spark, *[update(n, n, 0, 2, client_id=n) for n in ids]))
    second_batch = batch(spark, *[update(500 + n, n, 1, 3, client_id=n) for n in ids])
    materialized_batch = materialize_table(second_batch, f"{tmp_path}/landed")

    rows_read = count_rows_read(spark, lambda: report.refresh(2, materialized_batch))

    # One scan each of the batch, the stored updates, the report's opening rows and its changes.
    assert rows_read // len(ids) == 4
    assert not materialized_batch.storageLevel.useDisk
    assert row_multiset(report.read()) == row_multiset(
        (n, "Ada", None, 3, 3, 0, 0) for n in ids
    )


def test_refresh_counts_duplicates_and_restores_dropped_client(spark, tmp_path):
    clients = [
        (1, None, None),
        (1, None, None),
        (1, "Ada", None),
        (2, "", ""),
        (None, "Bo", None),
    ]
    assets = [(1, 1, "Cars", 10, DAY)] * 2 + [
        (2, None, "Cars", 5, DAY),
        (None, 2, None, 4, DAY),
    ]
    book = make_book(spark, clients, assets, [(DAY, 1)])
    report = StoredReport(book, Terms(DAY), str(tmp_path))

    def refresh_cost_bases(version, *updates):
        report.refresh(version, batch(spark, *updates))
        return row_multiset(report.read().select("client_id", "name", "market_value"))

    assert refresh_cost_bases(1, update(1, 1, 0, None, client_id=2)) == row_multiset(
        [(2, "", 4)]
    )
    assert refresh_cost_bases(2, *[update(2, 2, 0, 7)] * 2) == row_multiset(
        [(1, None, 14), (1, "Ada", 7), (2, "", 4)]
    )
    expected = row_multiset([(1, None, 16), (1, "Ada", 8), (2, "", 4)])
    assert refresh_cost_bases(3, update(3, 1, 1, 1)) == expected
    assert refresh_cost_bases(4) == expected


def test_refresh_distinguishes_zero_total_from_null(spark, tmp_path):
    assets = [(1, 1, "Cars", 10, DAY), (2, 2, "Cars", 10, DAY), (3, 3, "Cars", 10, DAY)]
    assets += [(4, 3, "Art", 5, DAY)]
    book = make_book(spark, [(n, None, None) for n in (1, 2, 3)], assets, [(DAY, 1)])
    report = StoredReport(book, Terms(DAY), str(tmp_path))

    revaluations = [
        update(1, 1, 0, value=None, client_id=1),
        update(2, 2, 0, value=0, client_id=2),
    ]
    report.refresh(1, batch(spark, *revaluations, update(3, 3, 0, removed=True)))

    totals_df = report.read().select(
        "client_id", "market_value", "current_market_value"
    )
    assert row_multiset(totals_df) == row_multiset(
        [(1, None, None), (2, 0, 0), (3, 5, None)]
    )


def test_roll_forward_computes_all_movements_in_one_aggregation(spark):
    assets_df = table(
        spark, ASSET_SCHEMA, [(n, 1, "Cars", 10**n, DAY) for n in range(4)]
    )
    changes = [update(1, 1, 0, removed=True), update(2, 2, 0, 150, client_id=None)]
    updates_df = batch(
        spark, *changes, update(3, 3, 0, 900), update(4, 4, 0, 7, client_id=2)
    )
    unmatched_removal_df = batch(spark, update(5, 5, 0, client_id=3, removed=True))

    roll_forward_df = client_roll_forward(
        assets_df, updates_df.union(unmatched_removal_df)
    )

    assert row_multiset(roll_forward_df) == row_multiset(
        [(1, 1111, 0, 10, 0, 100, -100, 901), (None, 0, 0, 0, 100, 0, 50, 150)]
        + [(2, 0, 7, 0, 0, 0, 0, 7)]
    )
    assert final_plan(roll_forward_df).count("partial_sum(shiftright(") == 1
    assert client_roll_forward(assets_df, unmatched_removal_df).collect() == [
        (1, 1111, 0, 0, 0, 0, 0, 1111)
    ]


def test_split_by_day_yields_each_row_once_in_date_order(spark, odd_dir):
    assets_df = read_table(spark, odd_dir, "assets")
    batches = [df.collect() for df in split_by_day(assets_df, "date_market_value", 3)]
    batch_days = [
        {row.date_market_value or date.max for row in rows} for rows in batches
    ]
    assert row_multiset(row for rows in batches for row in rows) == row_multiset(
        assets_df
    )
    assert max(batch_days[0]) < min(batch_days[1]) and max(batch_days[1]) < min(
        batch_days[2]
    )
