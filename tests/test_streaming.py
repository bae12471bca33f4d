"""Tests for streaming job output across micro-batches and recovery from mid-batch failures."""

import os
from datetime import date
from unittest.mock import patch

import pytest

from tests.support import (
    at_minute,
    row_multiset,
    count_rows_read,
    settings,
    shuffle_files,
    shuffled_bytes,
    make_book,
    stop_before_commit,
    table,
    update,
)
from worthbook.model import ASSET_SCHEMA, QUOTE_SCHEMA, UPDATE_SCHEMA, Terms
from worthbook.sources import keyed_table
from worthbook.streaming.intake import AssetFileIngestionJob, QuoteMatchJob
from worthbook.streaming.notices import ReviewSessionsJob, ValueJumpAlertsJob
from worthbook.streaming.settings import ROCKSDB_STATE_STORE_CONFIG
from worthbook.streaming.totals import (
    ClientPositionsJob,
    DailyActivityJob,
    LiveReportJob,
)

DAY = date(2025, 1, 1)


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "landing").mkdir()
    return f"{tmp_path}/landing", f"{tmp_path}/store"


def ingest_and_read(job, *rows, schema=UPDATE_SCHEMA, with_stop=False):
    """Write rows to the landing folder, process pending input and return the job's output table."""
    table(job.spark, schema, rows).coalesce(1).write.mode("append").parquet(job.landing)
    if with_stop:
        before = row_multiset(job.read())
        with stop_before_commit(job.table_folder):
            job.catch_up()
        assert row_multiset(job.read()) == before
    job.catch_up()
    return job.read()


def drop_last_commit(tmp_path):
    """Simulate a failure after a batch is written but before it is recorded in the commit log."""
    commits_dir = tmp_path / "store" / "progress" / "commits"
    last_commit = max(entry.name for entry in commits_dir.glob("[0-9]*"))
    for entry in (commits_dir / last_commit, commits_dir / f".{last_commit}.crc"):
        entry.unlink(missing_ok=True)


def is_stateless(tmp_path):
    return not (tmp_path / "store" / "progress" / "state").exists()


def test_live_report_processes_each_row_exactly_once(spark, folders, tmp_path):
    investors, _, stocks = make_book(spark, [(1, "Ada", None)], [], [(DAY, 7)])
    job = LiveReportJob(spark, *folders, investors, stocks, Terms(DAY))
    car = (1, 1, "Cars", 10, DAY)

    assert ingest_and_read(job, car, schema=ASSET_SCHEMA).collect() == [
        (1, "Ada", None, 10, 10, 0, 0)
    ]
    drop_last_commit(tmp_path)
    job.catch_up()
    report = ingest_and_read(
        job, car, (2, 1, "Stocks", None, DAY), schema=ASSET_SCHEMA, with_stop=True
    )

    assert report.collect() == [(1, "Ada", None, 27, 27, 0, 0)]
    with pytest.raises(ValueError, match="is valued on"):
        LiveReportJob(
            spark, *folders, investors, stocks, Terms(date(2025, 1, 2))
        ).catch_up()


def test_positions_retract_transferred_and_removed_assets(spark, folders):
    assets = table(
        spark, ASSET_SCHEMA, [(1, 1, "Cars", 10, DAY)] * 2 + [(2, 3, "Art", None, DAY)]
    )
    job = ClientPositionsJob(spark, *folders, assets)

    after_transfer = ingest_and_read(
        job, update(5, 1, 10, 7, client_id=2), with_stop=True
    )
    assert row_multiset(after_transfer) == row_multiset(
        [(2, "Cars", 1, 7), (3, "Other", 1, 0)]
    )
    after_removal = ingest_and_read(job, update(6, 1, 9), update(7, 2, 9, removed=True))
    assert after_removal.collect() == [(2, "Cars", 1, 7)]


def test_daily_activity_deduplicates_across_batches(spark, folders, tmp_path):
    job = DailyActivityJob(spark, *folders)
    ingest_and_read(job, update(1, 1, 0))
    activity = ingest_and_read(
        job, update(1, 1, 0), update(2, 1, 5, removed=True), with_stop=True
    )
    assert activity.collect() == [(DAY, "Cars", 2, 1, 0, 100)]
    assert is_stateless(tmp_path)


def test_cluster_uses_rocksdb_state_store_without_changing_session_conf(
    spark, folders, tmp_path
):
    investors, _, stocks = make_book(spark, [(1, "Ada", None)], [], [(DAY, 7)])
    job = LiveReportJob(spark, *folders, investors, stocks, Terms(DAY))
    with patch("worthbook.streaming.settings.is_single_machine", return_value=False):
        assert (
            ingest_and_read(job, (1, 1, "Cars", 10, DAY), schema=ASSET_SCHEMA).count()
            == 1
        )
    assert not is_stateless(tmp_path)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "store/progress/offsets/0").read_text()
    )
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_STORE_CONFIG)


def test_late_update_retracts_or_corrects_alert(spark, folders):
    job = ValueJumpAlertsJob(spark, *folders)
    id_columns = ["previous_update_id", "update_id"]
    first_batch = [update(1, 1, 0, 100), update(2, 1, 20, 150)]
    first_batch += [update(3, 2, 0, 100), update(4, 2, 20, 200)]
    assert row_multiset(
        ingest_and_read(job, *first_batch).select(*id_columns)
    ) == row_multiset([(1, 2), (3, 4)])

    alerts = ingest_and_read(
        job,
        update(5, 1, 10, 125),
        update(6, 2, 10, 110),
        first_batch[1],
        with_stop=True,
    )

    assert alerts.select(*id_columns).collect() == [(6, 4)]


def test_late_update_merges_two_sessions(spark, folders, tmp_path):
    job = ReviewSessionsJob(spark, *folders)
    assert (
        ingest_and_read(
            job, update(1, 1, 10), update(2, 1, 70), update(3, 1, 101)
        ).count()
        == 3
    )

    sessions = ingest_and_read(
        job, update(4, 2, 40, removed=True), update(2, 1, 70), with_stop=True
    )

    assert sorted(sessions.collect()) == [
        (1, at_minute(10), at_minute(70), 3, 1),
        (1, at_minute(101), at_minute(101), 1, 0),
    ]
    assert is_stateless(tmp_path)


def test_each_file_is_ingested_once_regardless_of_modification_time(
    spark, folders, tmp_path
):
    job = AssetFileIngestionJob(spark, *folders)
    (tmp_path / "landing" / "a b+.csv").write_text(
        "header\n1,1,Cars,2.5,2025-01-01\n,1,Cars,1,\n"
    )
    job.catch_up()
    drop_last_commit(tmp_path)
    (tmp_path / "landing" / "empty.csv").write_text("header\n")
    (tmp_path / "landing" / "later.csv").write_text("header\n2,1,Stocks,,2025-01-01\n")
    os.utime(tmp_path / "landing" / "later.csv", (86_400, 86_400))
    job.catch_up()

    assert sorted(job.control_totals().collect()) == [
        ("a b+.csv", 2, 1, 3.5, DAY, DAY),
        ("later.csv", 1, 0, 0, DAY, DAY),
    ]


def test_holdings_and_quotes_match_regardless_of_arrival_order(
    spark, folders, tmp_path
):
    job = QuoteMatchJob(spark, *folders, f"{tmp_path}/quotes")
    (tmp_path / "quotes").mkdir()
    assert ingest_and_read(
        job, (1, None, "Stocks", 9, DAY), schema=ASSET_SCHEMA
    ).isEmpty()

    quote = table(spark, QUOTE_SCHEMA, [(DAY, 7, None, None)])
    quote.write.mode("append").parquet(job.quote_landing)
    job.catch_up()
    assert job.read().collect() == [(1, None, DAY, 7)]

    new_assets = [(2, 1, "Stocks", None, DAY)] * 20 + [(3, 1, "Cars", 1, DAY)]
    with settings(spark, {"spark.sql.shuffle.partitions": "50"}):
        matches = ingest_and_read(job, *new_assets, schema=ASSET_SCHEMA, with_stop=True)
    assert row_multiset(matches) == row_multiset(
        [(1, None, DAY, 7)] + [(2, 1, DAY, 7)] * 20
    )
    assert is_stateless(tmp_path)


def test_blank_headers_and_special_characters_do_not_drop_records(
    spark, folders, tmp_path
):
    # Synthetic malformed files.
    (tmp_path / "landing" / "a.csv").write_text(
        "\n1,1,Ca\uffffrs,2,\n", encoding="utf-8"
    )
    (tmp_path / "landing" / "b.csv").write_text("header\n\x01\n \n")
    job = AssetFileIngestionJob(spark, *folders)
    job.catch_up()
    assert row_multiset(job.read()) == row_multiset(
        [("a.csv", 1, 1, "Ca\uffffrs", 2, None), ("b.csv", *[None] * 5)]
    )


def test_large_batch_does_not_shuffle_assets_table(
    spark, folders, as_if_large, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BROADCAST_ROWS", 10)
    assets = table(
        spark, ASSET_SCHEMA, [(n, 1, "Cars", 1, DAY) for n in range(100_000)]
    )
    job = ClientPositionsJob(spark, *folders, assets)
    job.catch_up()

    files_before = shuffle_files(spark)
    positions = ingest_and_read(
        job, *[update(n, n, 0, 3, client_id=2) for n in range(0, 100_000, 1000)]
    )

    assert (
        sum(
            size
            for file, size in shuffle_files(spark).items()
            if file not in files_before
        )
        < 200_000
    )
    assert row_multiset(positions) == row_multiset(
        [(1, "Cars", 99_900, 99_900), (2, "Cars", 100, 300)]
    )


def test_large_batch_shuffles_only_changed_positions(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BROADCAST_ROWS", 10)
    client_ids, shuffle_sizes = range(5000), []
    for other_classes in ([], ["Savings", "Stocks", "Property", "Other"]):
        cars = [(n, n, "Cars", 1, DAY) for n in client_ids]
        other_assets = [
            (None, n, name, n + len(name), DAY)
            for n in client_ids
            for name in other_classes
        ]
        landing = tmp_path / f"landing-{len(other_classes)}"
        landing.mkdir()
        assets = table(spark, ASSET_SCHEMA, cars + other_assets)
        job = ClientPositionsJob(
            spark, str(landing), f"{tmp_path}/store-{len(other_classes)}", assets
        )
        job.catch_up()

        bytes_before = shuffled_bytes(spark)
        positions = ingest_and_read(
            job, *[update(n, n, 0, 3, client_id=n) for n in client_ids]
        )
        shuffle_sizes.append(shuffled_bytes(spark) - bytes_before)

        unchanged = [
            (client_id, name, 1, value) for _, client_id, name, value, _ in other_assets
        ]
        assert row_multiset(positions) == row_multiset(
            [(n, "Cars", 1, 3) for n in client_ids] + unchanged
        )
    assert shuffle_sizes[1] < 1.2 * shuffle_sizes[0]


def test_batch_reads_each_stored_asset_and_update_once(spark, folders):
    ids = range(1000)
    assets = table(spark, ASSET_SCHEMA, [(n, 1, "Cars", 1, DAY) for n in ids])
    job = ClientPositionsJob(spark, *folders, assets)
    ingest_and_read(job, *[update(n, n, 0, 2) for n in ids[1:]])

    new_updates = [update(1000 + n, n, 1, 3) for n in ids[::9]]
    rows_read = count_rows_read(spark, lambda: ingest_and_read(job, *new_updates))

    assert rows_read < 3 * len(ids)
    assert job.read().collect() == [(1, "Cars", 1000, 2000 + len(new_updates))]


def test_positions_job_enables_adaptive_execution_for_skew_handling(spark, folders):
    job = ClientPositionsJob(spark, *folders, table(spark, ASSET_SCHEMA, []))
    with patch.object(job, "_apply") as mock_apply:
        ingest_and_read(job, update(1, 1, 0))

    _, batch = mock_apply.call_args.args
    assert batch.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    assert not batch.storageLevel.useDisk
