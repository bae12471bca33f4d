"""End-to-end tests for batch jobs: CLI invocation, reruns and recovery after interruption."""

import json
import logging
from datetime import date

import pytest

from tests.support import row_multiset, make_book, stop_before_commit, table, update
from worthbook.history.stored import StoredRegister, StoredReport
from worthbook.jobs.backfill import ReportHistory, reports_on_days
from worthbook.jobs.cli import main
from worthbook.model import UPDATE_SCHEMA, YEAR_END, Rates
from worthbook.plans import portions
from worthbook.sources.tables import read_book
from worthbook.streaming.totals import DailyActivityJob

JANUARY = date(2024, 1, 31)
FEBRUARY = date(2024, 2, 29)
MARCH = date(2024, 3, 31)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the test's temporary directory."""
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
    )


@pytest.fixture
def inputs(tmp_path):
    """Write three small input files and return their CLI args. The bad asset row is synthetic."""
    (tmp_path / "c.csv").write_text("Id,Name,Surname\n1,Ada,Lind\n")
    (tmp_path / "a.csv").write_text(
        "header\n1,1,Cars,1000,2024-12-21\n2,1,Cars,n/a,2024-12-21\n"
    )
    (tmp_path / "s.json").write_text('[\n{"Date": "2024-12-21",\n"Stock_Price": 5}\n]')
    return "--input @ --clients c.csv --assets a.csv --stocks s.json"


def report_lines(report_dir):
    return [
        line
        for part in report_dir.glob("part-*")
        for line in part.read_text().splitlines()
    ]


def test_rerun_overwrites_partial_output_with_complete_report(
    run, inputs, tmp_path, caplog
):
    (tmp_path / "rates.json").write_text('{"depreciation": 0.01}')
    (tmp_path / "out" / "_temporary" / "0").mkdir(parents=True)
    (tmp_path / "out" / "part-00007-stopped.csv").write_text("left,over")

    with caplog.at_level(logging.INFO, "worthbook"):
        assert (
            run(
                f"value {inputs} --output @/out --as-of 2024-12-31 --config @/rates.json"
            )
            == 0
        )

    assert report_lines(tmp_path / "out") == [
        "Client_Id,Name,Surname,Market_Value,Current_Market_Value,"
        "Absolute_Assets_Value_Fluctuation,Percentage_Assets_Value_Fluctuation",
        "1,Ada,Lind,1000.0,900.0,-100.0,-10.0",
    ]
    assert [entry.name for entry in (tmp_path / "out").glob("_*")] == ["_SUCCESS"]
    assert "started" in caplog.messages[0] and "finished" in caplog.messages[-1]


def test_check_report_sets_exit_code(run, inputs):
    run(f"value {inputs} --output @/out --as-of 2024-12-31")
    assert run(f"check-report {inputs} --expected @/out --as-of 2024-12-31") == 0
    assert run(f"check-report {inputs} --expected @/out --as-of 2025-01-01") == 1


def test_generated_files_round_trip_through_load_and_export(spark, run, tmp_path):
    run("generate-clients 25 --output @/in/clients")
    run("generate-stocks 50 --output @/in/stocks")
    run("generate-assets 80 --input @/in --output @/in/assets")
    run("load --input @/in --tables @/tables")
    run("export --tables @/tables --output @/again")
    run("value --input @/in --output @/report --as-of 2030-01-01")

    assert [df.count() for df in read_book(spark, f"{tmp_path}/tables")] == [25, 80, 50]
    assert len(report_lines(tmp_path / "report")) > 15
    assert (
        run("check-report --input @/again --expected @/report --as-of 2030-01-01") == 0
    )


def test_quarantine_splits_accepted_and_rejected_records(spark, run, inputs, tmp_path):
    run(f"quarantine {inputs} --output @/out")
    accepted_df = spark.read.parquet(f"{tmp_path}/out/accepted")
    rejected_df = spark.read.parquet(f"{tmp_path}/out/rejected")
    assert accepted_df.collect() == [(1, 1, "Cars", 1000.0, date(2024, 12, 21))]
    assert rejected_df.collect() == [
        (f"file:{tmp_path}/a.csv", 3, "2,1,Cars,n/a,2024-12-21", "market_value")
    ]


def test_changelog_commands_write_expected_outputs(spark, run, odd_dir, tmp_path):
    table(spark, UPDATE_SCHEMA, [update(1, -5, minute=0)]).write.parquet(
        f"{tmp_path}/batch"
    )

    run(
        f"merge-updates --tables {odd_dir} --store @/register --batch @/batch --number 1"
    )
    run("stream-activity --landing @/batch --store @/activity")
    run(f"fit-rates --tables {odd_dir} --output @/rates.json")
    run(f"query fit_class_rates --tables {odd_dir} --output @/fitted")

    assert (
        StoredRegister(spark, f"{tmp_path}/register")
        .read()
        .filter("asset_id = -5")
        .count()
        == 1
    )
    assert (
        DailyActivityJob(spark, f"{tmp_path}/batch", f"{tmp_path}/activity")
        .read()
        .count()
        == 1
    )
    fitted_rates = dict(
        spark.read.parquet(f"{tmp_path}/fitted").select("asset", "daily_rate").collect()
    )
    assert json.loads((tmp_path / "rates.json").read_text()) == pytest.approx(
        {
            "inflation": -fitted_rates["Savings"],
            "depreciation": -fitted_rates["Cars"],
            "property_revaluation": fitted_rates["Property"],
        }
    )


def test_backfill_rebuild_and_refresh_commands_store_reports(
    spark, run, inputs, tmp_path
):
    table(spark, UPDATE_SCHEMA, [update(1, 1, 0, removed=True)]).write.parquet(
        f"{tmp_path}/batch"
    )
    run(f"load {inputs} --tables @/tables")

    run("backfill 2024 --tables @/tables --output @/days")
    run("rebuild-day --tables @/tables --output @/days --as-of 2024-12-22")
    run("refresh-report --tables @/tables --store @/live --batch @/batch --number 1")

    history_df = ReportHistory(spark, f"{tmp_path}/days").read()
    assert sorted(row.current_market_value for row in history_df.collect()) == [
        960,
        996,
    ]
    refreshed_report = StoredReport(
        read_book(spark, f"{tmp_path}/tables"), YEAR_END, f"{tmp_path}/live"
    )
    assert refreshed_report.read().collect() == [
        (1, "Ada", "Lind", None, None, None, None)
    ]


@pytest.mark.parametrize(
    "command",
    [
        "stream-intake",
        "stream-quote-match --quote-landing @/landing",
        "stream-report --tables {tables}",
        "stream-positions --tables {tables}",
        "stream-alerts",
        "stream-sessions",
    ],
)
def test_stream_starts_and_stops_with_empty_landing_dir(
    run, odd_dir, tmp_path, command
):
    (tmp_path / "landing").mkdir()
    assert (
        run(f"{command.format(tables=odd_dir)} --landing @/landing --store @/store")
        == 0
    )
    assert (tmp_path / "store" / "progress").is_dir()


def make_car_book(spark, *dated_values):
    assets = [(1, 1, "Cars", value, day) for day, value in dated_values]
    return make_book(spark, [(1, "Ada", "Lind")], assets, [(JANUARY, 1), (MARCH, 1)])


def read_cost_bases(history):
    return row_multiset(history.read().select("valuation_day", "market_value"))


def test_skewed_client_is_salted_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(portions, "PORTION_ROWS", 200)
    values = range(3000)
    book = make_car_book(
        spark, *[(day, value) for day in (JANUARY, MARCH) for value in values]
    )

    reports_df = reports_on_days(book, [JANUARY, FEBRUARY, MARCH], Rates())

    expected = [
        (JANUARY, sum(values)),
        (FEBRUARY, sum(values)),
        (MARCH, 2 * sum(values)),
    ]
    assert row_multiset(
        (row.valuation_day, row.market_value) for row in reports_df.collect()
    ) == row_multiset(expected)
    assert reports_df.rdd.getNumPartitions() >= 20
    salt_counts = (
        portions.repartition_with_salt(book.assets, "client_id")[0]
        .groupBy("portion")
        .count()
        .collect()
    )
    assert max(count for _, count in salt_counts) < 400


def test_rebuild_overwrites_only_requested_days(spark, tmp_path):
    history = ReportHistory(spark, str(tmp_path))
    history.backfill(
        make_car_book(spark, (JANUARY, 10)), [JANUARY, FEBRUARY, MARCH], Rates()
    )

    history.rebuild(make_car_book(spark, (MARCH, 30)), [JANUARY, MARCH], Rates())

    assert read_cost_bases(history) == row_multiset([(FEBRUARY, 10), (MARCH, 30)])


def test_resumed_backfill_writes_only_missing_days(spark, tmp_path):
    history = ReportHistory(spark, str(tmp_path))
    book = make_car_book(spark, (JANUARY, 10), (MARCH, 5))
    days = [date(2023, 12, 31), JANUARY, FEBRUARY, MARCH]
    with stop_before_commit(f"{tmp_path}/valuation_day={FEBRUARY}"):
        history.backfill(book, days, Rates())
    assert read_cost_bases(history) == row_multiset([(JANUARY, 10)])

    assert history.backfill(book, days, Rates()) == [FEBRUARY, MARCH]
    assert history.backfill(book, days, Rates()) == []
    assert read_cost_bases(history) == row_multiset(
        [(JANUARY, 10), (FEBRUARY, 10), (MARCH, 15)]
    )
