"""Test file format interoperability with other programs. The malformed content is synthetic."""

import csv
import json
from datetime import date

import pytest

from tests.odd_tables import NAMES
from tests.support import row_multiset, final_plan, settings, table
from worthbook.model import (
    ASSET_SCHEMA,
    INVESTOR_SCHEMA,
    LINE_SCHEMA,
    QUOTE_SCHEMA,
    Rates,
)
from worthbook.sources import archive, csv_files, json_files, queries
from worthbook.sources.config import read_rates, write_rates
from worthbook.sources.csv_files import ASSET_FILES, INVESTOR_FILES
from worthbook.sources.storage import exists, temporary_folder


def test_writes_standard_csv_with_header_in_every_part_file(spark, tmp_path):
    names = [*NAMES, "a\r\nb", '"', "#", "x" * 5_000]
    df = table(
        spark, INVESTOR_SCHEMA, [(n, name, name) for n, name in enumerate(names)]
    )

    csv_files.write_csv(df.repartition(3), str(tmp_path), INVESTOR_FILES)

    records = []
    for part in tmp_path.glob("part-*"):
        with part.open(newline="", encoding="utf-8") as lines:
            header, *body = csv.reader(lines)
        assert header == ["Id", "Name", "Surname"]
        records += body
    assert row_multiset(records) == row_multiset(
        (str(n), name or "", name or "") for n, name in enumerate(names)
    )


def test_amounts_of_any_magnitude_round_trip_through_csv(spark, tmp_path):
    amounts = [None, 0.0, -0.01, 1e7, 12_977_686.53, 1.25e-9, 2.5e40]
    rows = [
        (-(2**63), 2**63 - 1, ' a,"b" ', amount, date(999, 1, 2)) for amount in amounts
    ]
    csv_files.write_csv(table(spark, ASSET_SCHEMA, rows), str(tmp_path), ASSET_FILES)
    assert row_multiset(
        csv_files.read_csv(spark, str(tmp_path), ASSET_FILES)
    ) == row_multiset(rows)


def test_read_csv_treats_only_first_line_as_header(spark, tmp_path):
    text = '\ufeffId,Name\r\n1,Ada,Lind\r\n\r\nId,Name\r\nx,"a,""b""",\r\n2, c\\ ,d\re,more\n3'
    (tmp_path / "clients.csv").write_bytes(text.encode())
    assert row_multiset(
        csv_files.read_csv(spark, str(tmp_path), INVESTOR_FILES)
    ) == row_multiset(
        [
            (1, "Ada", "Lind"),
            (None, "Name", None),
            (None, 'a,"b"', None),
            (2, " c\\ ", "d\re"),
            (3, None, None),
        ]
    )


def test_blank_headers_and_special_characters_do_not_drop_records(spark, tmp_path):
    (tmp_path / "blank.csv").write_text("\n1,a,b\n \t\r\n2,c,d\n")
    special_chars_csv = 'header\n3,a\uffffb,Lind\n4,"a,\uffffb",\x00\n\x01\n'
    (tmp_path / "unusual.csv").write_text(special_chars_csv, encoding="utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        records = row_multiset(csv_files.read_csv(spark, str(tmp_path), INVESTOR_FILES))
    non_null_rows = [
        (1, "a", "b"),
        (2, "c", "d"),
        (3, "a\uffffb", "Lind"),
        (4, "a,\uffffb", "\x00"),
    ]
    assert records == row_multiset([*non_null_rows, (None, None, None)])


def test_large_file_is_split_into_partitions_without_shuffle(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{client_id},a,b\n" for client_id in range(1_000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        df = csv_files.read_csv(spark, str(tmp_path), INVESTOR_FILES)
        result = df.selectExpr("client_id", "spark_partition_id()")
        assert "Exchange" not in final_plan(result)
        client_ids, partition_ids = zip(*sorted(result.collect()))
    assert client_ids == tuple(range(1, 1_000)) and len(set(partition_ids)) == 4


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, as_if_large):
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}\r" for line_no in range(1, 2_001)
    ]
    (tmp_path / "long.csv").write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        numbered_lines = csv_files.read_numbered_lines(spark, str(tmp_path))
        assert row_multiset(
            numbered_lines.select("line_no", "raw_line")
        ) == row_multiset(enumerate(lines, start=1))


def test_large_archived_file_is_restored_as_multiple_part_files(spark, tmp_path):
    lines = [("ü/a.csv", line_no, f"{line_no},a,b") for line_no in range(1, 26)]
    archive.restore_csv_files(
        table(spark, LINE_SCHEMA, lines), str(tmp_path), INVESTOR_FILES, 10
    )

    file_name = archive.restored_file_name().alias("file_name")
    restored = csv_files.read_data_lines(spark.read, str(tmp_path), file_name)

    assert len(list(tmp_path.rglob("part-*"))) == 3
    assert min(tmp_path.rglob("part-*")).read_text().startswith("1,a,b\n2,a,b")
    assert row_multiset(restored) == row_multiset(
        (name, line) for name, _, line in lines[1:]
    )


def test_quotes_are_written_as_one_json_array_per_year(spark, tmp_path):
    quotes = [
        (date(2024, 1, 1), 5.0, 'a "b"', 0.00125),
        (date(2024, 2, 1), None, None, -0.00004),
        (None, 19.99, "", None),
    ]
    json_files.write_quotes(table(spark, QUOTE_SCHEMA, quotes), str(tmp_path))

    dated, undated = (
        json.loads(file.read_text()) for file in sorted(tmp_path.rglob("part-*"))
    )

    assert dated == [
        {
            "Date": "2024-02-01",
            "Stock_Price": None,
            "News": None,
            "Interest_Rate": "0.0000",
        },
        {
            "Date": "2024-01-01",
            "Stock_Price": 5,
            "News": 'a "b"',
            "Interest_Rate": "0.0013",
        },
    ]
    assert undated == [
        {"Date": None, "Stock_Price": 19.99, "News": "", "Interest_Rate": None}
    ]


@pytest.mark.parametrize(
    "body",
    [
        '[{"News": "a"}, {"News"',
        '{"News": "a"}',
        "[{'News': 'a'}]",
        "[{}] x",
        '[{"News": "a"}] [{"News": "b"}]',
        '[{}], ["end"]]',
        "[{}]]",
        '["{\\"News\\": \\"a\\"}", null, 1, [{}]]',
    ],
)
def test_read_quotes_only_parses_objects_in_valid_json_arrays(spark, tmp_path, body):
    (tmp_path / "bad.json").write_text(body)
    (tmp_path / "good.json").write_text(
        '\ufeff [{"News": "kept"}]\r\n', encoding="utf-8"
    )
    assert json_files.read_quotes(spark, str(tmp_path)).collect() == [
        (None, None, "kept", None)
    ]


def test_numeric_overflow_is_read_as_null(spark, tmp_path):
    (tmp_path / "quotes.json").write_text(
        '[{"Stock_Price": 1e39, "Interest_Rate": "-1e999"}]'
    )
    (tmp_path / "assets.csv").write_text(f"header\n1,1,Cars,{'9' * 400},\n")
    assert json_files.read_quotes(spark, f"{tmp_path}/quotes.json").collect() == [
        (None,) * 4
    ]
    assets = csv_files.read_csv(spark, f"{tmp_path}/assets.csv", ASSET_FILES)
    assert assets.collect() == [(1, 1, "Cars", None, None)]


def test_raw_scan_preserves_malformed_values_as_strings(spark, odd_dir):
    raw = row_multiset(queries.scan_stocks_json(spark, odd_dir))
    assert raw.total() == 8
    assert raw["2024-12-01", "50000", "Good", "0.0200"] == 2
    assert raw["2024-02-29", "halted", ' "é" ', "2,5%"] == 1


def test_folder_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        csv_files.write_csv(
            table(spark, INVESTOR_SCHEMA, []), str(tmp_path), INVESTOR_FILES
        )
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        assert exists(spark, folder)
    assert not exists(spark, folder)


def test_rates_round_trip_and_missing_values_use_defaults(spark, tmp_path):
    rates = Rates(0.000012345678, 0, -0.5)
    write_rates(spark, rates, f"{tmp_path}/written.json")
    (tmp_path / "partial.json").write_text('{"inflation": 1e-4, "depreciation": null}')

    assert read_rates(spark, f"{tmp_path}/written.json") == rates
    assert read_rates(spark, f"{tmp_path}/partial.json") == Rates(inflation=0.0001)


def test_unknown_rate_key_raises(spark, tmp_path):
    (tmp_path / "rates.json").write_text('{"inflaton": 0.1}')
    with pytest.raises(ValueError, match="inflaton"):
        read_rates(spark, f"{tmp_path}/rates.json")
