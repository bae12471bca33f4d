"""Tests that KeyedTable upserts keep dict semantics across compactions, replays and failures."""

from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tests.support import row_multiset, shuffle_files, stop_before_commit, table
from worthbook.model import schema
from worthbook.sources import keyed_table
from worthbook.sources.keyed_table import KeyedTable, KeySet

SCHEMA = schema(key=LongType(), value=LongType())


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=2, max_pieces=2)


def test_every_version_matches_reference_dict(spark, stored, tmp_path):
    rng, snapshots = Random(0), [{}]
    for version in range(1, 7):
        keys = rng.sample([None, *range(6)], 4)
        changes = {key: rng.choice([None, version, -version]) for key in keys}
        stored.change(
            version, table(spark, SCHEMA, changes.items()), deleted=F.isnull("value")
        )
        snapshots.append(
            {key: value for key, value in (snapshots[-1] | changes).items() if value}
        )

    assert len(list(tmp_path.glob("*-rows-*"))) >= 2
    for version, expected in enumerate(snapshots):
        assert row_multiset(stored.read(before=version + 1)) == row_multiset(
            expected.items()
        )


def test_replace_writes_only_changed_rows(spark, stored, tmp_path):
    stored.create(table(spark, SCHEMA, [(1, 1), (2, 2), (3, 3), (4, 4)]))
    replacement_df = table(spark, SCHEMA, [(1, 1), (2, 20), (5, 5)])
    stored.replace(1, stored.read().filter("key < 4"), replacement_df)

    (changes_dir,) = tmp_path.glob("*-changes-*")
    assert row_multiset(stored.read()) == row_multiset(
        [(1, 1), (2, 20), (4, 4), (5, 5)]
    )
    assert {row.key for row in spark.read.parquet(str(changes_dir)).collect()} == {
        2,
        3,
        5,
    }


def test_version_commits_are_atomic_and_idempotent(spark, stored):
    stored.create(table(spark, SCHEMA, [(1, 1)]))
    with stop_before_commit(stored.folder):
        stored.change(1, table(spark, SCHEMA, [(1, 2)]))
    assert stored.read().collect() == [(1, 1)]

    stored.change(1, table(spark, SCHEMA, [(1, 3)]))
    stored.change(1, table(spark, SCHEMA, [(1, 4)]))
    stored.create(table(spark, SCHEMA, [(9, 9)]))
    assert stored.read().collect() == [(1, 3)]


@pytest.mark.parametrize("version", [0, 2])
def test_rejects_out_of_order_version(spark, stored, version):
    with pytest.raises(ValueError, match="expects version 1"):
        stored.change(version, table(spark, SCHEMA, [(1, 1)]))


def test_single_key_reads_and_compacts_only_its_bucket(spark, tmp_path):
    stored = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], buckets=8, max_pieces=2)
    stored.create(table(spark, SCHEMA, [(key, 0) for key in range(100)]))
    for version in (1, 2, 3):
        stored.change(version, table(spark, SCHEMA, [(7, version)]))

    matched_df = stored.read(only=KeySet.of(table(spark, SCHEMA, [(7, None)]), "key"))
    (bucket,) = {file.split("/")[-2] for file in matched_df.inputFiles()}
    compacted_dirs = tmp_path.glob("*2-rows-*/bucket=*")
    assert matched_df.collect() == [(7, 3)] and len(matched_df.inputFiles()) == 2
    assert [bucket_dir.name for bucket_dir in compacted_dirs] == [bucket]
    assert row_multiset(stored.read()) == row_multiset(
        (key, 3 * (key == 7)) for key in range(100)
    )


def test_large_key_lookup_avoids_full_table_shuffle(
    spark, stored, as_if_large, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BROADCAST_ROWS", 10)
    stored.create(spark.range(200_000).selectExpr("id AS key", "-id AS value"))
    lookup_keys = range(0, 200_000, 400)
    key_set = KeySet.of(
        table(spark, "key int", [(key,) for key in [*lookup_keys, 0, None, -5]]), "key"
    )

    existing_files = shuffle_files(spark)
    matched_df = stored.read(only=key_set)
    assert row_multiset(matched_df) == row_multiset((key, -key) for key in lookup_keys)
    assert (
        sum(
            size
            for file, size in shuffle_files(spark).items()
            if file not in existing_files
        )
        < 200_000
    )


def test_append_preserves_duplicate_and_null_keys(spark, stored):
    for version in (1, 2, 2, 3):
        stored.append(version, table(spark, SCHEMA, [(1, 1), (1, 1), (None, version)]))
    assert row_multiset(stored.read()) == row_multiset(
        [(1, 1)] * 6 + [(None, 1), (None, 2), (None, 3)]
    )
