"""Upserts and deletes on plain Parquet, for clusters without a table format that supports MERGE."""

from __future__ import annotations

import json
import re
import uuid
from collections import Counter
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worthbook.plans.joins import (
    BROADCAST_ROWS,
    build_bloom_filter,
    key_hash,
    filter_by_keys,
)
from worthbook.plans.ordered import first_per_group
from worthbook.plans.workspace import is_single_machine, shuffle_partitions
from worthbook.sources import storage

MAX_BUCKETS = 4096

_FOLDER_NAME_PATTERN = re.compile(r"([0-9]+)-(rows|changes)-[0-9a-f]+")
_CONTENTS, _MARKER = "_CONTENTS", "_COMMITTED"


def _bucket_id(key: str, buckets: int = MAX_BUCKETS) -> Column:
    return F.pmod(key_hash(key), F.lit(buckets))


class KeySet(NamedTuple):
    """The bucket ids, range predicate and values of a batch's keys, used to prune reads."""

    buckets: frozenset[int]
    within: Column
    values: DataFrame | None
    sift: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def of(cls, batch: DataFrame, key: str, *extra_keys: str) -> KeySet:
        """Build a key set from the non-null keys of ``batch``, which should be materialized.

        Small sets are broadcast. Larger ones use a Bloom filter to avoid shuffling the whole table.
        ``key`` is the table's first key column; a row must also match on any ``extra_keys``.
        """
        values = batch.select(key, *extra_keys).dropna()
        stats = (
            values.groupBy(_bucket_id(key))
            .agg(F.count("*"), F.min(key), F.max(key))
            .collect()
        )
        if not stats:
            return cls(frozenset(), F.lit(False), None)
        buckets, counts, min_keys, max_keys = zip(*stats)
        in_key_range = F.col(key).between(min(min_keys), max(max_keys))
        if sum(counts) <= BROADCAST_ROWS:
            return cls(frozenset(buckets), in_key_range, F.broadcast(values))
        bloom_filter = build_bloom_filter(values, sum(counts))
        return cls(frozenset(buckets), in_key_range, values.distinct(), bloom_filter)

    def roughly(self) -> KeySet:
        """Keep file pruning but drop the exact key filter, for rows that are joined next."""
        return self._replace(values=None)

    def loosely(self) -> KeySet:
        """Avoid a shuffle but allow a few false positives, for rows next merged with the batch."""
        return self.roughly() if self.sift else self

    def narrowed_to(self, values: DataFrame) -> KeySet:
        """Restrict to ``values`` without a count. They must be a distinct subset of these keys."""
        return self._replace(values=values if self.sift else F.broadcast(values))

    def select(self, rows: DataFrame) -> DataFrame:
        rows = rows.filter(self.within)
        return filter_by_keys(self.sift(rows) if self.sift else rows, self.values)


class _TableManifest(NamedTuple):
    """The manifest of one table version. ``folders`` maps each folder to its live buckets."""

    version: int
    buckets: int
    folders: dict[str, list[int]]

    def buckets_of(self, only: KeySet | None) -> set[int]:
        requested_buckets = range(MAX_BUCKETS) if only is None else only.buckets
        return {bucket % self.buckets for bucket in requested_buckets}


@dataclass(frozen=True)
class KeyedTable:
    """A versioned merge-on-read table, bucketed by its first key and sorted within each bucket.

    Each version writes only its own rows to a new folder, which becomes visible once it has a
    commit marker. An interrupted write leaves the previous version readable, and writing a version
    is idempotent. A bucket with more than ``max_pieces`` fragments is compacted to keep reads fast.
    Files are never overwritten or deleted. There must be a single writer at a time, which either
    appends or applies changes. Key comparison is null-safe.

    The first version fixes the number of ``buckets``, by default about the shuffle parallelism.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    buckets: int | None = None
    max_pieces: int = 16

    def has(self, version: int) -> bool:
        """Return whether the table has reached ``version``."""
        return self._contents().version >= version

    def read(self, before: int | None = None, only: KeySet | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot preceding version ``before``.

        ``only`` filters by values of the first key, so files in other buckets are never opened.
        """
        manifest = self._contents(before)
        return self._read(manifest, manifest.buckets_of(only), only)

    def written(
        self, before: int | None = None, only: KeySet | None = None
    ) -> DataFrame:
        """Like ``read``, but include superseded rows, for callers that group by key anyway.

        A key's current rows are those with the highest ``_version``, unless they are ``_deleted``.
        """
        manifest = self._contents(before)
        rows, changes = self._pieces(manifest, manifest.buckets_of(only), only)
        rows = rows.withColumns(
            {"_deleted": F.lit(False), "_version": F.lit(0).cast("long")}
        )
        return rows if changes is None else rows.unionByName(changes)

    def create(self, rows: DataFrame) -> None:
        """Write ``rows`` as version 0, unless the table already exists."""
        if not self.has(0):
            self._commit(self._contents(), 0, "rows", self._conform(rows))

    def append(self, version: int, rows: DataFrame) -> None:
        """Append ``rows``, keeping any existing rows with the same keys."""
        self._advance(version, "rows", self._conform(rows))

    def change(
        self, version: int, rows: DataFrame, deleted: Column | None = None
    ) -> None:
        """Upsert each row, replacing all rows with its key, or delete them where ``deleted``."""
        is_deleted = F.lit(False) if deleted is None else deleted
        self._advance(
            version, "changes", self._conform(rows, is_deleted.alias("_deleted"))
        )

    def replace(self, version: int, old_rows: DataFrame, new_rows: DataFrame) -> None:
        """Replace the stored ``old_rows`` with ``new_rows``. Unchanged rows are not written."""
        deletes = self._conform(old_rows, F.lit(True).alias("_deleted"))
        upserts = self._conform(new_rows, F.lit(False).alias("_deleted"))
        grouped = deletes.unionByName(upserts).groupBy(*self.schema.names)
        compared = grouped.agg(
            F.every("_deleted").alias("_deleted"), F.count("*").alias("_sides")
        )
        self._advance(
            version, "changes", compared.filter(F.col("_sides") == 1).drop("_sides")
        )

    def _pieces(
        self, manifest: _TableManifest, buckets: Container[int], only: KeySet | None
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the base rows of ``buckets`` and their change records, if any."""
        paths = {"rows": [], "changes": []}
        for name, bucket_ids in manifest.folders.items():
            bucket_paths = [
                f"{self.folder}/{name}/bucket={b}" for b in bucket_ids if b in buckets
            ]
            paths[_FOLDER_NAME_PATTERN.fullmatch(name)[2]] += bucket_paths
        rows = self._scan(paths["rows"], self.schema, only)
        if not paths["changes"]:
            return rows, None
        change_schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_version", "long")
        )
        return rows, self._scan(paths["changes"], change_schema, only)

    def _read(
        self,
        manifest: _TableManifest,
        buckets: Container[int],
        only: KeySet | None = None,
    ) -> DataFrame:
        rows, changes = self._pieces(manifest, buckets, only)
        if changes is None:
            return rows
        changed_keys = changes.select(
            *[F.col(key).alias(f"_changed_{key}") for key in self.keys]
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_changed_{key}")) for key in self.keys
        ]
        latest_changes = first_per_group(
            changes, self.keys, [F.desc("_version"), "_deleted"]
        )
        upserts = latest_changes.filter(~F.col("_deleted")).select(*self.schema.names)
        return rows.join(changed_keys, join_condition, "anti").unionByName(upserts)

    def _scan(
        self, paths: list[str], schema: StructType, only: KeySet | None
    ) -> DataFrame:
        if not paths:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).limit(0).select(*null_cols)
        rows = (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        return rows if only is None else only.select(rows)

    def _conform(self, rows: DataFrame, *extra_cols: Column) -> DataFrame:
        return rows.select(
            *[F.col(f.name).cast(f.dataType) for f in self.schema], *extra_cols
        )

    def _advance(self, version: int, kind: str, rows: DataFrame) -> None:
        manifest = self._contents()
        next_version = max(manifest.version, 0) + 1
        if not 1 <= version <= next_version:
            raise ValueError(
                f"{self.folder} expects version {next_version} next, not {version}"
            )
        if version == next_version:
            versioned_rows = rows.withColumn("_version", F.lit(version).cast("long"))
            self._commit(manifest, version, kind, versioned_rows)

    def _commit(
        self, previous: _TableManifest, version: int, kind: str, rows: DataFrame
    ) -> None:
        manifest = _TableManifest(version, previous.buckets, dict(previous.folders))
        path = self._write(manifest, kind, rows)
        fragment_counts = Counter(
            bucket for ids in manifest.folders.values() for bucket in ids
        )
        if to_compact := {
            bucket for bucket, n in fragment_counts.items() if n > self.max_pieces
        }:
            compacted = self._read(manifest, to_compact)
            remaining = {
                name: sorted(set(ids) - to_compact)
                for name, ids in manifest.folders.items()
            }
            manifest = manifest._replace(
                folders={name: ids for name, ids in remaining.items() if ids}
            )
            self._write(manifest, "rows", compacted)
        storage.write_text(
            self.spark, f"{path}/{_CONTENTS}", json.dumps(manifest._asdict())
        )
        storage.write_text(self.spark, f"{path}/{_MARKER}", "")

    def _write(self, manifest: _TableManifest, kind: str, rows: DataFrame) -> str:
        """Write ``rows`` to a new folder, register it in ``manifest`` and return its path."""
        name = f"{manifest.version:012d}-{kind}-{uuid.uuid4().hex}"
        path = f"{self.folder}/{name}"
        bucketed = rows.withColumn("bucket", _bucket_id(self.keys[0], manifest.buckets))
        # Rebalancing splits large buckets across tasks and coalesces small ones.
        ordered = bucketed.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket", *self.keys
        )
        ordered.write.partitionBy("bucket").parquet(path)
        entries = [
            entry.partition("bucket=")
            for entry in storage.list_entry_names(self.spark, path)
        ]
        manifest.folders[name] = [
            int(bucket_id) for _, _, bucket_id in entries if bucket_id
        ]
        return path

    def _contents(self, before: int | None = None) -> _TableManifest:
        """Return the latest committed manifest, or an empty one at version -1 if there is none."""
        for name in reversed(storage.list_entry_names(self.spark, self.folder)):
            match = _FOLDER_NAME_PATTERN.fullmatch(name)
            path = f"{self.folder}/{name}"
            if not match or (before is not None and int(match[1]) >= before):
                continue
            if storage.exists(self.spark, f"{path}/{_MARKER}"):
                return _TableManifest(
                    **json.loads(storage.read_text(self.spark, f"{path}/{_CONTENTS}"))
                )
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = (
            cores if is_single_machine(self.spark) else shuffle_partitions(self.spark)
        )
        # Round up to a power of two so that one KeySet works for tables with any bucket count.
        return _TableManifest(
            -1,
            min(1 << ((self.buckets or num_tasks) - 1).bit_length(), MAX_BUCKETS),
            {},
        )
