"""Session settings that a streaming query captures on first start and keeps across restarts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from worthbook.plans.workspace import is_single_machine

# State grows with client and update counts, so on a cluster store it on disk instead of the heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for streaming state settings that the session has not set."""
    defaults = ROCKSDB_STATE_STORE_CONFIG
    if is_single_machine(spark):
        # State partitions are never coalesced, and each one writes files in every micro-batch.
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
