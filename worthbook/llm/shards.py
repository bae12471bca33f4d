"""Batched shuffles and joins for token data.

One Spark row per token takes several times the space of the source text. Token-level operators
therefore exchange *packets*: one row per text block and key-space shard, holding that shard's
columns as compressed arrays. Spark shuffles, sorts and spills packets like any other rows, and a
task reads a shard's packets as a stream.

A block is split into at most ``FAN_OUT`` packets; otherwise packets would shrink to single tokens
as the corpus grows. With more shards than that, a packet is first routed to a shard range and then
repartitioned together with packets from other blocks.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worthbook.llm.text import BLOCK_BYTES

PACKET_SCHEMA = "shard int, payload binary"
FAN_OUT = 1024

Arrays = Sequence[np.ndarray]
ShardFunction = Callable[[int, Iterator[Arrays]], Iterable[pa.RecordBatch]]

_ROWS_BEFORE_FOLDING = 1 << 20
_MIN_HASH_VALUE = 1 << 31
# Minimum mean run length at which run-length encoding is used.
_MIN_RUN_LENGTH = 8


def pack(*arrays: np.ndarray) -> bytes:
    """Compress arrays. Large uint64 values are treated as hashes and dictionary-encoded."""
    header, planes = [], []
    for array in arrays:
        n_hashes = None
        rle_starts = _rle_run_starts(array)
        if rle_starts is not None:
            planes += _split_byte_planes(
                np.diff(rle_starts, append=len(array)).astype(np.int32)
            )
            array = array[rle_starts]
        if array.dtype == np.uint64:
            is_hash = array >= _MIN_HASH_VALUE
            codes, dictionary = pd.factorize(array[is_hash])
            array, n_hashes = array.astype(np.int32), len(dictionary)
            array[is_hash] = ~codes
            planes += _split_byte_planes(dictionary)
        header.append((array.dtype.str, array.shape, n_hashes, rle_starts is not None))
        planes += _split_byte_planes(array)
    # Byte arrays hold text, which benefits from a higher compression level; numeric data does not.
    level = 5 if any(array.dtype == np.uint8 for array in arrays) else 1
    stream = zstandard.ZstdCompressor(level).compressobj(sum(map(len, planes)))
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([json.dumps(header).encode(), b"\n", *blocks, stream.flush()])


def _rle_run_starts(array: np.ndarray) -> np.ndarray | None:
    """Return an integer column's run starts, or None if run-length encoding is not worthwhile."""
    if array.ndim > 1 or array.dtype.kind not in "iu" or array.itemsize == 1:
        return None
    n_runs = np.count_nonzero(array[1:] != array[:-1]) + 1
    return run_starts(array) if n_runs * _MIN_RUN_LENGTH <= len(array) else None


def _split_byte_planes(array: np.ndarray) -> list[bytes]:
    """Split values into one plane per byte position, so that small numbers compress well."""
    as_bytes = np.ascontiguousarray(array).reshape(-1).view(np.uint8)
    return [
        as_bytes[offset :: array.itemsize].copy().tobytes()
        for offset in range(array.itemsize)
    ]


def unpack(payload: bytes) -> list[np.ndarray]:
    """Decode a payload produced by ``pack`` into the original arrays."""
    header, _, body = payload.partition(b"\n")
    data = np.frombuffer(zstandard.decompress(body), np.uint8)

    def read_array(dtype: np.dtype, count: int) -> np.ndarray:
        nonlocal data
        planes, data = data[: dtype.itemsize * count], data[dtype.itemsize * count :]
        return (
            np.stack(planes.reshape(dtype.itemsize, count), axis=1)
            .reshape(-1)
            .view(dtype)
        )

    arrays = []
    for dtype, shape, n_hashes, is_rle in json.loads(header):
        run_lengths = read_array(np.dtype(np.int32), shape[0]) if is_rle else None
        dictionary = (
            None if n_hashes is None else read_array(np.dtype(np.uint64), n_hashes)
        )
        array = read_array(np.dtype(dtype), math.prod(shape)).reshape(shape)
        if dictionary is not None:
            hash_indices = np.flatnonzero(array < 0)
            codes, array = ~array[hash_indices], array.astype(np.uint64)
            array[hash_indices] = dictionary[codes]
        arrays.append(np.repeat(array, run_lengths) if is_rle else array)
    return arrays


def make_packet_batch(
    shard_ids: Sequence[int], payloads: Sequence[bytes]
) -> pa.RecordBatch:
    """Build a record batch matching ``PACKET_SCHEMA``."""
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids, pa.int32()),
            "payload": pa.array(payloads, pa.binary()),
        }
    )


def make_empty_packets(spark: SparkSession, n_shards: int, *dtypes: type) -> DataFrame:
    """Create one packet of empty columns per shard to ensure that every shard is processed."""
    empty_payload = F.lit(pack(*[np.zeros(0, dtype) for dtype in dtypes])).alias(
        "payload"
    )
    return spark.range(0, n_shards, 1, 1).select(
        F.col("id").cast("int").alias("shard"), empty_payload
    )


def unpack_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield the shard id and decoded arrays of each packet."""
    for batch in batches:
        for shard_id, payload in zip(batch["shard"].to_pylist(), batch["payload"]):
            yield shard_id, unpack(payload.as_py())


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def coalesce_packets(packets: Iterable[Arrays]) -> Iterator[list[np.ndarray]]:
    """Concatenate packets with matching column dtypes into chunks a few blocks in size."""
    buffers = defaultdict(list)
    buffered_bytes = Counter()
    for columns in packets:
        dtypes = tuple(column.dtype for column in columns)
        buffers[dtypes].append(columns)
        buffered_bytes[dtypes] += sum(column.nbytes for column in columns)
        if buffered_bytes[dtypes] > 4 * BLOCK_BYTES:
            del buffered_bytes[dtypes]
            yield list(map(np.concatenate, zip(*buffers.pop(dtypes))))
    for remaining in buffers.values():
        yield list(map(np.concatenate, zip(*remaining)))


def _shards_per_packet(n_shards: int) -> int:
    """Return the size of the shard range covered by one packet."""
    return (
        1
        if n_shards <= FAN_OUT
        else FAN_OUT * _shards_per_packet(-(-n_shards // FAN_OUT))
    )


def partition_into_packets(
    n_shards: int, shard_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Partition rows into packets by shard, or by shard range if ``n_shards > FAN_OUT``."""
    stride = _shards_per_packet(n_shards)
    shard_ids = shard_ids.astype(np.int32)
    columns = columns if stride == 1 else (shard_ids, *columns)
    range_ids = shard_ids // stride
    order = np.argsort((range_ids % FAN_OUT).astype(np.uint16), kind="stable")
    # Scattering rows accesses memory sequentially, whereas gathering each shard's rows does not.
    destinations = _scatter(np.arange(len(order)), order)
    range_ids, *columns = (
        _scatter(column, destinations) for column in (range_ids, *columns)
    )
    starts = run_starts(range_ids)
    payloads = [
        pack(*arrays)
        for arrays in zip(*[np.split(column, starts)[1:] for column in columns])
    ]
    return make_packet_batch(range_ids[starts] * stride, payloads)


def _scatter(column: np.ndarray, destinations: np.ndarray) -> np.ndarray:
    result = np.empty(column.shape, column.dtype)
    result[destinations] = column
    return result


def route_packets(packets: DataFrame, n_shards: int) -> DataFrame:
    """Repartition shard-range packets until each packet belongs to a single shard."""

    def repartition_range(
        stride: int, _: int, range_packets: Iterator[Arrays]
    ) -> Iterator[pa.RecordBatch]:
        return (
            partition_into_packets(stride, *columns)
            for columns in coalesce_packets(range_packets)
        )

    stride, range_start = n_shards, F.col("shard")
    while (stride := _shards_per_packet(stride)) > 1:
        partition_id = range_start + F.spark_partition_id() % F.least(
            F.lit(stride), n_shards - range_start
        )
        salted = packets.select(partition_id.alias("shard"), "payload")
        packets = _apply_per_shard(
            salted, n_shards, partial(repartition_range, stride), PACKET_SCHEMA
        )
    return packets


def map_shards(
    packets: DataFrame,
    n_shards: int,
    func: ShardFunction,
    schema: str,
    head_packets: DataFrame | None = None,
) -> DataFrame:
    """Call ``func`` with each shard's id and packets, starting with any from ``head_packets``."""
    rows = route_packets(packets, n_shards).withColumn("turn", F.lit(1))
    if head_packets is not None:
        rows = rows.union(head_packets.select("shard", "payload", F.lit(0)))
    return _apply_per_shard(rows, n_shards, func, schema, "turn")


def _apply_per_shard(
    rows: DataFrame, n_shards: int, func: ShardFunction, schema: str, *order_by: str
) -> DataFrame:
    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard_id, group in groupby(unpack_batches(batches), itemgetter(0)):
            yield from func(shard_id, map(itemgetter(1), group))

    partitioned = rows.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", *order_by
    )
    return partitioned.mapInArrow(process_partition, schema)


def sum_by_key(*columns: np.ndarray) -> list[np.ndarray]:
    """Sum the last column, grouped by all other columns. The result is sorted by key."""
    order = fast_argsort(_composite_sort_key(*columns[:-1]))
    *keys, counts = [column[order] for column in columns]
    starts = run_starts(*keys)
    return [*[key[starts] for key in keys], np.add.reduceat(counts, starts)]


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort integer keys, using a fast path when each key and its index fit in one int64."""
    index_bits = len(keys).bit_length()
    if (
        not len(keys)
        or max(int(keys.max()), -int(keys.min())).bit_length() + index_bits > 63
    ):
        return np.argsort(keys)
    order = keys.astype(np.int64)
    order <<= index_bits
    order |= np.arange(len(keys))
    order.sort()
    order &= (1 << index_bits) - 1
    return order


def _composite_sort_key(key: np.ndarray, *other_keys: np.ndarray) -> np.ndarray:
    """Combine integer columns into one order-preserving key, which is much faster to sort."""

    def compress_range(column: np.ndarray) -> np.ndarray:
        if not len(column) or int(column.max()) - int(column.min()) >= 1 << 32:
            return np.unique(column, return_inverse=True)[1].astype(np.uint64)
        return column.astype(np.uint64) - column.min().astype(np.uint64)

    for column in map(compress_range, other_keys):
        key = compress_range(key) << int(column.max(initial=0)).bit_length() | column
    return key


def sum_stream_by_key(packets: Iterable[Arrays]) -> list[np.ndarray]:
    """Apply ``sum_by_key`` across one or more packets. Memory use scales with key cardinality."""
    buffer, n_aggregated, n_pending = [], 0, 0
    for columns in packets:
        buffer.append(columns)
        n_pending += len(columns[0])
        if n_pending > max(n_aggregated, _ROWS_BEFORE_FOLDING):
            buffer = [sum_by_key(*map(np.concatenate, zip(*buffer)))]
            n_aggregated, n_pending = len(buffer[0][0]), 0
    return sum_by_key(*map(np.concatenate, zip(*buffer)))


def take_or_default(
    values: np.ndarray, indices: np.ndarray, missing: float = 0
) -> np.ndarray:
    """Return ``values[indices]``, substituting ``missing`` where the index is -1."""
    return np.where(indices >= 0, values[indices] if len(values) else missing, missing)
