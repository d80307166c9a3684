"""Compressed shuffle packets, each holding all of one block's data for one bucket in a single row.

Shuffling one row per token would take several times the size of the source text. With many buckets,
so would one packet per bucket; ``route_packets`` avoids this with a multi-stage shuffle.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tastemesh.llm.words import run_starts

# Maximum fan-out (packets per block), and maximum number of tasks in a packet shuffle.
MOST_WAYS = 512
MOST_TASKS = 1 << 17

_HEADER_FORMAT = "<BI"

Batches = Iterator[pa.RecordBatch]

# Given a span, yields packet rows that each cover that many consecutive buckets from ``bucket`` on.
Sender = Callable[[int, Batches], Batches]


def compute_fan_out(n_buckets: int) -> int:
    """Return the smallest per-stage fan-out that reaches all buckets in the fewest stages."""
    n_stages = next(
        n_stages for n_stages in count(1) if MOST_WAYS**n_stages >= n_buckets
    )
    return next(fan_out for fan_out in count(1) if fan_out**n_stages >= n_buckets)


def route_packets(
    rows: DataFrame,
    n_buckets: int,
    pack_rows: Sender,
    split_packets: Sender,
    schema: pa.Schema,
) -> DataFrame:
    """Convert rows to single-bucket packets, which stay large regardless of the bucket count.

    ``pack_rows`` builds the initial packets. While packets span several buckets, they are shuffled
    to that many tasks and ``split_packets`` subdivides them, as in a radix sort. Each task's input
    is sorted so that a retried task splits its packets identically.
    """
    fan_out, span = compute_fan_out(n_buckets), 1
    while span * fan_out < n_buckets:
        span *= fan_out
    packets_df = rows.mapInArrow(partial(pack_rows, span), from_arrow_schema(schema))
    while span > 1:
        task_id = F.expr(
            f"bucket + spark_partition_id() % least({span}, {n_buckets} - bucket)"
        )
        shuffled_df = shuffle_to_tasks(
            packets_df, task_id, n_buckets
        ).sortWithinPartitions(*schema.names)
        span //= fan_out
        packets_df = shuffled_df.mapInArrow(
            partial(split_packets, span), packets_df.schema
        )
    return packets_df


def shuffle_to_tasks(df: DataFrame, task_id: Column, n_tasks: int) -> DataFrame:
    """Repartition rows by ``task_id`` modulo the number of tasks."""
    n_tasks = min(n_tasks, MOST_TASKS)
    assigned_df = df.withColumn("task", F.pmod(task_id, F.lit(n_tasks)).cast("int"))
    return assigned_df.repartitionById(n_tasks, "task").drop("task")


def repartition_by_bucket(
    packets_df: DataFrame, n_buckets: int, buckets_per_task: int = 1
) -> DataFrame:
    """Co-locate each bucket's packets. Partitions with several buckets are sorted by bucket."""
    n_tasks = min(math.ceil(n_buckets / buckets_per_task), MOST_TASKS)
    shuffled_df = shuffle_to_tasks(packets_df, F.col("bucket"), n_tasks)
    return (
        shuffled_df
        if n_tasks == n_buckets
        else shuffled_df.sortWithinPartitions("bucket")
    )


def compress(data: bytes | pa.Buffer) -> bytes:
    """Compress with Zstandard, prefixing the uncompressed size."""
    return len(data).to_bytes(4, "little") + pa.Codec("zstd", 1).compress(
        data, asbytes=True
    )


def decompress(packet: bytes) -> bytes:
    """Decompress the output of ``compress``."""
    size = int.from_bytes(packet[:4], "little")
    return pa.Codec("zstd").decompress(memoryview(packet)[4:], size, asbytes=True)


def pack(*columns: np.ndarray) -> bytes:
    """Compress parallel integer arrays.

    Values are split into byte planes, so small values compress well. Values that need more than
    four bytes, such as hashes, are stored separately.
    """
    values = np.concatenate(columns).astype("<i8", copy=False)
    is_wide = values.view("<u8") >= 2**32 - 1
    byte_planes = (
        np.where(is_wide, 0, values + 1).astype("<u4").view(np.uint8).reshape(-1, 4).T
    )
    payload = np.ascontiguousarray(byte_planes).tobytes() + values[is_wide].tobytes()
    return struct.pack(_HEADER_FORMAT, len(columns), len(columns[0])) + compress(
        payload
    )


def unpack(packet: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into a matrix with one row per original array."""
    shape = struct.unpack_from(_HEADER_FORMAT, packet)
    payload = decompress(packet[struct.calcsize(_HEADER_FORMAT) :])
    byte_planes = np.frombuffer(payload, np.uint8, 4 * shape[0] * shape[1])
    values = (
        np.column_stack(np.split(byte_planes, 4)).view("<u4").ravel().astype(np.int64)
        - 1
    )
    values[values < 0] = np.frombuffer(payload, "<i8", offset=len(byte_planes))
    return values.reshape(shape)


def group_by_bucket(buckets: np.ndarray, span: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (first bucket, row indices in input order) for each non-empty span of buckets."""
    if len(buckets):
        span_ids = buckets // span
        order = np.argsort(
            span_ids.astype(np.min_scalar_type(span_ids.max())), kind="stable"
        )
        for row_indices in np.split(order, run_starts(span_ids[order])[1:]):
            yield int(span_ids[row_indices[0]]) * span, row_indices


def to_record_batch(rows: Iterable[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert a small number of packet rows to a record batch for task output."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.RecordBatch.from_pylist(records, schema)


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the record batches as a tuple of Python values."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)
