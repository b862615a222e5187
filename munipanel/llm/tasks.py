"""Helpers for operators that work on Arrow batches inside Spark tasks."""

import pickle
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

MEGABYTE = 2**20

# Spark defaults to 64 MB per batch, and the JVM and the Python worker each buffer two or three.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * MEGABYTE

# Number of vector entries per block. Each block is summed by a single task.
BLOCK_LENGTH = 256

# Chunk size for splitting long texts into words, which take ten times the memory of the text.
STRETCH_BYTES = MEGABYTE // 8

_WORD_SUFFIX_PATTERN = re.compile(rb"\S*")


class _PickleByValue:
    """Wrapper that pickles a value with its class definitions and unpickles as the value itself."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size, even if the executors can't import its class."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session sets a limit."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``mapInArrow`` to potentially large rows; see ``limit_arrow_batch_size``."""
    limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, or empty bytes if it is null.

    Unlike strings, binary values can always be transferred to a task.
    """
    return F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text")


def decode_texts(texts: pa.Array) -> Iterator[str]:
    """Lazily decode ``text_bytes`` values. Invalid UTF-8 becomes the replacement character."""
    return (text.as_py().decode(errors="replace") for text in texts)


def chunk_text(text: bytes) -> Iterator[bytes]:
    """Split a text into chunks of ``STRETCH_BYTES``, each extended to the next word boundary."""
    start = 0
    while start < len(text):
        end = _WORD_SUFFIX_PATTERN.match(text, start + STRETCH_BYTES).end()
        yield text[start:end]
        start = end


def arrow_row_type(schema: str) -> pa.StructType:
    """Convert a Spark DDL schema to an Arrow struct type."""
    return pa.struct(to_arrow_schema(StructType.fromDDL(schema)))


def batch_by_weight(
    weighted_rows: Iterable[tuple[tuple, int]],
    row_type: pa.StructType,
    target_weight: int,
) -> Batches:
    """Batch rows given as (row, weight) pairs, flushing when a batch reaches ``target_weight``."""
    rows, batch_weight = [], 0
    for row, weight in weighted_rows:
        rows.append(row)
        batch_weight += weight
        if batch_weight >= target_weight:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, batch_weight = [], 0
    if rows:
        yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) ranges that total less than ``max_weight``, excluding their first item."""
    if len(weights):
        boundaries = (
            np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // max_weight))
            + 1
        )
        yield from pairwise([0, *boundaries.tolist(), len(weights)])


def slice_batches(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Slice batches to about ``target_bytes`` of ``text`` each, to bound working memory."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + 1
        for start, end in split_by_weight(sizes, target_bytes):
            yield batch.slice(start, end - start)


def run_ids(batch: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """Return each row's zero-based run id. A run is consecutive rows with equal numeric ``key``."""
    columns = np.stack([batch[name].to_numpy() for name in key])
    return np.concatenate(
        [[0], np.cumsum((columns[:, 1:] != columns[:, :-1]).any(axis=0))]
    )


def align_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Batches:
    """Rebatch sorted rows so that rows with the same ``key`` are in the same batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        runs = run_ids(rows, key)
        last_run_start = int(np.searchsorted(runs, runs[-1]))
        if last_run_start:
            yield rows.slice(0, last_run_start)
        pending = [rows.slice(last_run_start)]
    yield from pending


def sum_vectors(
    rows: DataFrame, compute_vectors: Callable[[Batches], Mapping[str, np.ndarray]]
) -> dict[str, np.ndarray]:
    """Compute named integer vectors for each partition and sum them by name.

    Vectors are split into blocks that are reduced in parallel, so only one copy of each vector is
    collected regardless of the number of tasks. Using integers makes the sums order-independent.
    """
    schema = "name string, start long, block binary"

    def serialize_blocks(blocks: Mapping[tuple[str, int], np.ndarray]) -> Batches:
        if blocks:
            names, starts = zip(*blocks, strict=True)
            data = [block.tobytes() for block in blocks.values()]
            yield pa.record_batch({"name": names, "start": starts, "block": data})

    def emit_blocks(batches: Batches) -> Batches:
        yield from serialize_blocks(
            {
                (name, start): vector[start : start + BLOCK_LENGTH].astype("<i8")
                for name, vector in compute_vectors(batches).items()
                for start in range(0, len(vector), BLOCK_LENGTH)
            }
        )

    def sum_blocks(batches: Batches) -> Batches:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for batch in batches:
            for name, start, block in zip(*batch.to_pydict().values(), strict=True):
                sums[name, start] = sums.get((name, start), 0) + np.frombuffer(
                    block, "<i8"
                )
        yield from serialize_blocks(sums)

    blocks = map_batches(rows, emit_blocks, schema).repartition("name", "start")
    buffers: dict[str, bytearray] = {}
    for name, _, block in sorted(blocks.mapInArrow(sum_blocks, schema).collect()):
        buffers.setdefault(name, bytearray()).extend(block)
    return {name: np.frombuffer(data, "<i8") for name, data in buffers.items()}
