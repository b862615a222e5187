"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full-window chunks and a remainder.
Chunks are then assigned, longest first, to the open window with the least remaining capacity that
fits. See Ding et al., "Fewer truncations improve language modeling", ICML 2024.

Bin packing is sequential, so chunks are hashed into buckets (the ``lane`` column) that are packed
independently. A bucket with thousands of chunks has about the same length distribution as the full
corpus, so packing efficiency is nearly the same.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.llm.tasks import (
    MEGABYTE,
    Batches,
    arrow_row_type,
    batch_by_weight,
    slice_batches,
    map_batches,
    share,
    text_bytes,
)
from munipanel.llm.tokens import ID_BYTES, TextEncoder
from munipanel.operators.joins import has_hot_key

WINDOW = 4096
VOCABULARY = "word_bpe_49k.json"
END_ID = 2

DOCUMENTS_PER_LANE = 8192


class OpenWindows:
    """Tracks partially filled windows in a segment tree indexed by remaining capacity.

    Each node stores the largest remaining capacity of any window in its subtree, so a best-fit
    lookup takes O(log(window)) time regardless of the number of open windows.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._opened = 0
        self._first_leaf = 1 << window.bit_length()
        self._largest = [0] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window or a new one; return the window index and offset."""
        if self._largest[1] >= length:
            capacity = self._tightest(length)
            window_index = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            window_index = self._opened
            self._opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_index)
            self._refresh(capacity - length)
        return window_index, self._window - capacity

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._largest[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, capacity: int) -> None:
        node = self._first_leaf + capacity
        value = capacity if self._with_room[capacity] else 0
        while node and self._largest[node] != value:
            self._largest[node] = value
            node, value = node // 2, max(value, self._largest[node ^ 1])


def tokenize_and_chunk(
    docs: DataFrame,
    window: int = WINDOW,
    vocabulary: str = VOCABULARY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split it into chunks of at most ``window`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the chunk's ``ids`` as unsigned
    little-endian 32-bit integers. A null or empty text produces one chunk with only the end token.
    """
    if window < 1:
        raise ValueError(f"a window needs room for at least one token, not {window}")
    encoder = share(docs.sparkSession, TextEncoder(vocabulary))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    chunk_type = arrow_row_type(schema)

    def iter_chunks(batch: pa.RecordBatch) -> Iterator[tuple[tuple, int]]:
        encoded = encoder.value.encode(batch["text"].cast(pa.binary()))
        for doc_id, text_ids in zip(batch["doc_id"].to_pylist(), encoded, strict=True):
            ids = text_ids.as_py() + end_id.to_bytes(ID_BYTES, "little")
            num_tokens = len(ids) // ID_BYTES
            for start in range(0, num_tokens, window):
                chunk = ids[start * ID_BYTES : (start + window) * ID_BYTES]
                yield (doc_id, start, len(chunk) // ID_BYTES, num_tokens, chunk), len(
                    chunk
                )

    def chunk_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 2 * MEGABYTE):
            yield from batch_by_weight(iter_chunks(batch), chunk_type, 2 * MEGABYTE)

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_bytes()), chunk_partition, schema
    )


def pack(
    docs: DataFrame,
    window: int = WINDOW,
    vocabulary: str = VOCABULARY,
    end_id: int = END_ID,
    content: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Assign each chunk from ``tokenize_and_chunk`` a ``sequence_id`` and an ``offset`` within it.

    Chunks are contiguous from offset 0. Sequence ids are unique but not necessarily consecutive.
    ``content`` transforms ``ids`` before the shuffle, so a query that only needs a checksum avoids
    shuffling tokens.

    Chunks of equal length are ordered by ``doc_id`` and ``start``, so the result is independent of
    input partitioning unless a hot ``doc_id`` triggers salting by partition id. Duplicate rows are
    each packed and null ``doc_id`` values are preserved. Empty input returns no rows. Spark sorts
    the chunks, so each task only keeps its open windows in memory.
    """
    num_buckets = max(math.ceil(docs.count() / DOCUMENTS_PER_LANE), 1)
    is_skewed = has_hot_key(docs, F.xxhash64(F.col("doc_id").cast("long")))
    salt = F.when(is_skewed, F.spark_partition_id())
    chunks = tokenize_and_chunk(docs, window, vocabulary, end_id).select(
        "doc_id", "start", "length", content(F.col("ids")), "doc_tokens"
    )

    def pack_partition(batches: Batches) -> Batches:
        current_bucket, open_windows = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for bucket, length in zip(
                batch["lane"].tolist(), batch["length"].tolist(), strict=True
            ):
                if bucket != current_bucket:
                    current_bucket = bucket
                    open_windows = OpenWindows(window)
                window_index, offset = open_windows.place(length)
                sequence_ids.append(window_index * num_buckets + bucket)
                offsets.append(offset)
            yield (
                batch.drop_columns("lane")
                .append_column("sequence_id", pa.array(sequence_ids, "int64"))
                .append_column("offset", pa.array(offsets, "int64"))
            )

    return (
        chunks.withColumn(
            "lane",
            F.pmod(F.xxhash64("doc_id", "start", "doc_tokens", salt), num_buckets),
        )
        .repartition("lane")
        .sortWithinPartitions("lane", F.desc("length"), "doc_id", "start")
        .mapInArrow(
            pack_partition, f"{chunks.schema.toDDL()}, sequence_id long, offset long"
        )
    )


def build_sequences(
    chunks: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence from ``pack``, with ``ids`` padded to ``window`` tokens.

    ``n_tokens`` is the unpadded length. ``pieces`` lists each chunk's ``offset``, ``length``,
    ``doc_id`` and ``start`` in order, so a trainer can mask cross-document attention.
    """
    position_cols = ["offset", "length", "doc_id", "start"]
    sorted_chunks = F.sort_array(F.collect_list(F.struct(*position_cols, "ids"))).alias(
        "pieces"
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks)
        .select(
            "sequence_id",
            "n_tokens",
            F.rpad(concatenated_ids, window * ID_BYTES, padding).alias("ids"),
            F.transform("pieces", lambda chunk: chunk.dropFields("ids")).alias(
                "pieces"
            ),
        )
    )
