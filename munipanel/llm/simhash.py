"""Near-duplicate detection using SimHash and a byte-position inverted index.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d byte positions. An
inverted index keyed by (position, byte) counts the matching bytes of each pair. Candidate pairs
that reach the minimum are verified by their exact Hamming distance.

A global index would have posting lists of n / 256 fingerprints, so one is built per bucket: the
fingerprints that match on some fixed positions. If a bucket's free positions are partitioned into
d + 1 groups, a near-duplicate pair matches on one whole group. Any bucket can therefore be replaced
by d + 1 sets of sub-buckets without losing a pair, and oversized buckets are split recursively.
"""

from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.llm.tasks import (
    Batches,
    align_batches_by_key,
    map_batches,
    run_ids,
    split_by_weight,
    chunk_text,
    text_bytes,
)
from munipanel.operators.components import connected_components
from munipanel.operators.frames import exact_column, union_by_name
from munipanel.operators.joins import LookupTable
from munipanel.sources.scratch import StagedResult, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Buckets larger than this are split. An unsplittable bucket has at most 256 ** d fingerprints.
CELL_SIZE = 512

_BUCKET_KEY = ["fixed_mask", "fixed_bytes"]
_FINGERPRINT_BYTES = 8
_SHINGLES_PER_BATCH = 2**15
_TALLIES_AT_ONCE = 2**20


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash, the bitwise majority of its shingle hashes, as a signed integer.

    Words are split on ASCII whitespace, and A to Z are lowercased. Repeated shingles count each
    time. A text shorter than a shingle forms a single shingle, and one with no words returns zero.
    """
    bit_counts = np.zeros(64, dtype=np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        num_shingles += len(hashes)
        for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the ``fingerprint`` of the full text for each row of ``docs``."""
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in batches:
            values = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield batch.select(["doc_id"]).append_column(
                "fingerprint", pa.array(values, "int64")
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_bytes())
    return map_batches(texts, fingerprint_batches, "doc_id long, fingerprint long")


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Add ``component_id``, the smallest connected ``doc_id``, to materialized fingerprints.

    Takes the output of ``compute_fingerprints`` and links fingerprints within Hamming distance
    ``max_distance``. They are deduplicated first, so exact duplicates add nothing to the search cost.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"the distance must be from 0 to {_FINGERPRINT_BYTES - 1}, not {max_distance}"
        )
    nodes = (
        fingerprints.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("node"), (F.count("*") > 1).alias("has_copies"))
        .filter(F.col("node").isNotNull())
    )
    with StagedResult(nodes) as staged_nodes, _build_edges(
        staged_nodes.rows, max_distance
    ) as edges:
        labelled = staged_nodes.rows.join(
            connected_components(edges.rows), "node", "left"
        )
        duplicates = labelled.filter(
            F.col("has_copies") | F.col("component").isNotNull()
        )
        labels = duplicates.select(
            "fingerprint", F.coalesce("component", "node").alias("label")
        )
        grouped = LookupTable(labels, "fingerprint").join(
            fingerprints.select("doc_id", "fingerprint")
        )
    component = F.coalesce("label", "doc_id").alias("component_id")
    return grouped.select("doc_id", "fingerprint", component)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Texts that are null or have no words get fingerprint zero and are linked like any other. Rows
    with the same ``doc_id`` are assumed to be one document. A row with a null id adds no edges; it
    takes the component of an identical fingerprint, or null. Empty input returns no rows.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )


def deduplicate_documents(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If rows share a ``doc_id``, the first in text order is kept. All rows with a null id are kept.
    """
    id_stats = (
        near_duplicate_groups(docs, shingle_words, max_distance)
        .filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            (F.max("component_id") < F.col("doc_id")).alias("goes"),
            F.count("*").alias("rows"),
        )
    )
    duplicate_ids = LookupTable(
        id_stats.filter(F.col("goes") | (F.col("rows") > 1)), "doc_id"
    )
    unique_docs = duplicate_ids.join(docs, "anti").select(
        *map(exact_column, docs.columns)
    )
    repeated_ids = duplicate_ids.rows.filter(~F.col("goes"))
    if repeated_ids.count() == 0:
        return unique_docs
    repeated_docs = LookupTable(repeated_ids, "doc_id").join(docs, "semi")
    first_per_id = repeated_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), text_bytes()).alias("document")
    )
    return unique_docs.unionByName(first_per_id.select("document.*"))


def candidate_pairs(
    bucket_ids: np.ndarray,
    fixed_mask: np.ndarray,
    fingerprints: np.ndarray,
    max_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs of row indices in each bucket that match in at least 8 - d byte positions.

    Fixed positions match across the whole bucket and count without a lookup. Matches are counted
    for a few rows at a time to bound memory usage.
    """
    is_indexed = _to_byte_matrix(fixed_mask) == 0
    # With d or fewer free positions, a near-duplicate pair might share none of their posting lists.
    is_indexed[is_indexed.sum(axis=1) <= max_distance] = True
    min_matches = is_indexed.sum(axis=1) - max_distance

    row, position = np.nonzero(is_indexed)
    term = (bucket_ids[row] * _FINGERPRINT_BYTES + position) * 256 + _to_byte_matrix(
        fingerprints
    )[row, position]
    order = np.argsort(term, kind="stable")
    inverted_index = row[order]
    match_starts = np.argsort(order) + 1
    match_counts = np.searchsorted(term[order], term, side="right") - match_starts

    for row_range in split_by_weight(np.bincount(row, match_counts), _TALLIES_AT_ONCE):
        postings = slice(*np.searchsorted(row, row_range))
        counts = match_counts[postings]
        starts = match_starts[postings] - (np.cumsum(counts) - counts)
        matched_rows = inverted_index[
            np.repeat(starts, counts) + np.arange(counts.sum())
        ]
        pair_keys = np.repeat(row[postings], counts) * len(fingerprints) + matched_rows
        pairs, shared_bytes = np.unique(pair_keys, return_counts=True)
        left, right = np.divmod(pairs, len(fingerprints))
        is_candidate = shared_bytes >= min_matches[left]
        yield left[is_candidate], right[is_candidate]


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles chunk by chunk, carrying trailing words over to the next chunk."""
    words, num_words = [], 0
    for chunk in chunk_text(text):
        new_words = chunk.lower().split()
        words, num_words = words[
            max(len(words) - shingle_words + 1, 0) :
        ] + new_words, num_words + len(new_words)
        shifted = [islice(words, offset, None) for offset in range(shingle_words)]
        yield map(b" ".join, zip(*shifted, strict=False))
    if 0 < num_words < shingle_words:
        yield [b" ".join(words)]


def _build_edges(nodes: DataFrame, max_distance: int) -> StagedResult:
    """Return edges ``a``, ``b`` with the same connected components as the near-duplicate pairs."""

    def find_edges(batches: Batches) -> Batches:
        for batch in align_batches_by_key(batches, _BUCKET_KEY):
            bucket_ids = run_ids(batch, _BUCKET_KEY)
            masks = batch["fixed_mask"].to_numpy()
            node_ids = batch["node"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy().view("u8")
            root = np.arange(len(batch))
            for left, right in candidate_pairs(
                bucket_ids, masks, fingerprints, max_distance
            ):
                is_match = (
                    np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                    <= max_distance
                )
                _union_sets(root, left[is_match], right[is_match])
            has_edge = node_ids != node_ids[root]
            yield pa.record_batch(
                {"a": node_ids[has_edge], "b": node_ids[root][has_edge]}
            )

    with ExitStack() as stack:
        buckets = _assign_buckets(nodes, max_distance, stack)
        sorted_buckets = buckets.repartition(*_BUCKET_KEY).sortWithinPartitions(
            *_BUCKET_KEY, "node"
        )
        return StagedResult(sorted_buckets.mapInArrow(find_edges, "a long, b long"))


def _assign_buckets(nodes: DataFrame, max_distance: int, stack: ExitStack) -> DataFrame:
    """Assign each fingerprint to all its buckets, splitting oversized ones as far as possible."""
    to_split = nodes.select(
        "node", "fingerprint", F.lit(0).cast("long").alias("fixed_mask")
    )
    splits, final_buckets = {0: _refine_mask(0, max_distance)}, []
    while True:
        buckets = to_split.withColumn(
            "fixed_mask", F.explode(_lookup_by_mask(splits))
        ).withColumn(
            "fixed_bytes", F.col("fingerprint").bitwiseAND(F.col("fixed_mask"))
        )
        masks = {mask for child_masks in splits.values() for mask in child_masks}
        splits = {
            mask: refined
            for mask in masks
            if (refined := _refine_mask(mask, max_distance))
        }
        sizes = (
            buckets.filter(F.col("fixed_mask").isin(*splits))
            .groupBy(*_BUCKET_KEY)
            .count()
        )
        oversized = stack.enter_context(
            LookupTable(sizes.filter(F.col("count") > CELL_SIZE), *_BUCKET_KEY)
        )
        if oversized.count == 0:
            return union_by_name([*final_buckets, buckets])
        final_buckets.append(oversized.join(buckets, "anti"))
        to_split = stack.enter_context(
            StagedResult(oversized.join(buckets, "semi"))
        ).rows


def _refine_mask(mask: int, max_distance: int) -> list[int]:
    """Return d + 1 masks that each fix one more group of positions, or none if too few are free."""
    free_positions = np.flatnonzero(_to_byte_matrix(np.array([mask]))[0] == 0)
    if len(free_positions) <= max_distance:
        return []
    masks = np.full(max_distance + 1, mask, dtype=np.int64)
    _to_byte_matrix(masks)[
        np.arange(len(free_positions)) % len(masks), free_positions
    ] = 0xFF
    return masks.tolist()


def _lookup_by_mask(splits: dict[int, list[int]]) -> Column:
    masks = F.array(*(F.lit(mask).cast("long") for mask in splits))
    child_masks = F.array(
        *(F.lit(refined).cast("array<long>") for refined in splits.values())
    )
    return F.map_from_arrays(masks, child_masks)[F.col("fixed_mask")]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so ``root`` maps every row to the lowest index in its set."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root[:] = root[root]
