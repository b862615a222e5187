"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 segments, so by the pigeonhole principle any match
contains at least one exact segment. An Aho-Corasick automaton finds the segments of all items in a
single pass over the text. Candidates are verified with the bit-parallel edit distance of Myers, "A
fast bit-vector algorithm for approximate string matching based on dynamic programming", JACM 1999.

The benchmark is broadcast in blocks of bounded size, so the documents are never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.llm.tasks import (
    MEGABYTE,
    decode_texts,
    limit_arrow_batch_size,
    share,
    text_bytes,
)
from munipanel.operators.frames import union_by_name
from munipanel.operators.joins import LookupTable
from munipanel.operators.ranking import with_running_total
from munipanel.sources.scratch import StagedResult, materialize

# Maximum edit distance for a match, as a fraction of the item's length.
ERROR_RATE = 0.1

# Shorter items, such as "yes", match by chance and do not indicate contamination.
MIN_ITEM_CHARS = 20

# Benchmark text per automaton. The automaton uses about 50 times this much memory.
BLOCK_BYTES = 4 * MEGABYTE


def normalize_text(text: str) -> str:
    """Case-fold the text and collapse whitespace for comparison."""
    return " ".join(text.casefold().split())


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``.

    Each column of the distance matrix is stored as two bit vectors: its +1 and -1 vertical deltas.
    """
    char_masks: dict[str, int] = defaultdict(int)
    for i, char in enumerate(pattern):
        char_masks[char] |= 1 << i
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    v_pos, v_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks[char] | v_neg
        diag_zero = ((match_mask & v_pos) + v_pos) ^ v_pos | match_mask
        h_pos = v_neg | full_mask ^ (diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & high_bit:
            distance += 1
        elif h_neg & high_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        h_pos <<= 1
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos)) & full_mask
        v_neg = diag_zero & h_pos & full_mask
    return min_distance


class Matcher:
    """Approximate matcher that indexes benchmark item segments in an Aho-Corasick automaton."""

    def __init__(
        self, items: Iterable[tuple[int | None, str]], error_rate: float
    ) -> None:
        self._items: list[tuple[int | None, str, int]] = []
        inverted_index = defaultdict(list)
        for item_id, raw_text in items:
            text = normalize_text(raw_text)
            if len(text) < MIN_ITEM_CHARS:
                continue
            max_edits = math.floor(len(text) * error_rate)
            # Every match has an exact segment that is either last or followed by a segment with at
            # most one edit. The last segment can't be filtered this way, so it is twice as long.
            bounds = [
                len(text) * i // (max_edits + 2) for i in range(max_edits + 1)
            ] + [len(text)]
            segments = [text[start:end] for start, end in pairwise(bounds)]
            for segment, end, next_segment in zip(
                segments, bounds[1:], [*segments[1:], ""], strict=True
            ):
                inverted_index[segment].append((len(self._items), end, next_segment))
            self._items.append((item_id, text, max_edits))

        self._automaton = ahocorasick.Automaton()
        for segment, postings in inverted_index.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def matches(self, raw_text: str) -> list[tuple[int | None, int]]:
        """Return the id and minimum edit distance of each item found within its edit limit."""
        if not self._items:
            return []
        text = normalize_text(raw_text)
        candidates = defaultdict(set)
        for end_index, postings in self._automaton.iter(text):
            for item_index, segment_end, next_segment in postings:
                if _follows_within_one_edit(text, end_index + 1, next_segment):
                    candidates[item_index].add(end_index + 1 - segment_end)

        results = []
        for item_index, starts in candidates.items():
            item_id, pattern, max_edits = self._items[item_index]
            distance = max_edits + 1
            for start, end in _merge_windows(
                sorted(starts), max_edits, len(pattern) + max_edits
            ):
                if distance:
                    distance = min(
                        distance, substring_edit_distance(pattern, text[start:end])
                    )
            if distance <= max_edits:
                results.append((item_id, distance))
        return results


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and minimum ``distance`` for each item found in a document.

    ``benchmark`` has ``item_id`` and ``text`` columns. Both sides go through ``normalize_text`` and
    are searched in full. An item's edit limit is ``error_rate`` times its length, rounded down.
    Items that are null or shorter than ``MIN_ITEM_CHARS`` are ignored, and identical items are
    deduplicated, keeping the smallest id. Null and empty documents never match. Duplicate documents
    are each reported. If either input is empty, no rows are returned.
    """
    match_dfs = []
    for matcher in _broadcast_matchers(benchmark, error_rate):
        match_dfs.append(
            materialize(docs.select("doc_id", F.inline(_matches(matcher))))
        )
        matcher.destroy()
    return union_by_name(match_dfs)


def score_contamination(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Summarize ``find_leaks`` per row of ``docs`` as ``doc_id``, ``contaminated`` and ``n_items``.

    ``item_id`` and ``distance`` describe the closest item, with ties broken by smallest id, and are
    null for clean documents. Rows with the same ``doc_id``, including null, are scored together.
    """
    join_key = F.struct("doc_id").alias("document")
    leaks = find_leaks(docs, benchmark, error_rate).distinct()
    doc_stats_df = leaks.groupBy(join_key).agg(
        F.count("*").alias("n_items"),
        F.min(F.struct("distance", "item_id")).alias("closest"),
    )
    scored_df = LookupTable(doc_stats_df, "document").join(
        docs.select("doc_id", join_key)
    )
    return scored_df.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "closest.item_id",
        "closest.distance",
    )


def keep_uncontaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """Filter ``docs`` to rows with no ``find_leaks`` match, preserving all columns.

    For large benchmarks, intermediate results are materialized between blocks so that a task never
    holds more than one automaton.
    """
    staged, previous_matcher = None, None
    for matcher in _broadcast_matchers(benchmark, error_rate):
        if previous_matcher:
            previous_staged = staged
            staged = StagedResult(docs)
            docs = staged.rows
            previous_matcher.destroy()
            if previous_staged:
                previous_staged.close()
        docs = docs.filter(F.size(_matches(matcher)) == 0)
        previous_matcher = matcher
    return docs


def _broadcast_matchers(benchmark: DataFrame, error_rate: float) -> Iterator[Broadcast]:
    """Yield a broadcast matcher for each benchmark block.

    A block may exceed ``BLOCK_BYTES`` by at most one item. There is always at least one block.
    """
    if not 0 <= error_rate <= 0.5:
        raise ValueError(f"the error rate must be from 0 to 0.5, not {error_rate}")
    limit_arrow_batch_size(benchmark.sparkSession)
    items = benchmark.groupBy(text_bytes()).agg(
        F.min("item_id").cast("long").alias("item_id")
    )
    blocks = [items]
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if total_bytes > BLOCK_BYTES:
        hashed_df = items.withColumn("hash", F.xxhash64("text"))
        offsets_df = materialize(
            with_running_total(hashed_df, [], ["hash"], F.length("text"))
        )
        blocks = (
            offsets_df.filter(F.col("before").between(start, start + BLOCK_BYTES - 1))
            for start in range(0, total_bytes, BLOCK_BYTES)
        )
    for block in blocks:
        table = block.select("item_id", "text").toArrow()
        block_items = zip(
            table["item_id"].to_pylist(), decode_texts(table["text"]), strict=True
        )
        yield share(benchmark.sparkSession, Matcher(block_items, error_rate))


def _matches(matcher: Broadcast) -> Column:
    result_type = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))

    @F.arrow_udf("array<struct<item_id: long, distance: int>>")
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array(
            [matcher.value.matches(text) for text in decode_texts(texts)], result_type
        )

    return matches(text_bytes())


def _follows_within_one_edit(text: str, offset: int, segment: str) -> bool:
    prefix_len = 0
    for expected, actual in zip(
        segment, text[offset : offset + len(segment)], strict=False
    ):
        if expected != actual:
            break
        prefix_len += 1
    offset = offset + prefix_len
    suffix = segment[prefix_len + 1 :]
    return text.startswith(suffix, offset) or text.startswith(
        (suffix, segment[prefix_len:]), offset + 1
    )


def _merge_windows(starts: list[int], before: int, after: int) -> list[list[int]]:
    """Merge overlapping windows around sorted ``starts`` so no character is verified twice."""
    windows: list[list[int]] = []
    for start in starts:
        if windows and start - before <= windows[-1][1]:
            windows[-1][1] = start + after
        else:
            windows.append([max(start - before, 0), start + after])
    return windows
