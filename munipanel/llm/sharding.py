"""Sharding as vector bin packing, which balances bytes, tokens and rows together.

Documents with identical text form a group and share a shard. A group's load vector is its bytes,
tokens and rows, each as a fraction of shard capacity. Groups are assigned in descending order of
load, each to the shard that maximizes the dot product of load and residual capacity. See Panigrahy
et al., "Heuristics for vector bin packing", 2011.

The residual capacity is normalized to unit length. A shard with many bytes but few rows left then
receives long documents while they are still available, instead of waiting until it is the emptiest.

Packing is sequential, so the few heavy groups are assigned first. The rest are hash-partitioned
into lanes, each of which independently fills its share of the residual capacity.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.llm.quality import WORD_PATTERN
from munipanel.llm.tasks import text_bytes
from munipanel.operators.frames import exact_column
from munipanel.operators.joins import LookupTable
from munipanel.operators.ranking import with_running_total
from munipanel.sources.scratch import StagedResult

# Per-row overhead in bytes, added to the size of the text.
ROW_OVERHEAD = 16

DIMENSIONS = ["size", "tokens", "rows"]

# Fraction by which a shard may exceed its byte capacity to balance the other dimensions.
SLACK = 0.001

# Approximate number of rows per shard in each lane.
LANE_DEPTH = 512

# Minimum load of a heavy group, as a fraction of a shard. Caps heavy groups at 3,072 per shard.
MIN_HEAVY_LOAD = 1 / 1024

_EPSILON = 1e-100


def place(loads: np.ndarray, residual: np.ndarray) -> np.ndarray:
    """Greedily assign each row of ``loads`` to a shard, updating ``residual`` capacity in place.

    Bytes, the first column, are the hard constraint: only shards with enough bytes left are
    eligible. If there are none, the shard with the most is used. Ties go to the first shard.
    """
    assignments = np.empty(len(loads), dtype=np.int32)
    bytes_left = residual[:, 0]
    required_bytes = loads[:, 0] - SLACK * bytes_left.mean()
    for i, load in enumerate(loads):
        scores = (
            residual @ load / np.maximum(np.linalg.norm(residual, axis=1), _EPSILON)
        )
        shard = np.where(bytes_left >= required_bytes[i], scores, -np.inf).argmax()
        if bytes_left[shard] < required_bytes[i]:
            shard = bytes_left.argmax()
        residual[shard] -= load
        assignments[i] = shard
    return assignments


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    tokens: Column | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``tokens``, ``shard`` and ``slot`` for each row of ``docs``.

    ``size`` is the text's UTF-8 length plus ``ROW_OVERHEAD``. ``tokens`` is the word count, unless
    a column of actual token counts is given. ``slot`` is the zero-based row number within a shard,
    ordered by ``doc_id``, nulls first. The ``carry`` columns pass through in the ``carried`` struct.

    Identical texts share a shard, unless together they exceed its capacity in any dimension, in
    which case their rows are assigned individually. Null text is treated as empty. Duplicate rows
    each get a slot, and empty input returns no rows. The result is independent of the input
    partitioning, unless the duplicates of a single row exceed shard capacity.
    """
    if num_shards < 1:
        raise ValueError(f"there must be at least one shard, not {num_shards}")
    tokens = F.regexp_count("text", F.lit(WORD_PATTERN)) if tokens is None else tokens
    passthrough = {"carried": F.struct(*carry)} if carry else {}
    doc_metrics = docs.select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + ROW_OVERHEAD).alias("size"),
        F.greatest(tokens.cast("long"), F.lit(0)).alias("tokens"),
        F.lit(1).cast("long").alias("rows"),
        F.xxhash64(text_bytes()).alias("group"),
        F.monotonically_increasing_id().alias("position"),
        *(columns.alias(name) for name, columns in passthrough.items()),
    )
    with StagedResult(doc_metrics) as stage:
        totals = [
            total or 1 for total in stage.rows.agg(*map(F.sum, DIMENSIONS)).first()
        ]
        capacity = np.array(totals) / num_shards
        rows = _split_oversized(stage.rows, capacity)
        with LookupTable(
            _assign_groups_to_shards(
                _aggregate_group_loads(rows), capacity, num_shards
            ),
            "group",
        ) as assignments:
            numbered = with_running_total(
                assignments.join(rows), ["shard"], ["doc_id"], F.lit(1)
            )
    slot = F.col("before").alias("slot")
    return numbered.select("doc_id", "size", "tokens", "shard", slot, *passthrough)


def write_shards(
    docs: DataFrame, num_shards: int, path: str, tokens: Column | None = None
) -> None:
    """Write ``docs`` to a new directory as Parquet, partitioned by ``shard``.

    Each file has ``slot`` and ``document``, sorted by slot. Large shards are written by many tasks.
    """
    assigned = assign_shards(
        docs, num_shards, tokens, carry=[*map(exact_column, docs.columns)]
    )
    rows = assigned.select("shard", "slot", F.col("carried").alias("document"))
    rows.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def _aggregate_group_loads(rows: DataFrame) -> DataFrame:
    return rows.groupBy("group").agg(*(F.sum(name).alias(name) for name in DIMENSIONS))


def _dominant_share(capacity: np.ndarray) -> Column:
    shares = (
        F.col(name) / limit
        for name, limit in zip(DIMENSIONS, capacity.tolist(), strict=True)
    )
    return F.greatest(*shares)


def _split_oversized(rows: DataFrame, capacity: np.ndarray) -> DataFrame:
    """Salt the keys of groups that exceed shard capacity. There are fewer than three per shard."""
    for salt_column in ("doc_id", "position"):
        oversized = _aggregate_group_loads(rows).filter(
            (F.col("rows") > 1) & (_dominant_share(capacity) > 1)
        )
        if not (group_keys := [row.group for row in oversized.collect()]):
            break
        salted_key = F.when(
            F.col("group").isin(group_keys), F.xxhash64("group", salt_column)
        )
        rows = rows.withColumn("group", F.coalesce(salted_key, "group"))
    return rows.drop("position")


def _assign_groups_to_shards(
    groups: DataFrame, capacity: np.ndarray, num_shards: int
) -> DataFrame:
    """Return the ``shard`` assigned to each ``group``."""
    num_lanes = math.ceil(capacity[DIMENSIONS.index("rows")] / LANE_DEPTH)
    is_heavy = _dominant_share(capacity) > max(1 / (4 * num_lanes), MIN_HEAVY_LOAD)

    residual = np.ones((num_shards, len(DIMENSIONS)))
    heavy_keys, heavy_loads = _collect_groups_by_load(
        groups.filter(is_heavy).toArrow(), capacity
    )
    heavy_assignments = pa.table(
        {"group": heavy_keys, "shard": place(heavy_loads, residual)}
    )
    residual = np.maximum(residual, 0)
    residual_share = residual / np.maximum(residual.sum(axis=0), _EPSILON)

    def pack_lane(lane: pa.Table) -> pa.Table:
        light_keys, loads = _collect_groups_by_load(lane, capacity)
        # Rotate the tie-breaking order per lane so small overflows don't accumulate on one shard.
        shard_order = np.roll(
            np.arange(num_shards, dtype=np.int32), lane["lane"][0].as_py()
        )
        assignments = place(loads, residual_share[shard_order] * loads.sum(axis=0))
        return pa.table({"group": light_keys, "shard": shard_order[assignments]})

    return (
        groups.filter(~is_heavy)
        .withColumn("lane", F.pmod("group", num_lanes))
        .groupBy("lane")
        .applyInArrow(pack_lane, "group long, shard int")
        .unionByName(groups.sparkSession.createDataFrame(heavy_assignments))
    )


def _collect_groups_by_load(
    groups: pa.Table, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = groups["group"].to_numpy()
    loads = np.column_stack([groups[name].to_numpy() for name in DIMENSIONS]) / capacity
    order = np.lexsort([keys, -loads.sum(axis=1)])
    return keys[order], loads[order]
