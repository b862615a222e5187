"""Connected components by randomised contraction.

Each iteration merges every node into its lowest-hash neighbour, which shrinks any graph by a
constant factor in expectation. A chain of n nodes therefore takes O(log n) iterations regardless of
its node IDs, and the total cost is a small multiple of the first iteration. See Bögeholz, Brand and
Todor, "In-database connected component analysis", ICDE 2020.

Edges between duplicates mostly form stars and cliques around their smallest node. Merging into the
smallest neighbour contracts those in one iteration, so that rule is used for as long as it halves
the edge count.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from munipanel.operators.joins import LookupTable
from munipanel.sources.scratch import StagedResult


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges (``a``, ``b``) with its ``component``'s smallest node ID."""
    merge_history: list[LookupTable] = []
    remaining = StagedResult(edges.select("a", "b"))
    use_hash = False
    while not merge_history or remaining.count:
        merges = LookupTable(
            _choose_merges(remaining.rows, len(merge_history) if use_hash else None),
            "node",
        )
        with remaining as previous:
            remaining = _contract(previous.rows, merges)
            use_hash = use_hash or (
                remaining.count > 0 and 2 * remaining.count > previous.count
            )
        merge_history.append(merges)
    remaining.close()

    node_to_root = merge_history.pop()
    while merge_history:
        with merge_history.pop() as earlier_merges, node_to_root as later_merges:
            node_to_root = LookupTable(
                _compose_merges(earlier_merges.rows, later_merges), "node"
            )
    component_ids = LookupTable(
        node_to_root.rows.groupBy("into").agg(F.min("node").alias("component")), "into"
    )
    return component_ids.join(node_to_root.rows).select("node", "component")


def _choose_merges(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each ``node`` to its merge target ``into``, the minimum of itself and its neighbours.

    Nodes are compared by hash if ``seed`` is given, and by ID otherwise.
    """

    def sort_key(endpoint_col: str) -> Column:
        rank = F.lit(0) if seed is None else F.xxhash64(F.lit(seed), endpoint_col)
        return F.struct(rank.alias("rank"), F.col(endpoint_col).alias("node"))

    sort_keys = [sort_key("a"), sort_key("b")]
    candidates_df = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("offer")
    )
    return candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("into"))


def _contract(edges: DataFrame, merges: LookupTable) -> StagedResult:
    """Apply ``merges`` to both endpoints, then drop self-loops and duplicate edges."""

    def relabel_endpoint(df: DataFrame, endpoint_col: str) -> DataFrame:
        joined_df = merges.join(df.withColumnRenamed(endpoint_col, "node"), "inner")
        return joined_df.drop("node").withColumnRenamed("into", endpoint_col)

    with ExitStack() as stack:
        a_relabelled_df = relabel_endpoint(edges, "a")
        if not merges.is_small:
            a_relabelled_df = stack.enter_context(StagedResult(a_relabelled_df)).rows
        contracted_df = relabel_endpoint(a_relabelled_df, "b").filter(
            F.col("a") != F.col("b")
        )
        canonical_df = contracted_df.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        return StagedResult(canonical_df.distinct())


def _compose_merges(earlier_merges: DataFrame, later_merges: LookupTable) -> DataFrame:
    """Map each node in ``earlier_merges`` to its final target after applying ``later_merges``."""
    joined_df = later_merges.join(earlier_merges.toDF("origin", "node"))
    return joined_df.select(
        F.col("origin").alias("node"), F.coalesce("into", "node").alias("into")
    )
