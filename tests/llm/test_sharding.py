import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from munipanel.llm import sharding
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, with_ids


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_placement_maximizes_dot_product_with_remaining_capacity():
    capacity = np.array([[1.0, 0.9, 0.1], [1.0, 0.1, 0.9], [0.05, 9.0, 9.0]])
    loads = np.array(
        [[0.1, 0.0, 0.5], [0.1, 0.5, 0.0], [0.01, 0.1, 0.1], [2.0, 0.1, 0.1]]
    )
    assert sharding.place(loads, capacity).tolist() == [1, 0, 2, 0]
    assert np.allclose(capacity[1], [0.9, 0.1, 0.4])


@pytest.mark.parametrize("lane_depth", [512, 100])
def test_balances_bytes_tokens_and_row_counts_despite_skew(
    documents, monkeypatch, lane_depth
):
    monkeypatch.setattr(sharding, "LANE_DEPTH", lane_depth)
    rng = random.Random(0)
    unique_texts = [
        f"{n} " + f"{'x' * rng.choice([1, 4, 20])} " * int(rng.lognormvariate(3, 1))
        for n in range(2400)
    ]
    texts = [*unique_texts, *unique_texts[:200] * 2, *["warm"] * 150, *["hot"] * 1500]
    docs = documents(with_ids(texts))
    assignments = sharding.assign_shards(docs, 10).collect()

    shards = group_by_shard(assignments).values()
    loads = np.array(
        [np.sum([(r.size, r.tokens, 1) for r in rows], axis=0) for rows in shards]
    )
    assert len(loads) == 10
    assert np.all(np.ptp(loads, axis=0) / loads.mean(axis=0) < [0.01, 0.05, 0.05])
    shards_by_text = defaultdict(set)
    for row in assignments:
        shards_by_text[texts[row.doc_id]].add(row.shard)
    assert [
        text for text, shard_ids in shards_by_text.items() if len(shard_ids) > 1
    ] == ["hot"]
    assert_rows_equal(sharding.assign_shards(docs.repartition(7), 10), assignments)


def test_edge_case_and_duplicate_rows_are_each_assigned_a_slot(
    documents, no_broadcasts
):
    rows = [*with_ids(EDGE_CASE_TEXTS), (3, "one"), (None, "one"), (None, None)]
    assignments = sharding.assign_shards(
        documents(rows), 40, tokens=F.length("text")
    ).collect()
    assert set(group_by_shard(assignments)) <= set(range(40))
    expected = [
        (doc_id, len((text or "").encode()) + 16, len(text or ""))
        for doc_id, text in rows
    ]
    assert_rows_equal([row[:3] for row in assignments], expected)


def test_duplicates_exceeding_shard_capacity_are_split_across_shards(documents):
    rows = with_ids(f"text {n}" for n in range(100, 300))
    rows += [(7, "repeated"), (None, "unnamed!")] * 100
    shards = group_by_shard(sharding.assign_shards(documents(rows), 8).collect())
    assert all(48 <= len(shard_rows) <= 52 for shard_rows in shards.values())


def test_write_shards_preserves_documents(spark, documents, tmp_path):
    docs = documents(with_ids([None, *(f"text {n % 20}" for n in range(30))]))
    sharding.write_shards(docs, 3, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(group_by_shard(written_df.collect())) == [0, 1, 2]
    assert_rows_equal(written_df.select("document.*"), docs)


def test_handles_empty_input_and_rejects_zero_shards(documents):
    assert sharding.assign_shards(documents([]), 4).isEmpty()
    with pytest.raises(ValueError):
        sharding.assign_shards(documents([]), 0)
