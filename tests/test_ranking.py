import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from munipanel.operators import ranking
from munipanel.session import session_settings
from tests.compare import assert_rows_equal


@pytest.fixture(autouse=True)
def many_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_quantiles_are_exact_when_group_spans_multiple_partitions(frame):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 6 + ["cold", None]), rng.choice([None, 7, *range(300)]))
        for _ in range(3000)
    ]
    rows += [("single", 5), ("no values", None), *(("ten", n) for n in range(1, 11))]
    values_by_group = defaultdict(list)
    for group, value in rows:
        if value is not None:
            values_by_group[group].append(value)
    percentiles = (25, 30, 50, 100)
    expected = [
        (
            group,
            *(
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles
            ),
        )
        for group, values in values_by_group.items()
    ]
    df = frame(rows, "g string, v long")
    quantiles = {f"p{p}": p / 100 for p in percentiles}
    assert_rows_equal(
        ranking.compute_exact_quantiles(df, ["g"], "v", quantiles), expected
    )


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(500).withColumn("g", F.col("id") % 2)
    totals_df = ranking.with_running_total(df, ["g"], ["id"], F.col("id"))
    expected = [
        (n, n % 2, sum(range(n % 2, n, 2)), sum(range(n % 2, 500, 2)))
        for n in range(500)
    ]
    assert_rows_equal(totals_df, expected)


@pytest.mark.parametrize("single_task_rows", [0, 1000])
def test_top_n_rows_match_for_single_task_and_distributed_strategies(
    spark, monkeypatch, single_task_rows
):
    monkeypatch.setattr(ranking, "SINGLE_TASK_ROWS", single_task_rows)
    unsorted_df = spark.range(401).select((F.col("id") * 37 % 401).alias("id"))
    assert_rows_equal(
        ranking.top_n_rows(unsorted_df, ["id"], 150), [(n,) for n in range(150)]
    )
    assert_rows_equal(ranking.top_n_rows(unsorted_df, ["id"], 401), unsorted_df)
