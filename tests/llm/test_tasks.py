import numpy as np
import pyarrow as pa

from munipanel.llm import tasks


def test_slice_batches_preserves_rows_and_limits_bytes_after_first_row():
    texts = [b"a" * size for size in (3, 0, 50, 4, 4, 4, 0, 9)]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.binary())})
        for values in (texts, [])
    ]
    slices = [batch["text"].to_pylist() for batch in tasks.slice_batches(batches, 10)]
    assert sum(slices, []) == texts
    assert all(sum(map(len, values[1:])) < 10 for values in slices)


def test_align_batches_keeps_each_key_in_one_batch():
    batch_keys = [[1, 1, 2], [], [2, 2], [2, 3, 4], [4]]
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys
    ]
    aligned = [
        batch["key"].to_pylist()
        for batch in tasks.align_batches_by_key(batches, ["key"])
    ]
    assert aligned == [[1, 1], [2, 2, 2, 2, 3], [4, 4]]


def test_vectors_are_summed_over_all_tasks(spark):
    def count_ids(batches):
        ids = np.concatenate([batch["id"].to_numpy() for batch in batches])
        return {
            "counts": np.bincount(ids % 600, minlength=600),
            "rows": np.array([len(ids)]),
        }

    sums = tasks.sum_vectors(spark.range(1500, numPartitions=5), count_ids)
    assert sums["rows"].tolist() == [1500]
    assert sums["counts"].tolist() == [3] * 300 + [2] * 300
