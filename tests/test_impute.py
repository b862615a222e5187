import math

import pytest

from munipanel.operators.impute import (
    approximate_medians,
    exact_medians,
    fill_nulls,
    fill_with_group_medians,
)
from tests.compare import assert_rows_equal

NAN, INF = math.nan, math.inf


@pytest.mark.parametrize("medians", [approximate_medians, exact_medians])
def test_fills_nulls_with_lower_median_and_preserves_types(frame, medians):
    rows = [
        (1, NAN, None),
        (2, 1.0, None),
        (3, 5.0, None),
        (4, None, None),
        (None, None, None),
    ]
    df = frame(rows, "n long, x double, nothing double")
    filled_df = fill_nulls(df, medians(df, df.columns))
    assert filled_df.dtypes == df.dtypes
    assert_rows_equal(filled_df, [*rows[:3], (4, 5.0, None), (2, 5.0, None)])


@pytest.mark.parametrize("medians", [approximate_medians, exact_medians])
def test_nan_sorts_above_infinity(frame, medians):
    rows = [(NAN, NAN, NAN, NAN), (1.0, INF, INF, 2.0), (NAN, 1.0, NAN, 1.0)]
    df = frame(rows, "a double, b double, c double, d double")
    assert_rows_equal([medians(df, df.columns).values()], [(NAN, INF, NAN, 2.0)])


def test_exact_median_preserves_large_integer_precision(frame):
    assert exact_medians(frame([(2**62 + 1,)], "n long"), ["n"]) == {"n": 2**62 + 1}


def test_all_null_group_falls_back_to_global_median(frame):
    rows = [("a", 1), ("a", None), ("b", 8), ("b", 9), ("b", 9), ("c", None)]
    df = frame([(*row, None) for row in rows], "g string, n long, nothing double")
    filled_df = fill_with_group_medians(df, ["n", "nothing"], ["g"], "fills")
    assert_rows_equal(
        filled_df.filter("fills > 0"), [("a", 1, None, 1), ("c", 8, None, 1)]
    )
