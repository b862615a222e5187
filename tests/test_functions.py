import math
import sys
from datetime import date

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from munipanel.functions import month_sets
from munipanel.functions.numbers import (
    as_double,
    as_integer,
    is_finite,
    round_two_decimals,
)
from munipanel.functions.periods import (
    MonthRange,
    add_months,
    lookback_range,
    month_number,
    date_to_month_number,
    month_start,
    month_number_to_date,
)
from munipanel.functions.text import (
    WHITE_SPACE,
    is_blank,
    is_one_repeated_character,
    trim_to_null,
)
from tests.compare import assert_rows_equal, collect_rows


def test_whitespace_matches_unicode_definition():
    # Python also treats the four ASCII information separators as whitespace; Unicode doesn't.
    python_whitespace = {
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    }
    assert set(WHITE_SPACE) == python_whitespace - set("\x1c\x1d\x1e\x1f")


def test_trim_to_null_and_is_blank_match_python_strip(frame):
    affixes = [*WHITE_SPACE, "", "!", "~", "\x7f", "\x1f", "é", "à", "\u200b", "😀"]
    texts = [
        prefix + middle + suffix
        for prefix in affixes
        for middle in ("", "a b")
        for suffix in affixes
    ]
    df = frame([(text,) for text in texts], "text string")
    text_col = F.col("text")
    cases = [(text, text.strip(WHITE_SPACE)) for text in texts]
    assert_rows_equal(
        df.select(text_col, trim_to_null(text_col), is_blank(text_col)),
        [(text, trimmed or None, not trimmed) for text, trimmed in cases],
    )


def test_detects_repeated_character_placeholders(frame):
    cases = [
        ("000", True),
        ("9", True),
        ("éé", True),
        ("001", False),
        ("000.000", False),
    ]
    df = frame([case[:1] for case in cases], "text string")
    assert_rows_equal(
        df.select("text", is_one_repeated_character(F.col("text"))), cases
    )


def test_parses_numeric_strings(frame):
    cases = [
        ("07", 7, 7.0),
        (" 2021 ", 2021, 2021.0),
        ("+5", 5, 5.0),
        ("1.5E+09", None, 1.5e9),
        (str(2**63), None, 2.0**63),
        *(
            (invalid, None, None)
            for invalid in ["n/a", "-", "1,5", "", " ", "...", None]
        ),
    ]
    df = frame([case[:1] for case in cases], "text string")
    parsed_df = df.select(
        "text", as_integer("text").alias("long"), as_double("text").alias("double")
    )
    assert_rows_equal(parsed_df, cases)


def test_finite_values(frame):
    cases = [
        (1.0, True),
        (math.nan, False),
        (math.inf, False),
        (-math.inf, False),
        (None, None),
    ]
    df = frame([case[:1] for case in cases], "x double")
    assert_rows_equal(df.select("x", is_finite(F.col("x"))), cases)


def test_round_two_decimals_rounds_half_to_even(frame):
    df = frame([(3.125,), (3.375,), (100 / 3,)], "x double")
    assert collect_rows(df.select(round_two_decimals(F.col("x")))) == [
        (3.12,),
        (3.38,),
        (33.33,),
    ]


def test_only_valid_periods_convert_to_dates(frame):
    cases = [(1, 1, date.min), (9999, 12, date(9999, 12, 1))]
    cases += [
        (*invalid, None)
        for invalid in [(0, 1), (10000, 1), (2**62, 1), (2020, 13), (None, 1)]
    ]
    df = frame([case[:2] for case in cases], "y long, m long")
    year, month = F.col("y"), F.col("m")
    assert_rows_equal(df.select("*", month_start(year, month)), cases)
    assert_rows_equal(
        df.select("*", month_number_to_date(month_number(year, month))), cases
    )


@pytest.mark.parametrize(
    "span",
    [
        MonthRange(),
        MonthRange(months=(12,)),
        MonthRange(date(2021, 11, 15)),
        MonthRange(date(2021, 12, 2), date(2022, 3, 31)),
        MonthRange(date(2022, 3, 1), date(2022, 3, 1)),
        MonthRange(date(2021, 6, 1), date(2023, 5, 1), (6, 12)),
    ],
)
def test_month_range_filters_by_month_start_date(frame, span):
    months = [(year, month) for year in range(2020, 2025) for month in range(14)]
    filtered_df = frame(months, "y long, m long").filter(
        span.contains(F.col("y"), F.col("m"))
    )
    month_starts = [
        date(year, month, 1) for year, month in months if month in span.months
    ]
    assert_rows_equal(
        filtered_df,
        [
            (day.year, day.month)
            for day in month_starts
            if span.first <= day <= span.last
        ],
    )


def test_lookback_preserves_day_or_clamps_to_month_end():
    assert lookback_range(date(2025, 1, 15), 2).first == date(2024, 11, 15)
    assert lookback_range(date(2024, 4, 30), 2).first == date(2024, 2, 29)
    with pytest.raises(ValueError, match="negative"):
        lookback_range(date(2025, 1, 15), -1)


@given(st.dates(date(100, 1, 1), date(9000, 1, 1)), st.integers(-1000, 1000))
def test_add_months_shifts_by_calendar_months(day, months):
    shifted = add_months(day, months)
    assert date_to_month_number(shifted) - date_to_month_number(day) == months
    assert shifted.day == day.day or 28 <= shifted.day < day.day


def test_consecutive_month_runs_for_every_bitmask(spark):
    mask_col = F.col("id").cast("int")
    runs_df = month_sets.explode_months(
        spark.range(1, 4096), month_sets.run_starts(mask_col)
    ).select(
        "id",
        month_sets.first_month(mask_col),
        "mes",
        month_sets.run_length(mask_col, F.col("mes")),
    )
    expected = []
    for mask in range(1, 4096):
        months = {month for month in range(1, 13) if mask >> (month - 1) & 1}
        for start in (month for month in months if month - 1 not in months):
            end = min(set(range(start, 14)) - months)
            expected.append((mask, min(months), start, end - start))
    assert_rows_equal(runs_df, expected)
