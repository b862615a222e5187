"""Decontamination tests using synthetic benchmark items and deliberately corrupted copies."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from munipanel.llm import decontamination as leaks
from tests.compare import assert_rows_equal
from tests.llm.texts import EDGE_CASE_TEXTS, with_ids, prose

BENCHMARK_SCHEMA = "item_id long, text string"
BENCHMARK_ITEMS = [prose(seed, 20, "bb").strip() for seed in range(4)]


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, n_edits, rng, alphabet="ab"):
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        new_char = rng.choice(alphabet)
        text = (
            text[:pos]
            + rng.choice([new_char, "", new_char + text[pos]])
            + text[pos + 1 :]
        )
    return text


@given(st.text("abé", max_size=70), st.text("abé", max_size=90))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert leaks.substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize(
    "alphabet, rate", [("ab", 0.1), ("abcdef", 0.1), ("abc", 0), ("abcd", 0.3)]
)
def test_matcher_finds_same_matches_as_brute_force(alphabet, rate):
    rng = random.Random(alphabet)

    def make_random_text(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    items = with_ids(make_random_text(20, 55) for _ in range(3))
    matcher, n_matched = leaks.Matcher(items, rate), 0
    for _ in range(300):
        _, item = rng.choice(items)
        n_edits = max(int(len(item) * rate) + rng.randint(-1, 3), 0)
        text = (
            make_random_text(0, 6)
            + apply_random_edits(item, n_edits, rng, alphabet)
            + make_random_text(0, 6)
        )
        distances = [
            (item_id, reference_edit_distance(item, text), len(item) * rate)
            for item_id, item in items
        ]
        expected = [
            (item_id, distance)
            for item_id, distance, max_edits in distances
            if distance <= max_edits
        ]
        assert sorted(matcher.matches(text)) == expected
        n_matched += bool(expected)
    assert 100 < n_matched < 300


@pytest.fixture(scope="module")
def benchmark(frame, with_clashes):
    edge_case_items = [
        (7, None),
        (8, ""),
        (9, "one"),
        (10, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
    ]
    return with_clashes(
        frame(
            [
                *with_ids(BENCHMARK_ITEMS[:3]),
                (None, BENCHMARK_ITEMS[3]),
                *edge_case_items,
            ],
            BENCHMARK_SCHEMA,
        )
    )


CLEAN_DOCS = [
    *with_ids(EDGE_CASE_TEXTS, 20),
    (1, prose(50, 200, "bb")),
    (1, prose(1)),
    (2, BENCHMARK_ITEMS[1][:70]),
]
CONTAMINATED_DOCS = [
    (3, prose(3, 20_000) + BENCHMARK_ITEMS[0]),
    (4, BENCHMARK_ITEMS[1].upper().replace(" ", "\n\t") + prose(4)),
    (
        5,
        prose(5)
        + BENCHMARK_ITEMS[2][:30]
        + "###"
        + BENCHMARK_ITEMS[2][30:]
        + " and "
        + BENCHMARK_ITEMS[1][1:],
    ),
    (None, BENCHMARK_ITEMS[3]),
]


@pytest.mark.parametrize("block_bytes", [leaks.BLOCK_BYTES, 300])
def test_contaminated_documents_are_flagged_and_dropped(
    documents, benchmark, monkeypatch, block_bytes
):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", block_bytes)
    docs = documents(CLEAN_DOCS + CONTAMINATED_DOCS)
    expected_flagged = [
        (3, True, 1, 0, 0),
        (4, True, 1, 1, 0),
        (5, True, 2, 1, 1),
        (None, True, 1, None, 0),
    ]
    expected_clean = [(doc_id, False, 0, None, None) for doc_id, _ in CLEAN_DOCS]
    assert_rows_equal(
        leaks.score_contamination(docs, benchmark), expected_flagged + expected_clean
    )
    assert_rows_equal(leaks.keep_uncontaminated(docs, benchmark), documents(CLEAN_DOCS))


def test_empty_inputs(documents, frame, benchmark):
    assert leaks.score_contamination(documents([]), benchmark).isEmpty()
    assert leaks.keep_uncontaminated(
        documents(CONTAMINATED_DOCS), frame([], BENCHMARK_SCHEMA)
    ).count() == len(CONTAMINATED_DOCS)
