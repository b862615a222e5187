"""Test beneficiary tracking across year boundaries, gaps and migrations using synthetic payments."""

from datetime import date

import pytest

from munipanel.plans import beneficiaries
from munipanel.plans.payments import VALID_TYPES
from munipanel.sources.schemas import to_ddl
from tests.compare import assert_rows_equal


@pytest.fixture(scope="module")
def payments(frame):
    rows = [
        ("A", 2020, 11, "ana", 1.0),
        ("A", 2020, 12, "ana", None),
        ("A", 2021, 1, "ana", 2.0),
        ("B", 2021, 1, "ana", 4.0),  # paid in two municipalities in the same month
        ("B", 2021, 3, "ana", None),  # after a one-month gap
        ("A", 2020, 12, "rui", 8.0),
        ("A", 2022, 1, "rui", 16.0),  # December to January, but with a one-year gap
    ]
    return frame([("bpc", *row) for row in rows], to_ddl(VALID_TYPES))


def test_benefit_spells_span_year_boundaries_and_split_on_gaps(payments):
    assert_rows_equal(
        beneficiaries.compute_benefit_spells(payments),
        [
            ("ana", date(2020, 11, 1), date(2021, 1, 1), 3, 7),
            ("ana", date(2021, 3, 1), date(2021, 3, 1), 1, None),
            ("rui", date(2020, 12, 1), date(2020, 12, 1), 1, 8),
            ("rui", date(2022, 1, 1), date(2022, 1, 1), 1, 16),
        ],
    )


def test_caseload_splits_into_retained_new_and_returning_beneficiaries(payments):
    assert_rows_equal(
        beneficiaries.count_entries_and_exits(payments).filter("id_municipio = 'A'"),
        [
            ("A", 2020, 11, 1, 0, 1, 0, 0),
            ("A", 2020, 12, 2, 1, 1, 0, 1),
            ("A", 2021, 1, 1, 1, 0, 0, 1),
            ("A", 2022, 1, 1, 0, 0, 1, 1),
        ],
    )


def test_same_month_in_two_municipalities_is_duplicate_not_migration(payments):
    assert_rows_equal(
        beneficiaries.find_duplicate_payments(payments),
        [("bpc", "ana", 2021, 1, 2, 2, 6, 4)],
    )
    assert_rows_equal(
        beneficiaries.compute_migration_flows(payments), [(2021, "A", "B", 1, 1)]
    )
    assert beneficiaries.compute_migration_flows(payments.filter("mes <> 3")).isEmpty()


def test_programme_transition_months_are_configurable(worked):
    december = date(2021, 12, 1)
    assert_rows_equal(
        beneficiaries.compute_programme_transition(worked, december, december),
        [
            ("c1", "saiu", 150, None),
            ("n1", "entrou", None, 200),
            ("c2", "entrou", None, None),
        ],
    )
