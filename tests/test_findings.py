"""Compare the violation listings for each rule type with hand-computed counts and rows."""

import pytest

from careloom.plans import listings
from careloom.sources.delimited import write_csv
from tests.support import to_multiset
from tests.test_checks import CASES, model

__all__ = ["model"]

pytestmark = pytest.mark.filterwarnings("ignore::FutureWarning")

FINDING_COLUMNS = ("row_id", "person_id", "bad_text", "string(bad_number)", "bad_time")


def first_violated_rule_id(check: str, table: str | None = None) -> int:
    """Return the index of the check's first case with violations, optionally restricted to one table."""
    matches = (
        case[0] == check and table in (None, case[1]) and case[4][0] > 0
        for case in CASES
    )
    return list(matches).index(True)


def test_era_completeness_lists_persons_with_mapped_conditions_but_no_era(spark, model):
    assert to_multiset(listings.check_era_completeness(spark, model)) == to_multiset(
        [(2, 3, 3)]
    )
