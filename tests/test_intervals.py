"""Compare the interval operators with hand-computed cases and row-by-row reference implementations."""

import random
from itertools import combinations, groupby

import pytest

from careloom.operators import intervals
from tests.support import to_multiset, day, make_df, nulls_last

COLUMNS = "person_id row_id start_date end_date"


@pytest.fixture(scope="module")
def periods() -> list[tuple]:
    """Generate dense intervals: nested, reversed, open-ended, undated, duplicate and centuries long. Person 0 is a hot key."""
    rng = random.Random(1)
    rows = []
    for _ in range(1500):
        start = rng.randrange(40)
        end = start + rng.choice([0, 0, 0, 1, 2, 5, 70, -1, -3, -3, -9])
        edge_cases = [
            (start, None),
            (None, end),
            (None, None),
            (-44000, end),
            (start, 29000),
        ]
        dates = rng.choice([(start, end)] * 14 + edge_cases)
        person = 0 if rng.random() < 0.2 else rng.randrange(300)
        rows += [(person, rng.randrange(5000), *map(day, dates))] * rng.choice(
            [1, 1, 1, 1, 1, 2, 3]
        )
    return sorted(rows, key=lambda row: nulls_last((row[0], row[2], row[3], row[1])))


def group_by_person(rows):
    return [
        (person, list(group)) for person, group in groupby(rows, key=lambda row: row[0])
    ]


def intervals_overlap(first, second):
    return (
        None not in first + second and first[2] <= second[3] and second[2] <= first[3]
    )


def run_interval_merge(spark, spans, **options):
    df = make_df(
        spark,
        "person_id start_date end_date",
        [(1, day(start), day(end)) for start, end in spans],
    )
    merged = intervals.collapse_intervals(
        df, ["person_id"], "start_date", "end_date", 30, count="members", **options
    )
    return to_multiset(merged.drop("person_id"))


def test_intervals_merge_when_gap_equals_limit(spark):
    assert run_interval_merge(spark, [(1, 2), (32, 32), (63, 63)]) == to_multiset(
        [(day(1), day(32), 2), (day(63), day(63), 1)]
    )


def test_nested_interval_splits_island_unless_running_max_is_enabled(spark):
    spans = [(1, 365), (5, 6), (60, 61)]
    assert run_interval_merge(spark, spans) == to_multiset(
        [(day(1), day(365), 2), (day(60), day(61), 1)]
    )
    assert run_interval_merge(spark, spans, running_max=True) == to_multiset(
        [(day(1), day(365), 3)]
    )


@pytest.mark.parametrize("gap_days", [0, 1, 4])
def test_collapse_intervals_matches_row_by_row_reference(spark, periods, gap_days):
    islands = []
    for _, rows in group_by_person(periods):
        previous_end = None
        for row in rows:
            if previous_end is None or (
                row[2] and (row[2] - previous_end).days > gap_days
            ):
                islands.append([])
            islands[-1].append(row)
            previous_end = row[3]
    expected = []
    for persons, ids, starts, ends in (zip(*island) for island in islands):
        min_start = min(filter(None, starts), default=None)
        max_end = max(filter(None, ends), default=None)
        expected.append((persons[0], min_start, max_end, min(ids), len(ids)))
    actual = intervals.collapse_intervals(
        make_df(spark, COLUMNS, periods).repartition(5),
        ["person_id"],
        "start_date",
        "end_date",
        gap_days,
        count="members",
        measures={"row_id": "min"},
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_assign_spans_uses_running_max_end_date(spark):
    spans = [(1, 50), (5, 6), (51, 52), (54, 54), (54, 60), (70, 70)]
    df = make_df(
        spark,
        "person_id start_date end_date",
        [(1, day(start), day(end)) for start, end in spans],
    )
    labelled = intervals.assign_spans(
        df, ["person_id"], "start_date", "end_date", gap_days=1
    )
    expected = [(1, None)] * 3 + [(2, day(52))] * 2 + [(3, day(60))]
    assert to_multiset(
        labelled.select("span_number", "previous_span_end")
    ) == to_multiset(expected)


def test_best_covering_interval_matches_brute_force(spark, periods):
    candidates = [
        (person, row_id % 2 + 1, start, end, row_id)
        for person, row_id, start, end in periods
    ]
    points = [
        (person, day(day_number))
        for person in range(80)
        for day_number in (*range(-2, 50), 5, 400, None)
    ]
    expected = []
    for person, point in set(points):
        covering = [
            row
            for row in candidates
            if row[0] == person
            and point
            and row[2]
            and row[3]
            and row[2] <= point <= row[3]
        ]
        if covering:
            expected.append(
                (person, point, min(covering)[1], min(covering)[4], len(covering))
            )
    actual = intervals.find_best_covering_interval(
        make_df(spark, "person_id event_date", points),
        make_df(
            spark,
            "person_id rank:int first_day:date last_day:date value:bigint",
            candidates,
        ),
        ["person_id"],
        "event_date",
        ranks=2,
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_overlapping_pairs_match_brute_force(spark, periods):
    expected = [
        (person, first[1], second[1], *first[2:], *second[2:])
        for person, rows in group_by_person(periods)
        for first, second in combinations(sorted(rows, key=nulls_last), 2)
        if first[1] < second[1] and intervals_overlap(first, second)
    ]
    actual = intervals.find_overlapping_pairs(
        make_df(spark, COLUMNS, periods), *COLUMNS.split()
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_duplicate_intervals_are_not_paired_with_each_other(spark):
    duplicates = spark.range(1_000_000).selectExpr(
        "1L", "IF(id = 0, 1L, 2L)", "DATE'2021-01-01'", "DATE'2021-01-02'"
    )
    assert (
        intervals.find_overlapping_pairs(
            duplicates.toDF(*COLUMNS.split()), *COLUMNS.split()
        ).count()
        == 999_999
    )


def test_overlap_flags_match_brute_force(spark, periods):
    expected = [
        (person, any(intervals_overlap(*pair) for pair in combinations(rows, 2)))
        for person, rows in group_by_person(periods)
    ]
    actual = intervals.flag_overlaps(
        make_df(spark, COLUMNS, periods), "person_id", "start_date", "end_date"
    )
    assert {flag for _, flag in expected} == {True, False}
    assert to_multiset(actual) == to_multiset(expected)
