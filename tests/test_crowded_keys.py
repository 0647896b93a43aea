"""Skew handling tests on synthetic data: regular keys need fewer shuffles than hot keys, with equivalent results."""

import random

import pytest

from careloom.model import visits
from careloom.operators import joins
from careloom.operators.intervals import with_best_covering_interval
from careloom.operators.numbering import with_lag
from tests.support import NO_BROADCASTS, to_multiset, day, make_df, measured, settings


@pytest.mark.parametrize("crowd_rows", [20_000, 1000])
def test_best_covering_interval_matches_brute_force(spark, monkeypatch, crowd_rows):
    monkeypatch.setattr(joins, "_CROWD_ROWS", crowd_rows)
    rng = random.Random(1)
    keys = [None, 1, 2, 3]
    dates = [day(number) for number in (None, *range(1, 60))]
    intervals = [
        (rng.choice(keys), rng.choice([1, 2]), *rng.choices(dates, k=2), n)
        for n in range(60)
    ]
    intervals += intervals[:5]
    points = [
        (key, point_date) for key in [*keys, 4, *[1] * 60] for point_date in dates
    ]

    def find_best_interval(key, point_date):
        candidates = (
            interval
            for interval in intervals
            if None not in (key, point_date, *interval)
        )
        covering = [
            row[1:]
            for row in candidates
            if row[0] == key and row[2] <= point_date <= row[3]
        ]
        return (
            (min(covering)[0], min(covering)[-1], len(covering))
            if covering
            else (None, None, None)
        )

    points_df = make_df(spark, "person_id asked_date", points)
    intervals_df = make_df(
        spark, "person_id rank:int first_day:date last_day:date value:int", intervals
    )
    hot_key_df = points_df.filter(
        joins.build_hot_key_predicate(points_df, ["person_id"])
    )
    assert {row.person_id for row in hot_key_df.collect()} == (
        {1} if crowd_rows < len(points) else set()
    )
    result_df = with_best_covering_interval(
        points_df, intervals_df, ["person_id"], "asked_date", ranks=2
    )
    assert to_multiset(result_df) == to_multiset(
        (*point, *find_best_interval(*point)) for point in points
    )


def test_link_encounters_shuffles_unskewed_inputs_once(spark, tmp_path):
    base_df = spark.range(2000).selectExpr(
        "id", "string(id) AS patient_id", "'wellness' AS encounter_class"
    )
    encounters_df = base_df.selectExpr("*", "DATE'2021-01-01' AS start_date")
    visits_df = encounters_df.selectExpr(
        "*",
        "id AS visit_occurrence_id",
        "start_date AS visit_start_date",
        "start_date AS visit_end_date",
    )
    with settings(spark, NO_BROADCASTS), measured(spark, tmp_path / "log") as metrics:
        links = to_multiset(
            visits.link_encounters(encounters_df, visits_df).select(
                "id", "visit_occurrence_id"
            )
        )
    assert links == to_multiset((n, n) for n in range(2000))
    assert metrics.rows_shuffled < 2.1 * 2000


def test_with_lag_shuffles_only_hot_keys_twice(spark, tmp_path):
    df = spark.range(1000).selectExpr("id DIV 100 AS person_id", "id")
    lagged_df = with_lag(
        df,
        ["person_id"],
        ["id"],
        "id",
        "before",
        stretch="id DIV 7",
        crowded="person_id = 3",
    )
    with measured(spark, tmp_path / "log") as metrics:
        assert to_multiset(lagged_df) == to_multiset(
            (n // 100, n, n - 1 if n % 100 else None) for n in range(1000)
        )
    assert metrics.rows_shuffled == 1100
