"""Compare approximate results with exact ones, and trained models with simple baselines on held-out persons."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from careloom.plans import profiles
from careloom.quality import learning
from tests.support import (
    to_multiset,
    connect_duckdb,
    day,
    make_df,
    sample_data_path,
    settings,
    write_tables,
)


@pytest.fixture(scope="module")
def large() -> str:
    return sample_data_path("sf0.1")


def test_person_counts_are_within_five_percent(spark, large):
    exact = connect_duckdb(large).sql("""
        SELECT measurement_concept_id, period, count(*), count(DISTINCT person_id)
        FROM cdm_measurement, unnest([coalesce(year(measurement_date)::VARCHAR, 'unknown'), 'all']) AS periods(period)
        WHERE measurement_concept_id IS NOT NULL
        GROUP BY ALL""").fetchall()
    actual = {
        row[:3]: row[3]
        for row in profiles.approx_concept_persons(spark, large).collect()
    }
    assert actual.keys() == {row[:3] for row in exact}
    assert all(abs(actual[row[:3]] - row[3]) <= max(2, 0.05 * row[3]) for row in exact)


def test_person_counts_skip_null_concepts_and_persons(spark, tmp_path):
    rows = [
        (0, 1, day(1)),
        (0, 1, day(1)),
        (0, 2, day(400)),
        (0, 1, None),
        (7, None, day(1)),
        (None, 1, day(1)),
    ]
    columns = ("measurement_concept_id", "person_id", "measurement_date")
    source = write_tables(
        tmp_path, cdm_measurement=(dict(zip(columns, row)) for row in rows)
    )
    unmapped = [
        (0, "2021", 2, 1),
        (0, "2022", 1, 1),
        (0, "unknown", 1, 1),
        (0, "all", 4, 2),
    ]
    assert to_multiset(profiles.approx_concept_persons(spark, source)) == to_multiset(
        [*unmapped, (7, "2021", 1, 0), (7, "all", 1, 0)]
    )


def test_quantiles_include_only_finite_numbers_with_a_code(spark, tmp_path):
    rows = [
        ("a", " kg", " 2 "),
        ("a", "kg", "2.0"),
        ("a", None, "1e1"),
        ("a", " ", "10"),
        (None, "kg", "3"),
    ]
    rows += [("a", "kg", text) for text in ("98.6F", "<5.0", "NaN", "1e999", None)]
    source = write_tables(
        tmp_path,
        observations=(dict(zip(("code", "units", "value_text"), row)) for row in rows),
    )
    expected = [("a", "kg", 2, *[2.0] * 7), ("a", "", 2, *[10.0] * 7)]
    assert to_multiset(profiles.approx_value_quantiles(spark, source)) == to_multiset(
        expected
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, large):
    exact = connect_duckdb(large).sql(r"""
        SELECT code, coalesce(trim(units, ' '), ''), list(number ORDER BY number)
        FROM (SELECT *, TRY_CAST(value_text AS DOUBLE) AS number FROM observations)
        WHERE code IS NOT NULL AND isfinite(number) AND regexp_full_match(value_text, '[-+0-9.eE ]+')
        GROUP BY ALL""").fetchall()
    actual = {
        row[:2]: row[2:]
        for row in profiles.approx_value_quantiles(spark, large).collect()
    }
    assert len(actual) == len(exact)
    for code, unit, values in exact:
        count, min_value, max_value, *estimates = actual[code, unit]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_sampled_rates_are_deterministic_and_close_to_exact_rates(spark, large):
    exact = connect_duckdb(large).sql("""
        SELECT count(*) AS total,
               count(*) FILTER (measurement_concept_id = 0) AS unmapped,
               count(*) FILTER (value_as_number IS NOT NULL AND coalesce(unit_concept_id, 0) = 0) AS missing_unit,
               count(person_id) FILTER (NOT EXISTS (FROM cdm_person WHERE person_id = m.person_id)) AS unknown_person,
               count(*) FILTER (EXISTS (
                   FROM cdm_visit_occurrence WHERE visit_occurrence_id = m.visit_occurrence_id
                   AND (measurement_date < visit_start_date - 7 OR measurement_date > visit_end_date + 7)
               )) AS outside_visit
        FROM cdm_measurement AS m""")
    counts = dict(zip(exact.columns, exact.fetchall()[0]))
    total = counts.pop("total")
    actual = profiles.estimate_violation_rates(spark, large).collect()
    assert actual == profiles.estimate_violation_rates(spark, large).collect()
    assert [row.fault for row in actual] == list(counts)
    for violation, total_rows, sample_size, estimated_rate in actual:
        exact_rate = counts[violation] / total
        assert total_rows == total and abs(sample_size - total / 10) <= 1.5 * math.sqrt(
            total
        )
        assert abs(estimated_rate - exact_rate) <= 5 * math.sqrt(
            exact_rate * (1 - exact_rate) / sample_size
        )


def test_full_sample_counts_each_violation_once_despite_duplicate_parent_rows(
    spark, tmp_path
):
    visit = {"visit_occurrence_id": 1, "visit_start_date": day(20)}
    source = write_tables(
        tmp_path,
        cdm_person=[{"person_id": 1}, {"person_id": 1}, {}],
        cdm_visit_occurrence=[visit, visit, {**visit, "visit_start_date": None}],
        cdm_measurement=[
            {
                "person_id": 1,
                "visit_occurrence_id": 1,
                "measurement_date": day(12),
                "measurement_concept_id": 0,
            },
            {
                "person_id": 2,
                "visit_occurrence_id": 1,
                "measurement_date": day(13),
                "value_as_number": 1.0,
            },
            {"value_as_number": float("nan"), "unit_concept_id": 0},
            {},
        ],
    )
    expected_rates = {
        "unmapped": 0.25,
        "missing_unit": 0.5,
        "unknown_person": 0.25,
        "outside_visit": 0.25,
    }
    full_sample_rates = profiles.estimate_violation_rates(spark, source, fraction=1.0)
    assert to_multiset(full_sample_rates) == to_multiset(
        (violation, 4, 4, rate) for violation, rate in expected_rates.items()
    )
    empty_sample_rates = profiles.estimate_violation_rates(spark, source, fraction=0.0)
    assert to_multiset(empty_sample_rates) == to_multiset(
        (violation, 4, 0, None) for violation in expected_rates
    )


def test_unit_prediction_is_as_accurate_as_nearest_neighbor_baseline(spark, large):
    labelled = connect_duckdb(large).sql("""
        SELECT coalesce(person_id % 5 = 0, false), measurement_concept_id, value_as_number, unit_concept_id
        FROM cdm_measurement
        WHERE measurement_concept_id != 0 AND unit_concept_id != 0 AND isfinite(value_as_number)
        ORDER BY ALL""").fetchall()
    training, baseline_correct = defaultdict(dict), []
    for is_held_out, concept_id, value, unit in labelled:
        if not is_held_out:
            training[concept_id].setdefault(value, unit)
        else:
            nearest = min(
                (
                    (abs(train_value - value), label)
                    for train_value, label in training[concept_id].items()
                ),
                default=(0, None),
            )
            baseline_correct.append(nearest[1] == unit)
    predictions = profiles.predict_missing_units(spark, large).collect()
    model_correct = [
        row.predicted_unit_concept_id == row.unit_concept_id
        for row in predictions
        if row.role == "held_out"
    ]
    assert len(model_correct) == len(baseline_correct) > 1000
    assert (
        sum(model_correct) / len(model_correct)
        >= sum(baseline_correct) / len(model_correct) - 0.01
    )
    units = {
        concept_id: set(unit_by_value.values())
        for concept_id, unit_by_value in training.items()
    }
    assert all(
        row.predicted_unit_concept_id
        in (units.get(row.measurement_concept_id) or {None})
        for row in predictions
    )


def test_unit_prediction_handles_extreme_values_and_never_trains_on_held_out_rows(
    spark,
):
    rows = [
        (1, 1, 7, -5.0, 30),
        (2, None, 7, 5.0, 31),
        (3, 1, 7, 5000.0, 32),
        (4, 5, 7, 4.0, 99),
        (5, 1, 7, -1e300, 0),
        (6, 1, 7, 1e300, None),
        (7, 1, 7, float("inf"), None),
        (8, 5, 8, 0.0, 30),
    ]
    columns = "measurement_id person_id measurement_concept_id value_as_number:double unit_concept_id"
    predictions = learning.predict_units(make_df(spark, columns, rows))
    assert to_multiset(
        predictions.select("measurement_id", "role", "predicted_unit_concept_id")
    ) == to_multiset(
        [
            (4, "held_out", 31),
            (5, "missing", 30),
            (6, "missing", 32),
            (8, "held_out", None),
        ]
    )


def test_unit_prediction_separates_closely_spaced_values(spark):
    measurements = spark.range(10_000).selectExpr(
        "id AS measurement_id",
        "IF(id BETWEEN 500 AND 4000, 0, id) AS person_id",
        "7L AS measurement_concept_id",
        "1001 + id / 2500 AS value_as_number",
        "IF(id <= 5002, 30L, 31L) AS unit_concept_id",
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        match_counts = to_multiset(
            learning.predict_units(measurements).selectExpr(
                "predicted_unit_concept_id = unit_concept_id"
            )
        )
    assert match_counts.keys() == {(True,)} and match_counts.total() > 4000


def area_under_curve(scores: dict[int, float], genders: dict[int, int]) -> float:
    positives, negatives = (
        [scores[person] for person in genders if genders[person] == gender]
        for gender in (8532, 8507)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def test_gender_scores_match_log_odds_baseline_auc_on_held_out_persons(spark, large):
    persons = connect_duckdb(large).sql("""
        SELECT person_id, list(DISTINCT gender_concept_id),
               coalesce(list(DISTINCT condition_concept_id) FILTER (condition_concept_id != 0), [])
        FROM cdm_person LEFT JOIN cdm_condition_occurrence USING (person_id)
        WHERE person_id IS NOT NULL
        GROUP BY ALL""").fetchall()
    features = {person: frozenset(concepts) for person, _, concepts in persons}
    labels = {
        person: genders[0]
        for person, genders, _ in persons
        if genders in ([8507], [8532])
    }
    held_out = {person: gender for person, gender in labels.items() if person % 5 == 0}
    train_counts = to_multiset(
        (concept, labels[person])
        for person in labels.keys() - held_out.keys()
        for concept in features[person]
    )
    log_odds = {
        person: sum(
            math.log(
                (train_counts[concept, 8532] + 1) / (train_counts[concept, 8507] + 1)
            )
            for concept in sorted(concepts)
        )
        for person, concepts in features.items()
    }

    scored = profiles.score_gender_plausibility(spark, large).collect()
    roles = (
        dict.fromkeys(features, "unlabelled")
        | dict.fromkeys(labels, "train")
        | dict.fromkeys(held_out, "held_out")
    )
    expected = (
        (person, roles[person], labels.get(person), len(concepts))
        for person, concepts in features.items()
    )
    assert to_multiset(row[:4] for row in scored) == to_multiset(expected)
    scores = {row.person_id: row.female_score for row in scored}
    assert all(0 <= score <= 1 for score in scores.values())
    assert len({(features[person], score) for person, score in scores.items()}) == len(
        set(features.values())
    )
    assert (
        area_under_curve(scores, held_out)
        >= area_under_curve(log_odds, held_out) - 0.01
    )


def test_gender_model_fits_only_training_persons_with_consistent_labels(spark):
    genders = [
        (1, 8532),
        (1, 8532),
        (2, 8507),
        (2, None),
        (3, 8507),
        (3, 8532),
        (5, 8507),
        (6, 8507),
        (None, 8507),
    ]
    conditions = [
        (1, 70),
        (1, 70),
        (2, 70),
        (3, 70),
        (5, 70),
        (5, 71),
        (6, 0),
        (6, None),
        (None, 70),
        (99, 70),
    ]
    scored = learning.score_genders(
        make_df(spark, "person_id gender_concept_id", genders),
        make_df(spark, "person_id condition_concept_id", conditions),
    )
    expected_score = pytest.approx(2 / 3, abs=1e-6)
    assert list(map(tuple, sorted(scored.collect()))) == [
        (1, "train", 8532, 1, expected_score),
        (2, "unlabelled", None, 1, expected_score),
        (3, "unlabelled", None, 1, expected_score),
        (5, "held_out", 8507, 2, expected_score),
        (6, "train", 8507, 0, 0.5),
    ]
