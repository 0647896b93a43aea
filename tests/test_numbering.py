"""Tests for global row numbering, lag and quantiles across multiple partitions."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from careloom.operators.numbering import (
    BLOCK_ID_EXPR,
    assign_ids,
    number_within_groups,
    sort_into_blocks,
    with_lag,
)
from careloom.operators.quantiles import histogram_with_quantiles
from tests.support import to_multiset, make_df, nulls_last, settings


@pytest.fixture(autouse=True)
def many_blocks(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.mark.parametrize("partitions", [1, 7])
def test_assign_ids_follows_sort_order_regardless_of_partitioning(spark, partitions):
    rng = random.Random(partitions)
    texts = ["a", "B", " a", "é", "", "�", "🙂", None]
    rows = [(rng.choice(texts), rng.choice([None, *range(30)])) for _ in range(500)]
    numbered_df = assign_ids(
        make_df(spark, "text size:int", rows).repartition(partitions),
        ["text", "size"],
        "id",
    )
    assert to_multiset(numbered_df) == to_multiset(
        (row_number, *row)
        for row_number, row in enumerate(sorted(rows, key=nulls_last), 1)
    )


def test_assign_ids_handles_empty_input(spark):
    numbered_df = assign_ids(make_df(spark, "text", []), ["text"], "id")
    assert numbered_df.dtypes == [("id", "bigint"), ("text", "string")]
    assert numbered_df.isEmpty()


def test_duplicate_rows_are_distributed_across_blocks(spark):
    duplicates_df = spark.range(8000, numPartitions=16).selectExpr("'same' AS text")
    block_sizes = Counter(
        row[0]
        for row in sort_into_blocks(duplicates_df, ["text"])
        .selectExpr(BLOCK_ID_EXPR)
        .collect()
    )
    assert max(block_sizes.values()) <= 2000
    assert sorted(
        row.id for row in assign_ids(duplicates_df, ["text"], "id").collect()
    ) == list(range(1, 8001))


def test_row_numbers_start_at_one_in_each_group(spark):
    rows = [("hot", size) for size in range(200)] + [
        ("cold", 5),
        ("warm", 1),
        ("warm", 2),
    ]
    numbered_df = number_within_groups(
        make_df(spark, "name size:int", rows), ["name"], ["-size"], "place"
    )
    expected_hot_rows = [("hot", size, 200 - size) for size in range(200)]
    assert to_multiset(numbered_df) == to_multiset(
        [*expected_hot_rows, ("cold", 5, 1), ("warm", 1, 2), ("warm", 2, 1)]
    )


def test_with_lag_handles_bucket_boundaries_and_ties(spark):
    rng = random.Random(3)
    rows = sorted((rng.choice("aab"), rng.randrange(120)) for _ in range(300))
    steps_df = make_df(spark, "name step:int", rows)
    lagged_df = with_lag(
        steps_df, ["name"], ["step"], "step", "before", stretch="step DIV 7"
    )
    expected = [
        (*row, prev_row[1] if prev_row[0] == row[0] else None)
        for prev_row, row in zip([(None, None), *rows], rows)
    ]
    assert to_multiset(lagged_df) == to_multiset(expected)


def test_quantiles_are_exact(spark):
    rng = random.Random(4)
    rows = (
        [("hot", rng.random()) for _ in range(1500)]
        + [("flat", 2.0)] * 9
        + [("single", -1.0)]
    )
    rows += [
        (f"group {size}", float(rng.randrange(5)))
        for size in range(1, 25)
        for _ in range(size)
    ]
    quantiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4), "top": Fraction(1)}
    groups = defaultdict(list)
    for name, value in sorted(rows):
        groups[name].append(value)
    expected = [
        (
            name,
            len(values),
            *(values[math.ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for name, values in groups.items()
    ]
    histogram_df = histogram_with_quantiles(
        make_df(spark, "name value:double", rows), ["name"], "value", quantiles
    )
    assert to_multiset(
        histogram_df.select("name", "value_count", *quantiles).distinct()
    ) == to_multiset(expected)
