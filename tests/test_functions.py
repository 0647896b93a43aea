"""Tests for lenient type parsing and SQL literals. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careloom.functions import parsing
from careloom.functions.sql import literal, is_in, recode
from tests.support import make_df

NUMBERS = {" 7.2 ": 7.2, "+3": 3.0, ".5": 0.5, "5.": 5.0, "-1.2e2": -120.0}
INVALID_NUMBERS = [
    "<5.0",
    "98.6F",
    "1d",
    "1,500",
    "NaN",
    "Infinity",
    "1e999",
    "",
    ".",
    "7\n",
    "\t7",
    "٣",
    None,
]
DATES = {"2020-02-29": date(2020, 2, 29), " 1900-01-01 ": date(1900, 1, 1)}
INVALID_DATES = [
    "1987",
    "19660412",
    "1990-02-30",
    "2020-2-9",
    "0000-01-01",
    "2020-01-01T10:00",
    None,
]
INTEGERS = {" -17 ": -17, "+007": 7}
INVALID_INTEGERS = ["17.0", "1e3", "9" * 20, "", None]
TIMES = {
    "2018-11-04T00:30:00Z": datetime(2018, 11, 4, 0, 30),
    "2008-01-22T15:46:39+05:00": datetime(2008, 1, 22, 15, 46, 39),
    "2024-12-04 01:02:03.004": datetime(2024, 12, 4, 1, 2, 3, 4000),
    "1998-02-02": datetime(1998, 2, 2),
}
INVALID_TIMES = ["2020", "10:30:00", "2020-01-01T25:00:00", None]


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (parsing.as_number, NUMBERS, INVALID_NUMBERS),
        (parsing.as_date, DATES, INVALID_DATES),
        (parsing.as_integer, INTEGERS, INVALID_INTEGERS),
        (parsing.as_timestamp, TIMES, INVALID_TIMES),
    ],
)
def test_malformed_text_parses_to_null(spark, parse, readable, unreadable):
    expected = readable | dict.fromkeys(unreadable)
    df = make_df(spark, "text", [(text,) for text in expected])
    assert dict(df.selectExpr("text", parse("text")).collect()) == expected


def test_as_type_parses_dates_without_dashes(spark):
    df = make_df(spark, "text", [("20241204",), ("2024-12-04",), ("20241304",)])
    parsed = [
        row[0] for row in df.selectExpr(parsing.as_type("text", "date")).collect()
    ]
    assert parsed == [date(2024, 12, 4), date(2024, 12, 4), None]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text()
        | st.integers(-(2**63), 2**63 - 1)
        | st.floats(allow_nan=False)
        | st.dates(),
        min_size=10,
    )
)
def test_literals_round_trip_through_sql(spark, values):
    values = [
        *values,
        "it's \\ ${spark.app.name}",
        True,
        None,
        datetime(2020, 1, 2, 3, 4, 5, 6),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_recode_uses_default_and_is_in_accepts_empty_list(spark):
    codes = make_df(spark, "code", [("M",), ("x",), (None,)])
    rows = codes.selectExpr(recode("code", {"M": 1}, 0), is_in("code", [])).collect()
    assert list(map(tuple, rows)) == [(1, False), (0, False), (0, False)]
