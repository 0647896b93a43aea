"""Tests that packing IDs into binary is lossless. All IDs are synthetic."""

import uuid

from careloom.operators.packing import pack_ids, unpack_ids
from tests.support import to_multiset, make_df

SAMPLE_UUID = "97d52850-cff9-7b57-afdf-1accc97331b8"


def test_packed_ids_round_trip_without_collisions(spark):
    hex_digits = "0123456789abcdef"
    uuid_like_ids = [
        SAMPLE_UUID.upper(),
        SAMPLE_UUID.replace("-", ""),
        SAMPLE_UUID + "\n",
        " " + SAMPLE_UUID,
        SAMPLE_UUID[:-1] + "g",
        SAMPLE_UUID[:-2] + "é",
        SAMPLE_UUID[::-1],
    ]
    edge_case_ids = [
        None,
        "",
        ".",
        hex_digits[1:],
        hex_digits,
        "." + hex_digits,
        str(uuid.UUID(bytes=hex_digits.encode())),
        "é" * 8,
    ]
    df = make_df(
        spark,
        "text number:int",
        [
            (text, i)
            for i, text in enumerate([SAMPLE_UUID, *uuid_like_ids, *edge_case_ids])
        ],
    )
    columns = ("text", "number", "absent")
    packed_df = pack_ids(df, *columns).repartition(2)
    assert packed_df.select("text").distinct().count() == df.count()
    assert packed_df.filter("number = 0").first().text == uuid.UUID(SAMPLE_UUID).bytes
    assert to_multiset(unpack_ids(packed_df, *columns)) == to_multiset(df)
