"""Compact binary encoding of string ids to reduce shuffle size.

A 36-character UUID holds only 16 bytes, which shuffle compression doesn't exploit. UUIDs are packed into
those 16 bytes. Other strings are cast to binary, with a prefix byte where they could be mistaken for a UUID.
Packed ids are equal if and only if the original strings are, but sort order is not preserved.
"""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careloom.functions.sql import quoted

_UUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
# Start position (1-based) and length of each byte group in a packed UUID.
_UUID_BYTE_GROUPS = ((1, 4), (5, 2), (7, 2), (9, 2), (11, 6))


def packed(text: str) -> str:
    """Build a SQL expression that encodes any string in the packed binary format."""
    return f"""
        CASE WHEN octet_length({text}) < 16 THEN binary({text})
             WHEN octet_length({text}) = 36 AND {text} RLIKE '{_UUID_PATTERN}' THEN unhex(replace({text}, '-'))
             ELSE binary(concat('.', {text})) END"""


def unpacked(short: str) -> str:
    """Build a SQL expression that decodes a `packed` value to its original string."""
    hex_groups = ", ".join(
        f"hex(substr({short}, {start}, {length}))"
        for start, length in _UUID_BYTE_GROUPS
    )
    return f"""
        CASE WHEN octet_length({short}) < 16 THEN string({short})
             WHEN octet_length({short}) = 16 THEN lower(concat_ws('-', {hex_groups}))
             ELSE string(substr({short}, 2)) END"""


def pack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Pack the given columns, skipping any that are missing or not strings."""
    return _convert_columns(df, columns, "string", packed)


def unpack_ids(df: DataFrame, *columns: str) -> DataFrame:
    """Decode columns that were packed by `pack_ids`."""
    return _convert_columns(df, columns, "binary", unpacked)


def _convert_columns(
    df: DataFrame,
    columns: Collection[str],
    source_type: str,
    convert: Callable[[str], str],
) -> DataFrame:
    return df.withColumns(
        {
            column: expr(convert(quoted(column)))
            for column in columns
            if (column, source_type) in df.dtypes
        }
    )
