"""Lenient parsing of string columns: malformed values become null instead of failing the job.

Spark's casts alone are too permissive for health records ('98.6F' as a number, '1987' as a date), so
each cast is guarded by a regex for the expected format. Leading and trailing spaces are ignored.
"""

from careloom.functions.sql import is_finite

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"(?:[T ][0-9]{2}:[0-9]{2}\S*)?"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"({text} RLIKE r'\A *{pattern} *\z')"


def is_integer(text: str) -> str:
    """Check whether the text is an optionally signed integer of any length."""
    return _matches_pattern(text, _INTEGER_PATTERN)


def as_integer(text: str, sql_type: str = "bigint") -> str:
    """Parse an integer that fits in `sql_type`."""
    return f"IF({is_integer(text)}, try_cast({text} AS {sql_type}), NULL)"


def as_number(text: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({_matches_pattern(text, _NUMBER_PATTERN)} AND {is_finite(number)}, {number}, NULL)"


def as_date(text: str) -> str:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return (
        f"IF({_matches_pattern(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"
    )


def as_timestamp(text: str) -> str:
    """Parse an ISO timestamp or date. Any time zone suffix is dropped without shifting the wall-clock time."""
    return f"IF({_matches_pattern(text, _TIMESTAMP_PATTERN)}, try_cast({text} AS TIMESTAMP_NTZ), NULL)"


def as_type(text: str, sql_type: str) -> str:
    """Parse a field from a delimited file as its declared type.

    Also accepts yyyyMMdd dates and floating-point NaN and infinity, since these occur in such files.
    """
    cast_expr = f"try_cast({text} AS {sql_type})"
    match sql_type:
        case "string":
            return text
        case "boolean":
            return cast_expr
        case "int" | "bigint":
            return as_integer(text, sql_type)
        case "float" | "double":
            return f"IF({_matches_pattern(text, f'(?:{_NUMBER_PATTERN}|NaN|-?Infinity)')}, {cast_expr}, NULL)"
        case "date" | "timestamp_ntz":
            iso_text = f"regexp_replace(trim({text}), '(....)(..)(..)', '$1-$2-$3')"
            compact_date = (
                f"IF({_matches_pattern(text, '[0-9]{8}')}, {as_date(iso_text)}, NULL)"
            )
            return f"coalesce(CAST({as_timestamp(text)} AS {sql_type}), CAST({compact_date} AS {sql_type}))"
    return f"from_json({text}, '{sql_type}')"
