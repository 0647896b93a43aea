"""Build Spark SQL strings for identifiers, literals and common expressions."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

Scalar = str | bool | int | float | date | datetime | None


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Scalar) -> str:
    """Convert a Python value to a typed SQL literal. Integers become BIGINT, the type used for all IDs."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"{value}L"
        case float():
            return f"CAST('{value!r}' AS DOUBLE)"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("{", "\\{")
                + "'"
            )
    raise TypeError(f"No SQL constant for {value!r}")


def literal_columns(**values: Scalar) -> list[str]:
    """Return one aliased literal column expression per keyword argument."""
    return [f"{literal(value)} AS {name}" for name, value in values.items()]


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    """Build an IN predicate, or FALSE if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"{expression} IN ({in_list})" if in_list else "FALSE"


def recode(
    expression: str, mapping: Mapping[str, Scalar], default: Scalar = None
) -> str:
    """Look up the expression in a small mapping, falling back to `default` for null or unmapped values."""
    entries = ", ".join(
        f"{literal(code)}, {literal(value)}" for code, value in mapping.items()
    )
    return f"coalesce(map({entries})[{expression}], {literal(default)})"


def normalize_text(text: str) -> str:
    """Trim the text and convert it to uppercase."""
    return f"upper(trim({text}))"


def day_of(timestamp: str) -> str:
    """Cast a wall-clock timestamp to its calendar date."""
    return f"CAST({timestamp} AS DATE)"


def month_of(day: str, default: str = "unknown") -> str:
    """Format a date or wall-clock timestamp as yyyy-MM, falling back to `default` for null."""
    return f"coalesce(left(CAST({day} AS STRING), 7), {literal(default)})"


def midnight(day: str) -> str:
    """Cast a date to a TIMESTAMP_NTZ at midnight. Timestamps keep their time of day."""
    return f"CAST({day} AS TIMESTAMP_NTZ)"


def is_finite(number: str) -> str:
    """Check that a number is neither NaN nor infinite."""
    return f"abs({number}) < CAST('Infinity' AS DOUBLE)"
