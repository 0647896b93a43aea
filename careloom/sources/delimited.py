"""Lossless reading and writing of delimited text files with a header."""

import csv
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from careloom.functions.sql import literal, quoted
from careloom.sources.records import read_records
from careloom.sources.schemas import Schema, conform_to_schema

# Struct column describing a rejected record: its `file`, `reason`, `cell_count` and `raw_record`.
REJECTION_COLUMN = "_rejection"

_STRIP_TRAILING_CR_SQL = (
    "IF(endswith(record, '\\r'), left(record, length(record) - 1), record)"
)

# Alternative headers that exports may use for a schema column.
_HEADER_ALIASES = {
    "id": ("state_abbreviation",),
    "full_name": ("name", "state"),
    "first_name": ("first",),
    "middle_name": ("middle",),
    "last_name": ("last",),
    "state_name": ("state", "state_headquartered"),
    "start_ts": ("start", "start_date", "date"),
    "stop_ts": ("stop", "end_date"),
    "observation_ts": ("date",),
    "source_system": ("system",),
    "value_text": ("value",),
    "value_type": ("type",),
}


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited files. An empty `quote` disables quoting.

    A quote is special only at the start of a cell and is escaped by doubling within one. Records end in LF, CRLF or
    CR. If no cell contains a line break, use `multiline=False` so an unclosed quote can't consume subsequent lines.
    """

    separator: str = ","
    quote: str = '"'
    multiline: bool = True

    def __post_init__(self):
        if (
            len(self.separator) != 1
            or len(self.quote) > 1
            or self.separator == self.quote
        ):
            raise ValueError(
                "The separator is one character, and the quote is another one or empty."
            )

    @property
    def cell(self) -> str:
        """Regex matching one raw cell, including any quotes."""
        return f"(?:{self._open_cell})?+[^{_escape_for_regex(self.separator)}]*+"

    @property
    def unclosed(self) -> str:
        """Regex matching text that ends inside a quoted cell."""
        return rf"\A(?:{self.cell}{_escape_for_regex(self.separator)})*+{self._open_cell}\z"

    @property
    def inner_quote(self) -> str:
        """Regex matching a quote that isn't the first character of a cell."""
        return f"[^{_escape_for_regex(self.separator)}]{_escape_for_regex(self.quote)}"

    @property
    def _open_cell(self) -> str:
        quote = _escape_for_regex(self.quote)
        return f"{quote}(?:[^{quote}]++|{quote}{quote})*+" if quote else "(?!)"

    def cells(self, record: str) -> str:
        """Return a SQL expression that splits a record into an array of raw cells."""
        pattern = literal(f"{_escape_for_regex(self.separator)}({self.cell})")
        return f"regexp_extract_all(concat({literal(self.separator)}, {record}), {pattern})"

    def value(self, cell: str) -> str:
        """Return a SQL expression that unquotes a cell. Empty cells become null; partly quoted ones are unchanged."""
        quote = literal(self.quote)
        doubled = literal(2 * self.quote)
        is_quoted = (
            f"startswith({cell}, {quote}) AND endswith({cell}, {quote})"
            if self.quote
            else "FALSE"
        )
        unquoted = f"replace(substr({cell}, 2, length({cell}) - 2), {doubled}, {quote})"
        return f"CASE WHEN {cell} IN ('', {doubled}) THEN NULL WHEN {is_quoted} THEN {unquoted} ELSE {cell} END"

    def names(self, header: str) -> list[str]:
        """Parse a header line into lowercase column names."""
        quoting = (
            {"quotechar": self.quote} if self.quote else {"quoting": csv.QUOTE_NONE}
        )
        return next(
            csv.reader(
                [header.lstrip("\ufeff").lower()], delimiter=self.separator, **quoting
            )
        )


def _escape_for_regex(characters: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)


# Dialects that jobs can select by name.
DIALECTS = {
    "csv": Dialect(),
    "csv-lines": Dialect(multiline=False),
    "tsv": Dialect("\t", quote=""),
}


def read_text_columns(
    spark: SparkSession,
    path: str,
    dialect: Dialect = Dialect(),
    *,
    keep_rejected: bool = False,
) -> DataFrame:
    """Read all columns as strings, named by their lowercase headers. Empty cells become null.

    Even a single file is read in parallel. All files in a folder must have the same header, or the read fails.
    Records with too many cells or an unclosed quote also fail the read, since parsing them would lose data.
    Records with too few cells are padded with nulls. With `keep_rejected`, all three kinds of malformed record
    are instead returned as rows of nulls, with the details in an additional `REJECTION_COLUMN`.
    """
    quote = dialect.quote if dialect.multiline else ""
    headers, records = read_records(
        spark, path, quote, dialect.unclosed, dialect.inner_quote
    )
    if not headers:
        raise ValueError(f"{path} has no header.")
    names = dialect.names(next(iter(headers.values())))
    if mismatched_files := [
        file for file, header in headers.items() if dialect.names(header) != names
    ]:
        raise ValueError(
            f"{mismatched_files[0]} has another header than the first file of {path}."
        )

    reason = f"""
        CASE WHEN element_at(cells, -1) RLIKE {literal(dialect.unclosed)} THEN 'unclosed_quote'
             WHEN size(cells) > {len(names)} THEN 'too_many_cells'
             WHEN size(cells) < {len(names)} THEN 'too_few_cells' END"""
    # Wrap the split in a generator so Spark doesn't re-evaluate it in every downstream filter.
    split_df = records.selectExpr(
        "*", f"explode(array({dialect.cells(_STRIP_TRAILING_CR_SQL)})) AS cells"
    )
    validated_df = split_df.selectExpr("*", f"{reason} AS reason")
    if not keep_rejected:
        values = [
            f"{dialect.value(f'get(cells, {index})')} AS {quoted(name)}"
            for index, name in enumerate(names)
        ]
        error = "raise_error(concat(file, ' has a malformed record (', reason, '); a loading job can set it aside.'))"
        return validated_df.filter(
            f"IF(reason != 'too_few_cells', {error} IS NULL, TRUE)"
        ).selectExpr(*values)
    rejection = "struct(file, reason, size(cells) AS cell_count, record AS raw_record)"
    # Use a single transform over the cells; one expression per column would generate a very large method.
    unquoted_cells = f"nvl2(reason, NULL, transform(cells, cell -> {dialect.value('cell')})) AS texts"
    parsed_df = validated_df.selectExpr(
        unquoted_cells, f"nvl2(reason, {rejection}, NULL) AS {REJECTION_COLUMN}"
    )
    values = [
        f"get(texts, {index}) AS {quoted(name)}" for index, name in enumerate(names)
    ]
    return parsed_df.selectExpr(*values, REJECTION_COLUMN)


def match_headers(headers: Collection[str], schema: Schema) -> dict[str, str]:
    """Map each schema column to its source header by name or alias, omitting columns with no match."""
    matches = {
        name: [
            alias
            for alias in (name, *_HEADER_ALIASES.get(name, ()))
            if alias in headers
        ]
        for name in schema
    }
    return {name: candidates[0] for name, candidates in matches.items() if candidates}


def cast_to_schema(
    raw_df: DataFrame, schema: Schema, *, keep_undeclared: bool = False
) -> DataFrame:
    """Cast string columns to the declared schema, matching them by header.

    Values that can't be cast and missing columns become null; no rows are dropped.
    With `keep_undeclared`, extra columns are appended as strings. `REJECTION_COLUMN` is always kept if present.
    """
    headers = match_headers(raw_df.columns, schema)
    if not headers:
        raise ValueError(
            f"None of the columns {raw_df.columns} is declared; is the separator right?"
        )
    undeclared = {
        name: dtype for name, dtype in raw_df.dtypes if name not in headers.values()
    }
    passthrough = {
        name: dtype
        for name, dtype in undeclared.items()
        if keep_undeclared or name == REJECTION_COLUMN
    }
    renamed = (
        f"{quoted(header)} AS {quoted(name)}" for name, header in headers.items()
    )
    return conform_to_schema(
        raw_df.selectExpr(*renamed, *map(quoted, passthrough)), schema | passthrough
    )


def read_csv(
    spark: SparkSession, path: str, schema: Schema, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read a delimited file or folder and cast it to the declared schema."""
    return cast_to_schema(read_text_columns(spark, path, dialect), schema)


def write_csv(
    df: DataFrame, path: str, dialect: Dialect = Dialect(), **options: str | bool
) -> None:
    """Write a new folder of UTF-8 files with headers, ISO timestamps, and nulls as empty fields."""
    defaults = {
        "header": True,
        "sep": dialect.separator,
        "quote": dialect.quote,
        "escape": dialect.quote,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    }
    df.write.options(**{**defaults, **options}).csv(path)
