"""Parse delimited text into records in parallel, even for a single file with line breaks in quoted cells.

Spark assigns a file's lines to tasks in byte-range splits, but whether a split starts inside a quoted cell depends
on everything before it. A first pass therefore summarizes how each split changes the quote state. Chaining these
summaries identifies the leading lines of each split that continue a record from an earlier split.

If no cell contains a line break, each line is a record and no lines are shuffled. Otherwise, a split's lines are
sent to one task, together with the continuation lines of its last record. If only a few lines could belong to a
multiline record, as in a file that quotes its cells, only those lines are shuffled.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from careloom.functions.sql import literal, is_in
from careloom.operators.frames import aggregate, create_literal_df
from careloom.operators.joins import ids_fit_broadcast
from careloom.operators.numbering import ROW_BITS
from careloom.sources import files
from careloom.sources.schemas import parse_schema, empty_table

# A quoted cell longer than this is assumed to be missing its closing quote, and would not fit in a row.
_MOST_RECORD_BYTES = 1 << 28
# The header is expected to end within this many bytes of the start of a file.
_HEAD_BYTES = 1 << 16
_IS_BLANK = "{0} IN ('', '\\r')"
_CONTINUATIONS_SCHEMA = parse_schema(
    "file start:bigint last_carried_id owner_start:bigint owner_task:int"
)


def read_records(
    spark: SparkSession, path: str, quote: str, unclosed: str, inner_quote: str
) -> tuple[dict[str, str], DataFrame]:
    """Return the header line of each file that has one, and a DataFrame of data records (`file`, `record`).

    A record ends at an LF, which is excluded, unless its text up to that point matches the `unclosed` regex.
    If the first file's header ends in a bare CR, records end at CR or CRLF instead.
    If `quote` is empty, every line is a record. Blank lines between records are skipped. `inner_quote` is a
    regex matching a quote that isn't at the start of a cell and so can't be an opening quote.
    """
    line_end = _detect_line_separator(spark, path)
    lines = _read_numbered_lines(spark, path, line_end)
    # Splitting on CR leaves the LF of a CRLF at the start of the next line.
    trim_template = (
        "{0}" if line_end == "\n" else "IF(startswith({0}, '\\n'), substr({0}, 2), {0})"
    )
    flags = ["FALSE AS opens", "FALSE AS stays"]
    if quote:
        has_quote = f"contains(line, {literal(quote)})"
        pattern = literal(unclosed)
        text = trim_template.format("line")
        # If the last quote is neither doubled nor at the start of a cell, the line can't end inside a quoted cell.
        may_be_open = f"substring_index({text}, {literal(quote)}, -2) NOT RLIKE {literal(inner_quote)}"
        flags = [
            f"{has_quote} AND {may_be_open} AND {text} RLIKE {pattern} AS opens",
            f"NOT {has_quote} OR ({may_be_open} AND concat({literal(quote)}, line) RLIKE {pattern}) AS stays",
        ]
    flagged_lines = lines.selectExpr("*", *flags)
    splits = sorted(_summarize_splits(flagged_lines).collect())
    header_splits = [split for split in splits if split.header is not None]
    body = lines.filter(
        f"NOT {is_in('line_id', (split.header_id for split in header_splits))}"
    )
    if any(split.any_opens for split in splits):
        num_tasks = 1 + max(split.first_id >> ROW_BITS for split in splits)
        continuations = create_literal_df(
            spark, _find_continuations(splits), _CONTINUATIONS_SCHEMA
        )
        single_line_records, fragments = _separate_single_line_records(
            body, flagged_lines, splits
        )
        assembled = _assemble_records(
            _repartition_by_record_start(
                fragments, continuations, num_tasks
            ).selectExpr("*", *flags),
            line_end,
        )
        records = single_line_records.selectExpr("file", "line AS record").union(
            assembled
        )
    else:
        records = body.selectExpr("file", "line AS record")
    records = records.selectExpr("file", f"{trim_template.format('record')} AS record")
    return {split.file: split.header for split in header_splits}, records.filter(
        f"NOT {_IS_BLANK.format('record')}"
    )


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the line separator from the first file that contains a line break, defaulting to LF."""
    for uri in sorted(spark.read.text(path).inputFiles()):
        if match := re.search(rb"\r*\n|\r", files.read_head(spark, uri, _HEAD_BYTES)):
            return match[0][-1:].decode()
    return "\n"


def _read_numbered_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """Read each `line` with its `file`, its split's `start` offset and a `line_id`, all stable across scans.

    Spark sizes splits from the current settings and core count, so a dedicated session is used to pin both.
    """
    reader_session = spark.newSession()
    settings = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    } | spark.conf.getAll
    for key, value in settings.items() - reader_session.conf.getAll.items():
        if reader_session.conf.isModifiable(key) or not key.startswith("spark."):
            reader_session.conf.set(key, value)
    lines = reader_session.read.text(path, lineSep=line_end).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
    )
    return empty_table(spark, dict(lines.dtypes)).limit(0).union(lines)


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split, summarizing its effect on the quote state.

    `opens` and `stays` indicate whether a line ends inside a quoted cell when it starts outside or inside one,
    respectively. If they are equal, the line determines the state regardless of earlier lines. If only `opens` is
    true, it toggles the state; if only `stays` is true, the state is unchanged. A split therefore ends in its
    `settled` state (or its initial state if `settled` is null), inverted if `flips` is true.
    """
    is_header = f"start = 0 AND NOT {_IS_BLANK.format('line')}"
    splits = aggregate(
        lines,
        ["file", "start"],
        "min(line_id) AS first_id",
        f"min(line_id) FILTER (WHERE {is_header}) AS header_id",
        f"min_by(line, line_id) FILTER (WHERE {is_header}) AS header",
        "bool_or(opens) AS any_opens",
        "count_if(opens OR stays) AS open_ended",
        "min(line_id) FILTER (WHERE NOT stays) AS closing_id",
        "max_by(opens, line_id) FILTER (WHERE opens = stays) AS settled",
        "coalesce(max(line_id) FILTER (WHERE opens = stays), -1) AS settling_id",
        "collect_list(line_id) FILTER (WHERE opens AND NOT stays) AS flipping_ids",
    )
    flips_expr = "size(filter(flipping_ids, id -> id > settling_id)) % 2 = 1 AS flips"
    return splits.selectExpr("* EXCEPT (settling_id, flipping_ids)", flips_expr)


def _find_continuations(splits: Sequence[Row]) -> Iterator[tuple]:
    """Yield a row for each split that starts inside a quoted cell.

    Each row identifies the continued record's last line, if it is in this split, and the split where it began.
    """
    for file, file_splits in groupby(splits, lambda split: split.file):
        in_quotes, owner, open_since = False, None, None
        for split in file_splits:
            if in_quotes:
                open_since = open_since or split.start
                if split.start - open_since > _MOST_RECORD_BYTES:
                    raise ValueError(
                        f"A quote between bytes {owner.start} and {open_since} of {file} isn't closed."
                    )
                yield file, split.start, split.closing_id, owner.start, owner.first_id >> ROW_BITS
            if not in_quotes or split.closing_id is not None:
                owner, open_since = split, None
            in_quotes = (
                in_quotes if split.settled is None else split.settled
            ) != split.flips


def _separate_single_line_records(
    body: DataFrame, flagged_lines: DataFrame, splits: Sequence[Row]
) -> tuple[DataFrame, DataFrame]:
    """Separate known single-line records from possible fragments of multiline records.

    A line is a complete record if neither it nor the previous line can end inside a quoted cell. The IDs of all
    other lines must be broadcast, so if there are too many, every line is treated as a possible fragment.
    """
    if not ids_fit_broadcast(body, 2 * sum(split.open_ended + 1 for split in splits)):
        return body.limit(0), body
    ambiguous_lines = flagged_lines.filter(
        f"opens OR stays OR {is_in('line_id', (split.first_id for split in splits))}"
    )
    fragment_ids = broadcast(
        ambiguous_lines.selectExpr("explode(array(line_id, line_id + 1)) AS line_id")
    )
    return body.join(fragment_ids, "line_id", "left_anti"), body.join(
        fragment_ids, "line_id", "left_semi"
    )


def _repartition_by_record_start(
    lines: DataFrame, continuations: DataFrame, num_tasks: int
) -> DataFrame:
    """Shuffle each line to the task of the split where its record begins.

    `continuations` has at most one row per split, so it is safe to broadcast.
    """
    is_continuation = "owner_task IS NOT NULL AND (last_carried_id IS NULL OR line_id <= last_carried_id)"
    assigned_lines = lines.join(
        broadcast(continuations), ["file", "start"], "left"
    ).selectExpr(
        *lines.columns,
        f"IF({is_continuation}, owner_start, start) AS owner",
        f"IF({is_continuation}, owner_task, int(shiftright(line_id, {ROW_BITS}))) AS task",
    )
    return assigned_lines.repartitionById(num_tasks, "task")


def _assemble_records(lines: DataFrame, line_end: str) -> DataFrame:
    """Concatenate each owner split's lines into records. Its first line must start outside a quoted cell."""
    running_window = "OVER (PARTITION BY task, file, owner ORDER BY start, line_id ROWS UNBOUNDED PRECEDING)"
    base_state = (
        f"last(IF(opens = stays, int(opens) + flips, NULL), TRUE) {running_window}"
    )
    numbered_lines = (
        lines.selectExpr(
            "*", f"count_if(opens AND NOT stays) {running_window} AS flips"
        )
        .selectExpr("*", f"(coalesce({base_state}, 0) + flips) % 2 = 0 AS is_last")
        .selectExpr("*", f"count_if(is_last) {running_window} - int(is_last) AS number")
    )
    record = f"array_join(sort_array(collect_list(struct(start, line_id, line))).line, {literal(line_end)}) AS record"
    return aggregate(
        numbered_lines, ["task", "file", "owner", "number"], record
    ).select("file", "record")
