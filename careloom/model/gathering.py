"""Attach person, visit and provider ids to staged records, for one event table or all of them at once.

Event ids are ordered by person and time, and person ids by patient id, so all event tables can share one shuffle
into range partitions (blocks) on patient and day. Each table maps concepts and assigns ids within those blocks.
The same shuffle co-locates persons and encounters with the records by replicating them to the blocks that need them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from careloom.functions.parsing import as_number
from careloom.functions.sql import literal_columns, day_of, literal, is_in
from careloom.model.dimensions import with_person_id
from careloom.model.origins import get_origin_columns
from careloom.operators.frames import union_all
from careloom.operators.joins import KeySample, lookup_join
from careloom.operators.numbering import with_range_partition_id
from careloom.operators.packing import pack_ids
from careloom.sources.warehouse import Warehouse

# The stored table of all records with context attached, and its block id column.
EVENT_RECORDS = "event_records"
RECORD_BLOCK = "record_block"

_MIN_BLOCK_ROWS = 20_000
# Each task holds two sort buffers for a block at once. At this size they don't spill to disk.
_USUAL_BLOCK_ROWS = 300_000
_MOST_BLOCK_ROWS = 1_000_000
_SAMPLES_PER_BLOCK = 200

# Sentinel epoch days outside the range of real dates. Null dates sort last.
_BEFORE_ALL, _UNDATED = -(1 << 31), 1 << 31
_EPOCH_DAY_EXPR = f"coalesce(unix_date(start_date), {literal(_UNDATED)})"

_RANGE_COLUMNS = ("patient_id", "start_date")
_KEY_COLUMNS = (*_RANGE_COLUMNS, "encounter_id")
_CONTEXT_COLUMNS = ("person_id", "visit_occurrence_id", "provider_id")
_VALUE_COLUMNS = (
    "start_ts",
    "stop_ts",
    "quantity",
    "unique_device_id",
    "source_file",
    "source_vocabulary_id",
    "source_code",
    "unit_source_value",
    "value_source_value",
)


def stack_records(*staged: DataFrame) -> DataFrame:
    """Union staged clinical records and observations, with common `source_file` and `start_ts` columns."""

    def align_schema(rows: DataFrame) -> DataFrame:
        if "observation_ts" not in rows.columns:
            return rows
        renamed = rows.withColumnsRenamed(
            {"observation_ts": "start_ts", "observation_date": "start_date"}
        )
        return renamed.selectExpr("*", *literal_columns(source_file="observations"))

    return union_all(map(align_schema, staged), ragged=True)


def attach_context(
    records: DataFrame, persons: DataFrame, context: DataFrame, sample: KeySample
) -> DataFrame:
    """Add `person_id` and the encounter's visit and provider ids, if any. Records of unknown patients are dropped."""
    return lookup_join(
        with_person_id(records, persons, sample),
        context,
        ["encounter_id"],
        "left",
        sample=sample,
    )


def write_event_records(
    warehouse: Warehouse, records: DataFrame, persons: DataFrame, context: DataFrame
) -> None:
    """Attach context to the unioned records of all source files and write them partitioned into blocks.

    A patient-day is never split across blocks. If a skewed patient-day exceeds the maximum block size, the table
    is written without blocks, and each event table sorts its rows by all their values instead.
    """
    value_columns = [*_VALUE_COLUMNS, *get_origin_columns(records)]
    records, sample, row_count = (
        records.select(*_KEY_COLUMNS, *value_columns),
        KeySample(records, *_KEY_COLUMNS),
        records.count(),
    )
    if (
        row_count > _MOST_BLOCK_ROWS
        and sample.largest_group(*_RANGE_COLUMNS) > _MOST_BLOCK_ROWS
    ):
        warehouse.write(
            EVENT_RECORDS,
            attach_context(records, persons, context, sample).select(
                *_CONTEXT_COLUMNS, *value_columns
            ),
        )
        return
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    bounds = _compute_block_bounds(
        sample.drawn(),
        max(
            2 + row_count // _USUAL_BLOCK_ROWS,
            min(row_count // _MIN_BLOCK_ROWS, parallelism),
        ),
    )
    block_records = with_range_partition_id(
        records, _range_key_expr("patient_id", _EPOCH_DAY_EXPR), bounds, RECORD_BLOCK
    ).drop("start_date")
    dfs = (
        _persons_by_block(persons, bounds),
        _context_by_block(context, block_records),
        block_records,
    )
    num_blocks = len(bounds) + 1
    combined = union_all(
        (pack_ids(df, "patient_id", "encounter_id") for df in dfs), ragged=True
    )
    combined = combined.repartitionById(num_blocks, RECORD_BLOCK)
    combined = _join_within_blocks(
        combined, "encounter_id", "context", keep_unanswered=True
    )
    combined = _join_within_blocks(
        combined, "patient_id", "person", keep_unanswered=False
    )
    warehouse.write_blocks(
        EVENT_RECORDS,
        combined.select(*_CONTEXT_COLUMNS, *value_columns, RECORD_BLOCK),
        RECORD_BLOCK,
        num_blocks,
    )


def _range_key_expr(patient: str, day: str) -> str:
    return f"named_struct('patient', {patient}, 'day', {day})"


def _compute_block_bounds(sample_df: DataFrame, blocks: int) -> list[str]:
    """Estimate upper bounds for about `blocks` evenly sized blocks. The bounds affect only load balancing."""
    fraction = min(blocks * _SAMPLES_PER_BLOCK / max(sample_df.count(), 1), 1.0)
    keys = sorted(
        map(
            tuple,
            sample_df.selectExpr("patient_id", _EPOCH_DAY_EXPR)
            .dropna()
            .sample(fraction, seed=0)
            .collect(),
        )
    )
    upper_bounds = {keys[i * len(keys) // blocks] for i in range(1, blocks) if keys}
    return [_range_key_expr(*map(literal, bound)) for bound in sorted(upper_bounds)]


def _persons_by_block(persons: DataFrame, bounds: Sequence[str]) -> DataFrame:
    """Replicate each `person` struct to every block that could contain that patient's records."""
    persons = persons.dropna(subset="patient_id")
    for column, day in (("first_block", _BEFORE_ALL), ("last_block", _UNDATED)):
        persons = with_range_partition_id(
            persons, _range_key_expr("patient_id", literal(day)), bounds, column
        )
    return persons.selectExpr(
        f"explode(sequence(first_block, last_block)) AS {RECORD_BLOCK}",
        "patient_id",
        "struct(person_id) AS person",
    )


def _context_by_block(context: DataFrame, block_records: DataFrame) -> DataFrame:
    """Replicate each encounter's `context` struct to every block whose records reference it.

    The join key is a hash, which is much smaller than the id. Hash collisions are harmless because
    the extra encounters match no record in the block.
    """
    hash_expr = "xxhash64(encounter_id) AS asked"
    block_hashes = (
        block_records.filter("encounter_id IS NOT NULL")
        .selectExpr(hash_expr, RECORD_BLOCK)
        .distinct()
    )
    hashed_context = context.filter("encounter_id IS NOT NULL").selectExpr(
        "*", hash_expr
    )
    replicated = pack_ids(hashed_context, "encounter_id").join(block_hashes, "asked")
    return replicated.selectExpr(
        RECORD_BLOCK,
        "encounter_id",
        "struct(visit_occurrence_id, provider_id) AS context",
    )


def _join_within_blocks(
    rows: DataFrame, key: str, lookup_column: str, *, keep_unanswered: bool
) -> DataFrame:
    """Join records (null `lookup_column`) to lookup rows with the same block and `key`, without a shuffle.

    This is a left join if `keep_unanswered` is true and an inner join otherwise.
    """
    matches_expr = f"collect_list({lookup_column}) OVER (PARTITION BY {key}, {RECORD_BLOCK}) AS found"
    inline_expr = "inline_outer(found)" if keep_unanswered else "inline(found)"
    return (
        rows.selectExpr("*", matches_expr)
        .filter(f"{lookup_column} IS NULL")
        .selectExpr("*", inline_expr)
        .drop(key, lookup_column, "found")
    )


def select_records_by_file(event_records: DataFrame, files: Sequence[str]) -> DataFrame:
    """Filter stored event records by source file and recompute their staged date columns and `numeric_value`."""
    date_exprs = (
        f"{day_of('start_ts')} AS start_date",
        f"{day_of('stop_ts')} AS end_date",
    )
    with_dates = event_records.filter(is_in("source_file", files)).selectExpr(
        "*", *date_exprs
    )
    return with_dates.withColumn("numeric_value", expr(as_number("value_source_value")))
