"""Pass a task's rows to NumPy code in Arrow batches of bounded size."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from careloom.functions.sql import quoted
from careloom.llm.arrays import lengths_to_offsets, find_run_boundaries

# Document text as read by every operator: null becomes an empty string and invalid UTF-8 becomes U+FFFD.
TEXT_EXPR = "make_valid_utf8(coalesce(CAST(text AS STRING), ''))"

# Arrays derived from this much text still fit in the CPU cache.
SLICE_BYTES = 1 << 19
_ROW_OVERHEAD = 32
# Spark's default limit is 64 MB, and every running task holds several times that amount off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, releasing unused memory at the end of each task.

    Python workers are reused across tasks, so a multi-stage job would otherwise hold the sum of its stages' peak
    memory. Also sets a small Arrow batch size on the session unless one is already configured.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, str(_BATCH_BYTES))

    def apply_and_release_memory(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    return df.mapInArrow(apply_and_release_memory, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches on row boundaries so the last column holds about `target_size` bytes or list elements."""
    for batch in batches:
        values = batch.columns[-1]
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_nested(values.type)
            else pc.binary_length(values)
        )
        row_offsets = lengths_to_offsets(lengths.to_numpy() + _ROW_OVERHEAD)[:-1]
        for start, end in pairwise(find_run_boundaries(row_offsets // target_size)):
            yield batch.slice(start, end - start)


def add_computed_columns(
    df: DataFrame,
    input_expr: str,
    compute: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    new_columns: Mapping[str, str],
    keep: Sequence[str] | None = None,
    target_size: int = SLICE_BYTES,
) -> DataFrame:
    """Return the `keep` columns (all by default) followed by the columns `compute` derives from `input_expr`.

    `new_columns` maps the new column names to their types. They replace input columns of the same name.
    """
    keep_cols = [
        quoted(name)
        for name in (df.columns if keep is None else keep)
        if name.lower() not in new_columns
    ]
    input_df = df.selectExpr(*keep_cols, input_expr)
    new_fields = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in new_columns.items())
    ).fields
    schema = StructType([*input_df.schema.fields[:-1], *new_fields])

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, target_size):
            yield pa.record_batch(
                [*batch.columns[:-1], *compute(batch.columns[-1])], names=schema.names
            )

    return map_batches(
        input_df.toDF(*(f"column_{i}" for i in range(len(keep_cols) + 1))),
        append_columns,
        schema,
    )


def coalesce_tables(
    tables: Iterable[pa.Table], target_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive tables until they reach `target_bytes`. The last result may be smaller."""
    buffered, buffered_bytes = [], 0
    for table in tables:
        buffered.append(table)
        buffered_bytes += table.nbytes
        if buffered_bytes >= target_bytes:
            combined = pa.concat_tables(buffered).combine_chunks()
            buffered = []
            buffered_bytes = 0
            yield combined
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], target_bytes: int
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield tables of about `target_bytes` with their group offsets, never splitting a group across tables.

    Rows must be sorted by the numeric `keys`, and the caller is responsible for bounding the group size.
    """
    carryover: list[pa.Table] = []
    for table in coalesce_tables(
        (pa.table(batch) for batch in slice_batches(batches, target_bytes)),
        target_bytes,
    ):
        table = pa.concat_tables([*carryover, table])
        group_offsets = find_run_boundaries(*(table[key].to_numpy() for key in keys))[
            :-1
        ]
        carryover = [table.slice(group_offsets[-1])]
        if group_offsets[-1]:
            yield table.slice(0, group_offsets[-1]), group_offsets
    for table in carryover:
        yield table, np.array([0, len(table)])
