"""Deduplicate rows for processing and restore the duplicates afterwards.

Duplicates of a single row can make up a large share of a table. Collapsing them to one row with a count
means each join processes that row only once.
"""

from pyspark.sql import DataFrame

from careloom.functions.sql import quoted
from careloom.operators.frames import aggregate
from careloom.operators.joins import many_to_many_join
from careloom.runtime import materialize

_COPIES_PER_CHUNK = 100_000


def deduplicate_with_counts(df: DataFrame, count_column: str) -> DataFrame:
    """Return the distinct rows, with each row's number of occurrences in `count_column`."""
    return aggregate(
        df, [quoted(column) for column in df.columns], f"count(*) AS {count_column}"
    )


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row `count_column` times, in chunks distributed across the cluster."""
    return (
        df.filter(f"{count_column} > 0")
        .selectExpr(
            f"* EXCEPT ({count_column})",
            f"explode(sequence({count_column}, 1L, -{_COPIES_PER_CHUNK}L)) AS _left",
        )
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "*", f"explode(sequence(1L, least(_left, {_COPIES_PER_CHUNK}))) AS _copy"
        )
        .drop("_left", "_copy")
    )


def subtract_rows(df: DataFrame, rows_to_remove: DataFrame) -> DataFrame:
    """Return the multiset difference. Unlike `exceptAll`, this avoids holding all duplicates of a row in one task."""
    signed_counts = df.selectExpr("*", "1L AS _copies").unionByName(
        rows_to_remove.selectExpr("*", "-1L AS _copies")
    )
    net_counts = aggregate(
        signed_counts,
        [quoted(column) for column in df.columns],
        "sum(_copies) AS _copies",
    )
    return repeat_rows(net_counts, "_copies")


def join_where(
    small_df: DataFrame, large_df: DataFrame, join_key: str, condition: str
) -> DataFrame:
    """Join `small_df` to `large_df` on `join_key`, keeping the rows that satisfy `condition`.

    `small_df` is materialized first so that Spark knows its actual size. Duplicate rows in `large_df` are
    compared only once, and keys that are skewed on both sides are spread across tasks.
    """
    joined = many_to_many_join(
        materialize(small_df), deduplicate_with_counts(large_df, "_copies"), [join_key]
    )
    return repeat_rows(joined.filter(condition), "_copies")
