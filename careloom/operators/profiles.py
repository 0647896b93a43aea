"""Data profiling metrics for many columns and tables at once.

Columns are first unpivoted and aggregated to a count per distinct value, so the number of scans
doesn't grow with the number of columns and a hot value contributes only one row to any join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from careloom.functions.sql import literal, is_in, quoted, recode
from careloom.operators.frames import aggregate, create_literal_df, union_all, unpivot


def profile_keys(
    cells: DataFrame,
    parents: DataFrame | None = None,
    parent_of: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute row_count, null_rows, distinct_values, repeated_values and orphan_rows per `label` in `cells`.

    `cells` and `parents` both have `label` and `value` columns, and `parent_of` maps each label to its
    parent label. An orphan is a non-null value with no match in `parents` under that parent label.
    """
    value_counts_df = aggregate(cells, ["label", "value"], "count(*) AS copies")
    if parents is None:
        value_counts_df = value_counts_df.selectExpr("*", "TRUE AS known")
    else:
        parent_keys_df = parents.distinct().selectExpr(
            "label AS parent", "value", "TRUE AS known"
        )
        value_counts_df = value_counts_df.selectExpr(
            "*", f"{recode('label', parent_of)} AS parent"
        )
        value_counts_df = value_counts_df.join(
            parent_keys_df, ["parent", "value"], "left"
        )
    return aggregate(
        value_counts_df,
        ["label"],
        "sum(copies) AS row_count",
        "sum(IF(value IS NULL, copies, 0)) AS null_rows",
        "count(value) AS distinct_values",
        "count_if(value IS NOT NULL AND copies > 1) AS repeated_values",
        "sum(IF(value IS NOT NULL AND known IS NULL, copies, 0)) AS orphan_rows",
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per table and column, for reconciling a load with its source.

    Includes `column_type`, `row_count`, `null_count`, the exact `distinct_count`, `total_chars` for
    strings and the `latest` value for dates and timestamps.
    """
    column_metadata, unpivoted_dfs = [], []
    for table_name, df in tables.items():
        string_exprs = {}
        for column, sql_type in df.dtypes:
            # Adding zero normalizes -0.0 to 0.0.
            value_expr = (
                f"{quoted(column)} + 0"
                if sql_type in ("float", "double")
                else quoted(column)
            )
            label = str(len(column_metadata))
            string_exprs[label] = f"CAST({value_expr} AS STRING)"
            column_metadata.append((label, table_name, column, sql_type))
        unpivoted_dfs.append(unpivot(df, [], string_exprs, "label", "value"))
    is_temporal = is_in(
        "label",
        (
            label
            for label, *_, sql_type in column_metadata
            if sql_type in ("date", "timestamp_ntz")
        ),
    )
    stats_df = aggregate(
        aggregate(union_all(unpivoted_dfs), ["label", "value"], "count(*) AS copies"),
        ["label"],
        "sum(copies) AS row_count",
        "sum(IF(value IS NULL, copies, 0)) AS null_count",
        "count(value) AS distinct_count",
        "sum(copies * length(value)) AS total_chars",
        f"max(IF({is_temporal}, try_cast(value AS TIMESTAMP_NTZ), NULL)) AS latest",
    )
    schema = dict.fromkeys(
        ("label", "table_name", "column_name", "column_type"), "string"
    )
    return (
        create_literal_df(stats_df.sparkSession, column_metadata, schema)
        .join(stats_df, "label", "left")
        .selectExpr(
            "table_name",
            "column_name",
            "column_type",
            *(
                f"coalesce({metric}, 0) AS {metric}"
                for metric in ("row_count", "null_count", "distinct_count")
            ),
            "IF(column_type = 'string', coalesce(total_chars, 0), NULL) AS total_chars",
            "latest",
        )
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_all(
        df.selectExpr(f"{literal(table_name)} AS table_name", "count(*) AS row_count")
        for table_name, df in tables.items()
    )
