"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from careloom.operators.frames import aggregate, aggregate_for_join
from careloom.operators.numbering import BLOCK_ID_EXPR, sort_into_blocks


def histogram_with_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's distinct values with their `frequency`, the group's `value_count` and its quantiles.

    Quantile q is the value at position ceiling(q * value_count), with no interpolation. Keys and
    values must not be null. The histogram is range-sorted into blocks so that a hot group spans
    many tasks; running totals are then computed only over block totals and within individual blocks.
    """
    value_counts_df = aggregate(df, [*keys, value_col], "count(*) AS frequency")
    histogram_df = sort_into_blocks(value_counts_df, [*keys, value_col]).selectExpr(
        *keys, value_col, "frequency", f"{BLOCK_ID_EXPR} AS _block"
    )
    partition_cols = ", ".join(keys)
    position_exprs = {
        name: f"(value_count * {q.numerator} + {q.denominator - 1}) DIV {q.denominator}"
        for name, q in quantiles.items()
    }
    candidate_blocks_df = (
        aggregate(histogram_df, [*keys, "_block"], "sum(frequency) AS _size")
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {partition_cols} ORDER BY _block) - _size AS _before",
            f"sum(_size) OVER (PARTITION BY {partition_cols}) AS value_count",
        )
        .filter(
            " OR ".join(
                f"{position} BETWEEN _before AND _before + _size"
                for position in position_exprs.values()
            )
        )
    )
    cumulative_df = histogram_df.join(
        candidate_blocks_df, [*keys, "_block"]
    ).selectExpr(
        "*",
        f"_before + sum(frequency) OVER (PARTITION BY {partition_cols}, _block ORDER BY {value_col}) AS _through",
    )
    quantiles_df = aggregate_for_join(
        cumulative_df,
        keys,
        "max(value_count) AS value_count",
        *(
            f"min(IF(_through >= {position}, {value_col}, NULL)) AS {name}"
            for name, position in position_exprs.items()
        ),
    )
    return histogram_df.drop("_block").join(quantiles_df, list(keys))
