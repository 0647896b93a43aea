"""Compute exact token budgets from a histogram of tokenized document lengths.

The corpus is tokenized once and aggregated to one row per length. Suffix sums over those rows then give
totals, quantiles and the tokens remaining under any context limit, without rescanning the documents.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from careloom.functions.sql import literal, quoted
from careloom.operators.frames import aggregate

# Suffix sums are computed within blocks of this many lengths, then across blocks using one row per block.
_BLOCK_LENGTHS = 1024


def length_histogram(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a histogram with one row per group and value of `n_tokens`, which also serves as a context limit.

    `n_docs` counts documents of exactly that length; `docs_at_least` and `tokens_at_least` cover those of that
    length or longer. `truncated_tokens` is the token total after truncating every document to that length,
    `quantile` is the fraction of documents that fit within it, and `next_length` is the next larger observed
    length. `total_docs` and `total_tokens` are group totals.

    Duplicate rows are counted. A null length is treated as 0, null keys form their own group, and an empty
    input returns no rows. Columns other than `n_tokens` and `by` are ignored.
    """
    key_exprs = [f"{quoted(name)} AS _key_{i}" for i, name in enumerate(by)]
    counts = aggregate(
        df,
        [*key_exprs, "CAST(coalesce(n_tokens, 0) AS BIGINT) AS n_tokens"],
        "count(*) AS n_docs",
    )
    group_prefix = "".join(f"_key_{i}, " for i in range(len(by)))
    block_window = f"PARTITION BY {group_prefix}_block"
    # A block's head row (its shortest length) holds the block totals. Only head rows are aggregated across blocks.
    head_window = f"PARTITION BY {group_prefix}IF(_is_head, NULL, _block)"
    order_desc = "ORDER BY n_tokens DESC"
    block_sums = counts.selectExpr(
        "*", f"n_tokens DIV {_BLOCK_LENGTHS} AS _block"
    ).selectExpr(
        "*",
        f"sum(n_docs) OVER ({block_window} {order_desc}) AS _docs",
        f"sum(n_docs * n_tokens) OVER ({block_window} {order_desc}) AS _tokens",
        f"lag(n_tokens) OVER ({block_window} {order_desc}) AS _next",
        f"lead(FALSE, 1, TRUE) OVER ({block_window} {order_desc}) AS _is_head",
    )
    cross_block_sums = block_sums.selectExpr(
        "*",
        f"""IF(_is_head, named_struct(
            'docs', sum(_docs) OVER ({head_window} {order_desc}) - _docs,
            'tokens', sum(_tokens) OVER ({head_window} {order_desc}) - _tokens,
            'next', lag(n_tokens) OVER ({head_window} {order_desc}),
            'total_docs', sum(_docs) OVER ({head_window}),
            'total_tokens', sum(_tokens) OVER ({head_window})), NULL) AS _carried""",
    ).selectExpr("*", f"max(_carried) OVER ({block_window}) AS _beyond")
    suffix_sums = cross_block_sums.selectExpr(
        "*",
        "_docs + _beyond.docs AS docs_at_least",
        "_tokens + _beyond.tokens AS tokens_at_least",
    )
    return suffix_sums.selectExpr(
        *(f"_key_{i} AS {quoted(name)}" for i, name in enumerate(by)),
        "n_tokens",
        "n_docs",
        "docs_at_least",
        "tokens_at_least",
        "_beyond.total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
        "(_beyond.total_docs - docs_at_least + n_docs) / _beyond.total_docs AS quantile",
        "coalesce(_next, _beyond.next) AS next_length",
        "_beyond.total_docs",
        "_beyond.total_tokens",
    )


def truncated_totals(
    histogram: DataFrame, limits: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Count the `truncated_docs` over the limit and the `truncated_tokens` retained, per group and `context_limit`."""
    limits_expr = (
        f"CAST(array({', '.join(map(literal, sorted(set(limits))))}) AS ARRAY<BIGINT>)"
    )
    limit_in_range = "(cut >= n_tokens OR docs_at_least = total_docs) AND (next_length IS NULL OR cut < next_length)"
    exploded_df = histogram.selectExpr(
        "*", f"explode(filter({limits_expr}, cut -> {limit_in_range})) AS context_limit"
    )
    return exploded_df.selectExpr(
        "*", "IF(n_tokens <= context_limit, n_docs, 0) AS _fitting"
    ).selectExpr(
        *map(quoted, by),
        "context_limit",
        "docs_at_least - _fitting AS truncated_docs",
        "total_tokens - tokens_at_least + _fitting * n_tokens + context_limit * (docs_at_least - _fitting)"
        " AS truncated_tokens",
        "total_docs",
        "total_tokens",
    )


def length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float], by: Sequence[str] = ()
) -> DataFrame:
    """Return, per group and `share` in [0, 1], the smallest `n_tokens` that covers that fraction of documents."""
    if not probabilities or not all(
        0 <= probability <= 1 for probability in probabilities
    ):
        raise ValueError("Give at least one share, and only shares from 0 to 1.")
    quantile_structs = []
    for probability in sorted(set(probabilities)):
        numerator, denominator = Fraction(str(probability)).as_integer_ratio()
        rank_expr = f"greatest(1, (CAST(total_docs AS DECIMAL(19)) * {numerator} + {denominator - 1}) DIV {denominator})"
        quantile_structs.append(
            f"named_struct('share', {literal(float(probability))}, '_rank', {rank_expr})"
        )
    ranked_df = histogram.selectExpr(
        "*", f"inline(array({', '.join(quantile_structs)}))"
    )
    return ranked_df.filter(
        "_rank - (total_docs - docs_at_least) BETWEEN 1 AND n_docs"
    ).selectExpr(*map(quoted, by), "share", "n_tokens")
