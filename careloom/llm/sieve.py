"""Prefilter a selective join with a Bloom filter so that most rows skip it.

A list of ids may be too large to broadcast, yet shuffling a whole table to join it is the costliest step
of a job. A bitmap of the ids' hashes has a bounded size, and the rows it rules out can bypass the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from careloom.operators.frames import aggregate

_PAGE_BITS = 1 << 15
_BITS_PER_ID = 16
# Caps the bitmap at 64 MB. Beyond its capacity, extra ids only raise the false positive rate.
_MAX_PAGES = 1 << 14


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose integer `key` may be in the materialized `lookup_df`, and definite non-matches."""
    num_pages = min(1 + lookup_df.count() * _BITS_PER_ID // _PAGE_BITS, _MAX_PAGES)
    position_expr = f"pmod(xxhash64(CAST({key} AS BIGINT)), {num_pages * _PAGE_BITS})"
    page_expr = f"{position_expr} DIV {_PAGE_BITS} AS _page"
    bit_expr = f"int({position_expr} % {_PAGE_BITS})"
    bitmap = aggregate(
        lookup_df, [page_expr], f"bitmap_construct_agg({bit_expr}) AS _bits"
    )
    byte_expr = (
        f"int(conv(hex(substr(_bits, shiftright({bit_expr}, 3) + 1, 1)), 16, 10))"
    )
    is_set = f"getbit({byte_expr}, {bit_expr} % 8) <=> 1"
    joined_df = df.selectExpr("*", page_expr).join(broadcast(bitmap), "_page", "left")
    return joined_df.filter(is_set).drop("_page", "_bits"), joined_df.filter(
        f"NOT {is_set}"
    ).drop("_page", "_bits")
