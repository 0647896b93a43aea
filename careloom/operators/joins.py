"""Skew-resistant joins for data in which one key accounts for a large share of the rows."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from careloom.functions.sql import midnight, is_in, quoted
from careloom.operators.frames import aggregate, aggregate_for_join
from careloom.runtime import materialize
from careloom.sources import files

# Salting this many of the most frequent keys leaves no other key with more than 0.4% of the rows.
_MAX_HOT_KEYS = 256
_HOT_KEY_SAMPLE_FRACTION = 0.01
_PAIRS_PER_TASK = 100_000
_CROWD_ROWS = 20_000
_MIN_ROWS_PER_SORT_TASK = 20_000
_MOST_SORTED_ROWS = 250_000


class KeySample:
    """A 1% sample of a table's key columns, shared across joins for hot key detection.

    The table is scanned once, on first use, and not at all if every lookup can be broadcast.
    """

    def __init__(self, rows: DataFrame, *columns: str):
        self.table = rows.select(*map(quoted, columns))
        self._stored: DataFrame | None = None

    def drawn(self) -> DataFrame:
        """Return the sampled rows, materializing them on first use."""
        if self._stored is None:
            self._stored = materialize(_sampled(self.table))
        return self._stored

    def largest_group(self, *keys: str) -> float:
        """Estimate the row count of the table's largest group by `keys`."""
        key_counts_df = aggregate(self.drawn(), keys, "count(*) AS seen")
        return (
            key_counts_df.selectExpr("coalesce(max(seen), 0)").first()[0]
            / _HOT_KEY_SAMPLE_FRACTION
        )


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    sample: KeySample | None = None,
    sampled_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Run a skew-resistant `rows.join(lookup_df, keys, how)` against a lookup with few rows per key.

    A lookup whose files fit Spark's broadcast threshold is joined directly. Otherwise, rows with the most
    frequent keys, including null, are salted with their source partition id, and the matching lookup rows
    are replicated for every salt. Adaptive query execution (AQE) alone can miss this skew because it uses
    compressed size, and duplicate rows compress to almost nothing.

    Hot keys are detected by sampling, which only affects work distribution. Joins on the same table can
    share a `sample`; `sampled_keys` gives the join key expressions in that sample if their names differ.
    Streams can't be sampled and are joined unsalted, so prefer joining a skewed stream per micro-batch.
    """
    keys = list(keys)
    if rows.isStreaming or fits_broadcast(lookup_df):
        return rows.join(lookup_df, keys, how)
    key_hash = _key_hash_expr([quoted(key) for key in keys])
    sample_df = sample.drawn() if sample else _sampled(rows)
    key_counts_df = aggregate(
        sample_df,
        [_key_hash_expr(sampled_keys) if sampled_keys else key_hash],
        "count(*) AS seen",
    )
    is_hot_key = is_in(
        key_hash,
        (
            row[0]
            for row in key_counts_df.filter("seen > 1")
            .orderBy(desc("seen"))
            .take(_MAX_HOT_KEYS)
        ),
    )
    num_salts = get_shuffle_partitions(rows)
    salted_df = rows.selectExpr(
        "*", f"IF({is_hot_key}, spark_partition_id() % {num_salts}, 0) AS _salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*",
        f"explode(IF({is_hot_key}, sequence(0, {num_salts - 1}), array(0))) AS _salt",
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a non-null SQL predicate that matches keys with too many rows for a single task.

    The keys are detected by sampling, so the predicate must only affect work distribution, never results.
    """
    keys = [quoted(key) for key in keys]
    key_counts_df = aggregate(
        _sampled(rows.select(*keys)), [_key_hash_expr(keys)], "count(*) AS seen"
    )
    hot_keys = (
        key_counts_df.filter(f"seen > {_CROWD_ROWS * _HOT_KEY_SAMPLE_FRACTION}")
        .orderBy(desc("seen"))
        .take(_MAX_HOT_KEYS)
    )
    return is_in(_key_hash_expr(keys), (row[0] for row in hot_keys))


def prune_lookup(
    lookup_df: DataFrame, used_keys_df: DataFrame | None = None
) -> DataFrame:
    """Materialize a lookup derived from large files so that its own size determines whether it is broadcast.

    If it is still too large, filter it to the keys in `used_keys_df`.
    """
    if _get_broadcast_threshold(lookup_df) < 0 or fits_broadcast(lookup_df):
        return lookup_df
    lookup_df = materialize(lookup_df.hint("rebalance"))
    if used_keys_df is None or fits_broadcast(lookup_df):
        return lookup_df
    return materialize(
        lookup_df.join(used_keys_df.distinct(), used_keys_df.columns, "left_semi").hint(
            "rebalance"
        )
    )


def build_candidate_limits_lookup(
    rows: DataFrame,
    value_cols: Sequence[str],
    related_df: DataFrame,
    key: str,
    limits: Sequence[str],
    violation_expr: str,
) -> DataFrame:
    """Build a lookup of the `limits` aggregates over `related_df`, covering at least every `key` with a violation.

    `violation_expr` checks whether one of a row's `value_cols` is above or below a limit, so a key's min and max
    values show whether it has any violations. If `related_df` is too large to broadcast, only those keys are kept.
    They are materialized so that their own size determines the join strategy.
    """
    full_lookup_df = aggregate_for_join(related_df, [key], *limits)
    if not should_prune_lookup(related_df):
        return full_lookup_df
    # Violations are evaluated in local time, which moves backward when daylight saving time ends.
    value_exprs = (
        (
            midnight(quoted(column))
            if (column, "timestamp") in rows.dtypes
            else quoted(column)
        )
        for column in value_cols
    )
    values_df = rows.selectExpr(
        key, *(f"{expr} AS _value_{index}" for index, expr in enumerate(value_exprs))
    )

    def build_agg_struct(agg_func: str) -> str:
        return f"struct({', '.join(f'{agg_func}(_value_{index}) AS {quoted(column)}' for index, column in enumerate(value_cols))})"

    combined_df = related_df.unionByName(values_df, allowMissingColumns=True).dropna(
        subset=key
    )
    ranges_df = aggregate(
        combined_df,
        [key],
        *limits,
        f"array({build_agg_struct('min')}, {build_agg_struct('max')}) AS _extremes",
    )
    candidates_df = ranges_df.selectExpr("*", "inline(_extremes)").filter(
        violation_expr
    )
    return materialize(
        candidates_df.select(*map(quoted, full_lookup_df.columns)).distinct()
    )


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Inner join two DataFrames in which a key may have many rows on both sides.

    Such a key has a small input but a large output, so Spark would process it in a single task. Its left
    rows are instead salted in proportion to its output size, and its right rows are replicated for every salt.
    """
    key_expr = f"struct({', '.join(map(quoted, keys))}) AS _key"
    if not nulls_match:
        left_df = left_df.dropna(subset=keys)
        right_df = right_df.dropna(subset=keys)
    left_df = left_df.selectExpr(key_expr, "*")
    right_df = right_df.selectExpr(key_expr, "*").drop(*keys)
    tagged_keys_df = left_df.selectExpr("_key", "TRUE AS is_left").union(
        right_df.selectExpr("_key", "FALSE")
    )
    num_partitions = get_shuffle_partitions(left_df)
    num_salts_expr = f"least(ceil(count_if(is_left) / {_PAIRS_PER_TASK} * count_if(NOT is_left)), {num_partitions}) AS _salts"
    hot_keys_df = materialize(
        aggregate(tagged_keys_df, ["_key"], num_salts_expr).filter("_salts > 1")
    )
    if hot_keys_df.isEmpty():
        return left_df.join(right_df, "_key").drop("_key")

    def salt_and_repartition(df: DataFrame, salt_expr: str) -> DataFrame:
        salted_df = lookup_join(df, hot_keys_df, ["_key"], "left").selectExpr(
            "* EXCEPT (_salts)", f"{salt_expr} AS _salt"
        )
        return salted_df.repartition(num_partitions, "_key", "_salt")

    left_df = salt_and_repartition(
        left_df, "pmod(xxhash64(*, spark_partition_id()), coalesce(_salts, 1))"
    )
    right_df = salt_and_repartition(
        right_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )
    return left_df.join(right_df, ["_key", "_salt"]).drop("_key", "_salt")


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared column names using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{key} <=> {alias}" for key, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's input files fit within Spark's broadcast threshold."""
    return files.files_fit_within(
        rows.sparkSession, rows.inputFiles(), _get_broadcast_threshold(rows)
    )


def should_prune_lookup(lookup_df: DataFrame) -> bool:
    """Return whether broadcasting is enabled but the lookup exceeds the threshold."""
    return _get_broadcast_threshold(lookup_df) >= 0 and not fits_broadcast(lookup_df)


def ids_fit_broadcast(rows: DataFrame, count: int) -> bool:
    """Return whether `count` BIGINT ids fit within the session's broadcast threshold."""
    return 8 * count <= _get_broadcast_threshold(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_sort_partitions(*tables: DataFrame) -> int:
    """Estimate the number of partitions needed to sort the tables in memory, with a minimum of two.

    AQE sizes partitions by compressed bytes, which for wide rows is more than a task can sort without spilling.
    """
    total_rows = sum(df.count() for df in tables)
    parallelism = tables[0].sparkSession.sparkContext.defaultParallelism
    return max(
        2 + total_rows // _MOST_SORTED_ROWS,
        min(total_rows // _MIN_ROWS_PER_SORT_TASK, parallelism),
    )


def _sampled(rows: DataFrame) -> DataFrame:
    return rows.sample(fraction=_HOT_KEY_SAMPLE_FRACTION, seed=0)


def _key_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'CAST({key} AS STRING)' for key in keys)})"


def _get_broadcast_threshold(rows: DataFrame) -> int:
    setting = (
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
