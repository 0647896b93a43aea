"""Synthetic text and table helpers for the corpus tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, sample_data_path

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words. Different seeds are very unlikely to produce a common word sequence."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a three-partition DataFrame with `doc_id` and `text` columns."""
    return make_df(spark, "doc_id text", rows).repartition(3)


def read_sample_rows(
    table_name: str, *columns: str, scale: str = "sf0.01"
) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    rows = pq.read_table(
        f"{sample_data_path(scale)}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
