"""Job entry points for the corpus operators. Each takes a session and a folder of tables and returns a DataFrame.

The tables are `documents` (doc_id, text), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`pages` (page_id, url, html), `conversations` (conv_id, turn, role, text) and `embeddings` (vec_id, embedding).
"""

import os
import re
import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from careloom.functions.sql import literal
from careloom.llm import (
    bpe,
    decontamination,
    quality,
    quotations,
    repair,
    repeats,
    sharding,
    token_counts,
    urls,
    warc,
)
from careloom.llm.clustering import cluster_vectors
from careloom.llm.latent import fit_latent_space
from careloom.llm.near_duplicates import similarity_classes
from careloom.llm.pseudonyms import pseudonymize
from careloom.operators.frames import create_literal_df
from careloom.operators.joins import lookup_join
from careloom.runtime import new_work_path
from careloom.sources.inputs import InputFolder
from careloom.sources.schemas import parse_schema

PSEUDONYM_KEY_CONF = "spark.careloom.pseudonym.secret"
_DEMO_KEY = "public trial key"
_DEFAULT_TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    "block net/",
    "allow example.net/en/",
    "block example.com/de/",
    "allow org/fr/",
)
_URL_RULE_PATTERN = re.compile(r"(allow|block) ([^/]+)(.*)")


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the named table from the `source` folder."""
    return InputFolder(spark, source).table(name)


def load_codec(tokenizer: str | None = None) -> bpe.BytePairCodec:
    """Load a tokenizer from the given file, defaulting to the word-level tokenizer in `TOKENIZER_DIR`."""
    return bpe.BytePairCodec(
        tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's `PSEUDONYM_KEY_CONF` value. If it is unset, warn and fall back to a public demo key."""
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    warnings.warn(
        f"{PSEUDONYM_KEY_CONF} isn't set, so anyone can undo these pseudonyms.",
        stacklevel=2,
    )
    return _DEMO_KEY


def require_pseudonym_key(spark: SparkSession) -> None:
    """Exit if no pseudonym key is configured, so a command line run doesn't fall back to the public demo key."""
    if not spark.conf.get(PSEUDONYM_KEY_CONF, None):
        raise SystemExit(
            f"Set {PSEUDONYM_KEY_CONF} to a secret key; without one, anyone could undo the pseudonyms."
        )


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit a quality model on `docs`, using those labelled high quality and not labelled toxic as the reference set."""
    return quality.fit_log_ratios(
        docs, labels.filter("quality = 1 AND NOT toxic <=> 1")
    )


def compute_token_digests(encoded: DataFrame, *extra_columns: str) -> DataFrame:
    """Select `doc_id`, `n_tokens`, SHA-256 digests of the space-joined ids and decoded text, and `extra_columns`."""
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        *extra_columns,
    )


def judge_documents(spark: SparkSession, source: str) -> DataFrame:
    """Compute each document's counts, then score and classify it by similarity to the reference documents."""
    docs = read_table(spark, source, "documents")
    return quality.judge_quality(
        docs,
        fit_quality_model(docs, read_table(spark, source, "labels")),
        keep=["doc_id"],
    )


def tokenize_documents(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of both results for comparison with another tokenizer."""
    docs = read_table(spark, source, "documents")
    return compute_token_digests(
        bpe.encode_and_decode(docs, load_codec(tokenizer), keep=["doc_id"])
    )


def pseudonymize_documents(spark: SparkSession, source: str) -> DataFrame:
    """Replace personal data in each document with pseudonyms and count the replacements."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    return pseudonymize(docs, get_pseudonym_key(spark), count="n_replaced")


def remove_repeated_passages(
    spark: SparkSession, source: str, *, min_bytes: int = 50
) -> DataFrame:
    """Remove passages that repeat an earlier document, and return removal counts and the remaining text's SHA-256."""
    deduplicated = repeats.remove_repeats(
        read_table(spark, source, "documents"), min_bytes=min_bytes
    )
    return deduplicated.selectExpr(
        "doc_id", "n_bytes", "n_removed", "n_spans", "sha2(kept, 256) AS kept_sha256"
    )


def format_threads(spark: SparkSession, source: str) -> DataFrame:
    """Format each conversation as a transcript in reply order, with quoted text removed."""
    return quotations.format_conversations(
        quotations.link_replies(read_table(spark, source, "conversations"))
    )


def find_benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Return one row for each document and each benchmark item it contains."""
    docs = read_table(spark, source, "documents")
    return decontamination.find_contamination(
        docs, read_table(spark, source, "benchmark"), fit_latent_space(docs)
    )


def judge_pages(
    spark: SparkSession, source: str, *, url_rules: Sequence[str] = URL_RULES
) -> DataFrame:
    """Allow or block each page by its URL and aliases. An optional `redirects` table (url, target) adds aliases."""
    parsed = [_URL_RULE_PATTERN.fullmatch(rule) for rule in url_rules]
    if not all(parsed):
        raise ValueError(f"Write each rule like {URL_RULES[1]!r}.")
    rules = create_literal_df(
        spark, (rule.groups() for rule in parsed), parse_schema("verdict host path")
    )
    folder = InputFolder(spark, source)
    return urls.judge_urls(
        folder.table("pages"),
        rules,
        folder.table("redirects") if "redirects" in folder else None,
    )


def token_length_histogram(
    spark: SparkSession, source: str, *, tokenizer: str | None = None
) -> DataFrame:
    """Build a histogram of document token counts, with totals, quantiles and tokens retained at each context limit."""
    doc_lengths = bpe.count_tokens(
        read_table(spark, source, "documents"), load_codec(tokenizer), keep=[]
    )
    return token_counts.length_histogram(doc_lengths)


def context_limit_totals(
    spark: SparkSession,
    source: str,
    *,
    limits: Sequence[int] = (2048, 8192, 32768),
    tokenizer: str | None = None,
) -> DataFrame:
    """Count the documents truncated and the tokens retained at each context limit."""
    histogram = token_length_histogram(spark, source, tokenizer=tokenizer)
    return token_counts.truncated_totals(histogram, list(map(int, limits)))


def token_length_quantiles(
    spark: SparkSession,
    source: str,
    *,
    shares: Sequence[float] = (0.5, 0.9, 0.99),
    tokenizer: str | None = None,
) -> DataFrame:
    """Return the smallest token length that covers each fraction of the documents given in `shares`."""
    histogram = token_length_histogram(spark, source, tokenizer=tokenizer)
    return token_counts.length_quantiles(histogram, list(map(float, shares)))


def classify_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and count the documents similar to it."""
    return similarity_classes(read_table(spark, source, "documents"))


def archive_pages(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to `target` (default: a new work folder) and return the records read back."""
    target = target or new_work_path(spark, "archives")
    warc.write_archives(read_table(spark, source, "pages"), target)
    records = warc.read_archives(spark, target)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def shard_documents(
    spark: SparkSession,
    source: str,
    *,
    target: str | None = None,
    shards: int = 16,
    dimensions: Sequence[str] = ("lang", "source", "log1p(n_chars)"),
) -> DataFrame:
    """Write the documents as equal-sized shards to `target` (default: a new work folder) and return a manifest.

    Shards are balanced by size, so `law` is always "bytes". Changing the shard count builds a different tree, so
    documents have no predetermined destination and `grown_shard` is always null.
    """
    docs = read_table(spark, source, "documents")
    written = sharding.write_shards(
        docs, target or new_work_path(spark, "shards"), dimensions, shards=shards
    )
    return written.selectExpr(
        "doc_id",
        f"{sharding.SIZE_EXPR} AS size",
        f"crc32({sharding.TEXT_BYTES_EXPR}) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def audit_conversations(
    spark: SparkSession, source: str, *, target: str | None = None
) -> DataFrame:
    """Report each conversation's errors and minimum-cost repair, optionally saving repairs to a new `target` folder."""
    repaired = repair.repair_conversations(read_table(spark, source, "conversations"))
    if target:
        repaired.write.parquet(target)
    return repair.audit_repairs(repaired)


def cluster_embeddings(
    spark: SparkSession,
    source: str,
    *,
    dimensions: int = 64,
    clusters: int = 8,
    passes: int = 10,
    seed: int = 3,
    start: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Return each vector's cluster, squared distance, cluster inertia, total inertia and centroid digest.

    If `target` is set, the centroids are written to that folder, which must not exist yet. A later run can pass it
    as `start` to refine the centroids or, with `passes=0`, to assign other vectors to them.
    """
    embeddings = read_table(spark, source, "embeddings")
    initial_centroids = spark.read.parquet(start) if start else None
    result = cluster_vectors(
        embeddings,
        dimensions,
        clusters,
        passes=passes,
        seed=seed,
        start=initial_centroids,
    )
    if target:
        result.clusters.write.parquet(target)
    inertia = result.clusters.selectExpr(
        "IF(count(inertia) = count(*), try_sum(inertia), NULL)"
    ).first()[0]
    cluster_stats = result.clusters.selectExpr(
        "cluster",
        "inertia AS cluster_inertia",
        f"bigint({literal(inertia)}) AS inertia",
        "sha2(array_join(CAST(centroid AS ARRAY<STRING>), ','), 256) AS centroid_sha256",
    )
    return lookup_join(result.members, cluster_stats, ["cluster"]).select(
        *result.members.columns, *cluster_stats.columns[1:]
    )
