"""Self-join a corpus on the Jaccard similarity of word shingles, and keep one document per similarity class.

Exact duplicates are counted and collapsed into one text. An LSH forest groups the texts into near-duplicate
candidates, and exact similarities are computed from the words within each group. Tasks emit counts and
spanning links, so individual pairs are never materialized as rows.

Groups too large for one task are handled separately. One pass finds each group's core, the texts that provably
need no comparison with each other, and only the rest are compared with the whole group, in tiles.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from careloom.llm import jaccard
from careloom.llm.batches import TEXT_EXPR, add_computed_columns
from careloom.llm.components import connected_components
from careloom.llm.lsh_forest import LshForest, find_candidate_components
from careloom.llm.sieve import split_by_bloom_filter
from careloom.llm.storage import releasing_shuffles
from careloom.llm.tiles import map_blocks, map_tiles
from careloom.operators.frames import aggregate, union_all
from careloom.operators.joins import lookup_join
from careloom.runtime import materialize, tidy

_DIGEST_EXPR = f"unhex(sha2({TEXT_EXPR}, 256))"
_BLOCK_BYTES = 2 << 20
# Number of texts from a large group that are replicated to all its blocks as a shared reference.
_REFERENCE_SAMPLE_SIZE = 7


@tidy
def similarity_classes(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    *,
    count_links: bool = True,
    block_size: int = 1024,
) -> DataFrame:
    """Return each `doc_id` with its `class_id` and `n_links`.

    Texts are lowercased and split on ASCII whitespace. Two documents are linked if the Jaccard similarity of
    their shingle sets is at least the forest's `threshold`. `n_links` is the number of linked documents,
    including exact duplicates. A class is a connected component, identified by its smallest id.
    A tile holds at most about twice `block_size` texts, which doesn't affect the result. If `count_links`
    is false, `n_links` is omitted, and texts known to share a class aren't compared any further.

    A text with too few words is a single shingle. Null texts and texts without words are never linked.
    Rows with a null `doc_id` are dropped. Rows that share an id count as one document, and if their texts differ,
    the one with the smallest SHA-256 is used. Other columns are ignored.
    """
    hashed_docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS BIGINT)",
        f"{_DIGEST_EXPR} AS digest",
        "octet_length(text) AS n_bytes",
        f"{TEXT_EXPR} AS text",
    )
    with releasing_shuffles(docs.sparkSession):
        doc_digests, signatures = _deduplicate_texts(hashed_docs, forest)
        texts = signatures.drop("signature")
        members = materialize(
            texts.join(
                find_candidate_components(signatures, forest, block_size).toDF(
                    "doc_id", "group"
                ),
                "doc_id",
            )
        )
        verified = _verify_candidates(
            hashed_docs, members, forest, block_size, count_links
        )
        classes = connected_components(verified.select("doc_id", "root")).toDF(
            "doc_id", "class_id"
        )
        link_counts = aggregate(verified, ["doc_id"], "sum(links) AS links")
        text_classes = texts.join(
            classes.join(link_counts, "doc_id"), "doc_id", "left"
        ).selectExpr(
            "digest",
            "coalesce(class_id, doc_id) AS class_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        linked_texts = materialize(text_classes.filter("n_links > 0"))
    doc_classes = lookup_join(doc_digests, linked_texts, ["digest"], "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(n_links, 0) AS n_links",
    )
    return doc_classes if count_links else doc_classes.drop("n_links")


def drop_near_duplicates(docs: DataFrame, forest: LshForest = LshForest()) -> DataFrame:
    """Keep one row, with all its columns, for the smallest `doc_id` of each class. Rows with a null id are all kept."""
    near_duplicate_ids = (
        similarity_classes(docs, forest, count_links=False)
        .filter("doc_id != class_id")
        .select("doc_id")
    )
    repeated_ids = (
        aggregate(docs, ["doc_id"], "count(doc_id) AS copies")
        .filter("copies > 1")
        .select("doc_id")
    )
    packed = docs.selectExpr(
        "doc_id", f"{_DIGEST_EXPR} AS digest", "struct(*) AS document"
    )
    candidates, unique = split_by_bloom_filter(
        packed, materialize(near_duplicate_ids.union(repeated_ids))
    )
    row_number_expr = "row_number() OVER (PARTITION BY doc_id ORDER BY digest) AS place"
    deduplicated = (
        candidates.selectExpr("*", row_number_expr)
        .filter("place = 1")
        .join(near_duplicate_ids, "doc_id", "left_anti")
    )
    return deduplicated.select("document.*").union(unique.select("document.*"))


def _deduplicate_texts(
    hashed_docs: DataFrame, forest: LshForest
) -> tuple[DataFrame, DataFrame]:
    """Return document digests, and the smallest `doc_id`, `copies`, size and `signature` of each distinct text with words."""
    passthrough_columns = hashed_docs.drop("text").columns
    signatures = materialize(
        add_computed_columns(
            hashed_docs,
            "text",
            lambda batch: [forest.sign(batch)],
            {"signature": "binary"},
            passthrough_columns,
        )
    )
    doc_digests = materialize(
        aggregate(signatures, ["doc_id"], "min(digest) AS digest")
    )
    texts = aggregate(
        union_all([doc_digests, signatures.drop("doc_id")], ragged=True),
        ["digest"],
        "count(doc_id) AS copies",
        *(f"min({name}) AS {name}" for name in ("doc_id", "n_bytes", "signature")),
    )
    return doc_digests, materialize(
        texts.filter("copies > 0 AND length(signature) > 0")
    )


def _verify_candidates(
    hashed_docs: DataFrame,
    members: DataFrame,
    forest: LshForest,
    block_size: int,
    count_links: bool,
) -> DataFrame:
    """Return verified link rows. Each text's `links` sum to its link count, and its `root`s connect it to its class."""
    large_groups = materialize(
        aggregate(
            members, ["group"], f"{_block_count_expr(block_size)} AS blocks"
        ).filter("blocks > 1")
    )
    members = materialize(lookup_join(members, large_groups, ["group"], "left"))
    small_group_texts = _with_text(members.filter("blocks IS NULL"), hashed_docs)
    small_group_texts = small_group_texts.selectExpr(
        "group", "0L AS block", "doc_id", "copies", "text"
    )
    links = materialize(
        map_blocks(
            small_group_texts,
            partial(jaccard.link_tiles, forest=forest),
            jaccard.LINKS_SCHEMA,
        )
    )
    if large_groups.isEmpty():
        return links
    large_group_texts = materialize(
        _mark_core_members(
            members.filter("blocks IS NOT NULL"), hashed_docs, forest, count_links
        )
    )
    return links.union(
        materialize(_link_large_groups(large_group_texts, forest, block_size))
    )


def _block_count_expr(block_size: int, condition: str = "TRUE") -> str:
    """Build a SQL aggregate for the number of blocks needed to hold the texts matching `condition`."""
    count = f"count_if({condition})"
    size = f"sum(IF({condition}, n_bytes, 0))"
    return f"ceil(greatest({count} / {block_size}, least({count}, {size} / {_BLOCK_BYTES})))"


def _with_text(members: DataFrame, hashed_docs: DataFrame) -> DataFrame:
    texts = (
        split_by_bloom_filter(hashed_docs, members)[0]
        .select("doc_id", "digest", "text")
        .dropDuplicates(["doc_id", "digest"])
    )
    return members.join(texts, ["doc_id", "digest"])


def _mark_core_members(
    members: DataFrame, hashed_docs: DataFrame, forest: LshForest, count_links: bool
) -> DataFrame:
    """Flag each large group's core texts as `settled`. They are pairwise linked or, without `count_links`, connected."""
    is_core = jaccard.near_the_centre if count_links else jaccard.connected_to_the_hub
    sample_bucket_expr = f"pmod(hash(doc_id), {_REFERENCE_SAMPLE_SIZE})"
    reference_samples = aggregate(
        members,
        ["group", sample_bucket_expr],
        "min_by(doc_id, xxhash64(doc_id)) AS doc_id",
    )
    texts = _with_text(members, hashed_docs).join(
        reference_samples.selectExpr("doc_id", "TRUE AS seated"), "doc_id", "left"
    )
    primary_block_expr = "pmod(xxhash64(doc_id), blocks)"
    block_input = texts.selectExpr(
        f"explode(IF(seated, sequence(0L, blocks - 1), array({primary_block_expr}))) AS block",
        f"{primary_block_expr} AS home",
        "seated IS NOT NULL AS in_panel",
        *(passthrough_columns := ["group", "doc_id", "copies", "n_bytes", "text"]),
    )

    def mark_core(tiles: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        marked = tiles.select(passthrough_columns).append_column(
            "settled", pa.array(is_core(tiles, bounds, forest))
        )
        primary_rows = marked.filter(
            tiles["block"].to_numpy() == tiles["home"].to_numpy()
        )
        return pa.record_batch(
            [column.combine_chunks() for column in primary_rows.columns],
            schema=primary_rows.schema,
        )

    schema = "group bigint, doc_id bigint, copies bigint, n_bytes int, text string, settled boolean"
    return map_blocks(block_input, mark_core, schema)


def _link_large_groups(
    texts: DataFrame, forest: LshForest, block_size: int
) -> DataFrame:
    """Derive the links within each core from counts, and find all other links by comparing texts."""
    group_stats = aggregate(
        texts,
        ["group"],
        f"{_block_count_expr(block_size, 'NOT settled')} AS open_blocks",
        f"{_block_count_expr(block_size, 'settled')} AS settled_blocks",
        "min(doc_id) FILTER (WHERE settled) AS root",
        "sum(copies) FILTER (WHERE settled) AS core_copies",
    )
    texts = lookup_join(texts, materialize(group_stats), ["group"])
    core_links = (
        texts.filter("settled")
        .selectExpr("doc_id", "root", "core_copies - copies AS links")
        .filter("links > 0")
    )
    tile_input = texts.select(
        "group", "open_blocks", "settled_blocks", "settled", "doc_id", "copies", "text"
    )
    return core_links.union(
        map_tiles(
            tile_input, partial(jaccard.link_tiles, forest=forest), jaccard.LINKS_SCHEMA
        )
    )
