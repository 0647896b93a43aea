"""Build lookup tables from the vocabulary and use them to map source codes to concepts.

A full vocabulary has millions of rows, so no lookup has a broadcast hint. Each is filtered to its
domain and, if needed, to the codes in use, and Spark broadcasts it if its measured size allows.
"""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame

from careloom.functions.sql import literal_columns, literal, normalize_text, is_in
from careloom.model.concepts import UNMAPPED
from careloom.operators.graphs import reachable_from, transitive_closure
from careloom.operators.joins import KeySample, lookup_join, prune_lookup
from careloom.operators.reachability import build_interval_labels, reachable_by_labels
from careloom.sources.schemas import (
    CODE_MAP_SCHEMAS,
    HIERARCHY_INDEX,
    conform_to_schema,
)

# The code systems that the raw export uses.
SOURCE_VOCABULARIES = ("SNOMED", "ICD10CM", "RXNORM", "LOINC", "UCUM", "CVX")


def get_valid_relationships(relationships: DataFrame, kind: str) -> DataFrame:
    """Return the valid relationships of type `kind` as edges from `concept_id_1` to `concept_id_2`."""
    valid_relationships = relationships.filter(
        f"relationship_id = {literal(kind)} AND invalid_reason IS NULL"
    )
    return valid_relationships.selectExpr("concept_id_1", "concept_id_2")


def _source_concept_columns(concept: DataFrame) -> list[str]:
    """Return expressions that alias the concept columns to a code map's `source_*` columns."""
    aliases = {"concept_code": "code", "concept_name": "code_description"}
    return [f"{name} AS source_{aliases.get(name, name)}" for name in concept.columns]


def _target_concept_columns(concept: DataFrame) -> list[str]:
    """Return expressions that alias the concept columns to a code map's `target_*` columns."""
    return [f"{name} AS target_{name}" for name in concept.columns]


def with_site_entries(
    code_map: DataFrame,
    concept: DataFrame,
    site_entries: DataFrame | None,
    map_name: str,
) -> DataFrame:
    """Append the valid rows of a site's `source_to_concept_map` to a code map and conform it to its schema."""
    if site_entries is not None:
        source_attributes = concept.selectExpr(
            *_source_concept_columns(concept)
        ).select("source_concept_id", "source_domain_id", "source_concept_class_id")
        site_mappings = (
            site_entries.filter("nullif(invalid_reason, '') IS NULL")
            .drop("target_vocabulary_id")
            .withColumnsRenamed(
                {
                    column: f"source_{column}"
                    for column in ("valid_start_date", "valid_end_date")
                }
            )
            .join(source_attributes, "source_concept_id", "left")
            .join(
                concept.selectExpr(*_target_concept_columns(concept)),
                "target_concept_id",
                "left",
            )
        )
        code_map = code_map.unionByName(site_mappings, allowMissingColumns=True)
    return conform_to_schema(code_map, CODE_MAP_SCHEMAS[map_name])


def full_standard_map(
    concept: DataFrame, relationships: DataFrame, site_entries: DataFrame | None = None
) -> DataFrame:
    """Build the source-to-standard map from valid 'Maps to' relationships and any site-specific mappings."""
    code_map = (
        get_valid_relationships(relationships, "Maps to")
        .toDF("source_concept_id", "target_concept_id")
        .join(
            concept.selectExpr(*_source_concept_columns(concept)), "source_concept_id"
        )
        .join(
            concept.selectExpr(*_target_concept_columns(concept)), "target_concept_id"
        )
    )
    return with_site_entries(
        code_map, concept, site_entries, "source_to_standard_vocab_map"
    )


def full_source_map(
    concept: DataFrame, site_entries: DataFrame | None = None
) -> DataFrame:
    """Build the map from each code to its own concept, including any site-specific mappings."""
    code_map = concept.selectExpr(
        *_source_concept_columns(concept), *_target_concept_columns(concept)
    )
    return with_site_entries(
        code_map, concept, site_entries, "source_to_source_vocab_map"
    )


def _normalize_columns(*columns: str) -> list[str]:
    return [f"{normalize_text(column)} AS {column}" for column in columns]


def standard_code_map(full_map: DataFrame) -> DataFrame:
    """Build the lookup that maps event codes in the export's code systems to standard concepts.

    A code with multiple target concepts has one row per target.
    """
    vocabulary_filter = is_in(
        normalize_text("source_vocabulary_id"), SOURCE_VOCABULARIES
    )
    return full_map.filter(
        f"{vocabulary_filter} AND {normalize_text('target_standard_concept')} = 'S'"
    ).selectExpr(
        "source_code",
        *_normalize_columns("source_vocabulary_id"),
        "source_concept_id",
        "target_concept_id",
        "target_concept_name",
        *_normalize_columns(
            "target_vocabulary_id", "target_domain_id", "target_concept_class_id"
        ),
    )


def source_code_map(full_map: DataFrame) -> DataFrame:
    """Build the lookup for source concept columns from codes in any vocabulary whose concept is still valid."""
    return full_map.filter("nullif(target_invalid_reason, '') IS NULL").selectExpr(
        "source_code",
        *_normalize_columns("source_vocabulary_id"),
        "source_concept_id",
        "source_code_description",
        *_normalize_columns("source_domain_id"),
        "target_concept_id",
    )


def _join_code_map(
    rows: DataFrame,
    code_map: DataFrame,
    join_keys: dict[str, str],
    output_columns: dict[str, str],
    how: str,
    sample: KeySample | None,
) -> DataFrame:
    """Join `code_map` on `join_keys` ({map column: row expression}) and add `output_columns` ({alias: map column})."""
    key_exprs = [
        f"{expression} AS _{column}" for column, expression in join_keys.items()
    ]
    used_keys = (sample.table if sample else rows).selectExpr(*key_exprs)
    lookup = code_map.selectExpr(
        *(f"{column} AS _{column}" for column in (*join_keys, *output_columns.values()))
    )
    joined = lookup_join(
        rows.selectExpr("*", *key_exprs),
        prune_lookup(lookup, None if rows.isStreaming else used_keys),
        used_keys.columns,
        how,
        sample=sample,
        sampled_keys=sample and list(join_keys.values()),
    )
    return joined.selectExpr(
        *rows.columns,
        *(
            f"coalesce(_{column}, {UNMAPPED}) AS {name}"
            for name, column in output_columns.items()
        ),
    )


def map_concepts(
    rows: DataFrame,
    standard_map: DataFrame,
    into: str,
    *,
    domain: str | None,
    source_into: str | None = None,
    code: str = "source_code",
    vocabulary: str | None = "source_vocabulary_id",
    drop_unmapped: bool = False,
    sample: KeySample | None = None,
) -> DataFrame:
    """Add each row's standard concept ID as `into` and, optionally, its source concept ID as `source_into`.

    `code` and `vocabulary` are SQL expressions over `rows`. Pass None for `vocabulary` or `domain` to match any.
    Codes must match exactly. Multiple matches produce multiple rows, and unmapped codes get concept 0.
    `sample` is taken from the upstream table of `rows`, where the codes are cheaper to read.
    """
    code_map = (
        standard_map.filter(f"target_domain_id = {literal(domain)}")
        if domain
        else standard_map
    )
    join_keys = {"source_code": code} | (
        {"source_vocabulary_id": vocabulary} if vocabulary else {}
    )
    output_columns = {into: "target_concept_id"} | (
        {source_into: "source_concept_id"} if source_into else {}
    )
    return _join_code_map(
        rows,
        code_map,
        join_keys,
        output_columns,
        "inner" if drop_unmapped else "left",
        sample,
    )


def map_source_concepts(
    rows: DataFrame, source_map: DataFrame, into: str, sample: KeySample | None = None
) -> DataFrame:
    """Add each row's source concept ID from any domain, or 0 if the code is not in the vocabulary."""
    join_keys = {
        "source_code": "source_code",
        "source_vocabulary_id": "source_vocabulary_id",
    }
    return _join_code_map(
        rows, source_map, join_keys, {into: "source_concept_id"}, "left", sample
    )


def get_ancestors(concepts: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return (ancestor, descendant) pairs for all ancestors of each `concept_id`, including itself."""
    child_parent_edges = get_valid_relationships(relationships, "Is a").toDF(
        "source", "target"
    )
    reachable = reachable_from(
        concepts.selectExpr("concept_id AS seed"), child_parent_edges
    )
    return reachable.selectExpr(
        "node AS ancestor_concept_id", "seed AS descendant_concept_id"
    )


def get_descendants(
    concepts: DataFrame, relationships: DataFrame, index: DataFrame | None = None
) -> DataFrame:
    """Return (ancestor, descendant) pairs for all descendants of each `concept_id`, including itself.

    A precomputed `hierarchy_index` avoids the traversal. An index built from different edges is ignored with a warning.
    """
    seeds = concepts.selectExpr("concept_id AS seed")
    edges = _get_parent_child_edges(relationships)
    if index is not None and index.select("links_digest").head() not in (
        None,
        (_compute_edge_checksum(edges),),
    ):
        warnings.warn(
            f"{HIERARCHY_INDEX} was made from other links; index the hierarchy again.",
            stacklevel=2,
        )
        index = None
    reachable = (
        reachable_from(seeds, edges)
        if index is None
        else reachable_by_labels(seeds, _index_to_labels(index))
    )
    return reachable.selectExpr(
        "seed AS ancestor_concept_id", "node AS descendant_concept_id"
    )


def hierarchy_index(relationships: DataFrame) -> DataFrame:
    """Label each concept in the hierarchy with a `position` and `low` to `high` intervals covering its descendants."""
    edges = _get_parent_child_edges(relationships)
    labels = build_interval_labels(edges).withColumnRenamed("node", "concept_id")
    return labels.selectExpr(
        "*", *literal_columns(links_digest=_compute_edge_checksum(edges))
    )


def _get_parent_child_edges(relationships: DataFrame) -> DataFrame:
    return get_valid_relationships(relationships, "Is a").toDF("target", "source")


def _index_to_labels(index: DataFrame) -> DataFrame:
    return index.withColumnRenamed("concept_id", "node")


def _compute_edge_checksum(links: DataFrame) -> str:
    """Compute an order-independent checksum of the edges."""
    return links.selectExpr(
        "concat_ws('/', count(*), sum(CAST(xxhash64(source, target) AS DECIMAL(20))))"
    ).first()[0]


def build_concept_ancestors(concept: DataFrame, relationships: DataFrame) -> DataFrame:
    """Build the transitive closure of 'Is a' relationships between known concepts, including self-pairs."""
    self_pairs = concept.selectExpr(
        "concept_id AS source", "concept_id AS target", "0 AS distance"
    )
    ancestor_pairs = (
        transitive_closure(
            get_valid_relationships(relationships, "Is a").toDF("source", "target")
        )
        .join(self_pairs.select("source"), "source", "left_semi")
        .join(self_pairs.select("target"), "target", "left_semi")
    )
    return self_pairs.unionByName(ancestor_pairs).selectExpr(
        "target AS ancestor_concept_id",
        "source AS descendant_concept_id",
        "distance AS min_levels_of_separation",
    )


def class_members(
    concept: DataFrame,
    relationships: DataFrame,
    ancestors: DataFrame | None = None,
    index: DataFrame | None = None,
    vocabulary: str = "RxNorm",
    concept_class: str = "Ingredient",
) -> DataFrame:
    """Return the (ancestor, descendant) pairs whose ancestor is in `concept_class` (ingredients by default).

    Uses a supplied `concept_ancestor` table as is, falling back to `index` and then to a graph traversal.
    """
    class_concepts = concept.filter(
        f"vocabulary_id = {literal(vocabulary)} AND concept_class_id = {literal(concept_class)}"
    )
    if ancestors is None:
        return get_descendants(class_concepts, relationships, index)
    ancestor_pairs = ancestors.selectExpr(
        "ancestor_concept_id", "descendant_concept_id"
    )
    return ancestor_pairs.join(
        class_concepts.selectExpr("concept_id AS ancestor_concept_id"),
        "ancestor_concept_id",
        "left_semi",
    )


def roll_up(
    rows: DataFrame, hierarchy: DataFrame, column: str, keep: Sequence[str]
) -> DataFrame:
    """Replace the concept in `column` with each of its ancestors in `hierarchy`, dropping rows that have none."""
    ancestor_pairs = hierarchy.selectExpr(
        f"descendant_concept_id AS {column}", "ancestor_concept_id"
    )
    return lookup_join(rows, prune_lookup(ancestor_pairs), [column]).selectExpr(
        f"ancestor_concept_id AS {column}", *keep
    )
