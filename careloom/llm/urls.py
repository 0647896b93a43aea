"""Filter pages by URL rules, and propagate blocks to other URLs for the same content.

Redirects and canonical links connect URLs into alias groups, computed as distributed connected components.
A page with no matching rule is blocked if a rule blocks one of its aliases, unless a rule allows another.
"""

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame

from careloom.functions.sql import literal
from careloom.llm.components import connected_components
from careloom.operators.frames import aggregate, union_all
from careloom.operators.joins import KeySample, lookup_join
from careloom.runtime import materialize, tidy

_URL_PARTS_PATTERN = literal(r"://([^/?#]*)([^?#]*)([^#]*)")
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Also match comments and scripts so that tags inside them are skipped.
_HEAD_TAGS_PATTERN = literal(
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_REFRESH_TARGET_PATTERN = re.compile(
    r"""\s*[\d.]*\s*[;,]\s*(?:url\s*=\s*)?["']?([^"']+)""", re.IGNORECASE
)


@tidy
def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate URL allow/block rules for each row of `pages`.

    Returns `page_id`, `host`, `path`, `rule`, `verdict`, `alias_group` and `alias_rule`.

    The host runs from the first `://` to `/`, `?` or `#` and is ASCII-lowercased; the path continues to
    `?` or `#`. `rules` has a `verdict` of "allow" or "block", a `host` and a `path`. A rule matches its host
    and all subdomains by path prefix. The longest matching rule takes precedence, and ties resolve to "allow".

    Aliases come from canonical links and meta refresh tags in `html`, plus optional `url` and `target` pairs
    in `redirects`. Aliases need not appear in `pages`, and URLs are compared without scheme or fragment. A
    page's own rule always takes precedence. Otherwise, `alias_rule` is the rule applied to its group, if any.

    A null URL, or one without `://`, has an empty host and path, has no aliases and is allowed. Duplicate rows
    and null ids are evaluated normally. Rules containing nulls are ignored, as are extra columns.
    """
    tags_expr = f"filter(regexp_extract_all(html, {_HEAD_TAGS_PATTERN}), tag -> tag RLIKE '(?i)canonical|refresh')"
    pages = materialize(pages.selectExpr("page_id", "url", f"{tags_expr} AS tags"))
    page_tags = pages.filter("url IS NOT NULL").selectExpr(
        "url", "explode(tags) AS tag"
    )
    links = page_tags.selectExpr("make_valid_utf8(url)", "make_valid_utf8(tag)").toDF(
        "url", "tag"
    )
    links = links.mapInArrow(_resolve_tags, "url string, target string")
    if redirects is not None:
        links = union_all([links, redirects.select("url", "target")])
    alias_groups = connected_components(
        links.selectExpr(_normalize_url("url"), _normalize_url("target"))
    ).toDF("address", "alias_group")

    rules = rules.filter("verdict IN ('allow', 'block')").selectExpr(
        "verdict", f"{_ascii_lower('host')} AS host", "path"
    )
    rules = materialize(rules.dropna())
    aliases = materialize(alias_groups.selectExpr("*", "concat('://', address) AS url"))
    matched_aliases = _with_rule(aliases, rules).filter("rule IS NOT NULL")
    # "allow" sorts before "block", so min() gives it precedence.
    group_decisions = materialize(
        aggregate(
            matched_aliases, ["alias_group"], "min(struct(verdict, rule)) AS decision"
        )
    )
    aliases = materialize(
        lookup_join(aliases.drop("url"), group_decisions, ["alias_group"], "left")
    )

    normalized_pages = pages.selectExpr(
        "page_id", "url", f"{_normalize_url('url')} AS address"
    )
    key_sample = KeySample(normalized_pages, "address")
    return lookup_join(
        _with_rule(normalized_pages, rules),
        aliases,
        ["address"],
        "left",
        sample=key_sample,
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(verdict, decision.verdict, 'allow') AS verdict",
        "alias_group",
        "IF(rule IS NULL, decision.rule, NULL) AS alias_rule",
    )


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"


def _extract_url_part(url: str, group_index: int) -> str:
    return f"regexp_extract(coalesce({url}, ''), {_URL_PARTS_PATTERN}, {group_index})"


def _normalize_url(url: str) -> str:
    """Return a SQL expression for the URL's host, path and query, which is null if the host is missing."""
    return f"concat(nullif({_ascii_lower(_extract_url_part(url, 1))}, ''), coalesce(nullif({_extract_url_part(url, 2)}, ''), '/'), {_extract_url_part(url, 3)})"


def _with_rule(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the `host` and `path` of each `url`, and the best-matching `rule` with its `verdict`.

    Rules are joined to the distinct hosts on domain, so this scales to millions of rules.
    """
    df = df.selectExpr(
        "*",
        f"{_ascii_lower(_extract_url_part('url', 1))} AS host",
        f"{_extract_url_part('url', 2)} AS path",
    )
    max_labels = aggregate(
        rules, [], "coalesce(max(size(split(host, '[.]'))), 1)"
    ).first()[0]
    domains_expr = f"array_distinct(transform(sequence(1, {max_labels}), count -> substring_index(host, '.', -count)))"
    host_domains = (
        df.select("host")
        .distinct()
        .selectExpr("host", f"explode({domains_expr}) AS domain")
    )
    rank_expr = "struct(length(host || path), verdict = 'allow', host || path AS rule, path, verdict) AS ranked"
    candidate_rules = lookup_join(
        host_domains, rules.selectExpr("host AS domain", rank_expr), ["domain"]
    )
    rules_by_host = materialize(
        aggregate(candidate_rules, ["host"], "collect_set(ranked) AS ranked")
    )
    best_match_expr = (
        "array_max(filter(ranked, one -> startswith(path, one.path))) AS winner"
    )
    joined = lookup_join(df, rules_by_host, ["host"], "left").selectExpr(
        "* EXCEPT (ranked)", best_match_expr
    )
    return joined.selectExpr("* EXCEPT (winner)", "winner.rule", "winner.verdict")


class _AliasTagParser(HTMLParser):
    """Extracts the target URL from a single canonical link or meta refresh tag."""

    target: str | None = None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        attributes = {name: value or "" for name, value in reversed(attrs)}
        if tag == "link" and "canonical" in attributes.get("rel", "").lower().split():
            self.target = attributes.get("href")
        elif tag == "meta" and attributes.get("http-equiv", "").lower() == "refresh":
            match = _REFRESH_TARGET_PATTERN.match(attributes.get("content", ""))
            self.target = match and match[1]


def _resolve_tag_target(url: str, tag: str) -> str | None:
    parser = _AliasTagParser()
    parser.feed(f"<{tag}>")
    try:
        return urljoin(url, parser.target.strip()) if parser.target else None
    except ValueError:
        return None


def _resolve_tags(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets = map(
            _resolve_tag_target, batch["url"].to_pylist(), batch["tag"].to_pylist()
        )
        yield pa.record_batch(
            {"url": batch["url"], "target": pa.array(targets, batch["url"].type)}
        )
