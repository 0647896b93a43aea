"""Test URL filtering rules against a Python reference and alias resolution on synthetic pages."""

import re

import pytest

from careloom.llm import jobs
from careloom.llm.urls import judge_urls
from tests.llm.texts import NO_BROADCASTS, read_sample_rows
from tests.support import to_multiset, make_df, sample_data_path, settings

RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://net",
    "http://net/",
    "http://planet/x",
    "HTTP://WWW.Example.NET/en/x?y#z",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://example.net:80/de/",
    "http://example.com?x=/de/",
    "http://ÉX.org/fr/\n",
    "a?next=http://example.com/de/://x.org/fr/",
    ":///de/",
    "http://" + "a." * 50_000 + "net/",
]


def reference_url_decision(url: str | None) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), url_match[1]), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def make_canonical_link(target_url: str) -> str:
    return f'<head><link rel="canonical" href="{target_url}"></head>'


@pytest.fixture(scope="module")
def rules(spark):
    return make_df(
        spark,
        "verdict host path",
        [*RULES, ("block", None, "/"), ("block", "org", "/fr/")],
    )


def test_job_matches_reference_on_sample_data(spark):
    verdicts_df = jobs.judge_pages(spark, sample_data_path("sf0.01")).drop(
        "alias_group", "alias_rule"
    )
    assert to_multiset(verdicts_df) == to_multiset(
        (page_id, *reference_url_decision(url))
        for page_id, url in read_sample_rows("pages", "page_id", "url")
    )


def test_handles_edge_case_rows(spark, rules):
    rows = [*enumerate(EDGE_CASE_URLS), (None, "http://net/"), (None, "http://net/")]
    pages_df = make_df(
        spark, "page_id url html verdict", [(*row, None, "mine") for row in rows]
    )
    assert to_multiset(judge_urls(pages_df, rules)) == to_multiset(
        (page_id, *reference_url_decision(url), None, None) for page_id, url in rows
    )
    assert judge_urls(pages_df.limit(0), rules.limit(0)).isEmpty()


@pytest.mark.parametrize("setting", [{}, NO_BROADCASTS])
def test_block_rules_propagate_to_aliases_unless_one_is_allowlisted(
    spark, rules, setting
):
    cases = [
        (
            "https://a.io/1#top",
            make_canonical_link("http://never-crawled.net/x"),
            "block",
            "net/",
        ),
        ("https://a.io/dir/2", "<LINK HREF='../1' REL=Canonical />", "block", "net/"),
        (
            "https://b.io",
            '<meta http-equiv="Refresh" content="0; URL=//A.io/dir/2">',
            "block",
            "net/",
        ),
        ("https://c.io/?a=1&b=2", "", "block", "net/"),
        ("https://c.io/?a=2", "", "allow", None),
        (
            "https://k.io/",
            make_canonical_link("https://c.io/?a=1&amp;b=2"),
            "block",
            "net/",
        ),
        (
            "https://d.io/",
            make_canonical_link("https://example.net/en/1"),
            "allow",
            "example.net/en/",
        ),
        (
            "https://example.com/de/1",
            make_canonical_link("https://d.io/"),
            "block",
            None,
        ),
        (
            "https://e.io/",
            f"<!-- {make_canonical_link('http://x.net/')} --><script>{make_canonical_link('http://x.net/')}",
            "allow",
            None,
        ),
        (
            "https://f.io/",
            '<link rel="stylesheet" href="http://x.net/canonical">',
            "allow",
            None,
        ),
        (
            "https://g.io/",
            make_canonical_link("http://[broken") + make_canonical_link("/"),
            "allow",
            None,
        ),
        (None, make_canonical_link("http://x.net/"), "allow", None),
        *(
            (
                f"https://mirror.io/{i}",
                make_canonical_link("https://b.io/"),
                "block",
                "net/",
            )
            for i in range(300)
        ),
    ]
    pages_df = make_df(
        spark,
        "page_id url html",
        [(page_id, *case[:2]) for page_id, case in enumerate(cases)],
    )
    redirects_df = make_df(
        spark,
        "url target",
        [("http://b.io/", "https://c.io/?a=1&b=2"), ("https://f.io/", None)],
    )
    with settings(spark, setting):
        verdicts_df = judge_urls(pages_df, rules, redirects_df).select(
            "page_id", "verdict", "alias_rule"
        )
    assert to_multiset(verdicts_df) == to_multiset(
        (page_id, *case[2:]) for page_id, case in enumerate(cases)
    )
