"""Tests for URL rules and block propagation via redirects and canonical links. All sites are fictional."""

import re
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from comeback.llm import urls
from comeback.llm.queries import URL_RULES
from comeback.llm.url_filter import RULE_SCHEMA, filter_urls
from comeback.sources.literals import create_small_df
from tests.llm.support import index_by_id
from tests.support import assert_same_rows, physical_plan

BLOCKED_URL = "http://spam.example.net/es/1"


def make_pages_df(spark, rows):
    df = create_small_df(spark, rows, "page_id long, url string, html string")
    return df.withColumns(dict.fromkeys(["host", "path", "rule", "verdict"], F.lit(0)))


def make_rules_df(spark, rows=URL_RULES):
    return create_small_df(spark, rows, RULE_SCHEMA)


def make_canonical_html(target: str) -> str:
    return f'<html><head><link rel="canonical" href="{target}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "x://É.net/fr/://b\n": ("É.net", "/fr/://b\n", "net/fr/", "block"),
        "http://tie.test/": ("tie.test", "/", "tie.test/", "allow"),
        "http://any.test": ("any.test", "", "any.test", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
        ("block", "ANY.test", None),
    ]
    bad_rules = [("block", None, "/"), (None, "example.com", "/EN/"), *URL_RULES]
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    actual_df = filter_urls(
        make_pages_df(spark, rows),
        make_rules_df(spark, [*URL_RULES, *extra_rules, *bad_rules]),
    )
    assert [row[1:5] for row in sorted(actual_df.collect())] == list(cases.values())
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", physical_plan(actual_df)
    )


def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, nothing_broadcast
):
    meta_refresh = "<META content='0; URL=//a.test/1#top' HTTP-EQUIV=Refresh>"
    cases = [
        (BLOCKED_URL, make_canonical_html("http://mirror.test/"), "block"),
        ("https://MIRROR.test/#top", None, "block"),
        ("http://mirror.test/?page=2", "", "allow"),
        (
            "http://a.test/1",
            "x" * 2_000_000 + make_canonical_html(BLOCKED_URL),
            "block",
        ),
        ("http://a.test/dir/2", make_canonical_html("../1"), "block"),
        ("http://b.test/", meta_refresh, "block"),
        (
            "http://c.test/",
            make_canonical_html("http://unfetched.test/?a=1&amp;b=2"),
            "block",
        ),
        (
            "http://d.test/",
            make_canonical_html("http://unfetched.example.net/fr/"),
            "block",
        ),
        ("http://trusted.com/", make_canonical_html(BLOCKED_URL), "allow"),
        ("http://e.test/", make_canonical_html("http://trusted.com/"), "allow"),
        (
            "http://f.test/",
            f"<!-- {make_canonical_html(BLOCKED_URL)} --><script>'{meta_refresh}'</script>",
            "allow",
        ),
        ("http://g.test/", f'<link rel="stylesheet" href="{BLOCKED_URL}">', "allow"),
        (None, make_canonical_html(BLOCKED_URL), "allow"),
    ]
    hops = [
        "http://unfetched.test/?a=1&b=2",
        *(f"http://hop.test/{n}" for n in range(9)),
        BLOCKED_URL,
    ]
    redirect_rows = [*zip(hops, hops[1:]), (hops[4], hops[1]), (None, BLOCKED_URL)] * 2
    redirects_df = create_small_df(spark, redirect_rows, "source string, target string")
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    actual = index_by_id(
        filter_urls(make_pages_df(spark, rows), make_rules_df(spark), redirects_df),
        "page_id",
    )
    assert [actual[page_id].verdict for page_id in range(len(cases))] == [
        case[2] for case in cases
    ]
    assert [actual[page_id].blocked_alias for page_id in (0, 6)] == [
        None,
        "spam.example.net/es/1",
    ]


@pytest.mark.parametrize(
    "base", ["http://a.test/b/c/d?q", "http://a.test/b/", "http://a.test"]
)
def test_url_resolution_matches_urljoin(spark, base):
    references = "g ./g g/ /g //g.test/x ?y g?y#s #s . .. ../g ../../../g g/../h /./g"
    rows = [
        (base, reference) for reference in ["", "https://b.test/", *references.split()]
    ]
    resolved = urls.extract_address(urls.resolve_url(F.col("base"), F.col("reference")))
    actual_df = create_small_df(spark, rows, "base string, reference string").select(
        "reference", resolved
    )
    expected = {row[1]: urldefrag(urljoin(*row)).url.lstrip("htps") for row in rows}
    assert dict(actual_df.collect()) == expected


def test_preserves_duplicate_and_null_ids_and_handles_empty_tables(spark):
    rows = [(1, BLOCKED_URL, None), (1, BLOCKED_URL, None), (None, BLOCKED_URL, None)]
    actual_df = filter_urls(make_pages_df(spark, rows), make_rules_df(spark, []))
    assert_same_rows(
        actual_df.select("page_id", "verdict"), [(row[0], "allow") for row in rows]
    )
    assert filter_urls(make_pages_df(spark, []), make_rules_df(spark)).collect() == []
