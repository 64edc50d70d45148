"""Tests for URL rules against a plain Python reference and for template trees on a synthetic site."""

import re

import pytest

from foilwake.llm import queries
from foilwake.llm.url_filter import (
    TreeConfig,
    UrlRule,
    TemplateTree,
    filter_urls,
    label_crawl,
)
from tests.builders import collect_dicts, collect_sorted_tuples
from tests.compare import get_physical_plan
from tests.llm.corpora import sort_rows, read_rows, make_corpus_df

SITE = "shop.example.org"
NAMES = [first + second for first in "abcde" for second in "vwxyz"]


def parse_and_match_url(url):
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    host_rules = [
        rule
        for rule in queries.URL_RULES
        if host == rule.host or host.endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    return (
        host,
        path,
        max((rule.host + rule.path for rule in matching_rules), key=len, default=None),
    )


def test_uses_longest_matching_rule_and_falls_back_to_tree(spark, any_corpus):
    verdicts_df = queries.url_verdicts(spark, any_corpus)
    expected = sort_rows(
        (page_id, *parse_and_match_url(url))
        for page_id, url, _ in read_rows(any_corpus, "pages")
    )
    assert (
        collect_sorted_tuples(verdicts_df, "page_id", "host", "path", "rule")
        == expected
    )

    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row in collect_dicts(verdicts_df):
        assert row["verdict"] == verdict_by_rule.get(
            row["rule"], "block" if row["rejected"] else "allow"
        )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(verdicts_df))


@pytest.fixture(scope="module")
def tree(spark):
    labelled_paths = [
        *(
            (f"/{section}/{i}.html", False)
            for section in ("news", "blog")
            for i in range(30)
        ),
        *(
            (f"/{section}/{i}.html", True)
            for section in ("tag", "search")
            for i in range(30)
        ),
        *(
            (f"/user/{name}/{page}", page == "login")
            for name in NAMES
            for page in ("posts", "login")
        ),
        *((f"/help/{i}", None) for i in range(30)),
    ]
    labelled_urls = [
        *((f"https://{SITE}{path}", is_bad) for path, is_bad in labelled_paths),
        ("http://tiny.example.org/tag/1.html", True),
    ]
    return TemplateTree.grow(
        spark.createDataFrame(labelled_urls, "url string, bad boolean")
    )


def run_url_filter(spark, tree, urls, *columns, rules=()):
    pages_df = make_corpus_df(
        spark, "pages", ((page_id, url, None) for page_id, url in enumerate(urls))
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            filter_urls(pages_df, tree, rules), "page_id", *columns
        )
    ]


def test_unseen_urls_match_wildcards_and_merged_branches(spark, tree):
    expected = {
        "/news/777.html": ("/{blog+1}/{n}.html", "allow"),
        "/tag/777.html?page=2": ("/{search+1}/{n}.html", "block"),
        "/user/newcomer/posts": ("/user/*/posts", "allow"),
        "/user/0123456789abcdef0123/login": ("/user/*/login", "block"),
        "/help/777": ("/help/{n}", "allow"),
        "/tag/1.html/far/deeper": ("/{search+1}/{n}.html/*/*", "allow"),
    }
    actual = run_url_filter(
        spark,
        tree,
        [f"http://{SITE}{path}" for path in expected],
        "template",
        "verdict",
    )
    assert actual == [
        (SITE + template, verdict) for template, verdict in expected.values()
    ]


def test_purity_smoothing_prevents_single_label_from_blocking_host(spark, tree):
    urls = [
        f"http://{host}/tag/5.html"
        for host in (SITE, "tiny.example.org", "unknown.example.org")
    ]
    prior = (86 + 1) / (171 + 2)
    assert run_url_filter(spark, tree, urls, "purity", "rejected") == [
        (pytest.approx((60 + 2 * prior) / 62), True),
        (pytest.approx((1 + 2 * prior) / 3), False),
        (pytest.approx(prior), False),
    ]


def test_allow_and_block_rules_override_tree(spark, tree):
    rules = [UrlRule("block", "org"), UrlRule("allow", "example.org", "/tag/")]
    urls = [f"http://{SITE}/{section}/5.html" for section in ("tag", "news")]
    assert run_url_filter(spark, tree, urls, "rejected", "verdict", rules=rules) == [
        (True, "allow"),
        (False, "block"),
    ]


def test_segments_beyond_max_depth_still_distinguish_templates(spark):
    examples = [
        (f"http://{SITE}/a/b/c/{leaf}", leaf == "junk")
        for leaf in ("junk", "fine")
        for _ in range(20)
    ]
    shallow_tree = TemplateTree.grow(
        spark.createDataFrame(examples, "url string, bad boolean"), TreeConfig(depth=1)
    )
    assert run_url_filter(
        spark, shallow_tree, [examples[0][0], examples[-1][0]], "verdict"
    ) == [("block",), ("allow",)]


def test_tree_grows_while_levels_have_enough_support(spark):
    prefix = f"{SITE}/a/b/c/d/e/f"
    examples = [
        (f"http://{prefix}/{name}/{page}", page == "login")
        for name in NAMES
        for page in ("posts", "login")
    ]
    examples.append((f"http://{prefix}{'/x' * 500}", False))
    deep_tree = TemplateTree.grow(
        spark.createDataFrame(examples, "url string, bad boolean")
    )

    urls = [
        f"http://{prefix}/newcomer/login",
        f"http://{prefix}/newcomer/posts",
        examples[-1][0],
    ]
    assert run_url_filter(spark, deep_tree, urls, "template", "verdict") == [
        (f"{prefix}/*/login", "block"),
        (f"{prefix}/*/posts", "allow"),
        (prefix + "/*" * 500, "allow"),
    ]
    assert len(deep_tree.levels) == 8


def test_label_crawl_applies_rules_before_page_content(spark):
    label_by_html = {
        "<script>$$$ && ###</script><p class='#'>Plain words &amp; more plain words to read.</p>": False,
        "<p>buy!!! now$$$ ###</p>": True,
        "<html> </html>": True,
        None: None,
    }
    pages = [
        (page_id, f"http://example.org/{page_id}", html)
        for page_id, html in enumerate(label_by_html)
    ]
    pages.append((9, "http://x.example.net/", "<p>Plain words.</p>"))
    actual = collect_sorted_tuples(
        label_crawl(make_corpus_df(spark, "pages", pages), [UrlRule("block", "net")])
    )
    assert [is_bad for _, is_bad in actual] == [*label_by_html.values(), True]
