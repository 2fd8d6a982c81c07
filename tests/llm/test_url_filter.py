"""Tests for URL filtering against a brute-force evaluation of every rule."""

import re
from itertools import product

import pytest

from lendscope.llm import queries
from lendscope.llm.url_filter import MAX_TRIE_BYTES, apply_url_rules, build_rule_table
from tests.llm.texts import lower, get_executed_plan, read_stored_rows
from tests.support import assert_same_rows

ALLOWLIST = ["com/", "www.example.com/en/"]
BLOCKLIST = ["example.com/en/", "net/es/", "net/fr/"]


def reference_url_verdict(url, allowlist, blocklist):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [(0, 0, "allow", None)]
    for verdict, rule in [
        *product(["allow"], allowlist),
        *product(["block"], blocklist),
    ]:
        rule_host = rule.partition("/")[0]
        if f".{host}".endswith(f".{rule_host}") and path.startswith(
            rule.removeprefix(rule_host)
        ):
            matching_rules.append((len(rule), len(rule_host), verdict, rule))
    *_, verdict, rule = max(matching_rules)
    return host, path, rule, verdict


def test_sample_matches_reference_without_shuffle(spark, sample_dir):
    pages = read_stored_rows(sample_dir, "pages", "page_id", "url")
    verdicts = queries.url_verdicts(spark, sample_dir)
    assert "Exchange" not in get_executed_plan(
        verdicts
    ) and "html" not in get_executed_plan(verdicts)
    assert_same_rows(
        verdicts,
        [
            (page_id, *reference_url_verdict(url, ALLOWLIST, BLOCKLIST))
            for page_id, url in pages
        ],
    )


@pytest.mark.parametrize("trie_bytes", [MAX_TRIE_BYTES, 0])
def test_handles_edge_case_urls_and_tied_rules(spark, frame, trie_bytes):
    allowlist = [*ALLOWLIST, "org/a", "b.org/", "net/es/"]
    blocklist = [*BLOCKLIST, "org", "org/ab", "org/a/b/"]
    hosts = [
        "example.com",
        "WWW.Example.COM",
        "notexample.com",
        "com",
        "a.b.org",
        "É.net",
        "",
    ]
    hosts += ["example.com:80", "example.com.", "com.example", "x.org"]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/x",
        "/es/?a=/",
        "?/en/",
        "#x",
        "/ab",
        "/a/b/c",
        "//en/",
    ]
    urls = [f"https://{host}{path}" for host, path in product(hosts, paths)]
    urls += [
        None,
        None,
        "",
        "example.com/en/",
        "a?b=://x.net/fr/\n",
        "://" + "a." * 999 + "com/",
    ]
    pages = frame(
        [(url, "kept", "lost") for url in urls], "url string, best string, rule string"
    )
    result_df = apply_url_rules(
        pages, build_rule_table(spark, allowlist, blocklist), trie_bytes=trie_bytes
    )
    assert_same_rows(
        result_df,
        [
            (url, "kept", *reference_url_verdict(url, allowlist, blocklist))
            for url in urls
        ],
    )


def test_handles_incomplete_rules_and_empty_tables(spark, frame):
    rule_rows = [(None, "/", "allow"), ("a.com", "/", None), ("B.com", None, "allow")]
    rules = frame(rule_rows, "host string, path string, verdict string")
    pages = frame([("x://a.com/",), ("x://b.com",)], "url string")
    result_df = apply_url_rules(pages, rules, default="block").select("rule", "verdict")
    assert_same_rows(result_df, [(None, "block"), ("b.com", "allow")])
    assert (
        apply_url_rules(pages, build_rule_table(spark, [], []))
        .filter("verdict = 'allow'")
        .count()
        == 2
    )
    assert apply_url_rules(frame([], "url string"), rules).collect() == []
