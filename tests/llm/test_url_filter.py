import re

import pytest

from tablewright.llm.queries import SITE_RULES, url_verdicts
from tablewright.llm.url_filter import (
    classify_urls,
    build_pattern_rules,
    build_site_rules,
)
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.helpers import ascii_lower

URL_SCHEMA = "page_id long, url string"
SITE_RULE_SCHEMA = "verdict string, host string, path string"
PATTERN_RULE_SCHEMA = "verdict string, part string, pattern string"


def brute_force_url_verdict(url, site_rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = ascii_lower(host)
    matching_rules = [
        (len(h + p), verdict, h + p)
        for verdict, h, p in site_rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


@pytest.mark.parametrize("size", ["small", "as_if_large"])
def test_site_rules_match_brute_force(frame, request, size):
    if size != "small":
        request.getfixturevalue(size)
    site_rules = [
        *SITE_RULES,
        ("block", "a-b.io", "/x"),
        ("allow", "a-b.io", "/x"),
        ("block", "bare.io", ""),
        ("block", "ü", "/*("),
    ]
    hosts = [
        "net",
        "A.Example.NET",
        "myexample.net",
        "example.net:80",
        "u@example.com",
        "x.org",
        "net.org",
        "planet",
    ]
    hosts += [
        "a-b.io",
        "a-bxio",
        "bare.io",
        "bare.io.uk",
        "x\n.net",
        "net\n",
        "é.ü",
        "É.Ü",
        "",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/EN/",
        "/de/1?x#y",
        "/fr/",
        "/xyz",
        "/*(",
        "?/en/",
        "#/",
        "/a.net/",
    ]
    urls = [
        None,
        "",
        "net/",
        "://net/",
        "x?y=http://net/",
        "http://net/" + "a/" * 100_000,
    ]
    urls += [f"https://{host}{path}" for host in hosts for path in paths]
    pages_df = frame(
        f"{URL_SCHEMA}, host int, rule int, token int",
        *((n or None, url, 1, 2, 3) for n, url in enumerate(urls)),
    )
    rules_df = build_site_rules(
        frame(
            SITE_RULE_SCHEMA,
            *site_rules,
            *site_rules,
            (None, "org", "/"),
            ("block", None, "/"),
        )
    )
    classified_df = classify_urls(
        pages_df.union(pages_df), rules_df, default="ask"
    ).drop("part")
    expected = [
        (n or None, *brute_force_url_verdict(url, site_rules))
        for n, url in enumerate(urls)
    ]
    assert to_multiset(classified_df) == to_multiset(
        [(*row[:4], row[4] or "ask") for row in expected]
    )


def test_patterns_match_whole_tokens_in_their_url_component(frame):
    patterns = [
        ("host", "ads"),
        ("host", "*bet*"),
        ("path", ".exe|"),
        ("path", "/a/*/print"),
        ("query", "sid="),
    ]
    rules_df = build_pattern_rules(
        frame(
            PATTERN_RULE_SCHEMA,
            *(("block", *row) for row in patterns),
            ("allow", "host", "alphabet"),
        )
    )
    expected_rule_by_url = {
        "http://ADS.example/": "ads",
        "http://roads.example/ads": None,
        "http://mybets.example": "*bet*",
        "http://alphabet.example": "alphabet",
        "http://x.example/setup.EXE?v=1": ".exe|",
        "http://x.example/setup.exe/about": None,
        "http://x.example/a/1/2/print": "/a/*/print",
        "http://x.example/a/1/printer": None,
        "http://x.example/?a=1&sid=2": "sid=",
        "http://x.example/?psid=2#sid=": None,
    }
    classified_rows = (
        classify_urls(frame(URL_SCHEMA, *enumerate(expected_rule_by_url)), rules_df)
        .orderBy("page_id")
        .collect()
    )
    assert [row.rule for row in classified_rows] == list(expected_rule_by_url.values())
    assert all(
        (row.verdict == "allow") == (row.rule in (None, "alphabet"))
        for row in classified_rows
    )


def test_rule_is_skipped_for_urls_without_its_rarest_token(frame):
    ddl = "rule string, part string, verdict string, priority long, regex string, tokens array<string>"
    match_all_rule_df = frame(ddl, ("r", "host", "block", 1, "", ["common", "rare"]))
    pages_df = frame(URL_SCHEMA, (1, "http://common/"), (2, "http://common/rare"))
    assert to_multiset(
        classify_urls(pages_df, match_all_rule_df).select("page_id", "verdict")
    ) == to_multiset([(1, "allow"), (2, "block")])


def test_handles_empty_pages_and_empty_rules(frame):
    assert (
        classify_urls(
            frame(URL_SCHEMA), build_site_rules(frame(SITE_RULE_SCHEMA, *SITE_RULES))
        ).count()
        == 0
    )
    assert (
        classify_urls(
            frame(URL_SCHEMA, (1, "http://net/")),
            build_site_rules(frame(SITE_RULE_SCHEMA)),
        )
        .first()
        .verdict
        == "allow"
    )


def test_classifies_sample_data_without_udfs_or_cross_joins(
    spark, sample_dir, sample_rows
):
    result_df = url_verdicts(spark, sample_dir("0.1"))
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", get_physical_plan(result_df)
    )
    rows_by_id = {row.page_id: row for row in result_df.collect()}
    for page in sample_rows("pages", "0.1"):
        *expected_fields, verdict = brute_force_url_verdict(page["url"], SITE_RULES)
        blocklist_match = re.search(
            "casino|pills|bets|ads-|spam|adult", expected_fields[0]
        )
        assert rows_by_id[page["page_id"]][1:5] == (
            *expected_fields,
            verdict or ("block" if blocklist_match else "allow"),
        )
