"""Test URL verdicts against brute-force rule matching, using synthetic URLs."""

import itertools
import re

import pytest

from tests.llm.corpus import create_partitioned_df, add_conflicting_columns
from trackledger.llm.queries import URL_RULES
from trackledger.llm.url_rules import RULE_SCHEMA, apply_url_rules

PAGES_SCHEMA = "page_id bigint, url string"


def compute_expected_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.com/en/a?x=/fr/": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "ftp://net/es/": ("net", "/es/", "net/es/", "block"),
        "http://É.net/es": ("É.net", "/es", None, "allow"),
        "example.net/fr/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts_df = apply_url_rules(
        create_partitioned_df(spark, enumerate(expected), PAGES_SCHEMA),
        create_partitioned_df(spark, URL_RULES, RULE_SCHEMA),
    )
    assert {row.url: tuple(row[2:]) for row in verdicts_df.collect()} == expected


def test_handles_hash_prefix_collisions_ties_and_long_urls(spark):
    hosts = [
        "org",
        "a.org",
        "b.a.org",
        "ab.org",
        ".a.org",
        "a..org",
        "x." * 3000 + "a.org",
    ]
    paths = ["", "/", "/a", "/a/", "/a/b", "/ab/", "/é/😀", "/a/b/" + "c/" * 20000]
    rules = [
        (host, path, "block" if len(host + path) % 3 else "allow")
        for host in hosts[:3]
        for path in paths[2:7]
    ]
    rules += [
        ("a.org", "/a", "allow"),
        ("a.org", "/a", "block"),
        ("ab.org", "", "block"),
        rules[0],
    ]
    rules += [(f"other{i}.org", "/", "block") for i in range(600)]
    urls = [
        f"http://{host}{path}" for host, path in itertools.product(hosts, paths)
    ] * 2
    pages_df = add_conflicting_columns(
        create_partitioned_df(spark, [(None, url) for url in urls], PAGES_SCHEMA),
        "verdict",
        "prefix",
    )
    ignored_rules = [
        (None, "/", "block"),
        ("org", "/", None),
        ("b.a.org/ab", "/", "block"),
    ]
    verdicts_df = apply_url_rules(
        pages_df,
        create_partitioned_df(spark, rules + ignored_rules, RULE_SCHEMA),
        prefix_bytes=1,
    )
    actual = verdicts_df.select(
        "url", "host", "path", "rule", "verdict", "prefix"
    ).collect()
    assert sorted(actual) == sorted(
        (url, *compute_expected_verdict(url, rules), "mine") for url in urls
    )


def test_handles_empty_inputs_and_rejects_unknown_verdicts(spark):
    pages_df = create_partitioned_df(spark, [(1, "http://a.com/")], PAGES_SCHEMA)
    assert (
        apply_url_rules(
            pages_df, spark.createDataFrame([], RULE_SCHEMA), default="block"
        )
        .first()
        .verdict
        == "block"
    )
    assert (
        apply_url_rules(
            pages_df.limit(0), create_partitioned_df(spark, URL_RULES, RULE_SCHEMA)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="deny"):
        apply_url_rules(
            pages_df, create_partitioned_df(spark, [("com", "/", "deny")], RULE_SCHEMA)
        )
