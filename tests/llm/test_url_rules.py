"""Tests for URL filtering rules. All URLs are synthetic."""

import random

import pytest

from larder.llm.jobs import DEFAULT_URL_RULES, url_verdicts
from larder.llm.url_rules import ALLOW, BLOCK, RuleTrie, apply_url_rules
from tests.support import assert_rows


def test_default_rules_return_expected_verdicts(table):
    expected = [
        (
            "http://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?to=/en/", "example.net", "", None, ALLOW),
        (
            "ftp://example.com/de/" + "x/" * 50_000,
            "example.com",
            "/de/" + "x/" * 50_000,
            "example.com/de/",
            BLOCK,
        ),
        ("://É.org/fr/http://net/", "É.org", "/fr/http://net/", "org/fr/", ALLOW),
        ("example.net/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    pages_df = table([(row[0], 1) for row in expected], "url string, verdict int")
    assert_rows(apply_url_rules(pages_df, DEFAULT_URL_RULES), expected)
    assert apply_url_rules(pages_df.limit(0), DEFAULT_URL_RULES).isEmpty()


def test_port_and_userinfo_do_not_bypass_host_rules(table):
    pages_df = table([("http://example.org@spam.net.:8080/",)], "url string")
    assert_rows(
        apply_url_rules(pages_df, DEFAULT_URL_RULES).select("host", "verdict"),
        [("spam.net", BLOCK)],
    )
    assert_rows(
        apply_url_rules(pages_df, DEFAULT_URL_RULES, bare_host=False).select("host"),
        [("example.org@spam.net.:8080",)],
    )


def test_ties_prefer_longer_host_then_block_rule(table):
    rules = [
        (ALLOW, "a.org/"),
        (BLOCK, "org/ab"),
        (ALLOW, "com/"),
        (BLOCK, "COM/"),
        (None, "x/"),
        (ALLOW, None),
    ]
    pages_df = table([("x://a.org/abc",), ("x://com/",), ("x://x/",)], "url string")
    result_df = apply_url_rules(
        pages_df, table(rules, "verdict string, rule string"), default=BLOCK
    )
    assert_rows(
        result_df.select("rule", "verdict"),
        [("a.org/", ALLOW), ("com/", BLOCK), (None, BLOCK)],
    )


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        path = "".join(rng.choices("/ab", k=rng.randrange(5)))
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))), rng.choice(
            ["", f"/{path}", f"/{path}"]
        )

    rules = {generate_host_and_path() for _ in range(200)}
    trie = RuleTrie((BLOCK, host + path) for host, path in rules)
    for host, path in (generate_host_and_path() for _ in range(1000)):
        expected = {
            domain + prefix
            for domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        }
        assert {entry.rule for entry in trie.fitting(host, path)} == expected


@pytest.mark.parametrize(
    "rules", [[("maybe", "net/")], [(BLOCK, "/path")], [(BLOCK, "net/")] * 3]
)
def test_rejects_invalid_or_too_many_rules(table, rules):
    with pytest.raises(ValueError, match="URL rule"):
        apply_url_rules(table([], "url string"), rules, max_rules=2)


def test_url_verdicts_job_returns_expected_rows(spark, table, tmp_path):
    expected_by_url = {
        "https://WWW.Example.net/en/a?q=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.com/de/#x": ("myexample.com", "/de/", None, ALLOW),
        "http://a.example.com/de/": ("a.example.com", "/de/", "example.com/de/", BLOCK),
        "example.net/x": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    table(enumerate(expected_by_url), "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_rows(
        url_verdicts(spark, str(tmp_path)),
        [(page_id, *row) for page_id, row in enumerate(expected_by_url.values())],
    )
