"""Test URL rules against explicit cases and a brute-force matcher. All URLs are synthetic."""

import random
import re

import pytest

from cohortmart.llm import queries
from cohortmart.llm.url_filter import filter_urls, build_rule_table
from cohortmart.plain_sql import load_sql
from tests.llm.corpus import assert_input_columns_preserved, make_documents_df
from tests.support import assert_matches_sql, multiset, plans_run

OUTPUT_COLUMNS = "host", "path", "rule", "verdict"


def run_url_filter(spark, urls, rules, **options):
    pages_df = make_documents_df(spark, [(None, url) for url in urls], *OUTPUT_COLUMNS)
    result = filter_urls(
        pages_df, build_rule_table(spark, rules), url_col="text", **options
    )
    return multiset(
        (row.text, *row[-4:])
        for row in assert_input_columns_preserved(result, pages_df, *OUTPUT_COLUMNS)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "a/" * 100_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        *[
            (
                "http://A.EXAMPLE.com/en/?q",
                "a.example.com",
                "/en/",
                "example.com/en/",
                "block",
            )
        ]
        * 2,
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        (
            "x://www.example.com/en/1#a",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        ("http://É.net/fr/\n://b.com/", "É.net", "/fr/\n://b.com/", "net/fr/", "block"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        ("http://a.org?u=b.net/es/", "a.org", "", None, "allow"),
        ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
        (f"://net{long_path}", "net", long_path, "net/es/", "block"),
    ]
    assert run_url_filter(
        spark, [case[0] for case in cases], queries.URL_RULES
    ) == multiset(cases)


def matches_rule(rule, host, path):
    rule_host, slash, rule_path = (
        re.escape(part).replace(r"\*", ".*") for part in rule.partition("/")
    )
    return re.fullmatch(rf"(.*\.)?{rule_host.lower()}", host) and re.match(
        slash + rule_path, path
    )


def test_indexed_lookup_matches_brute_force(spark, either_plan):
    rng = random.Random(1)

    def join_random(parts, separator):
        return separator.join(rng.choices(parts.split(), k=rng.randint(1, 3)))

    verdicts = ["allow", "block"]
    patterns = [
        f"{join_random('a ab B c* *', '.')}/{join_random('x y* /', '')}"
        for _ in range(60)
    ]
    rules = [(rng.choice(verdicts), rule) for rule in patterns]
    rules += [
        (v, rule) for v in verdicts for rule in ("c.c", "a-b", "b/(x", "unseen.a/")
    ]
    host_paths = [
        (join_random("a ab b c cd a-b", "."), "/" + join_random("x xy y yz (x", "/"))
        for _ in range(300)
    ]
    expected = []
    for host, path in host_paths:
        matches = [
            (-len(r), v == "allow", r, v)
            for v, r in rules
            if matches_rule(r, host, path)
        ]
        best_match = min(matches, default=(0, 0, None, "block"))
        expected.append((f"s://{host}{path}", host, path, *best_match[2:]))
    invalid_rules = [("block", None), ("allow", ""), (None, "*"), ("maybe", "*")]
    urls = [case[0] for case in expected]
    assert run_url_filter(
        spark, urls, rules + invalid_rules, default="block"
    ) == multiset(expected)


def test_handles_empty_inputs_and_rejects_invalid_default(spark):
    assert not run_url_filter(spark, [], queries.URL_RULES)
    assert run_url_filter(spark, ["s://a/b"], []) == multiset(
        [("s://a/b", "a", "/b", None, "allow")]
    )
    with pytest.raises(ValueError, match="default"):
        run_url_filter(spark, [], [], default="maybe")


def test_url_verdicts_matches_sql_and_uses_native_operators(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    with plans_run() as plans:
        assert_matches_sql(
            queries.url_verdicts(spark, data_dir), data_dir, load_sql("url_verdicts")
        )
    assert not re.search(
        "Python|Arrow|ExistingRDD|NestedLoop|Cartesian", "".join(plans)
    )
