"""URL rule tests. All URLs are synthetic."""

import random
import re

import pytest

from slatewright.llm import queries
from slatewright.llm.url_rules import apply_url_rules, create_rule_table
from tests.llm.corpus import (
    assert_native_plan,
    run_reference_sql,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, rows_of


def pages(spark, rows):
    return add_conflicting_columns(create_df(spark, "page_id bigint, url string", rows))


def reference_url_decision(host, path, rules):
    def to_regex(pattern):
        return ".*".join(map(re.escape, pattern.split("*")))

    matches = [
        (len(h + p), verdict == "block", h + p, verdict)
        for verdict, h, p in rules
        if re.fullmatch(rf"(.*\.)?{to_regex(h or '*')}", host)
        and re.match(to_regex(p), path)
    ]
    return max(matches)[2:] if matches else (None, "allow")


def test_applies_longest_matching_rule_and_parses_edge_case_urls(spark):
    cases = {
        "A://WWW.Example.COM/en/A?x": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "a://m.example.com/en/#b://c": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "a://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "a://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "a://example.com?/en/": ("example.com", "", None, "allow"),
        "a://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        "a://É\n.net/fr/": ("É\n.net", "/fr/", "net/fr/", "block"),
        "a://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
        "a://x.org/.net/es/": ("x.org", "/.net/es/", None, "allow"),
        "a://x.net/es/"
        + "y/" * 50_000: ("x.net", "/es/" + "y/" * 50_000, "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [*enumerate(cases), (None, None), (None, None), (0, "a://net/es/\n")]
    result = apply_url_rules(
        pages(spark, rows), create_rule_table(spark, queries.CRAWL_RULES)
    )
    assert rows_of(result) == rows_of((i, *cases[url]) for i, url in rows)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_token_index_matches_brute_force_reference(spark, broadcast_bytes):
    rng = random.Random(9)

    def sample_text(tokens, max_tokens):
        return "".join(rng.choices(tokens.split(), k=rng.randint(0, max_tokens)))

    rules = [
        (
            rng.choice(["allow", "block"]),
            sample_text("a b ab . - *", 4),
            "/" + sample_text("a B / + é ( *", 3),
        )
        for _ in range(150)
    ]
    url_parts = [
        (sample_text("a b ab . -", 6), "/" + sample_text("a B / + é (", 5))
        for _ in range(500)
    ]
    urls = pages(
        spark, [(i, f"x://{host}{path}") for i, (host, path) in enumerate(url_parts)]
    )
    result = apply_url_rules(
        urls, create_rule_table(spark, rules), broadcast_bytes=broadcast_bytes
    )
    expected = [
        (i, *parts, *reference_url_decision(*parts, rules))
        for i, parts in enumerate(url_parts)
    ]
    assert rows_of(result) == expected


def test_empty_tables_and_null_rules(spark):
    single_page = pages(spark, [(1, "x://a/b")])
    assert apply_url_rules(single_page, create_rule_table(spark, []), "block").first()[
        3:
    ] == (None, "block")
    rules = add_conflicting_columns(
        create_rule_table(spark, [(None, "a", "/b"), ("block", None, None)])
    )
    assert apply_url_rules(single_page, rules).first()[3:] == ("", "block")
    assert apply_url_rules(pages(spark, []), rules).collect() == []


def test_job_matches_reference_sql_without_python_udfs(spark, medium_data):
    result = queries.url_verdicts(spark, medium_data)
    assert_same_rows(result, run_reference_sql(medium_data, "url_verdicts"))
    assert_native_plan(result)
