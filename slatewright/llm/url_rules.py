"""Pattern-based URL allow and block rules, using only built-in Spark functions.

A rule has a `host`, a `path` and a `verdict`. It matches its host and all subdomains when its path
is a prefix of the URL's path. `*` matches any characters, and an empty host matches every host.

Each rule is indexed by its literal token that occurs in the fewest URLs. URLs are joined to
candidate rules by token, so only those rules' regexes are evaluated, however many rules there are.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewright.llm.columns import lower_ascii, null_to_empty, repeat_rows

URL_PARTS = r"://([^/?#]*)([^?#]*)"
TOKEN = "[A-Za-z0-9]+"
# A token next to a wildcard may be only part of a URL token, so it cannot be an index key.
WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Catch-all token added to every URL. Rules without a literal token are indexed under it.
ANY_URL = ""
BROADCAST_BYTES = 64 << 20


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame of rules from (verdict, host, path) tuples."""
    rules_json = json.dumps(
        [dict(zip(("verdict", "host", "path"), rule)) for rule in rules]
    )
    schema = "array<struct<verdict: string, host: string, path: string>>"
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rules_json), schema))
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the `page_id`, `host`, `path`, best matching `rule` and `verdict` for each page.

    The host runs from the first `://` to the next `/`, `?` or `#` and is ASCII-lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`. The longest
    matching rule wins; ties go to `block`, then to the lexicographically greater rule. If no rule
    matches, `rule` is null and `verdict` is `default`. Duplicate pages are preserved. URLs are
    never truncated, other columns are ignored regardless of name, and empty input produces empty
    output.

    A null host or path in a rule is treated as empty, and rules with a null verdict are skipped.
    Rules are broadcast if their estimated size is at most `broadcast_bytes`; otherwise a shuffle
    join is used.
    """
    urls = pages.select(
        "page_id",
        lower_ascii(F.regexp_extract(null_to_empty("url"), URL_PARTS, 1)).alias("host"),
        F.regexp_extract(null_to_empty("url"), URL_PARTS, 2).alias("path"),
    )
    compiled = _compile_rules(rules)
    estimated_bytes = (
        compiled.agg(F.sum(3 * F.octet_length("pattern") + 64)).first()[0] or 0
    )
    maybe_broadcast = (
        F.broadcast if estimated_bytes <= broadcast_bytes else lambda df: df
    )

    host_path = F.concat_ws("#", "host", "path")
    tokens = F.array_distinct(F.regexp_extract_all(host_path, F.lit(TOKEN), 0))
    rule_tokens = compiled.withColumn("token", F.explode_outer("tokens"))
    url_tokens = urls.select(F.explode(tokens).alias("token"))
    url_tokens = url_tokens.join(
        maybe_broadcast(rule_tokens.select("token").distinct()), "token", "left_semi"
    )
    token_order = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rule_index = (
        rule_tokens.join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule", "verdict", "pattern")
        .agg(F.coalesce(F.min_by("token", token_order), F.lit(ANY_URL)).alias("token"))
    )

    # A null join key never matches, so its row preserves the URL when no rule applies.
    join_keys = F.concat(tokens, F.array(F.lit(ANY_URL), F.lit(None)))
    candidates = urls.withColumn("token", F.explode(join_keys)).join(
        maybe_broadcast(rule_index), "token", "left"
    )
    matches = candidates.filter(
        F.col("token").isNull() | F.regexp_like(host_path, F.col("pattern"))
    )
    precedence = F.struct(
        F.length("rule"), F.col("verdict") == "block", "rule", "verdict"
    )
    best_matches = matches.groupBy("page_id", "host", "path").agg(
        F.max(precedence).alias("best"),
        F.count_if(F.col("token").isNull()).alias("copies"),
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return repeat_rows(best_matches, "copies").select(
        "page_id", "host", "path", "best.rule", verdict
    )


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each rule into a name, its complete literal tokens and a regex over `host#path`."""
    host = lower_ascii(null_to_empty("host"))
    path = null_to_empty("path")
    host_regex = F.concat(F.lit(r"(?:[^#]*\.)?"), _wildcard_to_regex(host))
    host_regex = F.when(host == "", F.lit("[^#]*")).otherwise(host_regex)
    prefix_glob = F.concat(host, F.lit("#"), path, F.lit("*"))
    return rules.filter("verdict IS NOT NULL").select(
        F.concat(host, path).alias("rule"),
        "verdict",
        F.concat(F.lit("^"), host_regex, F.lit("#"), _wildcard_to_regex(path)).alias(
            "pattern"
        ),
        F.regexp_extract_all(prefix_glob, F.lit(WHOLE_TOKEN), 0).alias("tokens"),
    )


def _wildcard_to_regex(pattern: Column) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.regexp_replace(escaped, r"\*+", "[^#]*")
