"""Filter URLs against allow and block rules using only built-in Spark functions.

Each rule is indexed by the literal token that occurs in the fewest URLs. An equi-join on URL tokens
finds candidate rules, and only their regular expressions are evaluated, so the cost scales with
the number of candidate matches rather than the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    inline,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from cohortmart.llm.rows import pack_row, unpack_row
from cohortmart.operators.joins import HotKeySample, lookup_join
from cohortmart.operators.picks import top_row
from cohortmart.sources.scratch import materialize

VERDICTS = ("allow", "block")
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
TOKEN = r"[A-Za-z0-9]+"
# Excludes rule tokens adjacent to a wildcard, which may match only part of a URL token.
WHOLE_TOKEN = r"(?<![A-Za-z0-9*])[A-Za-z0-9]++(?!\*)"
# Added to every URL's tokens as the fallback join key for rules without a complete literal token.
WILDCARD_TOKEN = ""


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build the rules DataFrame for `filter_urls` from a short list of (verdict, rule) pairs."""
    pairs = array(*[struct(lit(verdict), lit(rule)) for verdict, rule in rules])
    typed_pairs = pairs.cast("array<struct<verdict: string, rule: string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_pairs))


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add each URL's `host`, `path`, best matching `rule` (if any) and `verdict`.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path runs from there to `?` or `#`. If the URL is null or lacks `://`, both are empty and no
    rule matches.

    A rule such as `example.com/en/` matches its host and all subdomains when its path is a prefix
    of the URL's path. `*` matches any characters within the host or within the path. The longest
    matching rule takes precedence; ties are broken by preferring `block`, then alphabetically.

    All rows are returned, including duplicates. Input columns are preserved unless overwritten by
    an output column of the same name.

    Args:
        rules: DataFrame of any size with `verdict` and `rule` columns. Rows with a null or empty
            rule, or with a verdict other than 'allow' or 'block', are ignored.
        default: The verdict to use when no rule matches.
    """
    if default not in VERDICTS:
        raise ValueError(f"the default verdict must be one of {VERDICTS}")
    url = coalesce(col(url_col), lit(""))
    host, path = (regexp_extract(url, HOST_AND_PATH, group) for group in (1, 2))
    parsed = pack_row(pages, host=_ascii_lower(host), path=path)
    parsed = parsed.withColumn("address", concat("host", "path"))

    addresses = materialize(
        parsed.select("address").filter(col("address") != "").distinct()
    )
    tokens = addresses.withColumn("token", _explode_tokens(col("address"), TOKEN))
    token_sample = HotKeySample(tokens, "token")
    rule_index = materialize(
        _index_by_rarest_token(_compile_rules(rules), token_sample)
    )
    candidates = lookup_join(tokens, rule_index, "token", "inner", token_sample)
    matches = candidates.filter(regexp_like("address", "pattern"))
    precedence = [length("rule").desc(), desc("verdict"), "rule"]
    best_matches = top_row(
        matches.select("address", "rule", "verdict"), ["address"], precedence
    )

    joined = lookup_join(parsed, best_matches, "address", spread_by=["address"])
    verdict = coalesce("verdict", lit(default)).alias("verdict")
    return unpack_row(joined, "host", "path", "rule", verdict)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _explode_tokens(text: Column, pattern: str) -> Column:
    tokens = array_distinct(regexp_extract_all(text, lit(pattern), 0))
    return explode(array_append(tokens, WILDCARD_TOKEN))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each valid rule to a regex `pattern`, with one row per candidate index `token`."""

    def to_regex(part: Column, wildcard: str) -> Column:
        escaped = regexp_replace(part, r"[\p{Punct}&&[^*]]", r"\\$0")
        return regexp_replace(escaped, r"\*+", wildcard)

    host = _ascii_lower(substring_index("rule", "/", 1))
    path = regexp_extract("rule", r"(?s)/.*", 0)
    subdomains = lit(r"(?s)\A(?:[^/]*\.)?")
    host_end = lit("(?![^/])")
    pattern = concat(
        subdomains, to_regex(host, "[^/]*"), host_end, to_regex(path, ".*")
    )
    # Paths are prefix-matched, so they get an implicit trailing wildcard; hosts do not.
    rule_glob = concat(host, path, when(path == "", "").otherwise("*"))
    valid_rules = rules.filter(col("verdict").isin(*VERDICTS) & (col("rule") != ""))
    token = _explode_tokens(rule_glob, WHOLE_TOKEN)
    return valid_rules.select(
        "verdict", "rule", pattern.alias("pattern"), token.alias("token")
    )


def _index_by_rarest_token(
    compiled_rules: DataFrame, url_tokens: HotKeySample
) -> DataFrame:
    """Return one row per rule, keyed by its least frequent token.

    Rules with a token that occurs in no URL cannot match and are dropped.
    """
    rule_tokens = compiled_rules.select("token").distinct()
    matched = lookup_join(
        url_tokens.rows.select("token"), rule_tokens, "token", "left_semi", url_tokens
    )
    frequencies = materialize(matched.groupBy("token").agg(count("*").alias("urls")))
    rarest_first = [asc_nulls_first("urls"), length("token").desc(), "token"]
    index = top_row(
        lookup_join(compiled_rules, frequencies, "token"),
        ["verdict", "rule"],
        rarest_first,
    )
    return index.filter(isnotnull("urls")).drop("urls")
