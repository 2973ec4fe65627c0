"""Rule-based URL filtering with an inverted token index, implemented with built-in DataFrame functions only.

A rule's ``pattern`` is a host followed by a path prefix, such as ``example.org/es/``. It matches that host and its
subdomains. In either part, ``*`` matches any characters and ``^`` matches a token boundary, where a token is a run of
ASCII letters and digits: ``*^casino^*`` matches ``big-casino.example`` but not ``occasional.example``.

A URL can match a rule only if it contains all of the rule's whole tokens. Each rule is therefore indexed by the token
that occurs in the fewest URLs. URLs are joined to rules on that token, and regexes run only on the candidate pairs.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.joins import salted_join
from tillworks.scratch import checkpointed
from tillworks.session import enable_skew_join_optimization

RULE_SCHEMA = "pattern string, verdict string, priority int"
TOKEN_BOUNDARY_PATTERN = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
URL_TOKEN_PATTERN = "[A-Za-z0-9]+"
WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"


def classify_urls(
    pages_df: DataFrame,
    rules_df: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    default: str = "allow",
) -> DataFrame:
    """Return each row's id, ``host``, ``path`` and ``verdict``, and the applied rule's ``pattern`` and ``priority``.

    ``rules_df`` must follow `RULE_SCHEMA`. Matching rules are ranked by highest priority, then longest pattern, then
    ``block`` over ``allow``. If no rule matches, the verdict is ``default``. Rules with a null pattern or verdict are
    ignored. A rule with no whole token raises ValueError, because it would have to be evaluated against every URL.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends before ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``. URLs are never truncated, null ids and duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    enable_skew_join_optimization(pages_df.sparkSession)
    url = F.coalesce(pages_df[url_col], F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_df = pages_df.select(
        pages_df[id_col].alias("id"),
        _ascii_lower(host).alias("host"),
        path.alias("path"),
    )
    url_tokens_df = (
        parsed_df.select("host", "path")
        .distinct()
        .withColumn(
            "token",
            F.explode(_extract_tokens(F.col("host"), F.col("path"), URL_TOKEN_PATTERN)),
        )
    )
    rule_precedence = F.struct("priority", F.length("pattern"), "verdict", "pattern")
    best_matches_df = (
        url_tokens_df.join(index_rules(rules_df, url_tokens_df), "token")
        .filter(F.regexp_like(F.concat("host", "path"), F.col("regex")))
        .groupBy("host", "path")
        .agg(F.max(rule_precedence).alias("rule"))
    )
    return salted_join(
        parsed_df, best_matches_df, ["host", "path"], spread="id"
    ).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.coalesce("rule.verdict", F.lit(default)).alias("verdict"),
        "rule.pattern",
        "rule.priority",
    )


def index_rules(rules_df: DataFrame, url_tokens_df: DataFrame) -> DataFrame:
    """Add each rule's ``regex`` and its join key ``token``: its least frequent whole token in ``url_tokens_df``."""
    host = _ascii_lower(F.substring_index("pattern", "/", 1))
    path = F.regexp_extract("pattern", "(?s)/.*", 0)
    regex = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _pattern_to_regex(host, "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _pattern_to_regex(path, ".*"),
    )
    # The rule's path is a prefix, so a token at its very end may be partial and cannot be indexed.
    whole_tokens = _extract_tokens(
        host, F.concat(path, F.lit("*")), WHOLE_TOKEN_PATTERN
    )
    rule_tokens_df = rules_df.dropna(subset=["pattern", "verdict"]).select(
        "pattern",
        "verdict",
        "priority",
        regex.alias("regex"),
        F.explode_outer(whole_tokens).alias("token"),
    )
    index_df = checkpointed(
        rule_tokens_df.join(url_tokens_df.groupBy("token").count(), "token", "left")
        .groupBy("pattern", "verdict", "priority", "regex")
        .agg(F.min(F.struct("count", "token"))["token"].alias("token"))
    )
    if unindexed_rule := index_df.filter("token IS NULL").first():
        raise ValueError(
            f"The rule {unindexed_rule.pattern!r} has no whole token; mark the edges of one with ^"
        )
    return index_df


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_tokens(host: Column, path: Column, pattern: str) -> Column:
    """Return the distinct tokens. Path tokens are prefixed with a slash to distinguish them from host tokens."""
    host_tokens, path_tokens = (
        F.regexp_extract_all(part, F.lit(pattern), 0) for part in (host, path)
    )
    return F.array_union(
        host_tokens, F.transform(path_tokens, lambda token: F.concat(F.lit("/"), token))
    )


def _pattern_to_regex(pattern: Column, wildcard: str) -> Column:
    escaped = F.regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    return F.replace(
        F.replace(escaped, F.lit("^"), F.lit(TOKEN_BOUNDARY_PATTERN)),
        F.lit("*"),
        F.lit(wildcard),
    )
