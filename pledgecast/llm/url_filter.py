"""URL filtering with host and path allow/block rules, using equi-joins instead of a predicate per rule.

Each URL is expanded into every host suffix and path prefix combination that a rule could match.
These expressions are joined to the rules on a four-byte SHA-256 prefix, matches are verified against
the full digest, and the highest-precedence rule applies. The cost per URL does not grow with the rule count.
"""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    left,
    lit,
    max_by,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from pledgecast.operators.joins import LookupTable
from pledgecast.sources.tables import create_small_dataframe

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = (
    StructType().add("verdict", "string").add("host", "string").add("path", "string")
)
PREFIX_BYTES = 4


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from `(verdict, host, path)` tuples."""
    return create_small_dataframe(spark, rules, RULES_SCHEMA)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return `page_id, host, path, rule, verdict` for every row of `pages` (`page_id`, `url`).

    The host runs from the first '://' to '/', '?', '#' or the end, with A-Z lower-cased, and the path from
    there to '?', '#' or the end. Both are empty for a null URL or one without '://'. A rule (`verdict`,
    `host`, `path`) matches its host and all subdomains if its path is a prefix of the URL's. The longest
    rule takes precedence, with ties broken by longer host, then block over allow. If no rule matches,
    `rule` is null and the verdict is `default`.

    A rule without a host, or with a verdict other than 'allow' or 'block', is ignored; one without a path
    matches every path. Duplicate rows and null ids are classified normally. The number of expressions per
    URL is bounded by the distinct rule shapes, regardless of URL length. Empty input gives empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be '{ALLOW}' or '{BLOCK}'")
    rule_lookup = LookupTable.computed(_hash_rules(rules, prefix_bytes), "prefix")
    shapes = _RuleShapes.of(rule_lookup.table)

    host, path = (
        regexp_extract(coalesce("url", lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    urls = pages.select("page_id", _lower_ascii(host).alias("host"), path.alias("path"))
    # Deduplicate on the part of the URL that rules can match, so each scope is expanded once even for high-volume hosts.
    urls = urls.withColumn("scope", shapes.scope(col("host"), col("path")))
    expressions = shapes.expand(urls.select("scope").distinct())
    hashed = expressions.select("scope", _sha256(col("expression")).alias("digest"))
    candidates = rule_lookup.join(
        hashed.withColumn("prefix", substring("digest", 1, prefix_bytes))
    )

    precedence = struct(
        F.length("rule"), F.length("rule_host"), col("verdict") == BLOCK
    )
    best_match = max_by(struct("rule", "verdict"), precedence).alias("winner")
    best_matches = (
        candidates.filter("digest = rule_digest")
        .groupBy("scope")
        .agg(best_match)
        .select("scope", "winner.*")
    )
    classified = LookupTable.computed(best_matches, "scope").join(urls, "left")
    return classified.select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("verdict", lit(default)).alias("verdict"),
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _sha256(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    well_formed = ~host.contains("/") & ((path == "") | path.startswith("/"))
    error_message = format_string(
        "the rule for '%s' and '%s' needs a host without '/' and a path from '/'",
        host,
        path,
    )
    rule = when(well_formed, concat(host, path)).otherwise(raise_error(error_message))
    usable = rules.filter(col("verdict").isin(ALLOW, BLOCK) & (col("host") != ""))
    normalised = usable.select(
        "verdict", host.alias("rule_host"), path.alias("rule_path"), rule.alias("rule")
    ).distinct()
    hashed = normalised.withColumn("rule_digest", _sha256(col("rule")))
    return hashed.withColumn("prefix", substring("rule_digest", 1, prefix_bytes))


@dataclass(frozen=True)
class _RuleShapes:
    """The distinct host suffix and path prefix sizes in the rules. No list is longer than the longest rule."""

    label_counts: list[int]
    folder_depths: list[int]
    other_lengths: list[int]
    longest_path: int

    @classmethod
    def of(cls, rules: DataFrame) -> _RuleShapes:
        is_folder = col("rule_path").endswith("/")
        stats = rules.agg(
            collect_set(size(split("rule_host", r"\."))),
            collect_set(when(is_folder, size(split("rule_path", "/")) - 1)),
            collect_set(when(~is_folder, F.length("rule_path"))),
            coalesce(F.max(F.length("rule_path")), lit(0)),
        )
        return cls(*stats.first())

    def scope(self, host: Column, path: Column) -> Column:
        """Truncate a URL to the longest host suffix and path prefix that any rule could match."""
        host_suffix = substring_index(host, ".", max(self.label_counts, default=0) * -1)
        return concat(host_suffix, substring(path, 1, self.longest_path))

    def expand(self, scopes: DataFrame) -> DataFrame:
        """Return `scope, expression` for each host suffix and path prefix combination of these shapes."""

        def sorted_int_array(values: list[int]) -> Column:
            return lit(sorted(values)).cast("array<int>")

        def take_parts(text: Column, separator: str, count: Column) -> Column:
            return call_function("substring_index", text, lit(separator), count)

        host = substring_index("scope", "/", 1)
        path = substr("scope", F.length(host) + 1)
        suffixes = transform(
            sorted_int_array(self.label_counts),
            lambda count: take_parts(host, ".", -count),
        )
        folders = transform(
            sorted_int_array(self.folder_depths),
            lambda depth: concat(take_parts(path, "/", depth), lit("/")),
        )
        other_prefixes = transform(
            sorted_int_array(self.other_lengths), lambda length: left(path, length)
        )
        prefixes = F.filter(
            array_union(folders, other_prefixes), lambda prefix: path.startswith(prefix)
        )
        return (
            scopes.withColumn("suffix", explode(array_distinct(suffixes)))
            .withColumn("path_prefix", explode(prefixes))
            .select("scope", concat("suffix", "path_prefix").alias("expression"))
        )
