"""Allow or block URLs by host and path rules, for rule lists of any size.

Each URL is expanded into lookup expressions: a host suffix followed by a path prefix. These are
joined to the rules on the first four bytes of their SHA-256 digest, and matches are verified against
the full digest. Only the (host label count, path length) shapes present in the rules are expanded,
so even a very long URL produces a bounded number of rows.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count_if,
    explode,
    expr,
    from_json,
    left,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    sequence,
    sha2,
    size,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from marketlens.llm.expressions import lower_ascii
from marketlens.operators.joins import lookup_join
from marketlens.sources.storage import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"
PREFIX_BYTES = 4

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return the `host`, `path`, best matching `rule` and `verdict` for each row of `pages` (`page_id`, `url`).

    A rule (`verdict`, `host`, `path`) matches its host and all subdomains if its path is a prefix of the URL's
    path. The longest match takes precedence; ties go to the longer host, then to block rules. If no rule
    matches, `rule` is null and the verdict is `default`.

    A URL that is null or has no `://` has an empty host and path. Null ids and duplicate rows are
    preserved, and other columns are ignored. A rule without a host or verdict is skipped,
    and one without a path matches every path. Either table may be empty.
    """
    valid_rules = rules.filter((col("host") != "") & col("verdict").isNotNull()).select(
        "verdict",
        lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    )
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        # Count duplicate rows per input partition so that no single task has to restore them all.
        spark_partition_id().alias("origin"),
    )
    exploded = parsed.select(
        "*", posexplode_outer(_expression_digests(valid_rules)).alias("at", "digest")
    )
    probes = exploded.withColumn("prefix", _prefix(col("digest"), prefix_bytes))
    candidates = lookup_join(
        probes,
        _group_rules_by_prefix(valid_rules, prefix_bytes),
        "prefix",
        spread_by="origin",
    )

    best_match = array_max(F.filter("rules", lambda rule: rule.digest == col("digest")))
    page_matches = candidates.groupBy(*parsed.columns).agg(
        F.max(best_match).alias("winner"),
        count_if(expr("coalesce(at, 0) = 0")).alias("copies"),
    )
    return page_matches.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "page_id",
        "host",
        "path",
        "winner.rule",
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )


def _expression_digests(rules: DataFrame) -> Column:
    """Hash each (`host` suffix, `path` prefix) pair whose label count and path length match those of a rule."""
    # Collects at most one row per (label count, path length), regardless of the number of rules.
    shapes = (
        rules.select(_count_host_labels(col("host")), length("path"))
        .distinct()
        .collect()
    )
    shapes_array = from_json(lit(json.dumps(sorted(shapes))), "array<array<int>>")

    def is_applicable(shape: Column) -> Column:
        return (shape[1] <= length("path")) & (
            shape[0] <= _count_host_labels(col("host"))
        )

    def compute_digest(shape: Column) -> Column:
        host_suffix = call_function("substring_index", col("host"), lit("."), -shape[0])
        return _digest(host_suffix, left("path", shape[1]))

    return transform(F.filter(shapes_array, is_applicable), compute_digest)


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _group_rules_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Group rules by digest prefix, collecting them as structs that sort by precedence."""
    digest = _digest(col("host"), col("path"))
    rule = concat("host", "path")
    rule_struct = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        (col("verdict") == BLOCK).alias("blocks"),
        "verdict",
        rule.alias("rule"),
        digest.alias("digest"),
    )
    grouped = rules.groupBy(_prefix(digest, prefix_bytes).alias("prefix")).agg(
        collect_set(rule_struct).alias("rules")
    )
    return materialize(grouped)


def _digest(host: Column, path: Column) -> Column:
    # Hosts never contain "#", so it is a safe delimiter between host and path.
    return unhex(sha2(concat(host, lit("#"), path), 256))


def _prefix(digest: Column, num_bytes: int) -> Column:
    return conv(F.hex(substring(digest, 1, num_bytes)), 16, 10).cast("long")
