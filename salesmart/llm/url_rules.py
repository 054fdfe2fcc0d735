"""Classify URLs against host and path allowlists and blocklists of any size.

Each URL is expanded into the few lookup expressions a rule could match, each a host suffix plus a path prefix.
These are joined to the rules on a four-byte prefix of their SHA-256 digests, and the full digest confirms a match.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    explode_outer,
    flatten,
    get,
    left,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from salesmart.functions.columns import quoted
from salesmart.operators.lookup import lookup_join

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_REGEX = "://([^/?#]*)([^?#]*)"
_PREFIX_BYTES = 4


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, key: str = "page_id", default: str = ALLOW
) -> DataFrame:
    """Return each page's ``key``, the ``host`` and ``path`` of its ``url``, the matched ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased. The path follows,
    up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest match takes precedence, with ties going to blocking rules. If
    nothing matches, the rule is null and the verdict is ``default``. A null rule path is treated as empty; rules
    with no host or with a verdict other than ``allow`` or ``block`` are ignored. Pages are deduplicated on key,
    host and path, including null keys, and other columns are ignored.
    """
    rules = _filter_valid_rules(rules)
    url = coalesce(col("url"), lit(""))
    parsed = pages.select(
        col(quoted(key)).alias("key"),
        _lowercase_ascii(regexp_extract(url, _HOST_AND_PATH_REGEX, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_REGEX, 2).alias("path"),
    )
    expanded = _with_digests(
        parsed.withColumn("expression", explode_outer(_url_lookup_expressions(rules)))
    )
    precedence = get(
        F.filter("rules", lambda rule: rule["digest"] == col("digest")), 0
    )["precedence"]
    grouped = lookup_join(expanded, _group_rules_by_prefix(rules), "prefix").groupBy(
        "key", "host", "path"
    )
    best_match = col("winner")
    verdict = (
        when(best_match["blocks"], BLOCK)
        .when(~best_match["blocks"], ALLOW)
        .otherwise(default)
    )
    return grouped.agg(F.max(precedence).alias("winner")).select(
        col("key").alias(key),
        "host",
        "path",
        best_match["expression"].alias("rule"),
        verdict.alias("verdict"),
    )


def _lowercase_ascii(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Normalize rules and keep the valid ones. The first slash in a valid rule's expression starts its path."""
    host = _lowercase_ascii(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (
        ~host.contains("/")
        & ((path == "") | path.startswith("/"))
        & col("verdict").isin(ALLOW, BLOCK)
    )
    return rules.filter(is_valid).select(
        host.alias("host"), path.alias("path"), "verdict"
    )


def _url_lookup_expressions(rules: DataFrame) -> Column:
    """Build a URL's lookup expressions for every host label count and path length found in the rules.

    The longest rule bounds the number of distinct counts and lengths, so they can be inlined in the query plan.
    """
    host, path = col("host"), col("path")
    n_labels = size(split(host, r"\."))
    label_counts, path_lengths = (
        lit(sorted(values)).cast("array<int>")
        for values in rules.agg(
            collect_set(n_labels), collect_set(length(path))
        ).first()
    )
    suffixes = transform(
        F.filter(label_counts, lambda n: n <= n_labels), lambda n: _host_suffix(host, n)
    )
    prefixes = transform(
        F.filter(path_lengths, lambda n: n <= length(path)), lambda n: left(path, n)
    )
    return flatten(
        transform(
            suffixes, lambda suffix: transform(prefixes, lambda p: concat(suffix, p))
        )
    )


def _host_suffix(host: Column, n_labels: Column) -> Column:
    return call_function("substring_index", host, lit("."), -n_labels)


def _with_digests(df: DataFrame) -> DataFrame:
    hashed = df.withColumn("digest", unhex(sha2("expression", 256)))
    return hashed.withColumn(
        "prefix",
        conv(F.hex(substring("digest", 1, _PREFIX_BYTES)), 16, 10).cast("long"),
    )


def _group_rules_by_prefix(rules: DataFrame) -> DataFrame:
    """Group rules by hash prefix. They are deduplicated first, so rules share a list only on a prefix collision."""
    expression = concat("host", "path").alias("expression")
    deduped = rules.groupBy(expression).agg(
        bool_or(col("verdict") == BLOCK).alias("blocks")
    )
    precedence = struct(
        length("expression").alias("length"), "blocks", "expression"
    ).alias("precedence")
    return (
        _with_digests(deduped)
        .groupBy("prefix")
        .agg(collect_list(struct("digest", precedence)).alias("rules"))
    )
