"""URL allow/block filtering by host and path, using Bloom filter cascades instead of a join."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.bloom import BloomFilterCascade
from playmart.operators.ranking import filter_not_null
from playmart.sources.scratch import materialized

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased ``host`` and the ``path`` of a URL.

    Both are empty if the URL is null or has no ``://``.
    """
    host, path = (
        F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, matched ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has a ``verdict`` (allow or block), a ``host`` and a ``path``. A rule matches its host
    and all subdomains when its path is a prefix of the URL's. An empty or null rule path matches
    all paths; any other must start with a slash. The longest rule wins, with ties broken by the
    longer host and then in favor of block. Rules without a host or verdict are ignored. If no rule
    matches, as for a null URL, ``rule`` is null and the verdict is ``default``. Duplicate rows are
    preserved.

    Each URL has one lookup key (host suffix plus path prefix) per rule shape (host label count and
    path length). One cascade tests whether a key is a rule, and another whether that rule blocks.
    They are exact only for these pages, so ``pages`` must not change before the result is read.
    """
    parsed_pages = pages.select("page_id", *parse_host_and_path(F.col("url")))
    with materialized(_with_rule_keys(rules)) as keyed_rules:
        lookup_keys = _build_lookup_keys(
            keyed_rules.select("labels", "length").distinct().collect()
        )
        rule_filter = BloomFilterCascade.of(
            keyed_rules, parsed_pages.select(F.explode(lookup_keys).alias("key"))
        )
        block_filter = BloomFilterCascade.of(
            keyed_rules.filter("verdict = 'block'"), keyed_rules
        )
    matching_keys = F.filter(lookup_keys, rule_filter.contains)
    best_rule = F.array_max(F.transform(matching_keys, _rule_precedence))["key"]
    verdict = (
        F.when(F.isnull("rule"), default)
        .when(block_filter.contains(F.col("rule")), "block")
        .otherwise("allow")
    )
    return parsed_pages.withColumn("rule", best_rule).withColumn("verdict", verdict)


def _with_rule_keys(rules: DataFrame) -> DataFrame:
    """Return each valid rule's ``verdict``, ``key``, host ``labels`` count and path ``length``."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return (
        filter_not_null(rules, "verdict")
        .filter(host != "")
        .select(
            "verdict",
            F.concat(host, path).alias("key"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("length"),
        )
    )


def _build_lookup_keys(shapes: Sequence[tuple[int, int]]) -> Column:
    def build_key(shape: Column) -> Column:
        host_suffix = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape[0]
        )
        return F.concat(host_suffix, F.left("path", shape[1]))

    shapes_sql = ", ".join(
        f"array({n_labels}, {path_length})" for n_labels, path_length in shapes
    )
    return F.transform(
        F.expr(f"array({shapes_sql})").cast("array<array<int>>"), build_key
    )


def _rule_precedence(key: Column) -> Column:
    host_length = F.length(F.substring_index(key, "/", 1))
    return F.struct(
        F.length(key).alias("length"), host_length.alias("host"), key.alias("key")
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
