"""Classify URLs with explicit rules, falling back to learnt path templates.

Each host's paths form a tree. Segments that only identify a page become wildcards, sibling
branches whose labels do not differ significantly are merged, and a resulting template is blocked
if its smoothed rate of unwanted pages is high. Unlabelled URLs inherit their template's verdict, so
a few labelled pages can exclude a whole section of a site from crawling.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    count,
    count_if,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from wardbook.llm.rows import store

ALLOW, BLOCK = "allow", "block"

_COUNT_COLUMNS = ("urls", "labelled", "unwanted")

# Keywords typical of gambling, pharmacy and loan spam.
_SPAM_WORDS = (
    r"(?i)\b(?:bets|betting|casino|jackpot|payday loans?|pills|poker|viagra)\b"
)


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and classifying path templates.

    A branch with fewer than ``least_urls`` URLs becomes a wildcard. A branch whose unwanted rate
    is within ``significance`` standard errors of its siblings' is merged with them. Paths are split
    into at most ``depth`` segments, with the remainder in the last. A template's purity is its
    unwanted rate, smoothed with ``prior_weight`` pseudo-counts at a rate of ``prior_share``.
    Templates with a purity of at least ``reject_at`` are blocked.
    """

    least_urls: int = 5
    significance: float = 2.0
    depth: int = 6
    prior_share: float = 0.2
    prior_weight: float = 2.0
    reject_at: float = 0.7


def mentions_spam(html: Column) -> Column:
    """Return a weak label for whether a page contains spam keywords, or null if ``html`` is null."""
    return html.rlike(_SPAM_WORDS)


def filter_urls(
    pages: DataFrame,
    is_unwanted: Column,
    rules: Sequence[UrlRule] = (),
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Allow or block the ``url`` of each ``page_id``. ``is_unwanted`` is a nullable page label.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity``, one
    row per input row. The longest matching rule applies, with block taking precedence on ties.
    Pages blocked by a rule also count as unwanted. A null URL or one without ``://`` has an empty
    host and path. Duplicate rows are counted once, and unlabelled templates are allowed.
    """
    url_parts = [
        regexp_extract("url", "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    ]
    host = translate(url_parts[0], string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id",
        host.alias("host"),
        url_parts[1].alias("path"),
        is_unwanted.alias("label"),
    ).fillna("", ["host", "path"])
    urls = parsed.withColumns(
        {"ruling": _match_rule(rules), "shape": _path_pattern(settings.depth)}
    )
    urls = store(urls, "urls")

    label = when(col("ruling.verdict") == BLOCK, True).otherwise(col("label"))
    patterns = (
        urls.distinct()
        .groupBy("host", "shape")
        .agg(
            count("*").alias("urls"),
            count(label).alias("labelled"),
            count_if(label).alias("unwanted"),
        )
    )
    scored = _with_purity(_with_templates(patterns, settings), settings)
    template_verdict = when(col("purity") >= settings.reject_at, BLOCK).otherwise(ALLOW)
    return urls.join(scored, ["host", "shape"]).select(
        "page_id",
        "host",
        "path",
        "ruling.rule",
        coalesce("ruling.verdict", template_verdict).alias("verdict"),
        concat(lit("/"), array_join("template", "/")).alias("template"),
        "purity",
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the highest-priority matching ``rule`` and its ``verdict``, or null if none matches."""
    match_exprs = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        matches_host = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        match_exprs.append(
            when(matches_host & col("path").startswith(rule.path), rule_struct)
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _path_pattern(depth: int) -> Column:
    """Split ``path`` into segments, replacing hexadecimal ids and numbers with wildcards."""
    path = regexp_replace(btrim("path", lit("/")), "[0-9A-Fa-f-]{16,}", "{id}")
    path = regexp_replace(path, "[0-9]+", "{n}")
    return array_remove(split(path, "/+", depth), "")


def _sum_counts(prefix: str = "") -> list[Column]:
    return [F.sum(name).alias(prefix + name) for name in _COUNT_COLUMNS]


def _with_templates(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    """Build templates breadth-first for all hosts, combining the subtrees of merged branches."""
    patterns = store(
        patterns.withColumn("template", array().cast("array<string>")), "shapes"
    )
    parent_key = ["host", "template"]
    for level in range(patterns.agg(F.max(size("shape"))).first()[0] or 0):
        patterns = patterns.withColumn("segment", get("shape", level))
        completed = patterns.filter("segment IS NULL")
        active = patterns.filter("segment IS NOT NULL")
        branches = store(
            active.groupBy(*parent_key, "segment").agg(*_sum_counts()), "branches"
        )
        parents = branches.groupBy(*parent_key).agg(
            count("*").alias("branches"), *_sum_counts("all_")
        )
        template_segment = when(_should_merge(settings), "*").otherwise(col("segment"))
        segment_lookup = branches.join(store(parents, "parents"), parent_key)
        segment_lookup = segment_lookup.select(
            *parent_key, "segment", template_segment.alias("name")
        )
        extended = active.join(segment_lookup, [*parent_key, "segment"])
        extended = extended.withColumn(
            "template", array_append("template", col("name"))
        )
        patterns = store(
            extended.drop("name").unionByName(completed).drop("segment"), "shapes"
        )
    return patterns


def _should_merge(settings: TreeSettings) -> Column:
    """Check whether a branch is rare or similar to its siblings under a two-proportion z-test."""
    n_branch = col("labelled")
    n_rest = col("all_labelled") - col("labelled")
    pooled_rate = try_divide("all_unwanted", "all_labelled")
    residual = col("unwanted") - n_branch * pooled_rate
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * n_branch
        * try_divide(n_rest, col("all_labelled"))
    )
    is_similar = (
        (n_branch > 0)
        & (n_rest > 0)
        & (residual**2 <= settings.significance**2 * variance)
    )
    return (col("branches") > 1) & ((col("urls") < settings.least_urls) | is_similar)


def _with_purity(patterns: DataFrame, settings: TreeSettings) -> DataFrame:
    smoothed_unwanted = F.sum("unwanted") + settings.prior_weight * settings.prior_share
    purity = smoothed_unwanted / (F.sum("labelled") + settings.prior_weight)
    templates = store(
        patterns.groupBy("host", "template").agg(purity.alias("purity")), "templates"
    )
    return patterns.drop(*_COUNT_COLUMNS).join(templates, ["host", "template"])
