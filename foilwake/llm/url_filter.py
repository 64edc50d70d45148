"""URL filtering with static rules and path templates learned from labelled URLs, using only built-in Spark functions.

Each host has a tree of path segments, built one level at a time for all hosts at once. Numbers and ids are
normalised to wildcards by regex, and infrequent segments become ``*``. Siblings with similar label distributions are
merged along with their subtrees. Each URL maps to a template, which is rejected if its smoothed bad-label rate
is high. Only counts are shuffled, so the job tolerates any amount of host skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    format_string,
    get,
    least,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    repeat,
    size,
    spark_partition_id,
    split,
    sqrt,
    struct,
    substr,
    trim,
    try_divide,
    when,
)

from foilwake.llm.documents import ascii_lower
from foilwake.operators.lookup import Lookup
from foilwake.session import write_out

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = r"(?i)\b(?=[a-f-]{0,40}\d)[0-9a-f][0-9a-f-]{14,}[0-9a-f]\b"
_PATTERN_COLUMNS = ("host", "segments")
_COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeConfig:
    """Settings for building template trees and scoring their templates.

    A segment with fewer than ``min_urls`` URLs becomes a wildcard. A branch with fewer than ``min_labels`` labels is
    never merged. Other branches merge if they are within ``max_z`` standard errors of their siblings' pooled
    bad-label rate; the rest are split into ``bands`` bins by their own rate and merged per bin. Trees grow until no
    node has ``min_urls`` URLs with segments remaining. If ``depth`` is set, the path beyond that level is treated as
    one final segment. ``smoothing`` is the weight of the prior (the overall rate) as a label pseudocount, and a
    template with labels is rejected if its smoothed rate is at least ``min_purity``.
    """

    min_urls: int = 5
    min_labels: int = 5
    max_z: float = 2.0
    bands: int = 4
    depth: int | None = None
    smoothing: float = 2.0
    min_purity: float = 0.8


@dataclass(frozen=True)
class TemplateTree:
    """The path trees of all hosts, stored as the non-``*`` branches per level and the counts per template."""

    levels: list[Lookup]
    templates: Lookup
    prior: float
    growth: TreeConfig

    @classmethod
    def grow(
        cls, examples_df: DataFrame, config: TreeConfig = TreeConfig()
    ) -> TemplateTree:
        """Fit the trees on all ``url`` and ``bad`` rows. Rows with a null ``bad`` affect only the tree structure."""
        patterns_df = write_out(
            examples_df.select(*_normalise_url(config), col("bad").cast("boolean"))
            .groupBy(*_PATTERN_COLUMNS)
            .agg(
                count("*").alias("urls"),
                count("bad").alias("labelled"),
                count_if("bad").alias("bad"),
            )
            .withColumn("node", col("host"))
        )
        num_labelled, num_bad = patterns_df.agg(F.sum("labelled"), F.sum("bad")).first()
        levels, completed_dfs = [], []
        while _can_branch(patterns_df, config):
            level = len(levels)
            levels.append(
                Lookup(_find_branches(patterns_df, level, config), ["node", "segment"])
            )
            completed_df, patterns_df = _descend_one_level(
                patterns_df, level, levels[-1]
            )
            completed_dfs.append(completed_df)
        templates = Lookup(
            _sum_counts(_assign_templates(completed_dfs, patterns_df), "node"), ["node"]
        )
        return cls(
            levels, templates, ((num_bad or 0) + 1) / ((num_labelled or 0) + 2), config
        )

    def judge(self, pages_df: DataFrame) -> DataFrame:
        """Score each input row, returning its ``page_id`` and ``url`` with ``template``, ``purity`` and ``rejected``.

        A template without labels, such as one from an unseen host, falls back to the prior and is not rejected.
        """
        urls_df = pages_df.select(
            "page_id",
            "url",
            *_normalise_url(self.growth),
            spark_partition_id().alias("part"),
        )
        patterns_df = write_out(
            urls_df.groupBy(*_PATTERN_COLUMNS).count().withColumn("node", col("host"))
        )
        completed_dfs = []
        for level, branches in enumerate(self.levels):
            completed_df, patterns_df = _descend_one_level(patterns_df, level, branches)
            completed_dfs.append(completed_df)

        smoothing = self.growth.smoothing
        smoothed_rate = try_divide(
            col("bad") + smoothing * self.prior, col("labelled") + smoothing
        )
        is_rejected = (col("labelled") > 0) & (smoothed_rate >= self.growth.min_purity)
        scores_df = self.templates.attach(
            _assign_templates(completed_dfs, patterns_df),
            spread_by="segments",
            how="left",
        ).select(
            *_PATTERN_COLUMNS,
            "count",
            col("node").alias("template"),
            coalesce(smoothed_rate, lit(self.prior)).alias("purity"),
            coalesce(is_rejected, lit(False)).alias("rejected"),
        )
        scored_urls_df = Lookup(scores_df, _PATTERN_COLUMNS, uses="count").attach(
            urls_df, spread_by="part"
        )
        return scored_urls_df.select("page_id", "url", "template", "purity", "rejected")


def filter_urls(
    pages_df: DataFrame, tree: TemplateTree, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template``, ``purity`` and ``rejected`` per row.

    The longest matching rule sets the verdict, with ties broken by rule order. If no rule matches, the tree is used.
    URLs that are null or lack ``://`` have an empty host and path. Duplicate rows get the same result.
    """
    scored_urls_df = tree.judge(pages_df).withColumns(
        {"host": url_host(), "path": url_path()}
    )
    tree_verdict = when(col("rejected"), "block").otherwise("allow")
    return scored_urls_df.withColumn("fitting", _match_rule(rules)).select(
        "page_id",
        "host",
        "path",
        "fitting.rule",
        coalesce("fitting.verdict", tree_verdict).alias("verdict"),
        "template",
        "purity",
        "rejected",
    )


def label_crawl(
    pages_df: DataFrame, rules: Sequence[UrlRule] = (), max_symbol_ratio: float = 0.1
) -> DataFrame:
    """Generate heuristic training labels for :meth:`TemplateTree.grow` from an unlabelled crawl.

    A matching rule takes precedence. Otherwise a page is bad if it has no visible text or too many symbols, and
    is left unlabelled if its ``html`` is null.
    """
    visible_text = regexp_replace(
        "html", r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*>", ""
    )
    parsed_df = pages_df.select(
        "url",
        url_host().alias("host"),
        url_path().alias("path"),
        trim(visible_text).alias("shown"),
    )
    symbol_count = length("shown") - length(
        regexp_replace("shown", r"[!#$%&*|~^=]+", "")
    )
    is_low_quality = symbol_count >= max_symbol_ratio * length("shown")
    return parsed_df.select(
        "url",
        coalesce(_match_rule(rules).verdict == "block", is_low_quality).alias("bad"),
    )


def url_host() -> Column:
    """Extract the host from ``url``: the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased."""
    return ascii_lower(regexp_extract(coalesce("url", lit("")), _URL_PATTERN, 1))


def url_path() -> Column:
    """Extract the path from ``url``: the text after the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, 2)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a (``rule``, ``verdict``) struct for the longest rule matching the ``host`` and ``path`` columns, or null."""
    match_exprs = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalise_url(config: TreeConfig) -> list[Column]:
    """Return the URL's ``host`` (the tree root) and path ``segments``, with numbers and ids replaced by wildcards."""
    normalised_path = regexp_replace(
        regexp_replace(url_path(), _HEX_ID_PATTERN, "{id}"), r"\d+", "{n}"
    )
    limit = -1 if config.depth is None else config.depth + 1
    return [
        url_host().alias("host"),
        split(substr(normalised_path, lit(2)), "/", limit).alias("segments"),
    ]


def _can_branch(patterns_df: DataFrame, config: TreeConfig) -> bool:
    """Return whether any node has enough URLs to have a child other than ``*``."""
    return (
        not _sum_counts(patterns_df, "node")
        .filter(col("urls") >= config.min_urls)
        .isEmpty()
    )


def _find_branches(patterns_df: DataFrame, level: int, config: TreeConfig) -> DataFrame:
    """Map each (``node``, ``segment``) pair with at least ``min_urls`` URLs to its ``branch``.

    A merged branch is named after its smallest segment and the number of other segments, e.g. ``{de+2}``.
    """
    children_df = _sum_counts(
        patterns_df.withColumn("segment", get("segments", level)).dropna(),
        "node",
        "segment",
    )
    frequent_df = write_out(children_df.filter(col("urls") >= config.min_urls))
    has_enough_labels = col("labelled") >= max(config.min_labels, 1)

    siblings_df = frequent_df.filter(has_enough_labels)
    member_count = count("*").alias("members")
    pooled_rates_df = siblings_df.groupBy("node").agg(
        (F.sum("bad") / F.sum("labelled")).alias("pooled"), member_count
    )
    bad_rate = col("bad") / col("labelled")
    pooled_rate = col("pooled")
    is_inlier = F.abs(bad_rate - pooled_rate) <= config.max_z * sqrt(
        pooled_rate * (1 - pooled_rate) / col("labelled")
    )
    rate_bin = least(floor(bad_rate * config.bands), lit(config.bands - 1))
    joined_df = Lookup(pooled_rates_df, ["node"], uses="members").attach(
        siblings_df, spread_by="segment"
    )
    binned_df = joined_df.select(
        "node", "segment", when(is_inlier, -1).otherwise(rate_bin).alias("kind")
    )

    branch_name = when(count("*") == 1, F.min("segment")).otherwise(
        format_string("{%s+%d}", F.min("segment"), count("*") - 1)
    )
    branch_names_df = binned_df.groupBy("node", "kind").agg(
        branch_name.alias("branch"), member_count
    )
    merged_df = Lookup(branch_names_df, ["node", "kind"], uses="members").attach(
        binned_df, spread_by="segment"
    )
    unmerged_df = frequent_df.filter(~has_enough_labels).withColumn(
        "branch", col("segment")
    )
    return merged_df.select("node", "segment", "branch").union(
        unmerged_df.select("node", "segment", "branch")
    )


def _descend_one_level(
    patterns_df: DataFrame, level: int, branches: Lookup
) -> tuple[DataFrame, DataFrame]:
    """Advance each pattern's ``node`` one level, materialize the result, and split it into completed and remaining paths."""
    joined_df = branches.attach(
        patterns_df.withColumn("segment", get("segments", level)),
        spread_by="segments",
        how="left",
    )
    child_node = concat_ws("/", "node", coalesce("branch", lit("*")))
    next_level_df = write_out(
        joined_df.withColumn("node", child_node).drop("segment", "branch")
    )
    has_more_segments = size("segments") > level + 1
    return next_level_df.filter(~has_more_segments), next_level_df.filter(
        has_more_segments
    )


def _assign_templates(
    completed_dfs: list[DataFrame], remaining_df: DataFrame
) -> DataFrame:
    """Union the patterns completed at each level with the deeper ones, whose remaining segments all become ``*``."""
    wildcard_suffix = repeat(lit("/*"), size("segments") - len(completed_dfs))
    return reduce(
        DataFrame.unionByName,
        completed_dfs,
        remaining_df.withColumn("node", concat("node", wildcard_suffix)),
    )


def _sum_counts(patterns_df: DataFrame, *keys: str) -> DataFrame:
    return patterns_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
