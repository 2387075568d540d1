"""URL filtering by explicit allow/block rules, with link-based host reputation as a fallback.

Trust propagates from seed hosts along links, as in TrustRank (Gyöngyi, Garcia-Molina and Pedersen,
VLDB 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them (Krishnan
and Raj, AIRWeb 2006). Both scores are personalised PageRank over the host graph.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from tallyweave.llm.columns import with_lookup_columns, matches, null_to_empty
from tallyweave.operators.graph.edges import degrees, simplify_edges
from tallyweave.operators.graph.fanout import PartitionedEdges
from tallyweave.scratch import StagedResult, materialize, stage

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if absent."""
    return _lower_ascii(regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to `?` or `#`; empty if the URL has no `://`."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def extract_host_links(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return the distinct `src`, `dst` host pairs linked by anchor tags, excluding self-links."""
    anchors = pages.select(
        extract_url_host(url_col).alias("src"),
        explode(matches(html_col, _LINKED_HOST_PATTERN, 1)).alias("dst"),
    )
    return simplify_edges(
        anchors.filter("src != ''").withColumn("dst", _lower_ascii(col("dst")))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    links: DataFrame,
    listed_hosts: DataFrame | None = None,
    max_distrust_share: float = 0.6,
    min_distrust: float = 0.1,
    damping: float = 0.85,
    tolerance: float = 0.01,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, and the host's `trust` and `distrust` scores.

    The longest matching rule applies, and block rules win ties. The rules also seed the scores,
    which propagate over the host `links`: a host's seed weights are the fractions of its pages
    that the rules allow and block. Large seed lists can be passed as `listed_hosts`, with a `host`
    column and the weight columns `trusted` and `blocked`.

    Each score averages 1 over all hosts. A URL that matches no rule is blocked if its host's
    distrust is at least `min_distrust` and exceeds `max_distrust_share` of the sum of both scores.

    A URL that is null or has no `://` gets an empty host and path, and is allowed. Hosts that are
    unreachable from the seeds are also allowed. Every row is classified, including duplicates, and
    empty input gives empty output. Input columns with the same names as the added ones are replaced.
    """
    host = extract_url_host(url_col)
    path = extract_url_path(url_col)
    rule_verdicts = materialize(
        pages.select(host.alias("key"), path.alias("path")).select(
            "key",
            _match_longest_rule(rules, col("key"), col("path"))["verdict"].alias(
                "verdict"
            ),
        )
    )
    seed_weights = [
        avg(col("verdict").eqNullSafe(verdict).cast("double")).alias(name)
        for verdict, name in (("allow", "trusted"), ("block", "blocked"))
    ]
    seeds = rule_verdicts.groupBy(col("key").alias("host")).agg(*seed_weights)
    if listed_hosts is not None:
        seeds = seeds.unionByName(listed_hosts.select(*seeds.columns))
    scores = compute_host_reputation(
        links, seeds, damping, tolerance
    ).withColumnRenamed("host", "key")

    def build_score_columns(match: Column) -> dict[str, Column]:
        return {
            "host": host,
            "path": path,
            "trust": match.trust,
            "distrust": match.distrust,
        }

    rule = _match_longest_rule(rules, col("host"), col("path"))
    trust = col("trust")
    distrust = col("distrust")
    is_distrusted = (distrust >= min_distrust) & (
        distrust > max_distrust_share * (trust + distrust)
    )
    verdict = coalesce(rule["verdict"], when(is_distrusted, "block").otherwise("allow"))
    scored_pages = with_lookup_columns(
        pages, host, materialize(scores), build_score_columns, keys_like=rule_verdicts
    )
    return scored_pages.withColumns({"rule": rule["name"], "verdict": verdict})


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Compute `trust` and `distrust` for every `host` in `links` or `seeds`; each score averages 1.

    `seeds` holds the `trusted` and `blocked` weights of each `host`. Duplicate rows are summed, and
    null or negative weights count as 0. A score with no seeds is 0 for all hosts. Links are
    deduplicated, and self-links and links with a null endpoint are dropped. The mean error is
    within `tolerance`.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    links = materialize(simplify_edges(links))
    measure_cols = ("trusted", "blocked", "out_deg", "in_deg")
    hosts = stage(
        degrees(links)
        .unionByName(seeds.withColumnRenamed("host", "id"), allowMissingColumns=True)
        .filter(col("id").isNotNull())
        .groupBy("id")
        .agg(*(F.sum(greatest(name, lit(0.0))).alias(name) for name in measure_cols)),
        trusted=F.sum("trusted"),
        blocked=F.sum("blocked"),
    )
    reversed_links = links.selectExpr("dst AS src", "src AS dst")
    trust = _personalised_pagerank(
        links, hosts, "trusted", "out_deg", damping, tolerance
    )
    distrust = _personalised_pagerank(
        reversed_links, hosts, "blocked", "in_deg", damping, tolerance
    )
    return trust.toDF("host", "trust").join(distrust.toDF("host", "distrust"), "host")


def _personalised_pagerank(
    edges: DataFrame,
    hosts: StagedResult,
    seed_col: str,
    degree_col: str,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Return each `id` with its score. Teleport and dangling-node mass is redistributed to the seeds.

    Each iteration shrinks the error by a factor of `damping`, so the remaining error is at most
    that iteration's change times `damping / (1 - damping)`.
    """
    if not hosts.metrics[seed_col]:
        return hosts.rows.select("id", lit(0.0))
    restart = col(seed_col) * (hosts.count / hosts.metrics[seed_col])
    has_links = col("degree") > 0
    mean_outflow = avg(when(has_links, col("score") * damping).otherwise(0.0))
    initial_cols = [
        restart.alias("restart"),
        col(degree_col).alias("degree"),
        restart.alias("score"),
    ]
    state = stage(hosts.rows.select("id", *initial_cols), passed_on=mean_outflow)

    with PartitionedEdges(edges) as partitioned_edges:
        while True:
            vertex_state = state.rows.selectExpr(
                "id", "restart", "degree", "score AS before", "0D AS flow"
            )
            senders = state.rows.filter(has_links).selectExpr(
                "id", "score / degree AS flow"
            )
            messages = partitioned_edges.send(senders).selectExpr("dst AS id", "flow")
            score = damping * F.sum("flow") + (1 - state.metrics["passed_on"]) * F.max(
                "restart"
            )
            passthrough_cols = [
                F.max(name).alias(name) for name in ("restart", "degree", "before")
            ]
            combined = vertex_state.unionByName(messages, allowMissingColumns=True)
            updated = combined.groupBy("id").agg(
                *passthrough_cols, score.alias("score")
            )
            mean_change = avg(F.abs(col("score") - col("before")))
            previous, state = state, stage(
                updated, passed_on=mean_outflow, change=mean_change
            )
            previous.release()
            if state.metrics["change"] * damping / (1 - damping) <= tolerance:
                return state.rows.select("id", "score")


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the `name` and `verdict` of the longest matching rule, or null if none matches."""
    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != "block", rule.name)
    )
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in ranked_rules
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
