"""Tests for URL rules, link extraction, and host scores against an exact PageRank solution."""

from __future__ import annotations

import random

import numpy as np

from tallyweave.llm.queries import URL_RULES
from tallyweave.llm.tables import SCHEMAS
from tallyweave.llm.url_filter import (
    UrlRule,
    extract_host_links,
    compute_host_reputation,
    classify_urls,
)
from tests.llm.support import assert_colliding_columns_preserved, with_colliding_columns
from tests.support import LARGE_INPUT_CONF, assert_rows_equal, frame, settings

LINKS_SCHEMA = "src string, dst string"
SEEDS_SCHEMA = "host string, trusted double, blocked double"


def exact_pagerank(links, weights, damping):
    size = len(weights)
    restart = np.array(weights) / sum(weights)
    transition = np.zeros((size, size))
    for src, dst in links:
        transition[dst, src] = src != dst
    out_degree = transition.sum(axis=0)
    transition = np.where(
        out_degree > 0, transition / np.maximum(out_degree, 1), restart[:, None]
    )
    return size * np.linalg.solve(
        np.eye(size) - damping * transition, (1 - damping) * restart
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/21", "example.org", "/en/21", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://anexample.org/es/", "anexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://b.com?to=http://c.com/de/", "b.com", "", None, "allow"),
        ("ftp://É.com/de/\n", "É.com", "/de/\n", "com/de/", "block"),
        ("http://d.com:80/de/", "d.com:80", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_colliding_columns(
        frame(spark, [case[:1] for case in cases], "url string"), "host", "rule"
    )
    classified = classify_urls(pages, URL_RULES, frame(spark, [], LINKS_SCHEMA))
    assert_rows_equal(
        classified.select("url", "host", "path", "rule", "verdict"), cases
    )
    assert_colliding_columns_preserved(classified.collect())


def test_extracts_distinct_cross_host_links_from_anchors(spark):
    html = (
        '<a href="https://B.test/x"><A class="c" HREF=//c.test><a href=\'http://b.test?q\'>'
        '<a href="/local"><a href="http://a.test/self"><img src="http://d.test/i">'
        '<a data-href="http://e.test">'
        + "<p>filler</p>" * 50_000
        + '<a\nhref="http://f.test">'
    )
    pages = [(1, "http://a.test/", html), (2, None, html), (3, "http://g.test", None)]
    links = extract_host_links(frame(spark, pages, SCHEMAS["pages"]))
    assert_rows_equal(
        links, [("a.test", "b.test"), ("a.test", "c.test"), ("a.test", "f.test")]
    )


def test_scores_match_exact_pagerank_within_tolerance(spark):
    rng, size = random.Random(0), 60
    links = [
        (rng.randrange(50), rng.choice([0, rng.randrange(size)])) for _ in range(400)
    ]
    trusted = [float(i % 7 == 1) for i in range(size)]
    blocked = [i % 5 / 4 for i in range(size)]
    seeds = frame(spark, zip(map(str, range(size)), trusted, blocked), SEEDS_SCHEMA)
    edges = frame(
        spark, [(str(a), str(b)) for a, b in links] + [(None, "1")], LINKS_SCHEMA
    )
    with settings(spark, LARGE_INPUT_CONF):
        scores = compute_host_reputation(edges, seeds, 0.7, 0.01).collect()
    _, trust, distrust = zip(*sorted(scores, key=lambda row: int(row.host)))
    assert np.abs(trust - exact_pagerank(links, trusted, 0.7)).mean() < 0.01
    reversed_links = [link[::-1] for link in links]
    assert np.abs(distrust - exact_pagerank(reversed_links, blocked, 0.7)).mean() < 0.01


def test_trust_propagates_forward_and_distrust_backward(spark):
    links = [
        ("good", "friend"),
        ("feeder", "bad"),
        ("far", "feeder"),
        ("bad", "victim"),
    ]
    links += [("fan", "listed")]
    verdicts = dict.fromkeys(["good", "friend", "victim", "alone"], "allow")
    verdicts |= dict.fromkeys(["bad", "feeder", "far", "fan"], "block")
    pages = frame(spark, [(f"http://{host}/",) for host in verdicts], "url string")
    rules = [UrlRule("allow", "good"), UrlRule("allow", "bad"), UrlRule("block", "bad")]
    seeds = frame(spark, [("listed", None, 1.0)], SEEDS_SCHEMA)
    edges = frame(spark, links, LINKS_SCHEMA)
    classified = classify_urls(pages, rules, edges, seeds, damping=0.5, tolerance=0.1)
    assert_rows_equal(classified.select("host", "verdict"), verdicts.items())


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_urls(
            frame(spark, [], "url string"), [], frame(spark, [], LINKS_SCHEMA)
        ).collect()
        == []
    )
