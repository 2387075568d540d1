"""Test queries with no reference SQL against error bounds or held-out accuracy thresholds."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cached_property
from statistics import fmean

import numpy as np
import pytest

from tallyweave.plans import messages_sql, posts_sql, songs_sql
from tests import brute_force
from tests.support import connect, collect_rows, run_cases_concurrently
from tests.test_queries import QUERIES, SQL

MIN_TRAINING_ROWS = 1_000


class GroundTruth:
    """Exact reference values computed from one data directory."""

    def __init__(self, data_dir: str) -> None:
        self._connection = connect(data_dir)

    def rows(self, sql: str) -> list[tuple]:
        return collect_rows(self._connection.sql(sql).to_arrow_table())

    @cached_property
    def edges(self):
        return self.rows("SELECT src_id, dst_id FROM like_edges")

    @cached_property
    def ids(self):
        member_ids = {
            member for (member,) in self.rows("SELECT member_id FROM members")
        }
        return sorted(member_ids.union(*self.edges))

    @cached_property
    def tag_ids(self):
        sql = "SELECT song_id, list(tag_id ORDER BY tag_id) FROM tag_ids GROUP BY ALL"
        return dict(self.rows(songs_sql.TAGGED_SONGS_CTE + sql))

    def sentences(self, fold: str):
        return self.rows(
            "SELECT DISTINCT sentence_id, cls, lower(text) FROM rated_sentences"
            f" WHERE fold = '{fold}' AND text IS NOT NULL AND cls BETWEEN 0 AND 4"
        )


def within(estimates: dict, exact: dict, rel_tol: float, abs_tol: int) -> float:
    """Return the fraction of estimates within `rel_tol` or `abs_tol`, whichever is looser."""
    assert estimates.keys() == exact.keys()
    return fmean(
        abs(estimates[key] - expected) <= max(rel_tol * expected, abs_tol)
        for key, expected in exact.items()
    )


def has_functional_dependency(pairs) -> bool:
    """Return whether the first element of each pair uniquely determines the second."""
    return len(set(pairs)) == len(dict(pairs))


def hourly_average_closed_windows(rows, truth):
    sql = "SELECT msg_key, sent_at, value FROM valid WHERE sent_at IS NOT NULL ORDER BY seq"
    hour, max_event_time = timedelta(hours=1), None
    values = defaultdict(list)
    on_time_counts = Counter()
    for key, sent_at, value in truth.rows(messages_sql.VALID_MESSAGES_CTE + sql):
        max_event_time = max(max_event_time or sent_at, sent_at)
        window = key, sent_at.replace(minute=0, second=0, microsecond=0)
        values[window].append(value)
        on_time_counts[window] += sent_at > max_event_time - hour
    closed_windows = {
        window for window in values if window[1] + 2 * hour <= max_event_time
    }
    emitted_windows = {row[:2] for row in rows}
    assert len(emitted_windows) == len(rows)
    assert (
        {window for window in closed_windows if on_time_counts[window]}
        <= emitted_windows
        <= closed_windows
    )
    for key, start, count, mean in rows:
        assert on_time_counts[key, start] <= count <= len(values[key, start])
        if count == len(values[key, start]):
            assert mean == pytest.approx(fmean(values[key, start]), nan_ok=True)


def approx_value_quantiles(rows, truth):
    sql = "SELECT msg_key, list(value) FROM valid WHERE NOT isnan(value) GROUP BY ALL"
    values = {
        key: np.array(key_values)
        for key, key_values in truth.rows(messages_sql.VALID_MESSAGES_CTE + sql)
    }
    assert {row[0]: row[1] for row in rows} == {
        key: len(key_values) for key, key_values in values.items()
    }
    for key, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values[key]
            assert (values[key] < estimate).sum() <= (quantile + 0.01) * count
            assert (values[key] <= estimate).sum() >= (quantile - 0.01) * count


def approx_heavy_keys(rows, truth):
    keys = truth.rows(
        "SELECT msg_key FROM kv_messages WHERE topic = 'avg' AND msg_key IS NOT NULL"
    )
    counts = Counter(key for (key,) in keys)
    assert {key for key in counts if counts[key] >= 0.005 * len(keys)} <= {
        row[0] for row in rows
    }
    for key, estimate, total in rows:
        assert total == len(keys)
        assert counts[key] >= 0.004 * total
        assert abs(estimate - counts[key]) <= 0.001 * total


def approx_country_authors(rows, truth):
    exact = truth.rows(
        f"{posts_sql.LABELLED_POSTS_CTE} SELECT country, received_at::DATE AS day, count(*),"
        " count(DISTINCT author_id) FROM tracked GROUP BY country, ROLLUP (day)"
    )
    assert Counter(row[:3] for row in rows) == Counter(row[:3] for row in exact)
    estimates, author_counts = (
        {row[:2]: row[3] for row in result} for result in (rows, exact)
    )
    assert within(estimates, author_counts, 0.05, 1) >= 0.95
    assert within(estimates, author_counts, 0.2, 3) == 1


def sentiment_model_training(rows, truth):
    test_rows = truth.sentences("test")
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in test_rows)
    predictions = {sentence_id: prediction for sentence_id, _, prediction in rows}
    assert set(predictions.values()) <= set(range(5))
    assert has_functional_dependency(
        [(text, predictions[sentence_id]) for sentence_id, _, text in test_rows]
    )
    if len(truth.sentences("train")) >= MIN_TRAINING_ROWS:
        majority_baseline = max(Counter(cls for _, cls, _ in rows).values()) / len(rows)
        assert (
            fmean(cls == prediction for _, cls, prediction in rows)
            >= majority_baseline + 0.2
        )


def model_sentiment_stream(rows, truth):
    tracked = truth.rows(
        f"{posts_sql.LABELLED_POSTS_CTE} SELECT seq, country, cls FROM tracked"
    )
    assert Counter(row[:2] for row in rows) == Counter(row[:2] for row in tracked)
    predictions = {seq: cls for seq, _, cls, _ in rows}
    assert set(predictions.values()) <= set(range(5))
    if len(truth.sentences("train")) >= MIN_TRAINING_ROWS:
        polarity_matches = [
            (predictions[seq] - 2) * (cls - 2) > 0
            for seq, _, cls in tracked
            if cls in (0, 4)
        ]
        assert fmean(polarity_matches) >= 0.7


def member_pagerank(rows, truth):
    assert dict(rows) == pytest.approx(
        brute_force.pagerank(truth.ids, truth.edges), rel=1e-3
    )


def mutual_reach_groups(rows, truth):
    assert sorted(rows) == sorted(brute_force.strong_components(truth.ids, truth.edges))


def approx_follower_reach(rows, truth):
    followers = brute_force.build_adjacency(brute_force.reverse_edges(truth.edges))
    reach = {
        member: len(brute_force.bfs_distances(member, followers, limit=3))
        for member in truth.ids
    }
    assert within(dict(rows), reach, 0.15, 1) >= 0.95
    assert within(dict(rows), reach, 0.5, 5) == 1
    assert all(estimate == 1 for member, estimate in rows if reach[member] == 1)


def member_age_estimates(rows, truth):
    order_by = "ORDER BY name DESC NULLS LAST, age DESC NULLS LAST"
    ages = dict(truth.rows(f"SELECT member_id, age FROM members {order_by}"))
    target_ages = {
        member: age for member, age in ages.items() if age is None or member % 5 == 0
    }
    assert sorted(row[:2] for row in rows) == sorted(target_ages.items())
    assert all(math.isfinite(estimate) for *_, estimate in rows)
    held_out = [(age, estimate) for _, age, estimate in rows if age is not None]
    if len(held_out) >= 200:
        train_mean = fmean(
            age for member, age in ages.items() if member not in target_ages
        )
        mae = fmean(abs(age - estimate) for age, estimate in held_out)
        assert mae <= 0.6 * fmean(abs(age - train_mean) for age, _ in held_out)


def approx_similar_songs(rows, truth):
    edges_sql = f"SELECT src_id, dst_id, weight FROM ({songs_sql.SIMILARITY_GRAPH_JOB})"
    exact = set(truth.rows(f"{edges_sql} WHERE src_id < dst_id"))
    false_negatives = exact - set(rows)
    assert len(rows) + len(false_negatives) == len(exact)
    assert len(false_negatives) <= math.ceil(0.05 * len(exact))
    assert all(weight < 1 for *_, weight in false_negatives)


def song_power_iteration_clusters(rows, truth):
    clusters = dict(rows)
    pairs = truth.rows(songs_sql.SIMILARITY_SELF_JOIN)
    assert sorted(song for song, _ in rows) == sorted({song for song, *_ in pairs})
    assert set(clusters.values()) <= set(range(20))
    assert all(clusters[a] == clusters[b] for a, b, weight in pairs if weight == 1)
    if len(rows) >= MIN_TRAINING_ROWS:
        assert max(Counter(clusters.values()).values()) < len(rows) / 4
        assert (
            fmean(clusters[a] == clusters[b] for a, b, weight in pairs if weight < 1)
            >= 0.95
        )


def song_tag_clusters(rows, truth):
    tag_sets = {song: tags for song, tags in truth.tag_ids.items() if len(tags) > 5}
    assert sorted(row[:2] for row in rows) == sorted(
        (song, len(tag_sets[song])) for song in tag_sets
    )
    assert has_functional_dependency(
        [(tuple(tag_sets[song]), cluster) for song, _, cluster in rows]
    )
    cluster_ids, assignments = np.unique(
        [cluster for *_, cluster in rows], return_inverse=True
    )
    assert set(cluster_ids) <= set(range(20))
    if len(rows) >= MIN_TRAINING_ROWS:
        tag_index = {tag: n for n, tag in enumerate(set().union(*tag_sets.values()))}
        vectors = np.zeros((len(rows), len(tag_index)))
        for vector, (song, size, _) in zip(vectors, rows):
            vector[[tag_index[tag] for tag in tag_sets[song]]] = size**-0.5
        centroids = np.array(
            [vectors[assignments == n].mean(axis=0) for n in range(len(cluster_ids))]
        )
        sq_distances = 1 - 2 * vectors @ centroids.T + (centroids**2).sum(axis=1)
        assigned_sq_distances = sq_distances[np.arange(len(rows)), assignments]
        assert len(cluster_ids) >= 10
        assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.9
        assert (
            assigned_sq_distances.sum()
            <= 0.96 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
        )


def song_tag_suggestions(rows, truth):
    held_out = {
        song: tags[song % len(tags)]
        for song, tags in truth.tag_ids.items()
        if len(tags) > 5
    }
    train_tags = {
        song: set(tags) - {held_out.get(song)} for song, tags in truth.tag_ids.items()
    }
    tag_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    tags_by_popularity = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))
    suggested = defaultdict(list)
    for song, rank, tag in sorted(rows):
        assert (
            tag in tag_counts
            and tag not in train_tags[song]
            and tag not in suggested[song]
        )
        suggested[song].append(tag)
        assert rank == len(suggested[song])
    assert suggested.keys() <= held_out.keys()
    assert all(
        len(suggested[song]) == min(10, len(tag_counts) - len(train_tags[song]))
        for song in held_out
    )
    if len(held_out) >= MIN_TRAINING_ROWS:

        def suggest_by_popularity(song):
            top_tags = tags_by_popularity[: len(train_tags[song]) + 10]
            return [tag for tag in top_tags if tag not in train_tags[song]][:10]

        hits = sum(tag in suggested[song] for song, tag in held_out.items())
        assert hits >= 2 * sum(
            tag in suggest_by_popularity(song) for song, tag in held_out.items()
        )


def parse_tree_sentiment(rows, truth):
    embeddings = dict(truth.rows("SELECT word, vector FROM tree_words"))
    weights_sql = "SELECT out_no, i, j, weight FROM tree_weights WHERE layer = '{}'"
    compose_layer, classify_layer = (
        [np.array(column) for column in zip(*truth.rows(weights_sql.format(layer)))]
        for layer in ("compose", "classify")
    )

    def apply_layer(layer, *inputs):
        (out_no, i, j, weight), x = layer, np.concatenate([[1.0], *inputs])
        return np.bincount(out_no, weight * x[i] * x[j])

    def classify_tree(tree):
        """Classify a tree by replacing each word, then each innermost pair, with its node index."""
        nodes = []

        def add_node(vector):
            nodes.append(vector)
            return str(len(nodes) - 1)

        def embed_word(match):
            return add_node(embeddings.get(match[0].lower(), embeddings["<unk>"]))

        def merge_pair(match):
            return add_node(
                np.tanh(
                    apply_layer(
                        compose_layer, nodes[int(match[1])], nodes[int(match[2])]
                    )[1:]
                )
            )

        reduced_tree = re.sub(r"[^() ]+", embed_word, tree or "")
        num_merges = 1
        while num_merges:
            reduced_tree, num_merges = re.subn(
                r"\((\d+) (\d+)\)", merge_pair, reduced_tree
            )
        if not reduced_tree.isdigit():
            return 5, None
        exp_logits = np.exp(apply_layer(classify_layer, nodes[int(reduced_tree)]))
        return int(exp_logits.argmax()), pytest.approx(
            exp_logits.max() / exp_logits.sum()
        )

    trees = truth.rows(
        "SELECT seq, tree FROM posts LEFT JOIN post_trees USING (post_id)"
    )
    actual = [(seq, cls, probability) for seq, _, cls, _, probability in sorted(rows)]
    assert actual == [(seq, *classify_tree(tree)) for seq, tree in sorted(trees)]


CASES = [
    f"{name}-{dataset}"
    for name in QUERIES
    if name not in SQL
    for dataset in ("sample", "odd")
]


@pytest.fixture(scope="module")
def assessed(request, spark, sample_dir, odd_dir):
    def check(case):
        name, dataset = case.split("-")
        data_dir = sample_dir if dataset == "sample" else odd_dir
        getattr(request.module, name)(
            collect_rows(QUERIES[name](spark, data_dir)), GroundTruth(data_dir)
        )

    return run_cases_concurrently(request, check)


@pytest.mark.parametrize("case", CASES)
def test_query_meets_accuracy_bounds(case, assessed):
    assessed[case].result()
