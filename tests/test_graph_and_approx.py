"""Graph and approximate jobs checked against brute-force computations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from agora.operators import approx as A
from agora.operators import graph as G
from agora.sources.forum import Forum
from tests.compare import duck
from tests.conftest import sf_dir


@pytest.fixture(scope="module")
def folder():
    return sf_dir("sf0.01")


def test_influence_rank_matches_power_iteration(spark, folder):
    forum = Forum.read(spark, folder)
    got = {r.user_id: r.score for r in G.user_influence_rank(forum).collect()}
    con = duck(folder)
    users = [r[0] for r in con.execute("SELECT DISTINCT id FROM users WHERE id IS NOT NULL").fetchall()]
    index = {u: i for i, u in enumerate(users)}
    edges = con.execute(
        """
        SELECT l.user_id, q.user_id, count(DISTINCT l.id)
        FROM question_likes l JOIN questions q ON q.id = l.question_id
        WHERE l.user_id <> q.user_id
          AND l.user_id IN (SELECT id FROM users) AND q.user_id IN (SELECT id FROM users)
        GROUP BY 1, 2
        """
    ).fetchall()
    n = len(users)
    weights = np.zeros((n, n))
    for src, dst, w in edges:
        weights[index[src], index[dst]] += w
    out = weights.sum(axis=1)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        spread = s[out == 0].sum() / n
        flow = (s[out > 0] / out[out > 0]) @ weights[out > 0]
        nxt = 0.15 / n + 0.85 * (flow + spread)
        if np.abs(nxt - s).max() < 1e-15:
            break
        s = nxt
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for u, i in index.items():
        assert abs(got[u] - s[i]) <= 1e-3 * s[i]


def test_influence_rank_is_the_same_with_sliced_users(spark, folder):
    forum = Forum.read(spark, folder)
    whole = {r.user_id: r.score for r in G.user_influence_rank(forum).collect()}
    sliced = {r.user_id: r.score for r in G.user_influence_rank(forum, edges_per_slice=2).collect()}
    assert whole.keys() == sliced.keys()
    assert all(abs(sliced[u] - score) <= 1e-9 for u, score in whole.items())


def test_components_cover_every_user_and_are_closed(spark, folder):
    forum = Forum.read(spark, folder)
    comp = G.user_interaction_components(forum)
    links = G.interaction_links(forum)
    assert comp.count() == forum.users.select("id").distinct().count()
    a = comp.select(F.col("user_id").alias("a"), F.col("component_id").alias("ca"))
    b = comp.select(F.col("user_id").alias("b"), F.col("component_id").alias("cb"))
    crossing = links.join(a, "a").join(b, "b").where(F.col("ca") != F.col("cb")).count()
    assert crossing == 0
    assert comp.where(F.col("component_id") > F.col("user_id")).count() == 0


def test_distinct_likers_within_five_percent(spark, folder):
    forum = Forum.read(spark, folder)
    est = {r.question_id: r.est_likers for r in A.approx_distinct_likers(forum.question_likes, forum.questions).collect()}
    exact = dict(
        duck(folder)
        .execute(
            "SELECT question_id, count(DISTINCT user_id) FROM question_likes "
            "WHERE question_id IN (SELECT id FROM questions) GROUP BY 1"
        )
        .fetchall()
    )
    assert set(est) == set(exact)
    for q, n in exact.items():
        assert abs(est[q] - n) <= 0.05 * n


def test_like_quantiles_respect_rank_error(spark, folder):
    forum = Forum.read(spark, folder)
    got = {r.q: r.likes for r in A.approx_like_quantiles(forum.questions, forum.question_likes).collect()}
    counts = np.array(
        [
            r[0]
            for r in duck(folder)
            .execute(
                "SELECT count(DISTINCT l.id) FROM questions q LEFT JOIN question_likes l "
                "ON l.question_id = q.id GROUP BY q.id"
            )
            .fetchall()
        ]
    )
    n = len(counts)
    assert sorted(got) == [0.5, 0.9, 0.99, 1.0]
    for q, v in got.items():
        assert (counts <= v).sum() >= (q - 0.01) * n
        assert (counts >= v).sum() >= (1 - q - 0.01) * n
    assert got[1.0] == counts.max()


def test_sample_is_per_question_bounded_and_seeded(spark, folder):
    forum = Forum.read(spark, folder)
    first = A.sample_likes_per_question(forum.question_likes, seed=3)
    again = A.sample_likes_per_question(forum.question_likes, seed=3)
    other = A.sample_likes_per_question(forum.question_likes, seed=4)
    sizes = dict(first.groupBy("question_id").count().collect())
    expected = dict(
        duck(folder)
        .execute("SELECT question_id, least(100, count(DISTINCT id)) FROM question_likes GROUP BY 1")
        .fetchall()
    )
    assert sizes == expected
    assert first.select("like_id").distinct().count() == first.count()
    assert sorted(first.collect()) == sorted(again.collect())
    assert sorted(first.collect()) != sorted(other.collect())
    stored = forum.question_likes.select(F.col("id").alias("like_id"), "user_id", "question_id").distinct()
    assert first.join(stored, ["like_id", "user_id", "question_id"], "left_anti").count() == 0


def test_sample_inclusion_is_uniform(spark):
    # Made-up likes for the test: one question with 1,000 likes.
    likes = spark.range(1000).select(
        F.col("id"), (F.col("id") % 97).alias("user_id"), F.lit(5).cast("bigint").alias("question_id")
    )
    hits = np.zeros(1000)
    runs = 40
    for seed in range(runs):
        for r in A.sample_likes_per_question(likes, seed=seed).select("like_id").collect():
            hits[r.like_id] += 1
    rate = hits / runs
    assert abs(rate.mean() - 0.1) < 1e-9
    assert rate.max() < 0.35


def test_heavy_hitter_sample_plan_limits_before_shuffle(spark, folder):
    forum = Forum.read(spark, folder)
    plan = A.sample_likes_per_question(forum.question_likes, seed=1)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
