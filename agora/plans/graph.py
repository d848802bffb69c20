"""User-graph and approximate-summary jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import approx as A
from agora.operators import graph as G
from agora.plans import forum, table

DEFAULT_SEED = 7


def user_interaction_components(spark: SparkSession, folder: str) -> DataFrame:
    return G.user_interaction_components(forum(spark, folder))


USER_INTERACTION_COMPONENTS_SQL = """
WITH RECURSIVE
links AS (
  SELECT l.user_id AS u, q.user_id AS v FROM question_likes l JOIN questions q ON q.id = l.question_id
  UNION SELECT f.user_id, q.user_id FROM question_follows f JOIN questions q ON q.id = f.question_id
  UNION SELECT r.user_id, q.user_id FROM replies r JOIN questions q ON q.id = r.question_id
  UNION SELECT c.user_id, p.user_id FROM replies c JOIN replies p ON p.id = c.reference_id
),
e AS (
  SELECT u AS a, v AS b FROM links
  WHERE u <> v AND u IN (SELECT id FROM users) AND v IN (SELECT id FROM users)
  UNION SELECT v, u FROM links
  WHERE u <> v AND u IN (SELECT id FROM users) AND v IN (SELECT id FROM users)
),
reach(node, label) USING KEY (node) AS (
  SELECT id, id FROM users
  UNION
  SELECT e.b, min(r.label) FROM recurring.reach r JOIN e ON e.a = r.node
  GROUP BY e.b
  HAVING min(r.label) < (SELECT label FROM recurring.reach x WHERE x.node = e.b)
)
SELECT node AS user_id, label AS component_id, count(*) OVER (PARTITION BY label) AS component_size
FROM reach
"""


def user_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    return G.user_influence_rank(forum(spark, folder))


def approx_distinct_likers(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_likers(table(spark, folder, "question_likes"), table(spark, folder, "questions"))


def approx_like_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_like_quantiles(table(spark, folder, "questions"), table(spark, folder, "question_likes"))


def approx_heavy_hitter_questions(spark: SparkSession, folder: str) -> DataFrame:
    return A.heavy_hitter_questions(table(spark, folder, "question_likes"))


APPROX_HEAVY_HITTER_QUESTIONS_SQL = """
WITH c AS (SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY question_id)
SELECT question_id, n AS est_likes FROM c
WHERE n >= 0.001 * (SELECT count(DISTINCT id) FROM question_likes)
"""


def sample_likes_per_question(spark: SparkSession, folder: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return A.sample_likes_per_question(table(spark, folder, "question_likes"), seed)
