"""Counting, karma, ranking and profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import engagement as E
from agora.operators import relations as R
from agora.plans import table

DEFAULT_N = 10
DEFAULT_QUESTION = 42

# Distinct like ids per question, the building block of the like queries.
_LIKE_COUNTS = "(SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY question_id)"


def question_most_liked(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    """The n most liked questions with their like counts: the flagship query."""
    return E.most_liked_questions(table(spark, folder, "questions"), table(spark, folder, "question_likes"), n)


def most_liked_questions(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    """Same ranking as :func:`question_most_liked`, asked from the like side."""
    return question_most_liked(spark, folder, n)


QUESTION_MOST_LIKED_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c.n DESC, q.id) AS INTEGER) AS position,
       q.id, q.title, q.body, q.user_id, c.n AS num_likes
FROM questions q JOIN {_LIKE_COUNTS} c ON c.question_id = q.id
ORDER BY c.n DESC, q.id
LIMIT {DEFAULT_N}
"""

MOST_LIKED_QUESTIONS_SQL = QUESTION_MOST_LIKED_SQL


def most_followed_questions(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return E.most_followed_questions(
        table(spark, folder, "questions"), table(spark, folder, "question_follows"), n
    )


def question_most_followed(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    """Same ranking as :func:`most_followed_questions`, asked from the question side."""
    return most_followed_questions(spark, folder, n)


MOST_FOLLOWED_QUESTIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY c.n DESC, q.id) AS INTEGER) AS position,
       q.id, q.title, q.body, q.user_id, c.n AS num_follows
FROM questions q
JOIN (SELECT question_id, count(*) AS n FROM question_follows GROUP BY question_id) c
  ON c.question_id = q.id
ORDER BY c.n DESC, q.id
LIMIT {DEFAULT_N}
"""

QUESTION_MOST_FOLLOWED_SQL = MOST_FOLLOWED_QUESTIONS_SQL


def num_likes_for_question(spark: SparkSession, folder: str, question_id: object = DEFAULT_QUESTION) -> DataFrame:
    return E.num_likes_for_question(table(spark, folder, "question_likes"), question_id)


NUM_LIKES_FOR_QUESTION_SQL = f"""
SELECT count(DISTINCT id) AS num_likes FROM question_likes WHERE question_id = {DEFAULT_QUESTION}
"""


def question_num_likes(spark: SparkSession, folder: str) -> DataFrame:
    return E.question_num_likes(table(spark, folder, "questions"), table(spark, folder, "question_likes"))


QUESTION_NUM_LIKES_SQL = """
SELECT q.id, count(DISTINCT l.id) AS num_likes
FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id
GROUP BY q.id
"""


def average_karma_liked_only(spark: SparkSession, folder: str) -> DataFrame:
    return E.average_karma_liked_only(table(spark, folder, "questions"), table(spark, folder, "question_likes"))


AVERAGE_KARMA_LIKED_ONLY_SQL = """
SELECT user_id, avg(n) AS avg_likes FROM (
  SELECT q.id, q.user_id, count(DISTINCT l.id) AS n
  FROM questions q JOIN question_likes l ON l.question_id = q.id
  WHERE q.user_id IS NOT NULL
  GROUP BY q.id, q.user_id
) GROUP BY user_id
"""


def user_question_like_totals(spark: SparkSession, folder: str) -> DataFrame:
    return E.user_question_like_totals(table(spark, folder, "questions"), table(spark, folder, "question_likes"))


USER_QUESTION_LIKE_TOTALS_SQL = """
SELECT user_id, count(*) AS num_questions, CAST(sum(n) AS BIGINT) AS num_likes FROM (
  SELECT q.id, q.user_id, count(DISTINCT l.id) AS n
  FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id
  WHERE q.user_id IS NOT NULL
  GROUP BY q.id, q.user_id
) GROUP BY user_id
"""


def average_karma(spark: SparkSession, folder: str) -> DataFrame:
    return E.average_karma(
        table(spark, folder, "users"), table(spark, folder, "questions"), table(spark, folder, "question_likes")
    )


AVERAGE_KARMA_SQL = """
SELECT u.id AS user_id, CAST(t.likes AS DOUBLE) / NULLIF(t.asked, 0) AS average_karma
FROM users u LEFT JOIN (
  SELECT user_id, count(*) AS asked, sum(n) AS likes FROM (
    SELECT q.id, q.user_id, count(DISTINCT l.id) AS n
    FROM questions q LEFT JOIN question_likes l ON l.question_id = q.id
    GROUP BY q.id, q.user_id
  ) GROUP BY user_id
) t ON t.user_id = u.id
"""


def latest_rows_avg_group_size(spark: SparkSession, folder: str) -> DataFrame:
    return E.latest_saves_avg_group_size(table(spark, folder, "question_saves"))


LATEST_ROWS_AVG_GROUP_SIZE_SQL = """
WITH s AS (SELECT DISTINCT save_id, id, user_id, saved_at FROM question_saves
           WHERE id IS NOT NULL AND saved_at IS NOT NULL),
     kept AS (SELECT * FROM s WHERE saved_at = (SELECT max(b.saved_at) FROM s b WHERE b.id = s.id))
SELECT avg(c) AS avg_group_size FROM (SELECT user_id, count(*) AS c FROM kept GROUP BY user_id)
"""


def top_authors_by_likes(spark: SparkSession, folder: str, n: int = DEFAULT_N) -> DataFrame:
    return E.top_authors_by_likes(
        table(spark, folder, "users"), table(spark, folder, "questions"), table(spark, folder, "question_likes"), n
    )


TOP_AUTHORS_BY_LIKES_SQL = f"""
WITH r AS (
  SELECT q.user_id, count(DISTINCT l.id) AS likes_received
  FROM questions q JOIN question_likes l ON l.question_id = q.id
  GROUP BY q.user_id
)
SELECT CAST(row_number() OVER (ORDER BY r.likes_received DESC, u.id) AS INTEGER) AS position,
       u.id AS user_id, u.fname, u.lname, r.likes_received
FROM users u JOIN r ON r.user_id = u.id
ORDER BY r.likes_received DESC, u.id
LIMIT {DEFAULT_N}
"""


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    return E.user_activity_summary(
        table(spark, folder, "users"),
        table(spark, folder, "questions"),
        table(spark, folder, "replies"),
        table(spark, folder, "question_follows"),
        table(spark, folder, "question_likes"),
    )


USER_ACTIVITY_SUMMARY_SQL = """
SELECT u.id AS user_id,
  (SELECT count(*) FROM questions q WHERE q.user_id = u.id) AS questions_asked,
  (SELECT count(*) FROM replies r WHERE r.user_id = u.id) AS replies_written,
  (SELECT count(*) FROM question_follows f WHERE f.user_id = u.id) AS follows_made,
  (SELECT count(DISTINCT l.id) FROM question_likes l WHERE l.user_id = u.id) AS likes_given,
  (SELECT count(DISTINCT l.id) FROM question_likes l JOIN questions q ON q.id = l.question_id
    WHERE q.user_id = u.id) AS likes_received
FROM users u
"""


def question_engagement_summary(spark: SparkSession, folder: str) -> DataFrame:
    return E.question_engagement_summary(
        table(spark, folder, "questions"),
        table(spark, folder, "question_likes"),
        table(spark, folder, "question_follows"),
        table(spark, folder, "replies"),
    )


QUESTION_ENGAGEMENT_SUMMARY_SQL = """
SELECT q.id,
  (SELECT count(DISTINCT l.id) FROM question_likes l WHERE l.question_id = q.id) AS num_likes,
  (SELECT count(DISTINCT l.user_id) FROM question_likes l WHERE l.question_id = q.id) AS num_likers,
  (SELECT count(*) FROM question_follows f WHERE f.question_id = q.id) AS num_follows,
  (SELECT count(DISTINCT f.user_id) FROM question_follows f WHERE f.question_id = q.id) AS num_followers,
  (SELECT count(*) FROM replies r WHERE r.question_id = q.id) AS num_replies,
  (SELECT count(*) FROM replies r WHERE r.question_id = q.id AND r.reference_id IS NULL)
    AS num_top_level_replies,
  (SELECT count(DISTINCT r.user_id) FROM replies r WHERE r.question_id = q.id) AS num_repliers
FROM questions q
"""


def self_likes(spark: SparkSession, folder: str) -> DataFrame:
    return E.self_likes(table(spark, folder, "question_likes"), table(spark, folder, "questions"))


SELF_LIKES_SQL = """
SELECT DISTINCT l.id AS like_id, l.user_id, l.question_id
FROM question_likes l JOIN questions q ON q.id = l.question_id AND q.user_id = l.user_id
"""


def repeated_edges(spark: SparkSession, folder: str) -> DataFrame:
    return E.repeated_edges(table(spark, folder, "question_follows"), table(spark, folder, "question_likes"))


REPEATED_EDGES_SQL = """
SELECT edge_type, user_id, question_id, count(DISTINCT id) AS copies, min(id) AS first_id FROM (
  SELECT 'follow' AS edge_type, id, user_id, question_id FROM question_follows
  UNION ALL
  SELECT 'like' AS edge_type, id, user_id, question_id FROM question_likes
) GROUP BY edge_type, user_id, question_id
HAVING count(DISTINCT id) >= 2
"""


def users_sharing_names(spark: SparkSession, folder: str) -> DataFrame:
    return E.users_sharing_names(table(spark, folder, "users"))


USERS_SHARING_NAMES_SQL = """
SELECT fname, lname, count(*) AS num_users, min(id) AS first_id
FROM users GROUP BY fname, lname HAVING count(*) >= 2
"""


def question_save_history(spark: SparkSession, folder: str) -> DataFrame:
    return E.question_save_history(table(spark, folder, "question_saves"))


QUESTION_SAVE_HISTORY_SQL = """
SELECT id, count(DISTINCT save_id) AS num_saves, min(saved_at) AS first_saved_at,
       max(saved_at) AS last_saved_at, count(DISTINCT title) AS num_titles,
       count(DISTINCT user_id) AS num_authors
FROM question_saves WHERE id IS NOT NULL GROUP BY id
"""


def followed_questions_by_user_name(
    spark: SparkSession, folder: str, fname: object = "Xadar", lname: object = "Ruspetor"
) -> DataFrame:
    return R.followed_questions_by_user_name(
        table(spark, folder, "users"),
        table(spark, folder, "question_follows"),
        table(spark, folder, "questions"),
        fname,
        lname,
    )


FOLLOWED_QUESTIONS_BY_USER_NAME_SQL = """
WITH who AS (SELECT min(id) AS id FROM users WHERE fname = 'Xadar' AND lname = 'Ruspetor')
SELECT f.id AS follow_id, q.id, q.title, q.body, q.user_id
FROM question_follows f JOIN who ON f.user_id = who.id JOIN questions q ON q.id = f.question_id
"""


def duplicate_titles_normalized(spark: SparkSession, folder: str) -> DataFrame:
    return E.duplicate_titles_normalized(table(spark, folder, "questions"))


# DuckDB's \s class follows RE2 (ASCII white space); titles here use ASCII spacing.
DUPLICATE_TITLES_NORMALIZED_SQL = r"""
SELECT norm_title, count(*) AS num_questions, count(DISTINCT title) AS num_variants, min(id) AS first_id
FROM (SELECT id, title, lower(regexp_replace(trim(nfc_normalize(title)), '\s+', ' ', 'g')) AS norm_title
      FROM questions WHERE title IS NOT NULL)
GROUP BY norm_title HAVING count(*) >= 2
"""
