"""Validation and thread-structure jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import integrity as I
from agora.operators import threads as T
from agora.plans import forum, table
from agora.session import fresh_dir


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    return I.primary_key_violations(forum(spark, folder))


CHECK_PRIMARY_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, id, count(*) AS copies FROM {t} GROUP BY id "
    "HAVING id IS NULL OR count(*) > 1"
    for t in ["users", "questions", "question_follows", "replies", "question_likes"]
)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return I.not_null_violations(forum(spark, folder))


_REQUIRED = {
    "users": ["id", "fname", "lname"],
    "questions": ["id", "title", "body", "user_id"],
    "question_follows": ["id", "user_id", "question_id"],
    "replies": ["id", "question_id", "user_id", "body"],
    "question_likes": ["id", "user_id", "question_id"],
}

CHECK_NOT_NULL_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id FROM {t} WHERE {c} IS NULL"
    for t, cols in _REQUIRED.items()
    for c in cols
)


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return I.foreign_key_violations(forum(spark, folder))


_REFERENCES = [
    ("questions", "user_id", "users"),
    ("question_follows", "user_id", "users"),
    ("question_follows", "question_id", "questions"),
    ("replies", "user_id", "users"),
    ("replies", "question_id", "questions"),
    ("question_likes", "user_id", "users"),
    ("question_likes", "question_id", "questions"),
]

CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, id, {c} AS missing FROM {t} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
    for t, c, p in _REFERENCES
)


def check_reply_parents(spark: SparkSession, folder: str) -> DataFrame:
    return I.reply_parent_violations(table(spark, folder, "replies"))


CHECK_REPLY_PARENTS_SQL = """
SELECT DISTINCT id, reference_id FROM replies
WHERE reference_id IS NOT NULL
  AND reference_id NOT IN (SELECT id FROM replies WHERE id IS NOT NULL)
"""


def validate_forum(spark: SparkSession, folder: str) -> DataFrame:
    return I.validate_forum(forum(spark, folder))


VALIDATE_FORUM_SQL = (
    " UNION ".join(
        f"SELECT '{t}' AS table_name, 'id' AS column_name, 'primary_key' AS rule, id FROM {t} "
        "GROUP BY id HAVING id IS NULL OR count(*) > 1"
        for t in _REQUIRED
    )
    + " UNION "
    + " UNION ".join(
        f"SELECT '{t}', '{c}', 'not_null', id FROM {t} WHERE {c} IS NULL"
        for t, cols in _REQUIRED.items()
        for c in cols
    )
    + " UNION "
    + " UNION ".join(
        f"SELECT '{t}', '{c}', 'foreign_key', id FROM {t} "
        f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)"
        for t, c, p in [*_REFERENCES, ("replies", "reference_id", "replies")]
    )
)


def cross_question_replies(spark: SparkSession, folder: str) -> DataFrame:
    return T.cross_question_replies(table(spark, folder, "replies"))


CROSS_QUESTION_REPLIES_SQL = """
SELECT c.id, c.question_id, p.id AS parent_id, p.question_id AS parent_question_id
FROM replies c JOIN replies p ON p.id = c.reference_id
WHERE c.question_id IS DISTINCT FROM p.question_id
"""


def reply_thread_depth(spark: SparkSession, folder: str) -> DataFrame:
    return T.thread_paths(table(spark, folder, "replies"))


# Walk parent links one step per level; a chain longer than the table loops.
_WALK = """
WITH RECURSIVE walk(id, cur, steps) AS (
  SELECT id, id, 1 FROM replies
  UNION ALL
  SELECT w.id, r.reference_id, w.steps + 1
  FROM walk w JOIN replies r ON r.id = w.cur
  WHERE r.reference_id IS NOT NULL AND w.steps <= (SELECT count(*) FROM replies)
),
ends AS (
  SELECT w.id, w.cur, w.steps,
         (SELECT count(*) FROM replies r WHERE r.id = w.cur) AS present,
         (SELECT max(r.reference_id IS NULL) FROM replies r WHERE r.id = w.cur) AS is_root
  FROM walk w
),
paths AS (
  SELECT id,
         max(CASE WHEN present > 0 AND is_root THEN steps END) AS depth,
         max(CASE WHEN present > 0 AND is_root THEN cur END) AS root_id,
         max(CASE WHEN present = 0 THEN 1 ELSE 0 END) AS broken
  FROM ends GROUP BY id
)
"""

REPLY_THREAD_DEPTH_SQL = _WALK + """
SELECT id,
       CASE WHEN depth IS NOT NULL THEN 'ok' WHEN broken = 1 THEN 'broken' ELSE 'cycle' END AS status,
       CAST(depth AS INTEGER) AS depth, root_id
FROM paths
"""


def reply_thread_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return T.thread_sizes(table(spark, folder, "replies"))


REPLY_THREAD_SIZES_SQL = _WALK + """
SELECT p.root_id, r.question_id, count(*) AS num_replies, CAST(max(p.depth) AS INTEGER) AS max_depth,
       count(DISTINCT m.user_id) AS num_users
FROM paths p JOIN replies r ON r.id = p.root_id JOIN replies m ON m.id = p.id
WHERE p.depth IS NOT NULL
GROUP BY p.root_id, r.question_id
"""


def reply_thread_participants(spark: SparkSession, folder: str) -> DataFrame:
    """Who takes part in each thread under a top-level reply, and how often."""
    return T.thread_participants(table(spark, folder, "replies"))


REPLY_THREAD_PARTICIPANTS_SQL = _WALK + """
SELECT p.root_id, r.question_id, m.user_id, count(*) AS num_replies
FROM paths p JOIN replies r ON r.id = p.root_id JOIN replies m ON m.id = p.id
WHERE p.depth IS NOT NULL
GROUP BY p.root_id, r.question_id, m.user_id
"""


def reply_cycles(spark: SparkSession, folder: str) -> DataFrame:
    return T.reply_cycles(table(spark, folder, "replies"))


REPLY_CYCLES_SQL = """
WITH RECURSIVE walk(start, cur, steps) AS (
  SELECT id, reference_id, 1 FROM replies WHERE reference_id IS NOT NULL
  UNION ALL
  SELECT w.start, r.reference_id, w.steps + 1
  FROM walk w JOIN replies r ON r.id = w.cur
  WHERE r.reference_id IS NOT NULL AND w.cur <> w.start
    AND w.steps <= (SELECT count(*) FROM replies)
),
on_loop AS (SELECT DISTINCT start AS id FROM walk WHERE cur = start),
members AS (
  SELECT o.id, w.cur AS member FROM on_loop o JOIN walk w ON w.start = o.id
  WHERE w.cur IN (SELECT id FROM on_loop)
)
SELECT id, min(member) AS cycle_id, CAST(count(DISTINCT member) AS INTEGER) AS cycle_length
FROM members GROUP BY id
"""


def clean_forum(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Reduce the forum to its largest consistent part; report ``table_name, id, cascaded`` of removed rows.

    Writes the consistent tables to ``<out>/clean`` and the removed rows in full
    to ``<out>/removed``; the input stays as it is.
    """
    tables = forum(spark, folder)
    removed = I.removed_rows(tables)
    clean, gone = I.split_forum(tables, removed)
    out = out_dir or fresh_dir(spark, "clean_forum")
    clean.write(f"{out}/clean")
    gone.write(f"{out}/removed")
    return removed


# u, q and r hold the kept ids; lost replies spread down from broken ones.
CLEAN_FORUM_SQL = """
WITH RECURSIVE
l AS (SELECT DISTINCT id, user_id, question_id FROM question_likes),
u AS (SELECT id FROM users WHERE fname IS NOT NULL AND lname IS NOT NULL),
q AS (SELECT id FROM questions WHERE title IS NOT NULL AND body IS NOT NULL AND user_id IN (FROM u)),
lost AS (
  SELECT id FROM replies
  WHERE body IS NULL OR user_id NOT IN (FROM u) OR question_id NOT IN (FROM q)
     OR reference_id NOT IN (SELECT id FROM replies)
  UNION SELECT r.id FROM replies r JOIN lost ON r.reference_id = lost.id
)
SELECT 'users' AS table_name, id, false AS cascaded FROM users WHERE id NOT IN (FROM u)
UNION ALL
SELECT 'questions', id, title IS NOT NULL AND body IS NOT NULL AND user_id IN (SELECT id FROM users)
FROM questions WHERE id NOT IN (FROM q)
UNION ALL
SELECT 'replies', id, body IS NOT NULL AND user_id IN (SELECT id FROM users)
       AND question_id IN (SELECT id FROM questions)
       AND (reference_id IS NULL OR reference_id IN (SELECT id FROM replies))
FROM replies WHERE id IN (FROM lost)
UNION ALL
SELECT 'question_follows', id, user_id IN (SELECT id FROM users) AND question_id IN (SELECT id FROM questions)
FROM question_follows WHERE user_id NOT IN (FROM u) OR question_id NOT IN (FROM q)
UNION ALL
SELECT 'question_likes', id, user_id IN (SELECT id FROM users) AND question_id IN (SELECT id FROM questions)
FROM l WHERE user_id NOT IN (FROM u) OR question_id NOT IN (FROM q)
"""
