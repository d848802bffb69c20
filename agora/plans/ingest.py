"""Loading, seeding, resetting and scanning jobs.

Jobs never write over their input: appended tables, rejected rows and reset
tables go to ``out_dir``, by default a fresh folder under the cluster's shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import ingest as I
from agora.operators.integrity import require_valid_changes
from agora.plans import forum, table, write_changes
from agora.session import fresh_dir
from agora.sources.forum import Forum, read_table, reset_tables, table_path, write_table


def scan_forum_tables(spark: SparkSession, folder: str) -> DataFrame:
    """``table_name, row_count`` of the five tables, read with declared schemas."""
    # Each table is counted by itself, so an empty one has a row too.
    counts = [
        read_table(spark, folder, t).agg(F.count("*").alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
        for t in S.FORUM_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


SCAN_FORUM_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in S.FORUM_TABLES
)


def reset_forum_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Empty the five tables in ``out_dir``, dependents first, and count what is left.

    Without ``out_dir`` a copy of the tables in ``folder`` is emptied, as those
    are the only data and stay as they are. Missing tables are created, and a
    second run changes nothing.
    """
    out = out_dir or fresh_dir(spark, "reset")
    if out_dir is None:
        for t in S.FORUM_TABLES:
            try:
                write_table(read_table(spark, folder, t), out, t)
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
    reset_tables(spark, out)
    return scan_forum_tables(spark, out)


def load_users(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append user_loads to users; report ``load_seq, id, fname, lname, accepted``."""
    res = I.load_users(table(spark, folder, "users"), table(spark, folder, "user_loads"))
    out = out_dir or fresh_dir(spark, "load_users")
    write_changes(spark, folder, out, {"users": res.added}, new=True)
    return res.report.select(
        "load_seq", F.col("new_id").alias("id"), "fname", "lname", F.col("new_id").isNotNull().alias("accepted")
    )


LOAD_USERS_SQL = """
WITH ok AS (SELECT load_seq, (SELECT coalesce(max(id), 0) FROM users)
                   + row_number() OVER (ORDER BY load_seq) AS id
            FROM user_loads WHERE fname IS NOT NULL AND lname IS NOT NULL)
SELECT b.load_seq, ok.id, b.fname, b.lname, ok.id IS NOT NULL AS accepted
FROM user_loads b LEFT JOIN ok USING (load_seq)
"""


def assign_user_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every user_loads row numbered after the largest user id, by load_seq."""
    return I.assign_ids(table(spark, folder, "user_loads"), table(spark, folder, "users")).select(
        "load_seq", "id"
    )


ASSIGN_USER_IDS_SQL = """
SELECT load_seq, (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY load_seq) AS id
FROM user_loads
"""


def resolve_author_names(spark: SparkSession, folder: str) -> DataFrame:
    return I.resolve_author_names(table(spark, folder, "users"), table(spark, folder, "question_loads"))


RESOLVE_AUTHOR_NAMES_SQL = """
SELECT n.author_fname, min(u.id) AS user_id, count(u.id) AS matches
FROM (SELECT DISTINCT author_fname FROM question_loads) n
LEFT JOIN users u ON u.fname = n.author_fname
GROUP BY n.author_fname
"""


def load_questions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append question_loads; report ``load_seq, id, user_id, reason``."""
    res = I.load_questions(
        table(spark, folder, "users"), table(spark, folder, "questions"), table(spark, folder, "question_loads")
    )
    out = out_dir or fresh_dir(spark, "load_questions")
    write_changes(spark, folder, out, {"questions": res.added}, new=True)
    res.rejected.write.mode("append").parquet(table_path(out, "question_loads_rejected"))
    return res.report.select(
        "load_seq",
        F.col("new_id").alias("id"),
        F.when(F.col("new_id").isNotNull(), F.col("user_id")).alias("user_id"),
        "reason",
    )


LOAD_QUESTIONS_SQL = """
WITH r AS (
  SELECT b.load_seq, a.user_id,
         CASE WHEN b.title IS NULL OR b.body IS NULL THEN 'null_value'
              WHEN a.user_id IS NULL THEN 'unknown_user' END AS reason
  FROM question_loads b
  LEFT JOIN (SELECT fname, min(id) AS user_id FROM users GROUP BY fname) a ON a.fname = b.author_fname
),
ok AS (SELECT load_seq, (SELECT coalesce(max(id), 0) FROM questions)
              + row_number() OVER (ORDER BY load_seq) AS id FROM r WHERE reason IS NULL)
SELECT r.load_seq, ok.id, CASE WHEN r.reason IS NULL THEN r.user_id END AS user_id, r.reason
FROM r LEFT JOIN ok USING (load_seq)
"""


def _load_edges(spark: SparkSession, folder: str, edges: str, loads: str, out_dir: str | None) -> DataFrame:
    res = I.load_edges(
        table(spark, folder, "users"),
        table(spark, folder, "questions"),
        table(spark, folder, edges),
        table(spark, folder, loads),
        loads,
    )
    out = out_dir or fresh_dir(spark, f"load_{edges}")
    write_changes(spark, folder, out, {edges: res.added}, new=True)
    accepted = F.col("new_id").isNotNull()
    return res.report.select(
        "load_seq",
        F.col("new_id").alias("id"),
        F.when(accepted, F.col("user_id")).alias("user_id"),
        F.when(accepted, F.col("question_id")).alias("question_id"),
        "reason",
    )


def load_follows(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append follow_loads; report ``load_seq, id, user_id, question_id, reason``."""
    return _load_edges(spark, folder, "question_follows", "follow_loads", out_dir)


def load_likes(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append like_loads; report ``load_seq, id, user_id, question_id, reason``."""
    return _load_edges(spark, folder, "question_likes", "like_loads", out_dir)


def _edge_load_sql(edges: str, loads: str) -> str:
    return f"""
WITH r AS (
  SELECT b.load_seq, a.user_id, t.question_id,
         CASE WHEN a.user_id IS NULL THEN 'unknown_user'
              WHEN t.question_id IS NULL THEN 'unknown_question' END AS reason
  FROM {loads} b
  LEFT JOIN (SELECT fname, min(id) AS user_id FROM users GROUP BY fname) a ON a.fname = b.fname
  LEFT JOIN (SELECT title, min(id) AS question_id FROM questions WHERE title IS NOT NULL GROUP BY title) t
    ON t.title = b.title
),
ok AS (SELECT load_seq, (SELECT coalesce(max(id), 0) FROM {edges})
              + row_number() OVER (ORDER BY load_seq) AS id FROM r WHERE reason IS NULL)
SELECT r.load_seq, ok.id,
       CASE WHEN r.reason IS NULL THEN r.user_id END AS user_id,
       CASE WHEN r.reason IS NULL THEN r.question_id END AS question_id,
       r.reason
FROM r LEFT JOIN ok USING (load_seq)
"""


LOAD_FOLLOWS_SQL = _edge_load_sql("question_follows", "follow_loads")
LOAD_LIKES_SQL = _edge_load_sql("question_likes", "like_loads")


def load_replies(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append reply_loads; report ``load_seq, id, question_id, user_id, reference_id, reason``."""
    res = I.load_replies(
        table(spark, folder, "users"),
        table(spark, folder, "questions"),
        table(spark, folder, "replies"),
        table(spark, folder, "reply_loads"),
    )
    out = out_dir or fresh_dir(spark, "load_replies")
    write_changes(spark, folder, out, {"replies": res.added}, new=True)
    accepted = F.col("new_id").isNotNull()
    return res.report.select(
        "load_seq",
        F.col("new_id").alias("id"),
        F.when(accepted, F.col("question_id")).alias("question_id"),
        F.when(accepted, F.col("user_id")).alias("user_id"),
        "reference_id",
        "reason",
    )


def _batches(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in S.LOAD_SCHEMAS}


def load_forum_batches(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Apply the five load batches to the current forum, in order.

    Writes the five forum tables with accepted rows appended, and the rejected
    load rows with their reason, to ``out_dir``; the input stays unchanged.
    Returns ``source, load_seq, new_id, reason`` per load row.
    """
    added, report, rejected = I.load_all_batches(forum(spark, folder), _batches(spark, folder))
    out = out_dir or fresh_dir(spark, "load_forum")
    write_changes(spark, folder, out, added, new=True)
    rejected.write.mode("append").parquet(table_path(out, "rejected_loads"))
    return report


def seed_forum_from_scratch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Build a new forum from the load batches alone.

    Resets the five tables in ``out_dir`` (creating them when absent), loads
    users, questions, follows, replies and likes by natural names with ids
    from 1, and writes the loaded tables and the rejected load rows there.
    """
    out = out_dir or fresh_dir(spark, "seed_forum")
    reset_tables(spark, out)
    added, report, rejected = I.load_all_batches(Forum.empty(spark), _batches(spark, folder))
    require_valid_changes(Forum.empty(spark), added)
    # The new rows don't depend on the empty tables that this run made.
    for name, rows in added.items():
        write_table(rows, out, name, mode="overwrite")
    rejected.write.mode("overwrite").parquet(table_path(out, "rejected_loads"))
    return report
