"""Jobs applying the question save log to the questions table.

Saves may name an author who isn't known, so their references aren't checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.operators import saves as V
from agora.plans import table, write_changes
from agora.session import checkpoint, fresh_dir
from agora.sources.forum import table_path


def save_insert(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Insert the log's new questions; report ``save_id, id, title, body, user_id``."""
    questions = table(spark, folder, "questions")
    ins = checkpoint(V.inserts(questions, table(spark, folder, "question_saves")))
    out = out_dir or fresh_dir(spark, "save_insert")
    added = ins.where(F.col("id").isNotNull()).select("id", "title", "body", "user_id")
    write_changes(spark, folder, out, {"questions": added}, new=True, references=False)
    return ins


SAVE_INSERT_SQL = """
WITH s AS (SELECT DISTINCT save_id, title, body, user_id, saved_at FROM question_saves WHERE id IS NULL),
ok AS (SELECT save_id, (SELECT coalesce(max(id), 0) FROM questions)
              + row_number() OVER (ORDER BY saved_at, save_id) AS id
       FROM s WHERE title IS NOT NULL AND body IS NOT NULL)
SELECT s.save_id, ok.id, s.title, s.body, s.user_id FROM s LEFT JOIN ok USING (save_id)
"""


def save_update(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Overwrite existing questions with their latest save; report the updated rows."""
    questions = table(spark, folder, "questions")
    winners = checkpoint(V.updates(questions, table(spark, folder, "question_saves")).winners)
    out = out_dir or fresh_dir(spark, "save_update")
    write_changes(spark, folder, out, {"questions": winners.drop("save_id")}, references=False)
    return winners


_LATEST_VALID = """
WITH s AS (SELECT DISTINCT save_id, id, title, body, user_id, saved_at FROM question_saves
           WHERE id IS NOT NULL AND title IS NOT NULL AND body IS NOT NULL
             AND id IN (SELECT id FROM questions)),
top AS (SELECT * FROM s WHERE saved_at = (SELECT max(b.saved_at) FROM s b WHERE b.id = s.id)),
win AS (SELECT id, min(title) AS title, min(body) AS body, min(user_id) AS user_id, min(save_id) AS save_id
        FROM top GROUP BY id
        HAVING count(DISTINCT (title, body, user_id)) = 1)
"""

SAVE_UPDATE_SQL = _LATEST_VALID + "SELECT id, title, body, user_id, save_id FROM win"


def apply_question_saves(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The questions table after the whole log; also writes the ignored saves."""
    applied = V.apply_saves(table(spark, folder, "questions"), table(spark, folder, "question_saves"))
    out = out_dir or fresh_dir(spark, "apply_saves")
    applied.questions.write.parquet(table_path(out, "questions"))
    applied.ignored.write.parquet(table_path(out, "ignored_saves"))
    return spark.read.parquet(table_path(out, "questions"))


APPLY_QUESTION_SAVES_SQL = _LATEST_VALID + """,
ins AS (SELECT DISTINCT save_id, title, body, user_id, saved_at FROM question_saves
        WHERE id IS NULL AND title IS NOT NULL AND body IS NOT NULL)
SELECT q.id,
       CASE WHEN w.id IS NULL THEN q.title ELSE w.title END AS title,
       CASE WHEN w.id IS NULL THEN q.body ELSE w.body END AS body,
       CASE WHEN w.id IS NULL THEN q.user_id ELSE w.user_id END AS user_id,
       w.save_id AS last_save_id
FROM questions q LEFT JOIN win w ON w.id = q.id
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM questions) + row_number() OVER (ORDER BY saved_at, save_id),
       title, body, user_id, save_id
FROM ins
"""


def save_batch(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Classify each save of the log as one batch; writes the resulting table."""
    actions, rows = V.save_batch(table(spark, folder, "questions"), table(spark, folder, "question_saves"))
    out = out_dir or fresh_dir(spark, "save_batch")
    write_changes(spark, folder, out, {"questions": rows}, references=False)
    return actions


SAVE_BATCH_SQL = """
WITH s AS (SELECT DISTINCT save_id, id, title, body, user_id FROM question_saves),
spread AS (SELECT id, count(DISTINCT (title, body, user_id)) AS n FROM s
           WHERE title IS NOT NULL AND body IS NOT NULL AND id IS NOT NULL GROUP BY id),
c AS (
  SELECT s.save_id, s.id,
         CASE WHEN s.title IS NULL OR s.body IS NULL THEN 'null_value'
              WHEN s.id IS NULL THEN 'insert'
              WHEN s.id NOT IN (SELECT id FROM questions WHERE id IS NOT NULL) THEN 'unknown_id'
              WHEN sp.n > 1 THEN 'repeated_id'
              ELSE 'update' END AS action
  FROM s LEFT JOIN spread sp ON sp.id = s.id
)
SELECT save_id, action,
       CASE WHEN action = 'insert'
            THEN (SELECT coalesce(max(id), 0) FROM questions)
                 + row_number() OVER (PARTITION BY action = 'insert' ORDER BY save_id)
            ELSE id END AS id
FROM c
"""


def save_users_and_replies(
    spark: SparkSession, folder: str, user_saves: DataFrame, reply_saves: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Save new and changed users and replies; report ``table_name, load_seq, action, id``.

    The saves carry their table's columns and a unique ``load_seq``. Both
    resulting tables are written to a new folder, never over the input.
    """
    out = out_dir or fresh_dir(spark, "save_users_and_replies")
    reports = []
    for name, saves in (("users", user_saves), ("replies", reply_saves)):
        required = [c for c in S.required_columns(name) if c != "id"]
        actions, rows = V.save_records(table(spark, folder, name), saves, "load_seq", required)
        write_changes(spark, folder, out, {name: rows}, references=False)
        reports.append(actions.select(F.lit(name).alias("table_name"), "load_seq", "action", "id"))
    return reports[0].unionByName(reports[1])


def question_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved question's version history, to read or restore any past state."""
    return V.question_versions(table(spark, folder, "questions"), table(spark, folder, "question_saves"))


QUESTION_VERSIONS_SQL = """
WITH v AS (
  SELECT id, saved_at, count(DISTINCT {'t': title, 'b': body, 'u': user_id}) > 1 AS conflict,
         min(title) AS title, min(body) AS body, min(user_id) AS user_id
  FROM question_saves
  WHERE id IN (SELECT id FROM questions) AND title IS NOT NULL AND body IS NOT NULL
  GROUP BY id, saved_at
)
SELECT id, CAST(row_number() OVER w AS INTEGER) AS version, saved_at AS valid_from,
       lead(saved_at) OVER w AS valid_to, conflict,
       CASE WHEN NOT conflict THEN title END AS title,
       CASE WHEN NOT conflict THEN body END AS body,
       CASE WHEN NOT conflict THEN user_id END AS user_id
FROM v WINDOW w AS (PARTITION BY id ORDER BY saved_at)
"""


def conflicting_saves(spark: SparkSession, folder: str) -> DataFrame:
    """Same-instant saves of one question with different values, for review."""
    return V.conflicting_saves(table(spark, folder, "question_saves"))


CONFLICTING_SAVES_SQL = """
WITH s AS (SELECT DISTINCT ON (save_id) * FROM question_saves ORDER BY save_id)
SELECT id, saved_at, count(*) AS num_saves,
       count(DISTINCT {'t': title, 'b': body, 'u': user_id}) AS num_versions,
       min(save_id) AS first_save_id, max(save_id) AS last_save_id
FROM s WHERE id IS NOT NULL
GROUP BY id, saved_at
HAVING count(DISTINCT {'t': title, 'b': body, 'u': user_id}) > 1
"""
