"""Jobs that change a whole forum. Each writes new tables to ``out_dir`` and reports the rows it changed.

Without ``out_dir`` the tables go to a fresh folder under the cluster's shared
``spark.checkpoint.dir``. The input is never written over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import upkeep
from agora.plans import forum, table
from agora.session import fresh_dir
from agora.sources.forum import write_table


def erase_users(spark: SparkSession, folder: str, user_ids: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Erase the users in ``user_ids.id``: ``table_name, id, action, reference_id`` per deleted or moved row.

    Writes the six tables, save log included, without the deleted rows.
    """
    kept, report = upkeep.erase_users(forum(spark, folder), table(spark, folder, "question_saves"), user_ids)
    out = out_dir or fresh_dir(spark, "erase_users")
    for name, rows in kept.items():
        write_table(rows, out, name)
    return report


def extract_forum_part(spark: SparkSession, folder: str, question_ids: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Write the questions in ``question_ids.id`` with all they need as a forum: ``table_name, id`` of its rows."""
    out = upkeep.forum_part(forum(spark, folder), question_ids).write(out_dir or fresh_dir(spark, "forum_part"))
    return forum(spark, out).row_ids()


def merge_duplicate_questions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge questions of equal titles: ``table_name, id, action, question_id`` per moved or removed row.

    Writes the four changed tables to ``<out>/merged`` and the removed questions in
    full to ``<out>/removed``.
    """
    merged, removed, report = upkeep.merge_duplicate_questions(forum(spark, folder))
    out = out_dir or fresh_dir(spark, "merge_questions")
    for name, rows in merged.items():
        write_table(rows, f"{out}/merged", name)
    write_table(removed, f"{out}/removed", "questions")
    return report


MERGE_DUPLICATE_QUESTIONS_SQL = """
WITH g AS (
  SELECT id, min(id) OVER (PARTITION BY title) AS first FROM questions WHERE title IS NOT NULL
),
edges AS (
  SELECT 'question_follows' AS table_name, id, user_id, question_id FROM question_follows
  UNION ALL SELECT DISTINCT 'question_likes', id, user_id, question_id FROM question_likes
),
placed AS (
  SELECT e.*, g.first, min(e.question_id) OVER (PARTITION BY table_name, user_id, g.first) AS lowest
  FROM edges e JOIN g ON g.id = e.question_id
)
SELECT 'questions' AS table_name, id, 'removed' AS action, first AS question_id FROM g WHERE id <> first
UNION ALL
SELECT 'replies', r.id, 'moved', g.first FROM replies r JOIN g ON g.id = r.question_id WHERE g.id <> g.first
UNION ALL
SELECT table_name, id, CASE WHEN question_id > lowest THEN 'removed' ELSE 'moved' END, first
FROM placed WHERE question_id > lowest OR question_id <> first
"""


def merge_forums(spark: SparkSession, folder: str, other: str, out_dir: str | None = None) -> DataFrame:
    """Bring the forum in ``other`` into the one in ``folder`` under new ids.

    Returns ``table_name, old_id, new_id, user_id, question_id, reference_id`` per row
    that came in. Writes the joint tables to ``<out>/joint`` and the rows of ``other``
    that break the forum's rules, in full, to ``<out>/left_out``.
    """
    joint, left_out, report = upkeep.merge_forums(forum(spark, folder), forum(spark, other))
    out = out_dir or fresh_dir(spark, "merge_forums")
    joint.write(f"{out}/joint")
    left_out.write(f"{out}/left_out")
    return report
