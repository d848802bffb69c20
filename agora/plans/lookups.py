"""Lookup and filter jobs over one forum table.

Default parameters name the most active user (id 1), the most liked question
(id 42) and values that occur at every data size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from agora.operators import lookup as L
from agora.plans import table

DEFAULT_USER = 1
DEFAULT_QUESTION = 42
DEFAULT_REPLY = 1
DEFAULT_FNAME = "Xadar"
DEFAULT_LNAME = "Ruspetor"
DEFAULT_TITLE = "How do I speed up errors in a large file?"
DEFAULT_PATTERN = "%JOIN%"
DEFAULT_EQUALS = {"title": "How do I filter queries in a script?", "author_id": "1"}
DEFAULT_FRAGMENT = "reference_id IS NULL AND body LIKE '%index%'"
DEFAULT_LIKE_ID = 7


def user_by_id(spark: SparkSession, folder: str, user_id: object = DEFAULT_USER) -> DataFrame:
    return L.user_by_id(table(spark, folder, "users"), user_id)


USER_BY_ID_SQL = f"SELECT id, fname, lname FROM users WHERE id = {DEFAULT_USER}"


def user_by_name(
    spark: SparkSession, folder: str, fname: object = DEFAULT_FNAME, lname: object = DEFAULT_LNAME
) -> DataFrame:
    return L.user_by_name(table(spark, folder, "users"), fname, lname)


USER_BY_NAME_SQL = f"""
SELECT id, fname, lname FROM users
WHERE fname = '{DEFAULT_FNAME}' AND lname = '{DEFAULT_LNAME}'
ORDER BY id LIMIT 1
"""


def question_by_id(spark: SparkSession, folder: str, question_id: object = DEFAULT_QUESTION) -> DataFrame:
    return L.question_by_id(table(spark, folder, "questions"), question_id)


QUESTION_BY_ID_SQL = f"SELECT id, title, body, user_id FROM questions WHERE id = {DEFAULT_QUESTION}"


def question_by_title(spark: SparkSession, folder: str, title: object = DEFAULT_TITLE) -> DataFrame:
    return L.question_by_title(table(spark, folder, "questions"), title)


QUESTION_BY_TITLE_SQL = f"""
SELECT id, title, body, user_id FROM questions WHERE title = '{DEFAULT_TITLE}'
ORDER BY id LIMIT 1
"""


def questions_by_author(spark: SparkSession, folder: str, user_id: object = DEFAULT_USER) -> DataFrame:
    return L.questions_by_author(table(spark, folder, "questions"), user_id)


QUESTIONS_BY_AUTHOR_SQL = f"SELECT id, title, body, user_id FROM questions WHERE user_id = {DEFAULT_USER}"


def reply_by_id(spark: SparkSession, folder: str, reply_id: object = DEFAULT_REPLY) -> DataFrame:
    return L.reply_by_id(table(spark, folder, "replies"), reply_id)


REPLY_BY_ID_SQL = f"""
SELECT id, question_id, reference_id, user_id, body FROM replies WHERE id = {DEFAULT_REPLY}
"""


def replies_by_parent(spark: SparkSession, folder: str, reference_id: object = DEFAULT_REPLY) -> DataFrame:
    return L.replies_by_parent(table(spark, folder, "replies"), reference_id)


REPLIES_BY_PARENT_SQL = f"""
SELECT id, question_id, reference_id, user_id, body FROM replies WHERE reference_id = {DEFAULT_REPLY}
"""


def replies_by_user(spark: SparkSession, folder: str, user_id: object = DEFAULT_USER) -> DataFrame:
    return L.replies_by_user(table(spark, folder, "replies"), user_id)


REPLIES_BY_USER_SQL = f"""
SELECT id, question_id, reference_id, user_id, body FROM replies WHERE user_id = {DEFAULT_USER}
"""


def replies_by_question(spark: SparkSession, folder: str, question_id: object = 1) -> DataFrame:
    return L.replies_by_question(table(spark, folder, "replies"), question_id)


REPLIES_BY_QUESTION_SQL = """
SELECT id, question_id, reference_id, user_id, body FROM replies WHERE question_id = 1
"""


def table_all(spark: SparkSession, folder: str, name: str = "question_likes") -> DataFrame:
    return L.table_all(table(spark, folder, name), name)


TABLE_ALL_SQL = "SELECT id, user_id, question_id FROM question_likes"


def table_by_id(
    spark: SparkSession, folder: str, name: str = "question_likes", row_id: object = DEFAULT_LIKE_ID
) -> DataFrame:
    return L.table_by_id(table(spark, folder, name), name, row_id)


TABLE_BY_ID_SQL = f"SELECT DISTINCT id, user_id, question_id FROM question_likes WHERE id = {DEFAULT_LIKE_ID}"


def where_equals(
    spark: SparkSession,
    folder: str,
    name: str = "questions",
    pairs: Mapping[str, object] | None = None,
) -> DataFrame:
    pairs = DEFAULT_EQUALS if pairs is None else pairs
    return L.where_equals(table(spark, folder, name), name, pairs)


WHERE_EQUALS_SQL = f"""
SELECT id, title, body, user_id FROM questions
WHERE title = '{DEFAULT_EQUALS["title"]}' AND user_id = {DEFAULT_EQUALS["author_id"]}
"""


def find_by(spark: SparkSession, folder: str, name: str = "users", **attributes: object) -> DataFrame:
    """Rows of a forum table by its attributes; all rows without any."""
    return L.find_by(table(spark, folder, name), name, **attributes)


def lookup_many_keys(
    spark: SparkSession,
    folder: str,
    name: str = "users",
    columns: Sequence[str] = ("fname", "lname"),
    keys: str = "user_loads",
    first_only: bool = True,
) -> DataFrame:
    """Rows of one table whose ``columns`` equal those of any row of the table ``keys``.

    With ``first_only`` each key gives the row with its lowest id. Keys with a
    NULL match nothing, and repeated keys count once.
    """
    rows, wanted = table(spark, folder, name), table(spark, folder, keys).select(*columns)
    if first_only:
        return L.first_by_keys(rows, wanted, list(columns))
    return rows.join(wanted.distinct(), list(columns), "left_semi")


LOOKUP_MANY_KEYS_SQL = """
SELECT min(id) AS id, fname, lname FROM users
WHERE (fname, lname) IN (SELECT (fname, lname) FROM user_loads WHERE fname IS NOT NULL AND lname IS NOT NULL)
GROUP BY fname, lname
"""


FIND_BY_SQL = "SELECT id, fname, lname FROM users"


def where_fragment(
    spark: SparkSession, folder: str, name: str = "replies", predicate: str = DEFAULT_FRAGMENT
) -> DataFrame:
    return L.where_fragment(table(spark, folder, name), name, predicate)


WHERE_FRAGMENT_SQL = f"""
SELECT id, question_id, reference_id, user_id, body FROM replies WHERE {DEFAULT_FRAGMENT}
"""


def where_like(spark: SparkSession, folder: str, pattern: str | None = DEFAULT_PATTERN) -> DataFrame:
    return L.where_like(table(spark, folder, "questions"), pattern)


# DuckDB's LIKE has no escape character by default; A-Z folded on both sides.
WHERE_LIKE_SQL = f"""
SELECT id, title, body, user_id FROM questions
WHERE translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
      LIKE translate('{DEFAULT_PATTERN}', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
"""
