"""Filters and finders over one forum table.

Every finder is a filter that Catalyst pushes into the Parquet scan, so a
lookup reads only the row groups whose statistics can hold the key. Finders
answer for one key; :func:`first_by_keys` answers for a DataFrame of keys in
one plan. A key is always compared with ``=``: a NULL key matches nothing.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.keys import bind, equals
from agora.functions.text import wildcard_match

# On questions and replies the author may be named author_id.
_ALIASES = {"questions": {"author_id": "user_id"}, "replies": {"author_id": "user_id"}}


def table_all(df: DataFrame, table: str) -> DataFrame:
    """Every stored row with the table's declared columns, in declared order."""
    return df.select(*S.FORUM_SCHEMAS[table].names)


def rows_with_id(df: DataFrame, value: object) -> DataFrame:
    """All rows whose ``id`` equals ``value``; none for NULL or unknown."""
    return df.where(equals(df, "id", value))


def table_by_id(df: DataFrame, table: str, value: object) -> DataFrame:
    """The distinct rows of a table with that id; identical copies appear once."""
    return table_all(rows_with_id(df, value), table).distinct()


def _condition(df: DataFrame, table: str, pairs: Mapping[str, object]) -> Column:
    aliases = _ALIASES.get(table, {})
    columns = set(S.FORUM_SCHEMAS[table].names)
    tests = []
    for name, value in pairs.items():
        column = aliases.get(name, name)
        if column not in columns:
            raise ValueError(f"{table} has no column {name!r}")
        tests.append(F.col(column) == bind(value, df.schema[column].dataType))
    return reduce(lambda a, b: a & b, tests, F.lit(True))


def where_equals(df: DataFrame, table: str, pairs: Mapping[str, object]) -> DataFrame:
    """Rows where every named column equals its value, exactly.

    Values are converted to the column's type first; a value that does not
    convert, or None, matches nothing and never raises. An empty mapping
    returns every row. An unknown column is an error.
    """
    return table_all(df.where(_condition(df, table, pairs)), table)


def find_by(df: DataFrame, table: str, **attributes: object) -> DataFrame:
    """:func:`where_equals` with keyword arguments; every match is returned."""
    return where_equals(df, table, attributes)


def where_fragment(df: DataFrame, table: str, predicate: str) -> DataFrame:
    """Rows for which a trusted Spark SQL predicate is true (not false or NULL)."""
    return table_all(df.where(F.expr(predicate)), table)


def where_like(questions: DataFrame, pattern: str | None) -> DataFrame:
    """Questions whose whole title matches a wildcard pattern, A-Z folded."""
    return table_all(questions.where(wildcard_match(F.col("title"), pattern)), "questions")


def first_match(df: DataFrame, table: str, pairs: Mapping[str, object]) -> DataFrame:
    """The matching row with the lowest id, or no row.

    ``orderBy().limit(1)`` keeps one row per task before anything moves.
    """
    return where_equals(df, table, pairs).orderBy("id").limit(1)


def first_by_keys(df: DataFrame, keys: DataFrame, columns: list[str]) -> DataFrame:
    """For many keys at once: per key, the matching row with the lowest id.

    ``keys`` holds the columns ``columns``; rows of ``df`` whose key columns
    equal a key are ranked by id within the key. Catalyst turns the rank filter
    into a ``WindowGroupLimit`` that keeps one row per key inside each map task
    before the shuffle, so a key held by many rows moves one row per task.
    """
    matched = df.join(keys.select(*columns).distinct(), columns, "left_semi")
    rank = F.row_number().over(Window.partitionBy(*columns).orderBy("id"))
    return matched.withColumn("_rank", rank).where("_rank = 1").select(df.columns)


def user_by_id(users: DataFrame, user_id: object) -> DataFrame:
    return table_all(rows_with_id(users, user_id), "users")


def user_by_name(users: DataFrame, fname: object, lname: object) -> DataFrame:
    """The user with the lowest id among exact matches of both names."""
    return first_match(users, "users", {"fname": fname, "lname": lname})


def question_by_id(questions: DataFrame, question_id: object) -> DataFrame:
    return table_all(rows_with_id(questions, question_id), "questions")


def question_by_title(questions: DataFrame, title: object) -> DataFrame:
    """The question with the lowest id among exact title matches."""
    return first_match(questions, "questions", {"title": title})


def questions_by_author(questions: DataFrame, user_id: object) -> DataFrame:
    return where_equals(questions, "questions", {"user_id": user_id})


def reply_by_id(replies: DataFrame, reply_id: object) -> DataFrame:
    return table_all(rows_with_id(replies, reply_id), "replies")


def replies_by_parent(replies: DataFrame, reference_id: object) -> DataFrame:
    """Direct children of one reply; a NULL parent matches nothing."""
    return where_equals(replies, "replies", {"reference_id": reference_id})


def replies_by_user(replies: DataFrame, user_id: object) -> DataFrame:
    return where_equals(replies, "replies", {"user_id": user_id})


def replies_by_question(replies: DataFrame, question_id: object) -> DataFrame:
    """Every reply whose own question is the given one, at any depth."""
    return where_equals(replies, "replies", {"question_id": question_id})
