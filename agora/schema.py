"""Declared schemas of the forum store, its load batches and its save log.

The five forum tables are the application's own store. Every id is a 64-bit
integer and every text column is a string. Spark reads Parquet columns back as
nullable whatever the writer declared, so the rules that the store relies on
(keys, required values, references) are kept here as data and checked by
:mod:`agora.operators.integrity` rather than by the file format.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("id", LongType()), ("fname", StringType()), ("lname", StringType()))

QUESTIONS = _schema(
    ("id", LongType()),
    ("title", StringType()),
    ("body", StringType()),
    ("user_id", LongType()),
)

QUESTION_FOLLOWS = _schema(
    ("id", LongType()), ("user_id", LongType()), ("question_id", LongType())
)

REPLIES = _schema(
    ("id", LongType()),
    ("question_id", LongType()),
    ("reference_id", LongType()),
    ("user_id", LongType()),
    ("body", StringType()),
)

QUESTION_LIKES = _schema(
    ("id", LongType()), ("user_id", LongType()), ("question_id", LongType())
)

# Forum tables in dependency order: a table only references tables before it
# (replies also reference themselves).
FORUM_SCHEMAS: dict[str, StructType] = {
    "users": USERS,
    "questions": QUESTIONS,
    "question_follows": QUESTION_FOLLOWS,
    "replies": REPLIES,
    "question_likes": QUESTION_LIKES,
}

FORUM_TABLES: tuple[str, ...] = tuple(FORUM_SCHEMAS)

# The order in which a reset empties the tables: dependents first.
RESET_ORDER: tuple[str, ...] = tuple(reversed(FORUM_TABLES))

USER_LOADS = _schema(("load_seq", LongType()), ("fname", StringType()), ("lname", StringType()))

QUESTION_LOADS = _schema(
    ("load_seq", LongType()),
    ("title", StringType()),
    ("body", StringType()),
    ("author_fname", StringType()),
)

FOLLOW_LOADS = _schema(("load_seq", LongType()), ("fname", StringType()), ("title", StringType()))

LIKE_LOADS = _schema(("load_seq", LongType()), ("fname", StringType()), ("title", StringType()))

REPLY_LOADS = _schema(
    ("load_seq", LongType()),
    ("question_title", StringType()),
    ("reference_id", LongType()),
    ("fname", StringType()),
    ("body", StringType()),
)

# Load batches in the order they apply.
LOAD_SCHEMAS: dict[str, StructType] = {
    "user_loads": USER_LOADS,
    "question_loads": QUESTION_LOADS,
    "follow_loads": FOLLOW_LOADS,
    "reply_loads": REPLY_LOADS,
    "like_loads": LIKE_LOADS,
}

# The forum table that each load batch adds rows to.
LOADED_TABLES: dict[str, str] = {
    "user_loads": "users",
    "question_loads": "questions",
    "follow_loads": "question_follows",
    "reply_loads": "replies",
    "like_loads": "question_likes",
}

QUESTION_SAVES = _schema(
    ("save_id", LongType()),
    ("id", LongType()),
    ("title", StringType()),
    ("body", StringType()),
    ("user_id", LongType()),
    ("saved_at", TimestampType()),
)

ALL_SCHEMAS: dict[str, StructType] = {
    **FORUM_SCHEMAS,
    **LOAD_SCHEMAS,
    "question_saves": QUESTION_SAVES,
}


@dataclass(frozen=True)
class ForeignKey:
    """A reference from ``table.column`` to ``parent.id``."""

    table: str
    column: str
    parent: str


# Every cross-table and self reference of the forum.
FOREIGN_KEYS: tuple[ForeignKey, ...] = (
    ForeignKey("questions", "user_id", "users"),
    ForeignKey("question_follows", "user_id", "users"),
    ForeignKey("question_follows", "question_id", "questions"),
    ForeignKey("replies", "user_id", "users"),
    ForeignKey("replies", "question_id", "questions"),
    ForeignKey("replies", "reference_id", "replies"),
    ForeignKey("question_likes", "user_id", "users"),
    ForeignKey("question_likes", "question_id", "questions"),
)

# Columns that may hold NULL; every other forum column is required.
NULLABLE_COLUMNS: frozenset[tuple[str, str]] = frozenset({("replies", "reference_id")})


def required_columns(table: str) -> list[str]:
    """Columns of a forum table that must hold a value."""
    return [
        f.name
        for f in FORUM_SCHEMAS[table].fields
        if (table, f.name) not in NULLABLE_COLUMNS
    ]
