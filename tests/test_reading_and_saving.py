"""Planted cases for pages, cleaning, search, versions and saves. All rows are made up for the tests."""

from __future__ import annotations

import datetime
import math
import tempfile

import pytest

from agora import schema as S
from agora.functions.ordering import number_within
from agora.operators.integrity import (
    IntegrityError,
    removed_rows,
    require_valid_changes,
    split_forum,
    validate_forum,
)
from agora.operators.saves import apply_saves, save_records
from agora.operators.search import search_questions
from agora.plans.integrity import clean_forum
from agora.sources.forum import Forum
from tests.conftest import sf_dir


def _table(spark, name, rows):
    return spark.createDataFrame(rows, S.FORUM_SCHEMAS[name])


def test_numbering_within_a_group_spread_over_tasks(spark):
    rows = [(1, i * 3) for i in range(500)] + [(2, 5)]
    got = number_within(spark.createDataFrame(rows, "g bigint, v bigint").repartition(7), "g", "v").collect()
    expected = [(1, i * 3, i + 1, i * 3 + 3 if i < 499 else None) for i in range(500)] + [(2, 5, 1, None)]
    assert sorted(map(tuple, got)) == expected


def test_cleaning_follows_removed_rows_down_and_keeps_loops(spark):
    forum = Forum(
        users=_table(spark, "users", [(1, "Ada", ""), (2, None, "L")]),
        questions=_table(spark, "questions", [(1, "a", "b", 1), (2, "a", "b", 2)]),
        question_follows=_table(spark, "question_follows", [(1, 1, 1), (2, 1, 2), (3, 7, 1)]),
        replies=_table(
            spark,
            "replies",
            [
                (1, 1, None, 1, "stays"),
                (2, 1, 3, 1, "loop"),
                (3, 1, 2, 1, "loop"),
                (4, 1, None, 2, "its author goes"),
                (5, 1, 4, 1, "below it"),
                (6, 1, 5, 1, "further below"),
                (7, 1, 99, 1, "no parent"),
                (8, 1, 8, 1, None),
            ],
        ),
        question_likes=_table(spark, "question_likes", [(1, 1, 1), (1, 1, 1), (2, 2, 1), (2, 2, 1)]),
    )
    removed = removed_rows(forum)
    assert sorted(map(tuple, removed.collect())) == [
        ("question_follows", 2, True),
        ("question_follows", 3, False),
        ("question_likes", 2, True),
        ("questions", 2, True),
        ("replies", 4, True),
        ("replies", 5, True),
        ("replies", 6, True),
        ("replies", 7, False),
        ("replies", 8, False),
        ("users", 2, False),
    ]
    kept, gone = split_forum(forum, removed)
    assert removed_rows(kept).collect() == [] and validate_forum(kept).collect() == []
    assert [r.id for r in kept.question_likes.collect()] == [1]
    assert {r.body for r in gone.replies.collect()} == {"its author goes", "below it", "further below", "no parent", None}


def test_written_clean_forum_keeps_every_rule(spark):
    out = tempfile.mkdtemp(prefix="agora-clean-")
    removed = clean_forum(spark, sf_dir("sf0.01"), f"{out}/run").count()
    clean = Forum.read(spark, f"{out}/run/clean")
    assert validate_forum(clean).collect() == []
    assert sum(t.count() for t in Forum.read(spark, f"{out}/run/removed").tables().values()) == removed > 0


@pytest.mark.parametrize("query", [None, "", " ?! "])
def test_search_without_words_finds_nothing(spark, query):
    assert search_questions(_table(spark, "questions", [(1, "a", "b", 1)]), query).collect() == []


def test_search_scores_words_of_title_and_body(spark):
    questions = _table(
        spark,
        "questions",
        [(1, "Café JOIN", "join, join2", 1), (2, None, "café", 1), (3, "CAFÉ", None, 1), (4, None, None, 1)],
    )
    got = {r.id: r for r in search_questions(questions, "join café Join").collect()}
    assert {i: (r.title, r.num_matched) for i, r in got.items()} == {1: ("Café JOIN", 2), 2: (None, 1)}
    mean = (4 + 1 + 1 + 0) / 4
    assert math.isclose(got[2].score, math.log(1 + 2.5 / 2.5) * 2.2 / (1.3 + 0.9 / mean))


def test_saving_rows_of_any_table(spark):
    users = _table(spark, "users", [(1, "Ada", "L"), (2, "Bo", "M"), (5, "Cy", "N")])
    saves = spark.createDataFrame(
        [
            (1, None, "New", "One"),
            (2, None, None, "Nameless"),
            (3, 1, "Ada", "Changed"),
            (4, 1, "Ada", "Changed"),
            (5, 2, "Bo", "X"),
            (6, 2, "Bo", "Y"),
            (7, 9, "No", "Row"),
            (8, 5, None, "N"),
            (9, None, "New", "Two"),
        ],
        "load_seq bigint, id bigint, fname string, lname string",
    )
    actions, rows = save_records(users, saves, "load_seq", ["fname", "lname"])
    assert sorted(map(tuple, actions.collect())) == [
        (1, "insert", 6),
        (2, "null_value", None),
        (3, "update", 1),
        (4, "update", 1),
        (5, "repeated_id", 2),
        (6, "repeated_id", 2),
        (7, "unknown_id", 9),
        (8, "null_value", 5),
        (9, "insert", 7),
    ]
    assert sorted(map(tuple, rows.collect())) == [(1, "Ada", "Changed"), (6, "New", "One"), (7, "New", "Two")]


def test_broken_changes_are_found_and_older_faults_are_not(spark):
    stored = Forum.empty(spark).replace(
        users=_table(spark, "users", [(1, "Ada", "L"), (1, None, "L")]),
        questions=_table(spark, "questions", [(1, "t", "b", 99)]),
        replies=_table(spark, "replies", [(4, 1, 77, 1, "b")]),
    )
    sound = {
        "users": _table(spark, "users", [(2, "Bo", "M")]),
        "replies": _table(spark, "replies", [(5, 1, 4, 2, "b"), (6, 1, 5, 1, "b"), (7, 1, None, 1, "b")]),
    }
    require_valid_changes(stored, sound)
    for broken, fault in [
        ((8, 1, 78, 1, "b"), "replies.reference_id foreign_key id=8"),
        ((8, 1, None, 3, "b"), "replies.user_id foreign_key id=8"),
        ((8, 1, None, 1, None), "replies.body not_null id=8"),
        ((7, 1, None, 1, "c"), "replies.id primary_key id=7"),
        ((None, 1, None, 1, "c"), "replies.id primary_key id=None"),
    ]:
        changed = sound | {"replies": sound["replies"].unionByName(_table(spark, "replies", [broken]))}
        with pytest.raises(IntegrityError, match=fault):
            require_valid_changes(stored, changed)
    require_valid_changes(stored, {"replies": _table(spark, "replies", [(8, 66, 78, 3, "b")])}, references=False)


def test_latest_saves_win_unless_they_differ(spark):
    questions = _table(spark, "questions", [(1, "a", "b", 1), (2, "c", None, 1), (3, "d", "e", 1)])
    day = [datetime.datetime(2026, 1, d) for d in range(1, 5)]
    rows = [
        (10, 1, "old", "x", 1, day[0]),
        (12, 1, "new", "x", 2, day[2]),
        (11, 1, "new", "x", 2, day[2]),
        (13, 1, None, "x", 2, day[3]),
        (14, 2, "one", "x", 1, day[1]),
        (15, 2, "two", "x", 1, day[1]),
        (16, 9, "none", "x", 1, day[1]),
        (17, None, "added", "x", 1, day[1]),
        (18, None, "refused", None, 1, day[1]),
    ]
    saves = spark.createDataFrame(rows + rows, S.QUESTION_SAVES)  # every save was delivered twice
    applied = apply_saves(questions, saves)
    assert sorted(map(tuple, applied.questions.collect())) == [
        (1, "new", "x", 2, 11),
        (2, "c", None, 1, None),
        (3, "d", "e", 1, None),
        (4, "added", "x", 1, 17),
    ]
    assert sorted((r.save_id, r.reason) for r in applied.ignored.collect()) == [
        (13, "invalid"), (14, "tied"), (15, "tied"), (16, "unknown_id"), (18, "invalid"),
    ]
