"""Planted cases for changes to a whole forum. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from agora import schema as S
from agora.operators.integrity import removed_rows, split_forum, validate_forum
from agora.operators.upkeep import erase_users, forum_part, merge_duplicate_questions, merge_forums
from agora.plans import upkeep as jobs
from agora.sources.forum import Forum, read_table
from tests.compare import normalized
from tests.conftest import sf_dir


def _forum(spark, **rows):
    tables = {name: spark.createDataFrame(rows.get(name, []), S.FORUM_SCHEMAS[name]) for name in S.FORUM_TABLES}
    return Forum(**tables)


def _saves(spark, rows=()):
    return spark.createDataFrame(list(rows), S.ALL_SCHEMAS["question_saves"])


def _listed(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "id bigint")


def _rows(tables):
    return {name: normalized(rows.collect()) for name, rows in tables.items()}


def _threads(spark):
    people = [(i, "a", "b") for i in range(1, 5)]
    questions = [(1, "t", "b", 1), (2, "t", "b", 2)]
    replies = [
        (1, 1, None, 1, "top"),
        *[(i, 1, i - 1, 2, "long run") for i in range(2, 300)],
        (300, 1, 299, 1, "below the run"),
        (301, 1, 302, 2, "circle"),
        (302, 1, 301, 2, "circle"),
        (303, 1, 301, 3, "below a circle"),
        (304, 1, 305, 3, "answers its own answer"),
        (305, 1, 304, 2, "between"),
        (306, 1, 999, 2, "parent is missing"),
        (307, 1, 306, 4, "below it"),
        (308, 1, 998, 4, "keeps a broken reference"),
        (309, 2, None, 1, "goes with its question"),
        (310, 1, 309, 4, "under another question"),
        (311, 1, 300, 3, "its parent stays"),
    ]
    return _forum(spark, users=people, questions=questions, replies=replies, question_likes=[(1, 3, 2), (1, 3, 2), (2, 3, 1), (2, 3, 1)])


def test_replies_of_others_move_up_past_erased_ones(spark):
    kept, report = erase_users(_threads(spark), _saves(spark), _listed(spark, [2, 2, 77]))
    changed = [tuple(r) for r in report.collect()]
    assert {r[1]: r[3] for r in changed if r[2] == "moved"} == {300: 1, 303: None, 304: None, 307: None, 310: None}
    assert [r for r in changed if r[0] != "replies"] == [
        ("users", 2, "deleted", None),
        ("questions", 2, "deleted", None),
        ("question_likes", 1, "deleted", None),
    ]
    parents = {r.id: r.reference_id for r in kept["replies"].collect()}
    assert parents == {1: None, 300: 1, 303: None, 304: None, 307: None, 308: 998, 310: None, 311: 300}
    assert [r.id for r in kept["question_likes"].collect()] == [2, 2]


def test_erasing_two_lists_in_turn_equals_erasing_both(spark):
    forum, saves = _threads(spark), _saves(spark)
    first, _ = erase_users(forum, saves, _listed(spark, [2]))
    left = Forum(**{name: first[name] for name in S.FORUM_TABLES})
    in_turn, _ = erase_users(left, first["question_saves"], _listed(spark, [1]))
    at_once, _ = erase_users(forum, saves, _listed(spark, [1, 2]))
    assert _rows(in_turn) == _rows(at_once)


def test_a_part_holds_parents_at_any_distance(spark):
    replies = [(i, 5, i - 1 if i > 1 else None, i, "chain") for i in range(1, 200)]
    replies += [(200, 1, 199, 1, "answers the chain"), (201, 5, 3, 1, "not needed"), (202, 1, 202, 1, "itself"), (203, 1, 999, 1, "broken")]
    forum = _forum(
        spark,
        users=[(i, "a", "b") for i in range(1, 400)],
        questions=[(1, "a", "b", 300), (5, "a", "b", 301), (6, "a", "b", 302)],
        replies=replies,
        question_follows=[(1, 303, 1), (2, 304, 5), (3, 999, 1)],
    )
    part = forum_part(forum, _listed(spark, [1]))
    ids = {name: {r.id for r in rows.select("id").collect()} for name, rows in part.tables().items()}
    assert ids["replies"] == {*range(1, 201), 202, 203}
    assert ids["questions"] == {1, 5} and ids["question_follows"] == {1, 3} and ids["question_likes"] == set()
    assert ids["users"] == {*range(1, 200), 300, 301, 303}


def test_every_reference_of_a_written_part_holds_as_before(spark):
    forum = Forum.read(spark, sf_dir("sf0.001"))
    out = os.path.join(tempfile.mkdtemp(prefix="agora-part-"), "part")
    jobs.extract_forum_part(spark, sf_dir("sf0.001"), forum.questions.where("id % 10 = 2"), out)
    broken = {tuple(r) for r in validate_forum(forum).where("rule = 'foreign_key'").collect()}
    assert {tuple(r) for r in validate_forum(Forum.read(spark, out)).where("rule = 'foreign_key'").collect()} <= broken


def test_merged_questions_count_each_user_once(spark):
    forum = _forum(
        spark,
        questions=[(1, "t", "b", 1), (2, "t", "other", 2), (3, "T", "b", 1), (4, None, "b", 1), (5, None, "b", 1), (6, "t", "b", 1)],
        question_follows=[(1, 7, 2), (2, 7, 2), (3, 7, 6), (4, 8, 1), (5, 8, 6), (6, 9, 3), (7, 9, 99)],
        replies=[(1, 6, None, 1, "r"), (2, 1, 1, 1, "r")],
        question_likes=[(1, 7, 6), (1, 7, 6)],
    )
    merged, removed, report = merge_duplicate_questions(forum)
    assert sorted(map(tuple, report.collect())) == [
        ("question_follows", 1, "moved", 1),
        ("question_follows", 2, "moved", 1),
        ("question_follows", 3, "removed", 1),
        ("question_follows", 5, "removed", 1),
        ("question_likes", 1, "moved", 1),
        ("questions", 2, "removed", 1),
        ("questions", 6, "removed", 1),
        ("replies", 1, "moved", 1),
    ]
    assert sorted(r.body for r in removed.collect()) == ["b", "other"]
    assert {r.id: r.question_id for r in merged["question_follows"].collect()} == {1: 1, 2: 1, 4: 1, 6: 3, 7: 99}
    assert merge_duplicate_questions(forum.replace(**merged))[2].collect() == []


def test_a_second_forum_gets_ids_after_all_that_the_first_one_names(spark):
    first = _forum(spark, users=[(1, "a", "b")], questions=[(1, "t", "b", 50)], replies=[(1, 1, 70, 1, "r")])
    second = _forum(
        spark,
        users=[(1, "a", "b"), (4, "c", "d"), (5, None, "d")],
        questions=[(1, "t", "b", 4), (2, "t", "b", 5)],
        replies=[(3, 1, 9, 4, "r"), (9, 1, 3, 1, "r"), (10, 2, None, 1, "r")],
        question_likes=[(8, 4, 1), (8, 4, 1)],
    )
    joint, left_out, report = merge_forums(first, second)
    assert sorted(map(tuple, report.collect()), key=str) == [
        ("question_likes", 8, 1, 52, 2, None),
        ("questions", 1, 2, 52, None, None),
        ("replies", 3, 71, 52, 2, 72),
        ("replies", 9, 72, 51, 2, 71),
        ("users", 1, 51, None, None, None),
        ("users", 4, 52, None, None, None),
    ]
    assert sorted(map(tuple, joint.users.collect())) == [(1, "a", "b"), (51, "a", "b"), (52, "c", "d")]
    assert {name: [r.id for r in rows.collect()] for name, rows in left_out.tables().items()} == {
        "users": [5], "questions": [2], "question_follows": [], "replies": [10], "question_likes": [],
    }


def test_empty_forums(spark):
    empty, none = Forum.empty(spark), _listed(spark, [])
    assert erase_users(empty, _saves(spark), none)[1].collect() == []
    assert forum_part(empty, none).row_ids().collect() == []
    assert merge_duplicate_questions(empty)[2].collect() == []
    assert merge_forums(empty, empty)[2].collect() == []


def test_jobs_write_their_tables(spark):
    folder, out = sf_dir("sf0.001"), tempfile.mkdtemp(prefix="agora-upkeep-")
    users = read_table(spark, folder, "users")
    jobs.erase_users(spark, folder, users.where("id = 7"), f"{out}/erased")
    assert read_table(spark, f"{out}/erased", "users").count() == users.count() - 1
    assert read_table(spark, f"{out}/erased", "question_saves").where("user_id = 7").isEmpty()
    removed = jobs.merge_duplicate_questions(spark, folder, f"{out}/questions").where("table_name = 'questions'").count()
    assert read_table(spark, f"{out}/questions/removed", "questions").count() == removed > 0
    incoming = jobs.merge_forums(spark, folder, folder, f"{out}/forums").where("table_name = 'users'").count()
    assert read_table(spark, f"{out}/forums/joint", "users").count() == users.count() + incoming


def test_replies_without_a_parent_are_spread_over_tasks(spark):
    replies = [(i, 1, None, 1, "top") for i in range(1, 400)] + [(400, 1, None, 2, "erased"), (401, 1, 400, 1, "moves up")]
    forum = _forum(spark, users=[(1, "a", "b"), (2, "a", "b")], questions=[(1, "t", "b", 1)], replies=replies)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept, _ = erase_users(forum, _saves(spark), _listed(spark, [2]))
        sizes = [r["count"] for r in kept["replies"].groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 400 and max(sizes) < 200


def test_rows_stay_where_they_are_when_few_are_left_out(spark):
    forum = _forum(
        spark,
        users=[(1, "a", "b")],
        questions=[(1, "t", "b", 1), (2, "t", "b", 9)],
        question_likes=[(1, 1, 1), (1, 1, 1), (2, 1, 2), (2, 1, 2)],
    )
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        clean, left_out = split_forum(forum, removed_rows(forum))
        for part in (clean, left_out):
            assert "hashpartitioning" not in part.questions._jdf.queryExecution().executedPlan().toString()
        for part, one in ((clean, 1), (left_out, 2)):
            assert [r.id for r in part.questions.collect()] == [r.id for r in part.question_likes.collect()] == [one]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
