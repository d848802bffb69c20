"""Edge cases of lookups, table resets, communities, recommendations and the saves stream."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from agora.operators.components import connected_components
from agora.operators.integrity import primary_key_violations
from agora.operators.lookup import find_by, first_by_keys
from agora.plans import ingest
from agora.sources.forum import Forum
from agora.streaming.jobs import stream_question_saves
from tests.conftest import sf_dir


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(500)]
    hub = [(1000, 1000 + i) for i in range(1, 300)]
    nodes = spark.range(0, 1400).withColumnRenamed("id", "node")
    links = spark.createDataFrame(chain + hub + [(7, 7)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(nodes, links).collect()}
    assert found == {n: 0 if n <= 500 else 1000 if 1000 <= n < 1300 else n for n in range(1400)}


def test_repeated_ids_are_found_in_any_range(spark):
    edges = [-(1 << 40), -32768, -1, 0, 1, 32767, 32768, 32769, 65536, 65537, (1 << 62) + 5]
    ids = [*range(100, 40_000), *edges, *edges[::2], None, None, 32769, 50_000]
    expected = {(i, ids.count(i)) for i in {None, *edges, 50_000} if i is None or ids.count(i) > 1}
    users = spark.createDataFrame([(i, "a", "b") for i in ids], "id bigint, fname string, lname string")
    found = primary_key_violations(Forum.empty(spark).replace(users=users.repartition(5))).collect()
    assert {(r.id, r.copies) for r in found} == expected and len(found) == len(expected)


USERS = [(1, "Ann", "Lee"), (2, "ann", "Lee"), (3, None, "Lee")]


@pytest.mark.parametrize(
    ("attributes", "ids"),
    [
        ({}, {1, 2, 3}),
        ({"id": 1}, {1}),
        ({"id": 1.0}, {1}),
        ({"id": "2"}, {2}),
        ({"id": 1.5}, set()),
        ({"id": True}, set()),
        ({"id": 10**30}, set()),
        ({"id": float("nan")}, set()),
        ({"id": dt.date(2026, 1, 1)}, set()),
        ({"id": [1]}, set()),
        ({"id": b"1"}, set()),
        ({"fname": "Ann"}, {1}),
        ({"fname": None}, set()),
    ],
)
def test_attributes_match_exactly_and_never_raise(spark, attributes, ids):
    users = spark.createDataFrame(USERS, "id bigint, fname string, lname string")
    assert {r.id for r in find_by(users, "users", **attributes).collect()} == ids


def test_many_keys_give_the_lowest_id_each(spark):
    users = spark.createDataFrame(USERS + [(4, "Ann", "Lee")], "id bigint, fname string, lname string")
    keys = users.select("fname", "lname").unionAll(spark.createDataFrame([("Bo", "Li")], "fname string, lname string"))
    assert {tuple(r) for r in first_by_keys(users, keys, ["fname", "lname"]).collect()} == {(1, "Ann", "Lee"), (2, "ann", "Lee")}


def test_reset_gives_a_row_for_every_table(spark, tmp_path):
    expected = {"users", "questions", "question_follows", "replies", "question_likes"}
    copy = str(tmp_path / "forum")
    for source, target in ((sf_dir("sf0.001"), None), (str(tmp_path / "missing"), None), (copy, copy), (copy, copy)):
        rows = ingest.reset_forum_tables(spark, source, target).collect()
        assert {r.table_name for r in rows} == expected and {r.row_count for r in rows} == {0}


def test_saves_stream_survives_new_questions_between_runs(spark, tmp_path):
    folder, out = tmp_path / "in", str(tmp_path / "out")
    questions = spark.createDataFrame([(1, "t", "b", 1)], "id bigint, title string, body string, user_id bigint")
    questions.write.parquet(str(folder / "questions.parquet"))

    def save(rows):
        saved = spark.createDataFrame(rows, "save_id bigint, id bigint, title string, body string, user_id bigint")
        saved.withColumn("saved_at", F.timestamp_micros(F.col("save_id") * 1000)).write.mode("append").parquet(str(folder / "question_saves.parquet"))

    save([(1, None, "first", "b", 1), (2, None, "second", "b", 1)])
    assert stream_question_saves(spark, str(folder), out).count() == 3
    more = spark.createDataFrame([(2, "t2", "b", 1)], questions.schema)
    more.write.mode("append").parquet(str(folder / "questions.parquet"))
    save([(3, None, "third", "b", 1), (4, 1, "new title", "b", 1)])
    rows = stream_question_saves(spark, str(folder), out).collect()
    assert sorted((r.created_by or 0, r.title) for r in rows) == [(0, "new title"), (0, "t2"), (1, "first"), (2, "second"), (3, "third")]
    assert len({r.id for r in rows}) == 5
