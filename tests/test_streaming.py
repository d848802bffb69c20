"""Streaming jobs: final results equal the batch answer, across stops and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from agora.operators.saves import apply_saves
from agora.sources.forum import read_table
from agora.sources.stream import read_upserts, upsert_sink
from agora.streaming import jobs
from tests.compare import duck, same_rows
from tests.conftest import sf_dir

STREAMS = [
    (jobs.stream_like_counts, jobs.STREAM_LIKE_COUNTS_SQL),
    (jobs.stream_top_followed, jobs.STREAM_TOP_FOLLOWED_SQL),
    (jobs.stream_top_liked, jobs.STREAM_TOP_LIKED_SQL),
    (jobs.stream_saves_per_hour, jobs.STREAM_SAVES_PER_HOUR_SQL),
    (jobs.stream_like_quarantine, jobs.STREAM_LIKE_QUARANTINE_SQL),
    (jobs.stream_reply_notices, jobs.STREAM_REPLY_NOTICES_SQL),
]


@pytest.mark.parametrize("job, sql", STREAMS, ids=[j.__name__ for j, _ in STREAMS])
def test_stream_final_result_matches_sql(spark, job, sql):
    folder = sf_dir("sf0.01")
    got = job(spark, folder).collect()
    ok, why = same_rows(got, duck(folder).execute(sql).fetchall())
    assert ok, why


def _split_copy(src_folder: str, dst_folder: str, tables: list[str], parts: int, upto: int) -> None:
    """Write the first ``upto`` of ``parts`` slices of each table as separate files."""
    for t in tables:
        data = pq.read_table(f"{src_folder}/{t}.parquet")
        step = -(-data.num_rows // parts)
        os.makedirs(f"{dst_folder}/{t}.parquet", exist_ok=True)
        for i in range(upto):
            pq.write_table(data.slice(i * step, step), f"{dst_folder}/{t}.parquet/part-{i:03d}.parquet")


def _copy_static(src_folder: str, dst_folder: str, tables: list[str]) -> None:
    for t in tables:
        pq.write_table(pq.read_table(f"{src_folder}/{t}.parquet"), f"{dst_folder}/{t}.parquet")


@pytest.mark.parametrize(
    "job, sql, streamed, static",
    [
        (jobs.stream_like_counts, jobs.STREAM_LIKE_COUNTS_SQL, ["question_likes"], []),
        (jobs.stream_saves_per_hour, jobs.STREAM_SAVES_PER_HOUR_SQL, ["question_saves"], []),
        (jobs.stream_like_quarantine, jobs.STREAM_LIKE_QUARANTINE_SQL, ["question_likes"], ["users", "questions"]),
        (jobs.stream_top_followed, jobs.STREAM_TOP_FOLLOWED_SQL, ["question_follows"], ["questions"]),
        (jobs.stream_top_liked, jobs.STREAM_TOP_LIKED_SQL, ["question_likes"], ["questions"]),
        (jobs.stream_reply_notices, jobs.STREAM_REPLY_NOTICES_SQL, ["replies"], ["questions", "users"]),
    ],
    ids=["like_counts", "saves_per_hour", "like_quarantine", "top_followed", "top_liked", "reply_notices"],
)
def test_stream_resumes_after_stop(spark, job, sql, streamed, static):
    source = sf_dir("sf0.01")
    inputs = tempfile.mkdtemp(prefix="agora-stream-in-")
    out = tempfile.mkdtemp(prefix="agora-stream-out-")
    _copy_static(source, inputs, static)
    _split_copy(source, inputs, streamed, parts=4, upto=2)
    job(spark, inputs, out_dir=out, max_files_per_trigger=1).collect()
    _split_copy(source, inputs, streamed, parts=4, upto=4)
    got = job(spark, inputs, out_dir=out, max_files_per_trigger=1).collect()
    ok, why = same_rows(got, duck(source).execute(sql).fetchall())
    assert ok, why


def test_stream_question_saves_equals_batch_application(spark):
    folder = sf_dir("sf0.01")
    got = jobs.stream_question_saves(spark, folder)
    questions = read_table(spark, folder, "questions")
    top = questions.agg(F.max("id")).first()[0]
    batch = apply_saves(questions, read_table(spark, folder, "question_saves")).questions
    existing_stream = got.where(F.col("created_by").isNull()).select("id", "title", "body", "user_id")
    existing_batch = batch.where(F.col("id") <= top).select("id", "title", "body", "user_id")
    ok, why = same_rows(existing_stream.collect(), existing_batch.collect())
    assert ok, why
    new_stream = got.where(F.col("created_by").isNotNull())
    assert new_stream.where(F.col("id") <= top).count() == 0
    assert new_stream.select("id").distinct().count() == new_stream.count()
    inserted_batch = batch.where(F.col("id") > top).select(
        F.col("last_save_id").alias("created_by"), "title", "body", "user_id"
    )
    ok, why = same_rows(
        new_stream.select("created_by", "title", "body", "user_id").collect(), inserted_batch.collect()
    )
    assert ok, why


def test_stored_tables_are_current_after_every_batch(spark):
    source = sf_dir("sf0.01")
    inputs = tempfile.mkdtemp(prefix="agora-stream-in-")
    out = tempfile.mkdtemp(prefix="agora-stream-out-")
    _copy_static(source, inputs, ["questions"])
    _split_copy(source, inputs, ["question_saves", "question_likes"], parts=4, upto=4)
    saved = jobs.stream_question_saves(spark, inputs, out_dir=f"{out}/saves", max_files_per_trigger=1)
    counts = jobs.stream_like_counts(spark, inputs, out_dir=f"{out}/likes", max_files_per_trigger=1)
    stored = jobs.saved_questions(spark, inputs, f"{out}/saves")
    ok, why = same_rows(stored.collect(), saved.collect())
    assert ok, why
    stored = read_upserts(spark, f"{out}/likes/counts", "question_id bigint, num_likes bigint", ["question_id"])
    ok, why = same_rows(stored.collect(), counts.collect())
    assert ok, why
    for path in (f"{out}/saves/targets", f"{out}/likes/counts"):
        assert sorted(os.listdir(path)) == ["batches=0-1", "batches=0-3", "batches=2-2"]


def test_upserts_write_what_a_batch_changes(spark):
    out, schema = tempfile.mkdtemp(prefix="agora-upserts-"), "k string, v int"
    batches = [[(f"k{i}", 0) for i in range(50)] + [(None, 0)], [("k1", 1)], [("k1", 2), ("new", 2)], [], [(None, 4)], [("k2", 5)], [("k1", 6)]]
    expected: dict = {}
    sink = upsert_sink(out, ["k"])
    assert read_upserts(spark, out, schema, ["k"]).count() == 0
    for number, rows in enumerate(batches):
        if number == 5:  # a new run, which begins by repeating the last batch of the one before
            sink = upsert_sink(out, ["k"])
            sink(spark.createDataFrame(batches[4], schema), 4)
        sink(spark.createDataFrame(rows, schema), number)
        expected.update(rows)
        got = read_upserts(spark, out, schema, ["k"]).collect()
        assert len(got) == len(expected) and dict(map(tuple, got)) == expected
    # The first, large batch was last written with the fourth; later ones stand beside it.
    assert spark.read.schema(schema).parquet(f"{out}/batches=6-6").collect() == [("k1", 6)]
    assert {"batches=0-3", "batches=4-5", "batches=6-6"} <= set(os.listdir(out))


def test_live_ranking_sees_questions_added_between_runs(spark):
    inputs, out = tempfile.mkdtemp(prefix="agora-stream-in-"), tempfile.mkdtemp(prefix="agora-stream-out-")
    follows = [[(1, 1, 7), (2, 2, 7), (3, 1, 8)], [(4, 3, 8), (5, 4, 8), (6, 1, 9)], [(7, 5, 9)]]

    def store(name: str, rows: list, schema: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{inputs}/{name}.parquet")

    store("questions", [(8, "eight", "", 1), (9, "nine", "", 1)], "id bigint, title string, body string, user_id bigint")
    for rows in follows[:2]:
        store("question_follows", rows, "id bigint, user_id bigint, question_id bigint")
    got = jobs.stream_top_followed(spark, inputs, out_dir=out, max_files_per_trigger=1, n=2).collect()
    assert sorted(map(tuple, got)) == [(1, 8, "eight", 3), (2, 9, "nine", 1)]
    store("questions", [(7, "seven", "", 1)], "id bigint, title string, body string, user_id bigint")
    store("question_follows", follows[2], "id bigint, user_id bigint, question_id bigint")
    got = jobs.stream_top_followed(spark, inputs, out_dir=out, max_files_per_trigger=1, n=2).collect()
    assert sorted(map(tuple, got)) == [(1, 8, "eight", 3), (2, 7, "seven", 2)]


def test_stream_state_is_kept_on_disk(spark, scratch_dir):
    out = f"{scratch_dir}/state-on-disk"
    jobs.stream_like_quarantine(spark, sf_dir("sf0.001"), out)
    names = {name.rsplit(".", 1)[-1] for _, _, files in os.walk(f"{out}/checkpoint/state") for name in files}
    assert "zip" in names and "delta" not in names
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_likes_are_checked_against_tables_too_large_to_broadcast(spark):
    folder = sf_dir("sf0.001")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = jobs.stream_like_quarantine(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    ok, why = same_rows(got, duck(folder).execute(jobs.STREAM_LIKE_QUARANTINE_SQL).fetchall())
    assert ok, why
