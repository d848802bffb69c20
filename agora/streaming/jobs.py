"""Structured Streaming jobs over the forum's append-only tables.

Each job reads a table as a stream, keeps its state in the query checkpoint
under ``out_dir`` and writes results through the replayable sinks of
:mod:`agora.sources.stream`. Running a job again with the same ``out_dir``
resumes where it stopped: new files are read, nothing is counted twice. The
job runs until it has caught up (``availableNow``) and returns the current
result read back from its sink.

Deduplication of like ids and save ids is state kept per id, partitioned by
id across the cluster. It grows with the table, so jobs keep their state in the
RocksDB state store, on local disk rather than in executor memory, unless the session
names another one in ``spark.sql.streaming.stateStore.providerClass``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.ordering import largest_id, top_n
from agora.plans import table
from agora.session import fresh_dir
from agora.sources.stream import (
    changelog_sink,
    read_changelog,
    read_current,
    read_upserts,
    stream_table,
    upsert_sink,
    versions_sink,
)

# Save rows arrive up to three days late; the margin keeps rows exactly at the
# limit inside the watermark.
SAVE_LATENESS = "3 days 1 hour"


_STATE_STORE = "spark.sql.streaming.stateStore"

# One bound for all state partitions of an executor, whatever their number.
DISK_STATE = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE}.rocksdb.maxMemoryUsageMB": "200",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Let queries that start inside keep their state on disk, unless the session names a state store."""
    if spark.conf.get(f"{_STATE_STORE}.providerClass", None):
        yield
        return
    before = {name: spark.conf.get(name, None) for name in DISK_STATE}
    for name, value in DISK_STATE.items():
        spark.conf.set(name, before[name] or value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)


def _run(query_df: DataFrame, out: str, mode: str, sink) -> None:
    writer = (
        query_df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
    )
    with _state_on_disk(query_df.sparkSession):
        query = writer.start()
    query.awaitTermination()


def stream_like_counts(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``question_id, num_likes`` from likes read as a stream; copies of an id count once.

    Every batch brings the counts under ``<out>/counts`` up to date, writing only those that it changes.
    """
    out = out_dir or fresh_dir(spark, "stream_like_counts")
    likes = stream_table(spark, folder, "question_likes", max_files_per_trigger)
    counts = likes.dropDuplicates(["id"]).groupBy("question_id").agg(F.count(F.lit(1)).alias("num_likes"))
    _run(counts, out, "update", upsert_sink(f"{out}/counts", ["question_id"]))
    return read_upserts(spark, f"{out}/counts", "question_id bigint, num_likes bigint", ["question_id"])


def _live_top(spark: SparkSession, folder: str, out: str, counts: DataFrame, n: int) -> DataFrame:
    """Publish the ``n`` questions with the largest counts after every batch of ``id`` and a count.

    Counts only grow, so a batch can only bring questions into the ranking whose
    count it changes: these are compared with the leaders so far. The first batch of
    a run ranks all counts, as questions may have been added since the last run.
    """
    questions = table(spark, folder, "questions").select("id", "title")
    count = counts.columns[1]
    counts_schema, top_schema = f"id bigint, {count} bigint", f"position int, id bigint, title string, {count} bigint"
    save_counts = upsert_sink(f"{out}/counts", ["id"])
    published: list[int] = []

    def ranked(changed: DataFrame, _batch_id: int) -> DataFrame:
        if published:
            leaders = read_current(spark, f"{out}/top", top_schema).select("id", count)
            rivals = changed.unionByName(leaders).groupBy("id").agg(F.max(count).alias(count))
        else:
            rivals = read_upserts(spark, f"{out}/counts", counts_schema, ["id"])
        top = top_n(rivals.join(questions, "id"), [F.desc(count), F.asc("id")], n)
        return top.select("position", "id", "title", count)

    save_top = versions_sink(f"{out}/top", ranked)

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.persist()
        save_counts(changed, batch_id)
        save_top(changed, batch_id)
        published.append(batch_id)
        changed.unpersist()

    _run(counts, out, "update", publish)
    return read_current(spark, f"{out}/top", top_schema)


def stream_top_followed(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    n: int = 10,
) -> DataFrame:
    """The live top ``n`` followed questions, republished after every batch."""
    out = out_dir or fresh_dir(spark, "stream_top_followed")
    follows = stream_table(spark, folder, "question_follows", max_files_per_trigger)
    counts = follows.groupBy(F.col("question_id").alias("id")).agg(F.count(F.lit(1)).alias("num_follows"))
    return _live_top(spark, folder, out, counts, n)


def stream_top_liked(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    n: int = 10,
) -> DataFrame:
    """The live top ``n`` liked questions; copies of a like id count once."""
    out = out_dir or fresh_dir(spark, "stream_top_liked")
    likes = stream_table(spark, folder, "question_likes", max_files_per_trigger)
    counts = likes.dropDuplicates(["id"]).groupBy(F.col("question_id").alias("id")).agg(
        F.count(F.lit(1)).alias("num_likes")
    )
    return _live_top(spark, folder, out, counts, n)


def stream_saves_per_hour(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``window_start, num_saves, num_inserts, num_questions`` per hour of saved_at.

    Copies of a save are dropped within the lateness bound; state is kept per
    (hour, question) and released once the watermark passes the hour plus the
    lateness, so three-day-late saves still land in their own hour.
    """
    out = out_dir or fresh_dir(spark, "stream_saves_per_hour")
    saves = stream_table(spark, folder, "question_saves", max_files_per_trigger)
    per_key = (
        saves.withWatermark("saved_at", SAVE_LATENESS)
        .dropDuplicatesWithinWatermark(["save_id"])
        .groupBy(F.window("saved_at", "1 hour").alias("w"), "id")
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.col("w.start").alias("window_start"), "id", "n")
    )
    # Inserts share the NULL id, which the stored table keeps as a key of its own.
    _run(per_key, out, "update", upsert_sink(f"{out}/hour_question", ["window_start", "id"]))
    current = read_upserts(
        spark, f"{out}/hour_question", "window_start timestamp, id bigint, n bigint", ["window_start", "id"]
    )
    return current.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("num_saves"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("num_inserts"),
        F.count("id").alias("num_questions"),
    )


def stream_like_quarantine(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Pass likes with known user and question; quarantine the rest with a reason.

    Valid likes are appended once per id to ``<out>/clean``; the quarantined
    ones, returned, to ``<out>/quarantine``.
    """
    out = out_dir or fresh_dir(spark, "stream_like_quarantine")
    users = table(spark, folder, "users").select(F.col("id").alias("user_id"), F.lit(True).alias("_user_ok")).distinct()
    questions = (
        table(spark, folder, "questions")
        .select(F.col("id").alias("question_id"), F.lit(True).alias("_question_ok"))
        .distinct()
    )
    likes = stream_table(spark, folder, "question_likes", max_files_per_trigger).dropDuplicates(["id"])

    def route(batch: DataFrame, batch_id: int) -> None:
        # Joined here, not in the stream: Spark can't persist a batch that a sort-merge join has ordered.
        checked = (
            batch.join(users, "user_id", "left")
            .join(questions, "question_id", "left")
            .select(
                F.col("id").alias("like_id"),
                "user_id",
                "question_id",
                F.when(F.col("_user_ok").isNull(), F.lit("unknown_user"))
                .when(F.col("_question_ok").isNull(), F.lit("unknown_question"))
                .alias("reason"),
            )
            .persist()
        )
        checked.where(F.col("reason").isNull()).select(
            F.col("like_id").alias("id"), "user_id", "question_id"
        ).write.mode("overwrite").parquet(f"{out}/clean/batch_id={batch_id}")
        checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}"
        )
        checked.unpersist()

    _run(likes, out, "append", route)
    quarantined = read_changelog(
        spark, f"{out}/quarantine", "like_id bigint, user_id bigint, question_id bigint, reason string"
    )
    return quarantined.drop("batch_id")


_SAVE_TARGETS = (
    "is_insert boolean, target bigint, h_title string, h_body string, h_user bigint, "
    "l_title string, l_body string, l_user bigint, save_id bigint"
)


def _with_saves(base: DataFrame, current: DataFrame) -> DataFrame:
    """Questions with the settled saves of each target applied and new ones added."""
    top = largest_id(base)
    agreed = (
        F.col("h_title").eqNullSafe(F.col("l_title"))
        & F.col("h_body").eqNullSafe(F.col("l_body"))
        & F.col("h_user").eqNullSafe(F.col("l_user"))
    )
    updates = current.where(~F.col("is_insert") & agreed).select(
        F.col("target").alias("id"),
        F.col("h_title").alias("_t"),
        F.col("h_body").alias("_b"),
        F.col("h_user").alias("_u"),
    )
    kept = base.select("id", "title", "body", "user_id").join(updates, "id", "left")
    hit = F.col("_t").isNotNull()
    existing = kept.select(
        "id",
        F.lit(None).cast("bigint").alias("created_by"),
        F.when(hit, F.col("_t")).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.col("_b")).otherwise(F.col("body")).alias("body"),
        F.when(hit, F.col("_u")).otherwise(F.col("user_id")).alias("user_id"),
    )
    inserted = current.where(F.col("is_insert")).select(
        (F.col("target") + top).alias("id"),
        F.col("target").alias("created_by"),
        F.col("h_title").alias("title"),
        F.col("h_body").alias("body"),
        F.col("h_user").alias("user_id"),
    )
    return existing.unionByName(inserted)


def saved_questions(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The questions table as :func:`stream_question_saves` keeps it in ``out_dir``, at any time during or after a run.

    Saves are laid over the questions in ``folder`` when the table is read, so a
    batch never rewrites questions that it doesn't change.
    """
    targets = read_upserts(spark, f"{out_dir}/targets", _SAVE_TARGETS, ["is_insert", "target"])
    return _with_saves(table(spark, folder, "questions"), targets)


def stream_question_saves(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Questions kept current from the save log read as a stream.

    Per target the stream keeps three running extremes over its valid saves:
    the largest (saved_at, values), the smallest (-saved_at, values) and the
    smallest (-saved_at, save_id). The first two agree on their values exactly
    when every save at the latest time carries the same values; otherwise the
    question keeps its old values. These are commutative minimum and maximum
    aggregates, so arrival order, late rows, batching and copies of a save do
    not change them. Inserts are known by their save id alone, so questions that
    are added to the table between two runs cannot mix them up. When the table
    is read, an insert becomes question ``M + save_id``, where M is the
    largest id of the questions table at that time.
    """
    out = out_dir or fresh_dir(spark, "stream_question_saves")
    saves = stream_table(spark, folder, "question_saves", max_files_per_trigger)
    valid = saves.where(F.col("title").isNotNull() & F.col("body").isNotNull())
    keyed = valid.select(
        F.col("id").isNull().alias("is_insert"),
        F.coalesce("id", "save_id").alias("target"),
        "save_id",
        (-F.unix_micros("saved_at")).alias("neg_t"),
        "saved_at",
        "title",
        "body",
        "user_id",
    )
    extremes = keyed.groupBy("is_insert", "target").agg(
        F.max(F.struct("saved_at", "title", "body", "user_id")).alias("high"),
        F.min(F.struct("neg_t", "title", "body", "user_id")).alias("low"),
        F.min(F.struct("neg_t", "save_id")).alias("first"),
    )
    flat = extremes.select(
        "is_insert",
        "target",
        F.col("high.title").alias("h_title"),
        F.col("high.body").alias("h_body"),
        F.col("high.user_id").alias("h_user"),
        F.col("low.title").alias("l_title"),
        F.col("low.body").alias("l_body"),
        F.col("low.user_id").alias("l_user"),
        F.col("first.save_id").alias("save_id"),
    )
    _run(flat, out, "update", upsert_sink(f"{out}/targets", ["is_insert", "target"]))
    return saved_questions(spark, folder, out)


def stream_reply_notices(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """``reply_id, recipient_id, question_id``: whom to tell of each reply, appended once.

    The question's author is told as soon as the reply arrives. The author of
    the reply answered is told once both replies are there, in whichever order
    they come, unless told already as the question's author. Nobody is told of
    their own reply. Each reply's ids stay in the state, as its parent or its answers
    may come at any time.
    """
    out = out_dir or fresh_dir(spark, "stream_reply_notices")
    users = table(spark, folder, "users").select(F.col("id").alias("recipient_id"))
    askers = table(spark, folder, "questions").select(F.col("id").alias("question_id"), F.col("user_id").alias("asker"))

    def replies() -> DataFrame:
        return stream_table(spark, folder, "replies", max_files_per_trigger)

    notice = ["reply_id", "recipient_id", "question_id"]
    asked = (
        replies()
        .join(askers, "question_id")
        .where("asker <> user_id")
        .select(F.col("id").alias("reply_id"), F.col("asker").alias("recipient_id"), "question_id")
    )
    answers = (
        replies()
        .where("reference_id IS NOT NULL")
        .join(askers, "question_id", "left")
        .select(F.col("id").alias("reply_id"), "question_id", "reference_id", "user_id", "asker")
    )
    parents = replies().select(F.col("id").alias("parent_id"), F.col("user_id").alias("recipient_id"))
    answered = answers.join(
        parents,
        F.expr("reference_id = parent_id AND recipient_id <> user_id AND NOT recipient_id <=> asker"),
    )
    notices = asked.select(*notice).unionByName(answered.select(*notice)).join(users, "recipient_id", "left_semi")
    _run(notices.select(*notice), out, "append", changelog_sink(f"{out}/notices"))
    return read_changelog(spark, f"{out}/notices", "reply_id bigint, recipient_id bigint, question_id bigint").drop(
        "batch_id"
    )


# Final results of the streams, stated over the whole tables.
STREAM_LIKE_COUNTS_SQL = """
SELECT question_id, count(DISTINCT id) AS num_likes FROM question_likes GROUP BY question_id
"""

STREAM_TOP_FOLLOWED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c.n DESC, q.id) AS INTEGER) AS position, q.id, q.title,
       c.n AS num_follows
FROM questions q JOIN (SELECT question_id, count(*) AS n FROM question_follows GROUP BY question_id) c
  ON c.question_id = q.id
ORDER BY c.n DESC, q.id LIMIT 10
"""

STREAM_TOP_LIKED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY c.n DESC, q.id) AS INTEGER) AS position, q.id, q.title,
       c.n AS num_likes
FROM questions q JOIN (SELECT question_id, count(DISTINCT id) AS n FROM question_likes GROUP BY question_id) c
  ON c.question_id = q.id
ORDER BY c.n DESC, q.id LIMIT 10
"""

STREAM_SAVES_PER_HOUR_SQL = """
SELECT date_trunc('hour', saved_at) AS window_start, count(DISTINCT save_id) AS num_saves,
       count(DISTINCT save_id) FILTER (WHERE id IS NULL) AS num_inserts,
       count(DISTINCT id) AS num_questions
FROM question_saves GROUP BY 1
"""

STREAM_LIKE_QUARANTINE_SQL = """
SELECT DISTINCT l.id AS like_id, l.user_id, l.question_id,
       CASE WHEN l.user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL) OR l.user_id IS NULL
            THEN 'unknown_user' ELSE 'unknown_question' END AS reason
FROM question_likes l
WHERE l.user_id IS NULL OR l.user_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
   OR l.question_id IS NULL OR l.question_id NOT IN (SELECT id FROM questions WHERE id IS NOT NULL)
"""

STREAM_REPLY_NOTICES_SQL = """
SELECT r.id AS reply_id, q.user_id AS recipient_id, r.question_id
FROM replies r JOIN questions q ON q.id = r.question_id
WHERE q.user_id <> r.user_id AND q.user_id IN (SELECT id FROM users)
UNION
SELECT r.id, p.user_id, r.question_id
FROM replies r JOIN replies p ON p.id = r.reference_id
WHERE p.user_id <> r.user_id AND p.user_id IN (SELECT id FROM users)
"""
