"""Like and follow counts, karma, rankings and activity profiles.

Counting happens before joining: edges are grouped by their key with partial
(map-side) aggregation, so a question holding a tenth of all likes costs one
partial row per task, and only the per-key counts meet the questions or users
tables. A like is its id; copies of one id count once (see
:func:`agora.functions.keys.distinct_likes`). Follows are rows: every follow
row counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import bind, distinct_likes, distinct_saves
from agora.functions.ordering import SMALL_TOP_N, top_n
from agora.functions.text import normalize_title


def like_counts(likes: DataFrame) -> DataFrame:
    """``question_id, num_likes``: distinct like ids per liked question."""
    return distinct_likes(likes).groupBy("question_id").agg(F.count(F.lit(1)).alias("num_likes"))


def follow_counts(follows: DataFrame) -> DataFrame:
    """``question_id, num_follows``: follow rows per followed question."""
    return follows.groupBy("question_id").agg(F.count(F.lit(1)).alias("num_follows"))


def num_likes_for_question(likes: DataFrame, question_id: object) -> DataFrame:
    """Always one row: the like count of one question, 0 if unliked or unknown."""
    one = likes.where(F.col("question_id") == bind(question_id, "bigint"))
    return one.agg(F.count_distinct("id").cast("bigint").alias("num_likes"))


def question_num_likes(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """``id, num_likes`` for every question, 0 when unliked."""
    counts = like_counts(likes).withColumnRenamed("question_id", "id")
    return questions.select("id").join(counts, "id", "left").select(
        "id", F.coalesce("num_likes", F.lit(0)).cast("bigint").alias("num_likes")
    )


def average_karma_liked_only(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Per author, the mean like count over their questions with at least one like."""
    counts = like_counts(likes).withColumnRenamed("question_id", "id")
    liked = questions.where(F.col("user_id").isNotNull()).select("id", "user_id").join(counts, "id")
    return liked.groupBy("user_id").agg(F.avg("num_likes").cast("double").alias("avg_likes"))


def user_question_like_totals(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Per author: questions asked and likes those questions received."""
    counts = like_counts(likes).withColumnRenamed("question_id", "id")
    asked = questions.where(F.col("user_id").isNotNull()).select("id", "user_id")
    return (
        asked.join(counts, "id", "left")
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("num_questions"),
            F.coalesce(F.sum("num_likes"), F.lit(0)).cast("bigint").alias("num_likes"),
        )
    )


def average_karma(users: DataFrame, questions: DataFrame, likes: DataFrame) -> DataFrame:
    """Per user: likes received over questions asked, unliked questions included.

    0.0 when every question is unliked; NULL when the user asked nothing.
    """
    totals = user_question_like_totals(questions, likes)
    return (
        users.select(F.col("id").alias("user_id"))
        .join(totals, "user_id", "left")
        .select(
            "user_id",
            F.try_divide(F.col("num_likes").cast("double"), F.col("num_questions")).alias(
                "average_karma"
            ),
        )
    )


def latest_rows_avg_group_size(
    rows: DataFrame, key: str = "id", time: str = "saved_at", group: str = "user_id"
) -> DataFrame:
    """Keep each key's latest rows (ties kept), count them per group, average.

    The latest time per key is an aggregate joined back on (key, time), rather
    than a window over each key, so a key with very many rows never lands in
    one task. One row; NULL when nothing is kept.
    """
    valid = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    latest = valid.groupBy(key).agg(F.max(time).alias(time))
    kept = valid.join(latest, [key, time], "left_semi")
    sizes = kept.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    return sizes.agg(F.avg("_size").cast("double").alias("avg_group_size"))


def latest_saves_avg_group_size(saves: DataFrame) -> DataFrame:
    """:func:`latest_rows_avg_group_size` over the save log, one row per save id."""
    return latest_rows_avg_group_size(distinct_saves(saves))


def _ranked_questions(questions: DataFrame, counts: DataFrame, count_col: str, n: int) -> DataFrame:
    # Only ids and counts are sorted; texts are read for the ranked questions alone.
    known = counts.withColumnRenamed("question_id", "id").join(questions.select("id"), "id", "left_semi")
    best = top_n(known, [F.desc(count_col), F.asc("id")], n)
    if 0 <= n <= SMALL_TOP_N:
        best = F.broadcast(best)
    ranked = questions.select("id", "title", "body", "user_id").join(best, "id").orderBy("position")
    return ranked.select("position", "id", "title", "body", "user_id", count_col)


def most_followed_questions(questions: DataFrame, follows: DataFrame, n: int) -> DataFrame:
    """The n questions with most follow rows; ties by lower id; all when n < 0."""
    return _ranked_questions(questions, follow_counts(follows), "num_follows", n)


def most_liked_questions(questions: DataFrame, likes: DataFrame, n: int) -> DataFrame:
    """The n questions with most likes, with the question's own columns."""
    return _ranked_questions(questions, like_counts(likes), "num_likes", n)


def likes_received(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """``user_id, likes_received`` per author with at least one like."""
    counts = like_counts(likes).withColumnRenamed("question_id", "id")
    return (
        questions.select("id", "user_id")
        .join(counts, "id")
        .groupBy("user_id")
        .agg(F.sum("num_likes").cast("bigint").alias("likes_received"))
    )


def top_authors_by_likes(users: DataFrame, questions: DataFrame, likes: DataFrame, n: int) -> DataFrame:
    """Users ranked by likes their questions received; ties by lower id."""
    received = likes_received(questions, likes)
    people = users.select(F.col("id").alias("user_id"), "fname", "lname")
    joined = people.join(received, "user_id")
    ranked = top_n(joined, [F.desc("likes_received"), F.asc("user_id")], n)
    return ranked.select("position", "user_id", "fname", "lname", "likes_received")


def user_activity_summary(
    users: DataFrame,
    questions: DataFrame,
    replies: DataFrame,
    follows: DataFrame,
    likes: DataFrame,
) -> DataFrame:
    """One profile row per user; every count 0 when nothing matches.

    Each count is an aggregate keyed by user_id, so every input to the final
    joins is already hash-partitioned on the key and the joins add no shuffle
    of their own beyond aligning the partitions.
    """

    def per_user(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("user_id").agg(F.count(F.lit(1)).alias(name))

    parts = [
        per_user(questions, "questions_asked"),
        per_user(replies, "replies_written"),
        per_user(follows, "follows_made"),
        per_user(distinct_likes(likes), "likes_given"),
        likes_received(questions, likes),
    ]
    out = users.select(F.col("id").alias("user_id"))
    names = []
    for part in parts:
        name = part.columns[1]
        names.append(name)
        out = out.join(part, "user_id", "left")
    return out.select(
        "user_id", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names]
    )


def question_engagement_summary(
    questions: DataFrame, likes: DataFrame, follows: DataFrame, replies: DataFrame
) -> DataFrame:
    """One row per question: likes, likers, follows, followers, replies, repliers."""
    like_part = (
        distinct_likes(likes)
        .groupBy("question_id")
        .agg(
            F.count(F.lit(1)).alias("num_likes"),
            F.count_distinct("user_id").alias("num_likers"),
        )
    )
    follow_part = follows.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_follows"),
        F.count_distinct("user_id").alias("num_followers"),
    )
    reply_part = replies.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.count(F.when(F.col("reference_id").isNull(), F.lit(1))).alias("num_top_level_replies"),
        F.count_distinct("user_id").alias("num_repliers"),
    )
    out = questions.select(F.col("id").alias("question_id"))
    for part in (like_part, follow_part, reply_part):
        out = out.join(part, "question_id", "left")
    names = [
        "num_likes",
        "num_likers",
        "num_follows",
        "num_followers",
        "num_replies",
        "num_top_level_replies",
        "num_repliers",
    ]
    return out.select(
        F.col("question_id").alias("id"),
        *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in names],
    )


def self_likes(likes: DataFrame, questions: DataFrame) -> DataFrame:
    """Likes given by a question's own author.

    The join key is the pair (question, user), which spreads a hot question's
    likes over its many likers.
    """
    authors = questions.select(F.col("id").alias("question_id"), "user_id")
    mine = distinct_likes(likes).join(authors, ["question_id", "user_id"], "left_semi")
    return mine.select(F.col("id").alias("like_id"), "user_id", "question_id")


def repeated_edges(follows: DataFrame, likes: DataFrame) -> DataFrame:
    """(user, question) pairs followed or liked more than once, by distinct ids."""
    edges = follows.select(F.lit("follow").alias("edge_type"), "id", "user_id", "question_id").unionByName(
        distinct_likes(likes).select(F.lit("like").alias("edge_type"), "id", "user_id", "question_id")
    )
    return (
        edges.groupBy("edge_type", "user_id", "question_id")
        .agg(F.count_distinct("id").alias("copies"), F.min("id").alias("first_id"))
        .where(F.col("copies") >= 2)
    )


def users_sharing_names(users: DataFrame) -> DataFrame:
    """Exact (fname, lname) pairs held by two or more users, with the lowest id."""
    return (
        users.groupBy("fname", "lname")
        .agg(F.count(F.lit(1)).alias("num_users"), F.min("id").alias("first_id"))
        .where(F.col("num_users") >= 2)
    )


def question_save_history(saves: DataFrame) -> DataFrame:
    """Per saved question: saves, first and last time, distinct titles and authors."""
    return (
        distinct_saves(saves)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("num_saves"),
            F.min("saved_at").alias("first_saved_at"),
            F.max("saved_at").alias("last_saved_at"),
            F.count_distinct("title").alias("num_titles"),
            F.count_distinct("user_id").alias("num_authors"),
        )
    )


def duplicate_titles_normalized(questions: DataFrame) -> DataFrame:
    """Titles equal once case, outer and repeated inner spaces and Unicode form are ignored.

    ``norm_title, num_questions, num_variants, first_id`` per normalized title
    held by two or more questions. Accents still count: 'é' differs from 'e'.
    """
    normed = questions.where(F.col("title").isNotNull()).select(
        "id", "title", normalize_title(F.col("title")).alias("norm_title")
    )
    return (
        normed.groupBy("norm_title")
        .agg(
            F.count(F.lit(1)).alias("num_questions"),
            F.count_distinct("title").alias("num_variants"),
            F.min("id").alias("first_id"),
        )
        .where(F.col("num_questions") >= 2)
    )
