"""What followers have not read: replies newer than their own last word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.ordering import number_within


def follower_digest(users: DataFrame, questions: DataFrame, follows: DataFrame, replies: DataFrame) -> DataFrame:
    """``user_id, question_id, title, num_new, first_new_id, last_new_id`` per follow with news.

    New replies are those with a larger id than the follower's own last reply to
    the question, or all where there is none. Replies are numbered once per question, so
    the news of a follower is a difference of two positions: no follower is
    ever paired with every reply.
    """
    numbered = number_within(replies, "question_id", "id")
    threads = replies.groupBy("question_id").agg(
        F.count(F.lit(1)).alias("_replies"), F.min("id").alias("_first"), F.max("id").alias("last_new_id")
    )
    own_last = (
        replies.groupBy("question_id", "user_id")
        .agg(F.max("id").alias("id"))
        .join(numbered, ["question_id", "id"])
        .select("question_id", "user_id", "position", "following")
    )
    followers = (
        follows.select("user_id", "question_id")
        .distinct()
        .join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    )
    return (
        followers.join(threads, "question_id")
        .join(own_last, ["question_id", "user_id"], "left")
        .withColumn("num_new", F.col("_replies") - F.coalesce("position", F.lit(0)))
        .where("num_new > 0")
        .join(questions.select(F.col("id").alias("question_id"), "title"), "question_id")
        .select(
            "user_id",
            "question_id",
            "title",
            "num_new",
            F.coalesce("following", "_first").alias("first_new_id"),
            "last_new_id",
        )
    )
