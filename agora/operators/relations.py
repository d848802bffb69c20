"""Navigation between forum entities as joins.

Each navigation starts from a DataFrame of source rows (one user, a set of
users or the whole table) and returns ``src_id`` followed by the target's own
columns, in one plan. Edge rows (follows, likes) are never deduplicated into
pairs: a user who follows twice appears twice. Columns are renamed before each
join, so no two inputs share a name, including in self-joins.

Where only the existence of the source matters, the source side enters as a
left semi join: the target rows are not multiplied, and adaptive execution can
split a hot key (the most active author, the most liked question) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.keys import bind, distinct_likes
from agora.operators.lookup import user_by_name


def _cols(table: str, prefix: str = "") -> list:
    return [F.col(f"{prefix}{c}").alias(c) for c in S.FORUM_SCHEMAS[table].names]


def _prefixed(df: DataFrame, table: str, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in S.FORUM_SCHEMAS[table].names])


def _ids(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.col("id").alias(name))


# One key: edges of one question or one user.


def followers_for_question(follows: DataFrame, users: DataFrame, question_id: object) -> DataFrame:
    """Users following one question, once per follow row whose user exists."""
    f = follows.where(F.col("question_id") == bind(question_id, "bigint")).select(
        F.col("id").alias("follow_id"), F.col("user_id").alias("_uid")
    )
    u = _prefixed(users, "users", "u_")
    return f.join(u, f["_uid"] == u["u_id"]).select("follow_id", *_cols("users", "u_"))


def followed_questions_for_user(
    follows: DataFrame, questions: DataFrame, user_id: object
) -> DataFrame:
    """Questions one user follows, once per follow row; ``user_id`` is the author."""
    f = follows.where(F.col("user_id") == bind(user_id, "bigint")).select(
        F.col("id").alias("follow_id"), F.col("question_id").alias("_qid")
    )
    q = _prefixed(questions, "questions", "q_")
    return f.join(q, f["_qid"] == q["q_id"]).select("follow_id", *_cols("questions", "q_"))


def likers_for_question(likes: DataFrame, users: DataFrame, question_id: object) -> DataFrame:
    """Users who liked one question, with the like linking them."""
    k = likes.where(F.col("question_id") == bind(question_id, "bigint"))
    k = distinct_likes(k).select(
        F.col("id").alias("like_id"), "question_id", F.col("user_id").alias("_uid")
    )
    u = _prefixed(users, "users", "u_")
    return k.join(u, k["_uid"] == u["u_id"]).select(
        "like_id", "question_id", *_cols("users", "u_")
    )


def liked_questions_for_user(likes: DataFrame, questions: DataFrame, user_id: object) -> DataFrame:
    """Questions one user liked, with the like linking them."""
    k = distinct_likes(likes.where(F.col("user_id") == bind(user_id, "bigint"))).select(
        F.col("id").alias("like_id"),
        F.col("user_id").alias("liker_id"),
        F.col("question_id").alias("_qid"),
    )
    q = _prefixed(questions, "questions", "q_")
    return k.join(q, k["_qid"] == q["q_id"]).select(
        "like_id", "liker_id", *_cols("questions", "q_")
    )


def followed_questions_by_user_name(
    users: DataFrame, follows: DataFrame, questions: DataFrame, fname: object, lname: object
) -> DataFrame:
    """Find the first user with both names, then the questions they follow."""
    who = user_by_name(users, fname, lname).select(F.col("id").alias("_uid"))
    f = follows.select(
        F.col("id").alias("follow_id"), F.col("user_id").alias("_fuid"), F.col("question_id").alias("_qid")
    )
    mine = f.join(who, f["_fuid"] == who["_uid"], "left_semi")
    q = _prefixed(questions, "questions", "q_")
    return mine.join(q, mine["_qid"] == q["q_id"]).select("follow_id", *_cols("questions", "q_"))


# Many keys: every source row of a table, or any DataFrame of them.


def user_authored_questions(users: DataFrame, questions: DataFrame) -> DataFrame:
    """Per user, the questions they wrote; authors missing from users are left out."""
    q = questions.join(_ids(users, "user_id"), "user_id", "left_semi")
    return q.select(F.col("user_id").alias("src_id"), *S.QUESTIONS.names)


def user_authored_replies(users: DataFrame, replies: DataFrame) -> DataFrame:
    """Per user, the replies they wrote."""
    r = replies.join(_ids(users, "user_id"), "user_id", "left_semi")
    return r.select(F.col("user_id").alias("src_id"), *S.REPLIES.names)


def user_followed_questions(
    users: DataFrame, follows: DataFrame, questions: DataFrame
) -> DataFrame:
    """Per user, the questions they follow, once per follow row."""
    f = follows.join(_ids(users, "user_id"), "user_id", "left_semi").select(
        F.col("user_id").alias("src_id"), F.col("id").alias("follow_id"), F.col("question_id").alias("_qid")
    )
    q = _prefixed(questions, "questions", "q_")
    return f.join(q, f["_qid"] == q["q_id"]).select(
        "src_id", "follow_id", *_cols("questions", "q_")
    )


def user_liked_questions(users: DataFrame, likes: DataFrame, questions: DataFrame) -> DataFrame:
    """Per user, the questions they liked, with the like id."""
    k = (
        distinct_likes(likes)
        .join(_ids(users, "user_id"), "user_id", "left_semi")
        .select(
            F.col("user_id").alias("src_id"),
            F.col("id").alias("like_id"),
            F.col("question_id").alias("_qid"),
        )
    )
    q = _prefixed(questions, "questions", "q_")
    return k.join(q, k["_qid"] == q["q_id"]).select("src_id", "like_id", *_cols("questions", "q_"))


def question_author(questions: DataFrame, users: DataFrame) -> DataFrame:
    """Per question, its author; unknown or NULL authors give no row."""
    q = questions.select(F.col("id").alias("src_id"), F.col("user_id").alias("_uid"))
    u = _prefixed(users, "users", "u_")
    return q.join(u, q["_uid"] == u["u_id"]).select("src_id", *_cols("users", "u_"))


def question_replies(questions: DataFrame, replies: DataFrame) -> DataFrame:
    """Per question, all its replies at any depth."""
    r = replies.join(_ids(questions, "question_id"), "question_id", "left_semi")
    return r.select(F.col("question_id").alias("src_id"), *S.REPLIES.names)


def question_followers(questions: DataFrame, follows: DataFrame, users: DataFrame) -> DataFrame:
    """Per question, its followers, once per follow row."""
    f = follows.join(_ids(questions, "question_id"), "question_id", "left_semi").select(
        F.col("question_id").alias("src_id"), F.col("id").alias("follow_id"), F.col("user_id").alias("_uid")
    )
    u = _prefixed(users, "users", "u_")
    return f.join(u, f["_uid"] == u["u_id"]).select("src_id", "follow_id", *_cols("users", "u_"))


def question_likers(questions: DataFrame, likes: DataFrame, users: DataFrame) -> DataFrame:
    """Per question, the users who liked it, with the like id."""
    k = (
        distinct_likes(likes)
        .join(_ids(questions, "question_id"), "question_id", "left_semi")
        .select(
            F.col("question_id").alias("src_id"),
            F.col("id").alias("like_id"),
            F.col("user_id").alias("_uid"),
        )
    )
    u = _prefixed(users, "users", "u_")
    return k.join(u, k["_uid"] == u["u_id"]).select("src_id", "like_id", *_cols("users", "u_"))


def reply_author(replies: DataFrame, users: DataFrame) -> DataFrame:
    """Per reply, its author."""
    r = replies.select(F.col("id").alias("src_id"), F.col("user_id").alias("_uid"))
    u = _prefixed(users, "users", "u_")
    return r.join(u, r["_uid"] == u["u_id"]).select("src_id", *_cols("users", "u_"))


def reply_question(replies: DataFrame, questions: DataFrame) -> DataFrame:
    """Per reply, the question it belongs to, by its own question_id."""
    r = replies.select(F.col("id").alias("src_id"), F.col("question_id").alias("_qid"))
    q = _prefixed(questions, "questions", "q_")
    return r.join(q, r["_qid"] == q["q_id"]).select("src_id", *_cols("questions", "q_"))


def reply_parent(replies: DataFrame) -> DataFrame:
    """Per reply, its parent; top-level replies and missing parents give no row."""
    child = replies.where(F.col("reference_id").isNotNull()).select(
        F.col("id").alias("src_id"), F.col("reference_id").alias("_pid")
    )
    parent = _prefixed(replies, "replies", "p_")
    return child.join(parent, child["_pid"] == parent["p_id"]).select(
        "src_id", *_cols("replies", "p_")
    )


def reply_children(replies: DataFrame) -> DataFrame:
    """Per reply, its direct children; grandchildren are not included."""
    child = replies.join(
        _ids(replies, "reference_id"), "reference_id", "left_semi"
    )
    return child.select(F.col("reference_id").alias("src_id"), *S.REPLIES.names)
