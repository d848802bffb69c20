"""Navigation jobs: from one key, or from every row of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators import relations as R
from agora.plans import table

DEFAULT_USER = 1
DEFAULT_QUESTION = 42
DEFAULT_FOLLOWED_QUESTION = 1


def followers_for_question(
    spark: SparkSession, folder: str, question_id: object = DEFAULT_FOLLOWED_QUESTION
) -> DataFrame:
    return R.followers_for_question(
        table(spark, folder, "question_follows"), table(spark, folder, "users"), question_id
    )


FOLLOWERS_FOR_QUESTION_SQL = f"""
SELECT f.id AS follow_id, u.id, u.fname, u.lname
FROM question_follows f JOIN users u ON u.id = f.user_id
WHERE f.question_id = {DEFAULT_FOLLOWED_QUESTION}
"""


def followed_questions_for_user(spark: SparkSession, folder: str, user_id: object = DEFAULT_USER) -> DataFrame:
    return R.followed_questions_for_user(
        table(spark, folder, "question_follows"), table(spark, folder, "questions"), user_id
    )


FOLLOWED_QUESTIONS_FOR_USER_SQL = f"""
SELECT f.id AS follow_id, q.id, q.title, q.body, q.user_id
FROM question_follows f JOIN questions q ON q.id = f.question_id
WHERE f.user_id = {DEFAULT_USER}
"""


def likers_for_question(spark: SparkSession, folder: str, question_id: object = DEFAULT_QUESTION) -> DataFrame:
    return R.likers_for_question(table(spark, folder, "question_likes"), table(spark, folder, "users"), question_id)


LIKERS_FOR_QUESTION_SQL = f"""
SELECT DISTINCT l.id AS like_id, l.question_id, u.id, u.fname, u.lname
FROM question_likes l JOIN users u ON u.id = l.user_id
WHERE l.question_id = {DEFAULT_QUESTION}
"""


def liked_questions_for_user(spark: SparkSession, folder: str, user_id: object = DEFAULT_USER) -> DataFrame:
    return R.liked_questions_for_user(
        table(spark, folder, "question_likes"), table(spark, folder, "questions"), user_id
    )


LIKED_QUESTIONS_FOR_USER_SQL = f"""
SELECT DISTINCT l.id AS like_id, l.user_id AS liker_id, q.id, q.title, q.body, q.user_id
FROM question_likes l JOIN questions q ON q.id = l.question_id
WHERE l.user_id = {DEFAULT_USER}
"""


def user_authored_questions(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_authored_questions(table(spark, folder, "users"), table(spark, folder, "questions"))


USER_AUTHORED_QUESTIONS_SQL = """
SELECT u.id AS src_id, q.id, q.title, q.body, q.user_id
FROM users u JOIN questions q ON q.user_id = u.id
"""


def user_authored_replies(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_authored_replies(table(spark, folder, "users"), table(spark, folder, "replies"))


USER_AUTHORED_REPLIES_SQL = """
SELECT u.id AS src_id, r.id, r.question_id, r.reference_id, r.user_id, r.body
FROM users u JOIN replies r ON r.user_id = u.id
"""


def user_followed_questions(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_followed_questions(
        table(spark, folder, "users"), table(spark, folder, "question_follows"), table(spark, folder, "questions")
    )


USER_FOLLOWED_QUESTIONS_SQL = """
SELECT u.id AS src_id, f.id AS follow_id, q.id, q.title, q.body, q.user_id
FROM users u JOIN question_follows f ON f.user_id = u.id JOIN questions q ON q.id = f.question_id
"""


def user_liked_questions(spark: SparkSession, folder: str) -> DataFrame:
    return R.user_liked_questions(
        table(spark, folder, "users"), table(spark, folder, "question_likes"), table(spark, folder, "questions")
    )


USER_LIKED_QUESTIONS_SQL = """
SELECT DISTINCT u.id AS src_id, l.id AS like_id, q.id, q.title, q.body, q.user_id
FROM users u JOIN question_likes l ON l.user_id = u.id JOIN questions q ON q.id = l.question_id
"""


def question_author(spark: SparkSession, folder: str) -> DataFrame:
    return R.question_author(table(spark, folder, "questions"), table(spark, folder, "users"))


QUESTION_AUTHOR_SQL = """
SELECT q.id AS src_id, u.id, u.fname, u.lname FROM questions q JOIN users u ON u.id = q.user_id
"""


def question_replies(spark: SparkSession, folder: str) -> DataFrame:
    return R.question_replies(table(spark, folder, "questions"), table(spark, folder, "replies"))


QUESTION_REPLIES_SQL = """
SELECT q.id AS src_id, r.id, r.question_id, r.reference_id, r.user_id, r.body
FROM questions q JOIN replies r ON r.question_id = q.id
"""


def question_followers(spark: SparkSession, folder: str) -> DataFrame:
    return R.question_followers(
        table(spark, folder, "questions"), table(spark, folder, "question_follows"), table(spark, folder, "users")
    )


QUESTION_FOLLOWERS_SQL = """
SELECT q.id AS src_id, f.id AS follow_id, u.id, u.fname, u.lname
FROM questions q JOIN question_follows f ON f.question_id = q.id JOIN users u ON u.id = f.user_id
"""


def question_likers(spark: SparkSession, folder: str) -> DataFrame:
    return R.question_likers(
        table(spark, folder, "questions"), table(spark, folder, "question_likes"), table(spark, folder, "users")
    )


QUESTION_LIKERS_SQL = """
SELECT DISTINCT q.id AS src_id, l.id AS like_id, u.id, u.fname, u.lname
FROM questions q JOIN question_likes l ON l.question_id = q.id JOIN users u ON u.id = l.user_id
"""


def reply_author(spark: SparkSession, folder: str) -> DataFrame:
    return R.reply_author(table(spark, folder, "replies"), table(spark, folder, "users"))


REPLY_AUTHOR_SQL = """
SELECT r.id AS src_id, u.id, u.fname, u.lname FROM replies r JOIN users u ON u.id = r.user_id
"""


def reply_question(spark: SparkSession, folder: str) -> DataFrame:
    return R.reply_question(table(spark, folder, "replies"), table(spark, folder, "questions"))


REPLY_QUESTION_SQL = """
SELECT r.id AS src_id, q.id, q.title, q.body, q.user_id FROM replies r JOIN questions q ON q.id = r.question_id
"""


def reply_parent(spark: SparkSession, folder: str) -> DataFrame:
    return R.reply_parent(table(spark, folder, "replies"))


REPLY_PARENT_SQL = """
SELECT c.id AS src_id, p.id, p.question_id, p.reference_id, p.user_id, p.body
FROM replies c JOIN replies p ON p.id = c.reference_id
"""


def reply_children(spark: SparkSession, folder: str) -> DataFrame:
    return R.reply_children(table(spark, folder, "replies"))


REPLY_CHILDREN_SQL = """
SELECT p.id AS src_id, c.id, c.question_id, c.reference_id, c.user_id, c.body
FROM replies p JOIN replies c ON c.reference_id = p.id
"""
