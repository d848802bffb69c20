"""Loading batches into the forum: name resolution, new ids, rejection reasons.

A load batch names users by first name and questions by title. A name resolves
to the lowest id among rows holding exactly that value (case, spaces and
Unicode form all count); the lookup is a grouped minimum, joined to the batch
on the name, so a very common first name is one lookup row. Accepted rows get
consecutive ids after the table's largest id, in submission order
(``load_seq``), through :func:`agora.functions.ordering.number_rows`.

Every load returns one report row per batch row and leaves its inputs alone:
the appended tables are new DataFrames that callers write to a new location.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.ordering import largest_id, number_rows
from agora.session import checkpoint
from agora.sources.forum import Forum

NULL_VALUE = "null_value"
UNKNOWN_USER = "unknown_user"
UNKNOWN_QUESTION = "unknown_question"
UNKNOWN_PARENT = "unknown_parent"


def lowest_id_by(table: DataFrame, column: str, alias: str) -> DataFrame:
    """``column, alias``: per distinct non-NULL value, the lowest id holding it."""
    return table.where(F.col(column).isNotNull()).groupBy(column).agg(F.min("id").alias(alias))


def resolve(batch: DataFrame, table: DataFrame, batch_col: str, table_col: str, alias: str) -> DataFrame:
    """Add ``alias``: the lowest ``table.id`` whose ``table_col`` equals ``batch_col``."""
    lookup = lowest_id_by(table, table_col, alias).withColumnRenamed(table_col, "_key")
    joined = batch.join(lookup, batch[batch_col] == lookup["_key"], "left")
    return joined.drop("_key")


def resolve_author_names(users: DataFrame, question_loads: DataFrame) -> DataFrame:
    """``author_fname, user_id, matches`` per distinct author name of a batch."""
    names = question_loads.select("author_fname").distinct()
    stats = (
        users.where(F.col("fname").isNotNull())
        .groupBy(F.col("fname").alias("author_fname"))
        .agg(F.min("id").alias("user_id"), F.count(F.lit(1)).alias("matches"))
    )
    return names.join(stats, "author_fname", "left").select(
        "author_fname", "user_id", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches")
    )


def assign_ids(
    batch: DataFrame,
    table: DataFrame,
    order: Sequence[str] = ("load_seq",),
    name: str = "id",
    bound_by: DataFrame | None = None,
) -> DataFrame:
    """Number every batch row after the table's largest id, in ``order``."""
    return number_rows(batch, list(order), name=name, start=largest_id(table), bound_by=bound_by)


def _reason(checks: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first failing check, NULL when all pass."""
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(failed, F.lit(reason)).otherwise(out)
    return out


def _any_null(columns: Sequence[str]) -> Column:
    test = F.lit(False)
    for c in columns:
        test = test | F.col(c).isNull()
    return test


@dataclass(frozen=True)
class LoadResult:
    """Outcome of one batch: per-row report, the new rows, the table with them and rejects."""

    report: DataFrame
    added: DataFrame
    table: DataFrame
    rejected: DataFrame


def _number_accepted(checked: DataFrame, table: DataFrame, batch: DataFrame) -> DataFrame:
    """Give accepted rows ids after ``table``'s largest; rejected rows get NULL.

    The result is checkpointed: later batches resolve names against the rows
    it adds, and the report is read again by the caller, so neither repeats
    the resolution joins.
    """
    accepted = assign_ids(
        checked.where(F.col("reason").isNull()).select("load_seq"), table, name="new_id", bound_by=batch
    )
    return checkpoint(checked.join(accepted, "load_seq", "left"))


def _rejected(checked: DataFrame, source: str, columns: Sequence[str]) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        F.lit(source).alias("source"), *columns, "reason"
    )


def load_users(users: DataFrame, user_loads: DataFrame, null_check: Sequence[str] = ("fname", "lname")) -> LoadResult:
    """Append a user batch; rows with a NULL name are rejected."""
    checked = user_loads.withColumn("reason", _reason([(_any_null(null_check), NULL_VALUE)]))
    done = _number_accepted(checked, users, user_loads)
    new_rows = done.where(F.col("new_id").isNotNull()).select(F.col("new_id").alias("id"), "fname", "lname")
    return LoadResult(
        report=done,
        added=new_rows,
        table=users.select(*S.USERS.names).unionByName(new_rows),
        rejected=_rejected(checked, "user_loads", S.USER_LOADS.names),
    )


def load_questions(
    users: DataFrame,
    questions: DataFrame,
    question_loads: DataFrame,
    null_check: Sequence[str] = ("title", "body"),
) -> LoadResult:
    """Append a question batch, finding each author by first name."""
    resolved = resolve(question_loads, users, "author_fname", "fname", "user_id")
    checked = resolved.withColumn(
        "reason",
        _reason([(_any_null(null_check), NULL_VALUE), (F.col("user_id").isNull(), UNKNOWN_USER)]),
    )
    done = _number_accepted(checked, questions, question_loads)
    new_rows = done.where(F.col("new_id").isNotNull()).select(
        F.col("new_id").alias("id"), "title", "body", "user_id"
    )
    return LoadResult(
        report=done,
        added=new_rows,
        table=questions.select(*S.QUESTIONS.names).unionByName(new_rows),
        rejected=_rejected(checked, "question_loads", S.QUESTION_LOADS.names),
    )


def load_edges(
    users: DataFrame,
    questions: DataFrame,
    edges: DataFrame,
    edge_loads: DataFrame,
    source: str,
    null_check: Sequence[str] = (),
) -> LoadResult:
    """Append follows or likes, finding the user by first name, the question by title."""
    with_user = resolve(edge_loads, users, "fname", "fname", "user_id")
    with_both = resolve(with_user, questions, "title", "title", "question_id")
    checked = with_both.withColumn(
        "reason",
        _reason(
            [
                (_any_null(null_check), NULL_VALUE),
                (F.col("user_id").isNull(), UNKNOWN_USER),
                (F.col("question_id").isNull(), UNKNOWN_QUESTION),
            ]
        ),
    )
    done = _number_accepted(checked, edges, edge_loads)
    new_rows = done.where(F.col("new_id").isNotNull()).select(
        F.col("new_id").alias("id"), "user_id", "question_id"
    )
    return LoadResult(
        report=done,
        added=new_rows,
        table=edges.select("id", "user_id", "question_id").unionByName(new_rows),
        rejected=_rejected(checked, source, S.ALL_SCHEMAS[source].names),
    )


def _accept_replies(waiting: DataFrame, top: Column, batch: DataFrame) -> DataFrame:
    """``load_seq, new_id`` of the rows of ``load_seq, parent`` that one row after the other accepts.

    Accepted rows get ids after ``top`` in submission order, so a parent beyond
    ``top`` is an earlier accepted row exactly if its id is below the row's own.
    At first every row counts as accepted. Each round numbers what is left and
    drops the rows whose parent doesn't come before them. That only lowers the ids
    of later rows, so no dropped row could come back, and what remains once nothing
    is dropped is the row-by-row outcome.
    """
    accepted, size = waiting, None
    while True:
        numbered = number_rows(accepted, ["load_seq"], name="new_id", start=top, bound_by=batch)
        kept = checkpoint(numbered.where("parent IS NULL OR parent < new_id"))
        before, size = size if size is not None else accepted.count(), kept.count()
        if size == before:
            return kept.select("load_seq", "new_id")
        accepted = kept.select("load_seq", "parent")


def load_replies(
    users: DataFrame,
    questions: DataFrame,
    replies: DataFrame,
    reply_loads: DataFrame,
    null_check: Sequence[str] = ("body",),
    user_first: bool = False,
) -> LoadResult:
    """Append a reply batch; a parent is an existing reply or an earlier accepted row of the batch."""
    with_q = resolve(reply_loads, questions, "question_title", "title", "question_id")
    with_both = resolve(with_q, users, "fname", "fname", "user_id")
    existing = replies.select(F.col("id").alias("reference_id"), F.lit(True).alias("_parent_exists")).where(
        F.col("reference_id").isNotNull()
    ).dropDuplicates(["reference_id"])
    staged = with_both.join(existing, "reference_id", "left")
    order = [(F.col("user_id").isNull(), UNKNOWN_USER), (F.col("question_id").isNull(), UNKNOWN_QUESTION)]
    if not user_first:
        order.reverse()
    base = _reason([(_any_null(null_check), NULL_VALUE), *order])
    staged = staged.withColumn("_base", base).withColumn(
        "_needs_batch_parent",
        F.col("reference_id").isNotNull() & F.col("_parent_exists").isNull(),
    )
    staged = staged.drop("_parent_exists")
    top = largest_id(replies)
    missing = F.col("_needs_batch_parent") & (F.col("reference_id") <= top)
    staged = checkpoint(staged.withColumn("_base", F.coalesce("_base", F.when(missing, F.lit(UNKNOWN_PARENT)))))
    parent = F.when(F.col("_needs_batch_parent"), F.col("reference_id")).alias("parent")
    accepted = _accept_replies(staged.where(F.col("_base").isNull()).select("load_seq", parent), top, reply_loads)
    reason = F.coalesce("_base", F.when(F.col("new_id").isNull(), F.lit(UNKNOWN_PARENT)))
    done = checkpoint(
        staged.join(accepted, "load_seq", "left").withColumn("reason", reason).drop("_base", "_needs_batch_parent")
    )
    new_rows = done.where(F.col("new_id").isNotNull()).select(
        F.col("new_id").alias("id"), "question_id", "reference_id", "user_id", "body"
    )
    return LoadResult(
        report=done,
        added=new_rows,
        table=replies.select(*S.REPLIES.names).unionByName(new_rows),
        rejected=_rejected(done, "reply_loads", S.REPLY_LOADS.names),
    )


def load_all_batches(
    forum: Forum, batches: dict[str, DataFrame]
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Apply the five batches in order, each against the forum left by the ones before.

    Order: users, questions, follows, replies, likes. A row is rejected if any
    column other than ``reference_id`` is NULL, else if its user does not
    resolve, else its question, else its parent. Returns the new rows by table, the
    report ``source, load_seq, new_id, reason`` and the rejected rows.
    """
    def cols(name: str) -> list[str]:
        return [c for c in S.LOAD_SCHEMAS[name].names if c != "reference_id"]

    users = load_users(forum.users, batches["user_loads"], null_check=cols("user_loads"))
    questions = load_questions(users.table, forum.questions, batches["question_loads"], null_check=cols("question_loads"))
    follows = load_edges(
        users.table, questions.table, forum.question_follows, batches["follow_loads"], "follow_loads",
        null_check=cols("follow_loads"),
    )
    replies = load_replies(
        users.table, questions.table, forum.replies, batches["reply_loads"],
        null_check=cols("reply_loads"), user_first=True,
    )
    likes = load_edges(
        users.table, questions.table, forum.question_likes, batches["like_loads"], "like_loads",
        null_check=cols("like_loads"),
    )
    results = {
        "user_loads": users,
        "question_loads": questions,
        "follow_loads": follows,
        "reply_loads": replies,
        "like_loads": likes,
    }
    report = None
    rejected = None
    for source, res in results.items():
        part = res.report.select(F.lit(source).alias("source"), "load_seq", "new_id", "reason")
        report = part if report is None else report.unionByName(part)
        rej = res.rejected.select(
            "source", "load_seq", F.to_json(F.struct(*[c for c in res.rejected.columns if c not in ("source", "load_seq", "reason")])).alias("row"), "reason"
        )
        rejected = rej if rejected is None else rejected.unionByName(rej)
    return {S.LOADED_TABLES[source]: res.added for source, res in results.items()}, report, rejected
