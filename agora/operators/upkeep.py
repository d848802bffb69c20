"""Changes to a whole forum: erasing people, taking a part out, merging questions or forums.

Each job decides row by row from the ids that its tables name, by joins on those ids,
and returns new tables beside a report of the changed rows. Chains of replies are
followed by doubling, so a thread of any depth takes a few rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.keys import distinct_likes
from agora.functions.ordering import largest_id, number_rows
from agora.operators.integrity import removed_rows, split_forum
from agora.operators.threads import thread_paths
from agora.session import checkpoint
from agora.sources.forum import Forum

DELETED, MOVED, REMOVED = "deleted", "moved", "removed"


def _ids(rows: DataFrame, column: str = "id", name: str = "id") -> DataFrame:
    return rows.select(F.col(column).alias(name)).where(F.col(name).isNotNull()).distinct()


def _mark_gone(rows: DataFrame, **gone_ids: DataFrame) -> DataFrame:
    """Add ``_gone``: whether any of the named columns holds one of its gone ids."""
    flags = []
    for column, ids in gone_ids.items():
        flag = f"_gone_{column}"
        rows = rows.join(ids.select(F.col("id").alias(flag)), F.col(column) == F.col(flag), "left")
        flags.append(flag)
    gone = reduce(Column.__or__, [F.col(flag).isNotNull() for flag in flags])
    return rows.withColumn("_gone", gone).drop(*flags)


def _move_up(replies: DataFrame) -> DataFrame:
    """Let staying replies below gone ones name the first staying reply above; add ``_moved``.

    Gone replies that follow each other form runs. The top of a run names what is
    above all of it, and a run that ends in a circle has nothing above.
    """
    links = checkpoint(replies.select("id", "reference_id", "_gone"))
    gone = links.where("_gone")
    known = gone.select(F.col("id").alias("reference_id"), F.lit(True).alias("_inside"))
    inside = F.col("_inside").isNotNull()
    runs = checkpoint(
        gone.join(known, "reference_id", "left").select(
            "id",
            F.when(inside, F.col("reference_id")).alias("reference_id"),
            F.when(~inside, F.col("reference_id")).alias("_above"),
        )
    )
    tops = runs.select(F.col("id").alias("root_id"), "_above")
    staying = links.where("NOT _gone").select(F.col("id").alias("_above"), F.col("id").alias("_heir"))
    heirs = (
        thread_paths(runs)
        .join(tops, "root_id", "left")
        .join(staying, "_above", "left")
        .select(F.col("id").alias("_parent"), "_heir")
    )
    # Whole replies are joined by their own id too: by parent alone, all that have none would meet in one task.
    below = links.select(F.col("id").alias("_id"), "reference_id").where("reference_id IS NOT NULL").distinct()
    heirs = below.join(heirs, F.col("reference_id") == F.col("_parent")).drop("reference_id")
    moved = ~F.col("_gone") & F.col("_parent").isNotNull()
    return (
        replies.join(heirs, F.col("id").eqNullSafe(F.col("_id")) & (F.col("reference_id") == F.col("_parent")), "left")
        .withColumn("_moved", moved)
        .withColumn("reference_id", F.when(~F.col("_moved"), F.col("reference_id")).when(F.col("_heir") != F.col("id"), F.col("_heir")))
        .drop("_id", "_parent", "_heir")
    )


def erase_users(forum: Forum, saves: DataFrame, user_ids: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """The six tables without the users in ``user_ids.id`` and all they wrote and did, and a report.

    What belongs to a deleted question goes as well. Other people's replies stay and
    move up past deleted ones. The report has ``table_name, id, action, reference_id``
    per deleted or moved row; copies of a like or save count as one.
    """
    listed = _ids(user_ids)
    questions = _mark_gone(forum.questions, user_id=listed)
    asked = questions.where("_gone").select("id")
    marked = {
        "users": _mark_gone(forum.users, id=listed),
        "questions": questions,
        "question_follows": _mark_gone(forum.question_follows, user_id=listed, question_id=asked),
        "replies": _move_up(_mark_gone(forum.replies, user_id=listed, question_id=asked)),
        "question_likes": _mark_gone(forum.question_likes, user_id=listed, question_id=asked),
        "question_saves": _mark_gone(saves, user_id=listed, id=asked),
    }
    nothing = F.lit(None).cast("bigint").alias("reference_id")
    report = []
    for name, rows in marked.items():
        key = "save_id" if name == "question_saves" else "id"
        gone = rows.where("_gone").select(F.lit(name).alias("table_name"), F.col(key).alias("id"), F.lit(DELETED).alias("action"), nothing)
        report.append(gone.distinct() if name in ("question_likes", "question_saves") else gone)
    moved = marked["replies"].where("_moved")
    report.append(moved.select(F.lit("replies").alias("table_name"), "id", F.lit(MOVED).alias("action"), "reference_id"))
    kept = {name: rows.where("NOT _gone").select(*S.ALL_SCHEMAS[name].names) for name, rows in marked.items()}
    return kept, reduce(DataFrame.unionByName, report)


def _with_parents(replies: DataFrame, chosen: DataFrame) -> DataFrame:
    """The ids in ``chosen`` and those of all replies above them.

    Every round looks twice as far up as the one before, until it meets no new reply.
    """
    jumps = checkpoint(replies.where("reference_id IS NOT NULL").select("id", F.col("reference_id").alias("_up")))
    reached = checkpoint(chosen.select("id"))
    while True:
        above = reached.join(jumps, "id").select(F.col("_up").alias("id")).distinct()
        new = checkpoint(above.join(reached, "id", "left_anti"))
        if new.isEmpty():
            return reached
        reached = reached.unionByName(new)
        further = jumps.select(F.col("id").alias("_up"), F.col("_up").alias("_further"))
        jumps = checkpoint(jumps.join(further, "_up").select("id", F.col("_further").alias("_up")))


def forum_part(forum: Forum, question_ids: DataFrame) -> Forum:
    """The questions in ``question_ids.id``, their replies, follows and likes, and all that these rows name.

    A parent reply under another question comes with its author, its question and
    its own parents, but without that question's other rows. Each like is kept once.
    """
    listed = _ids(question_ids, name="question_id")
    follows = forum.question_follows.join(listed, "question_id", "left_semi")
    likes = distinct_likes(forum.question_likes).join(listed, "question_id", "left_semi")
    chosen = _with_parents(forum.replies, forum.replies.join(listed, "question_id", "left_semi"))
    replies = forum.replies.join(chosen, "id", "left_semi")
    named = _ids(listed.unionByName(replies.select("question_id")), "question_id")
    questions = forum.questions.join(named, "id", "left_semi")
    people = reduce(DataFrame.unionByName, [_ids(rows, "user_id") for rows in (questions, follows, replies, likes)])
    return Forum(forum.users.join(people, "id", "left_semi"), questions, follows, replies, likes)


def _settle_edges(edges: DataFrame) -> DataFrame:
    """Add ``_action``: what happens to follows or likes when questions become ``_first``.

    A user keeps the edges to the lowest of a group's questions that they have edges to.
    """
    lowest = edges.where("_first IS NOT NULL").groupBy("user_id", "_first").agg(F.min("question_id").alias("_lowest"))
    return (
        edges.join(lowest, ["user_id", "_first"], "left")
        .withColumn(
            "_action",
            F.when(F.col("question_id") > F.col("_lowest"), F.lit(REMOVED)).when(F.col("question_id") != F.col("_first"), F.lit(MOVED)),
        )
        .drop("_lowest")
    )


def merge_duplicate_questions(forum: Forum) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Merge questions of exactly equal titles into the one with the lowest id.

    Returns the four tables that hold questions or name them, the removed questions in
    full, and a report: ``table_name, id, action, question_id`` per moved or removed
    row. Replies move to the staying question; a user's follows and likes of several
    merged questions become those of one. Each like is kept once.
    """
    titled = forum.questions.where("title IS NOT NULL").select("id", "title")
    groups = titled.groupBy("title").agg(F.min("id").alias("_first"), F.count("*").alias("_size")).where("_size > 1")
    firsts = checkpoint(titled.join(groups, "title").select(F.col("id").alias("question_id"), "_first"))

    questions = forum.questions.join(firsts.withColumnRenamed("question_id", "id"), "id", "left").withColumn(
        "_action", F.when(F.col("id") != F.col("_first"), F.lit(REMOVED))
    )
    replies = forum.replies.join(firsts, "question_id", "left").withColumn(
        "_action", F.when(F.col("question_id") != F.col("_first"), F.lit(MOVED))
    )
    settled = {
        "questions": questions,
        "question_follows": _settle_edges(forum.question_follows.join(firsts, "question_id", "left")),
        "replies": replies,
        "question_likes": _settle_edges(distinct_likes(forum.question_likes).join(firsts, "question_id", "left")),
    }
    report = [
        rows.where("_action IS NOT NULL").select(
            F.lit(name).alias("table_name"), "id", F.col("_action").alias("action"), F.col("_first").alias("question_id")
        )
        for name, rows in settled.items()
    ]
    merged = {}
    for name, rows in settled.items():
        kept = rows.where(F.coalesce(F.col("_action") != REMOVED, F.lit(True)))
        if name != "questions":
            kept = kept.withColumn("question_id", F.coalesce("_first", "question_id"))
        merged[name] = kept.select(*S.ALL_SCHEMAS[name].names)
    removed = questions.where("_action IS NOT NULL").select(*forum.questions.columns)
    return merged, removed, reduce(DataFrame.unionByName, report)


def _largest_named(forum: Forum, table: str) -> Column:
    """The largest id that a table holds or that any row names in it, 0 if there is none."""
    named = [largest_id(forum.table(fk.table), fk.column) for fk in S.FOREIGN_KEYS if fk.parent == table]
    return F.greatest(F.lit(0), largest_id(forum.table(table)), *named)


def merge_forums(forum: Forum, other: Forum) -> tuple[Forum, Forum, DataFrame]:
    """Bring the largest consistent part of ``other`` into ``forum`` under new ids.

    Returns the joint forum, the rows of ``other`` that were left out, in full, and a
    report: ``table_name, old_id, new_id, user_id, question_id, reference_id`` per row
    that came in, with its references by new id. New ids follow all that ``forum``
    holds or names, so no dangling reference comes to name a new row.
    """
    coming, left_out = split_forum(other, removed_rows(other))
    numbers: dict[str, DataFrame] = {}
    joint = {}
    for name in S.FORUM_TABLES:
        rows = coming.table(name)
        references = [fk for fk in S.FOREIGN_KEYS if fk.table == name]
        renamed = number_rows(rows.select("id", *[fk.column for fk in references]), ["id"], "new_id", _largest_named(forum, name))
        own = renamed.select("id", "new_id")
        for fk in references:
            new = (own if fk.parent == name else numbers[fk.parent]).select(F.col("id").alias(fk.column), F.col("new_id").alias("_new"))
            renamed = renamed.join(new, fk.column, "left").withColumn(fk.column, F.col("_new")).drop("_new")
        numbers[name] = renamed = checkpoint(renamed)
        own_columns = [c for c in rows.columns if c not in renamed.columns or c == "id"]
        # Edges have no columns but the renumbered ones. Other rows are found by id, so their texts are moved once.
        added = other.table(name).select(*own_columns).join(renamed, "id") if len(own_columns) > 1 else renamed
        added = added.withColumn("id", F.col("new_id")).select(*rows.columns)
        joint[name] = forum.table(name).unionByName(added)
    report = [
        rows.select(
            F.lit(name).alias("table_name"),
            F.col("id").alias("old_id"),
            "new_id",
            *[F.col(c) if c in rows.columns else F.lit(None).cast("bigint").alias(c) for c in ("user_id", "question_id", "reference_id")],
        )
        for name, rows in numbers.items()
    ]
    return Forum(**joint), left_out, reduce(DataFrame.unionByName, report)
