"""Applying the question save log: inserts, updates and refusals.

The save log records full new values of a question per save event. A save is
its ``save_id``: a row delivered twice counts once. Saves with a NULL title or
body are invalid. A save with NULL ``id`` inserts a new question; a save with an
id updates that question if it exists and changes nothing otherwise.

Per question, the latest valid save wins. It is found from ids, times and a
digest of the values alone; only the winners' texts are fetched. The latest time
is a grouped maximum joined back on (id, saved_at), and the tie test compares the
smallest and largest digest of the saves at that time, so a question edited very
often is a grouping key with partial aggregation, never one task's window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.keys import digest, distinct_saves
from agora.functions.ordering import largest_id, number_rows, number_within
from agora.session import checkpoint

INVALID = "invalid"
UNKNOWN_ID = "unknown_id"
TIED = "tied"

_VALUES = ["title", "body", "user_id"]


def _valid(saves: DataFrame) -> DataFrame:
    return saves.where(F.col("title").isNotNull() & F.col("body").isNotNull())


def inserts(questions: DataFrame, saves: DataFrame) -> DataFrame:
    """``save_id, id, title, body, user_id`` per distinct insert; refused ones get NULL id.

    Valid inserts get ids after the largest question id, in (saved_at, save_id)
    order.
    """
    new = saves.where(F.col("id").isNull()).drop("id")
    numbered = number_rows(
        distinct_saves(_valid(new).select("save_id", "saved_at")),
        ["saved_at", "save_id"],
        name="id",
        start=largest_id(questions),
        bound_by=saves,
    )
    return distinct_saves(new).join(numbered.select("save_id", "id"), "save_id", "left").select(
        "save_id", "id", "title", "body", "user_id"
    )


@dataclass(frozen=True)
class Updates:
    """Winning updates per question, and saves with an id that lost or were ignored."""

    winners: DataFrame
    ignored: DataFrame


def updates(questions: DataFrame, saves: DataFrame) -> Updates:
    """The latest valid save of each existing question, unless tied with other values."""
    valid_save = F.col("title").isNotNull() & F.col("body").isNotNull()
    heads = checkpoint(
        distinct_saves(
            saves.where(F.col("id").isNotNull()).select(
                "save_id", "id", "saved_at", F.when(valid_save, digest(_VALUES)).alias("values")
            )
        )
    )
    known = questions.select("id").where(F.col("id").isNotNull()).distinct()
    complete = heads.where(F.col("values").isNotNull())
    valid = complete.join(known, "id", "left_semi")
    latest = valid.groupBy("id").agg(F.max("saved_at").alias("saved_at"))
    at_latest = valid.join(latest, ["id", "saved_at"], "left_semi")
    decision = at_latest.groupBy("id").agg(
        (F.min("values") == F.max("values")).alias("agreed"), F.min("save_id").alias("save_id")
    )
    winning = decision.where("agreed").select("save_id")
    winners = distinct_saves(saves.join(winning, "save_id", "left_semi")).select(
        "id", "title", "body", "user_id", "save_id"
    )
    invalid = heads.where(F.col("values").isNull()).select("save_id", "id", F.lit(INVALID).alias("reason"))
    unknown = complete.join(known, "id", "left_anti").select("save_id", "id", F.lit(UNKNOWN_ID).alias("reason"))
    tied_ids = decision.where("NOT agreed").select("id")
    tied = at_latest.join(tied_ids, "id", "left_semi").select("save_id", "id", F.lit(TIED).alias("reason"))
    return Updates(winners=winners, ignored=invalid.unionByName(unknown).unionByName(tied))


def apply_updates(questions: DataFrame, winners: DataFrame) -> DataFrame:
    """Questions with every column of the updated ones replaced; ``last_save_id`` added."""
    new_values = winners.select(
        "id",
        F.col("title").alias("_t"),
        F.col("body").alias("_b"),
        F.col("user_id").alias("_u"),
        F.col("save_id").alias("last_save_id"),
    )
    joined = questions.join(new_values, "id", "left")
    hit = F.col("last_save_id").isNotNull()
    return joined.select(
        "id",
        F.when(hit, F.col("_t")).otherwise(F.col("title")).alias("title"),
        F.when(hit, F.col("_b")).otherwise(F.col("body")).alias("body"),
        F.when(hit, F.col("_u")).otherwise(F.col("user_id")).alias("user_id"),
        "last_save_id",
    )


@dataclass(frozen=True)
class AppliedSaves:
    questions: DataFrame
    ignored: DataFrame


def apply_saves(questions: DataFrame, saves: DataFrame) -> AppliedSaves:
    """The questions table as of the end of the log, with ``last_save_id``.

    Inserts, in (saved_at, save_id) order, get ids after the largest existing
    id; existing questions take their latest valid save; everything else
    passes unchanged. Also returns the ignored saves with their reason.
    """
    upd = updates(questions, saves)
    updated = apply_updates(questions.select(*S.QUESTIONS.names), upd.winners)
    ins = inserts(questions, saves)
    added = ins.where(F.col("id").isNotNull()).select(
        "id", "title", "body", "user_id", F.col("save_id").alias("last_save_id")
    )
    refused = ins.where(F.col("id").isNull()).select("save_id", "id", F.lit(INVALID).alias("reason"))
    return AppliedSaves(questions=updated.unionByName(added), ignored=upd.ignored.unionByName(refused))


def save_records(
    table: DataFrame, saves: DataFrame, order: str, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Decide one unordered batch of new and changed rows for any table with an ``id``.

    ``saves`` carries the table's columns and an ``order`` column that names a
    save; copies of a save count once. Returns
    ``(actions, rows)``: ``order, action, id`` per save, and the rows to put into
    the table. The first rule that holds gives a save's action:

    - ``null_value``: a ``required`` column is NULL
    - ``insert``: it has no id; it gets the next one after the table's largest, following ``order``
    - ``unknown_id``: the table lacks its id
    - ``repeated_id``: another complete save of the same id has other values
    - ``update``: it replaces every column of its row

    The actions are stored before use, so both results read the same decisions.
    """
    columns = table.columns
    values = digest([c for c in columns if c != "id"])
    incomplete = reduce(Column.__or__, [F.col(c).isNull() for c in required])
    known = table.select("id").where(F.col("id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    disputed = (
        saves.where(~incomplete & F.col("id").isNotNull())
        .select("id", values.alias("_values"))
        .groupBy("id")
        .agg((F.min("_values") != F.max("_values")).alias("_disputed"))
        .where("_disputed")
    )
    action = (
        F.when(F.col("_incomplete"), F.lit("null_value"))
        .when(F.col("id").isNull(), F.lit("insert"))
        .when(F.col("_known").isNull(), F.lit("unknown_id"))
        .when(F.col("_disputed"), F.lit("repeated_id"))
        .otherwise(F.lit("update"))
    )
    decided = (
        saves.select(order, "id", incomplete.alias("_incomplete"))
        .distinct()
        .join(known, "id", "left")
        .join(disputed, "id", "left")
        .select(order, action.alias("action"), "id")
    )
    new_ids = number_rows(
        saves.where(~incomplete & F.col("id").isNull()).select(order).distinct(),
        [order],
        name="_new_id",
        start=largest_id(table),
        bound_by=saves,
    )
    actions = checkpoint(
        decided.join(new_ids, order, "left").select(order, "action", F.coalesce("id", "_new_id").alias("id"))
    )
    accepted = actions.where(F.col("action").isin("insert", "update")).select(order, "id")
    # Accepted saves of one id agree on every value, so any of them will do.
    return actions, saves.drop("id").join(accepted, order).select(*columns).dropDuplicates(["id"])


def save_batch(questions: DataFrame, saves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide the save log as one unordered batch; copies of a save count once.

    Returns ``save_id, action, id`` per save and the rows to put into questions, by the
    rules of :func:`save_records`.
    """
    return save_records(
        questions.select(*S.QUESTIONS.names), saves, order="save_id", required=["title", "body"]
    )


def question_versions(questions: DataFrame, saves: DataFrame) -> DataFrame:
    """``id, version, valid_from, valid_to, conflict, title, body, user_id`` per saved state.

    A question's valid saves at one instant make one version, which holds until
    the next version's instant. Saves of one instant that differ make a
    version in conflict, without values. Versions are numbered on (id, instant)
    alone, spread over all tasks however often one question is edited.
    """
    known = questions.select("id").distinct()
    states = (
        _valid(saves)
        .join(known, "id", "left_semi")
        .groupBy("id", "saved_at")
        .agg(F.min(F.struct(*_VALUES)).alias("_low"), F.max(F.struct(*_VALUES)).alias("_high"))
    )
    agreed = F.col("_low") == F.col("_high")
    places = number_within(states.select("id", "saved_at"), "id", "saved_at")
    return states.join(places, ["id", "saved_at"]).select(
        "id",
        F.col("position").cast("int").alias("version"),
        F.col("saved_at").alias("valid_from"),
        F.col("following").alias("valid_to"),
        (~agreed).alias("conflict"),
        *[F.when(agreed, F.col(f"_low.{c}")).alias(c) for c in _VALUES],
    )


def conflicting_saves(saves: DataFrame) -> DataFrame:
    """``id, saved_at, num_saves, num_versions, first_save_id, last_save_id``.

    Saves of one existing question at the same instant that carry different
    values: the log cannot say which one is latest. Copies of a save count
    once; inserts (NULL id) are separate new questions and never conflict.
    The grouping is on (question, instant), so the most edited question is
    spread over its many instants.
    """
    versions = F.struct("title", "body", "user_id")
    return (
        distinct_saves(saves)
        .where(F.col("id").isNotNull())
        .groupBy("id", "saved_at")
        .agg(
            F.count("*").alias("num_saves"),
            F.count_distinct(versions).alias("num_versions"),
            F.min("save_id").alias("first_save_id"),
            F.max("save_id").alias("last_save_id"),
        )
        .where(F.col("num_versions") > 1)
    )
