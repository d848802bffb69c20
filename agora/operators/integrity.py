"""Validation jobs for the forum's key, required-value and reference rules.

Parquet enforces none of these rules, so they are checked as jobs that return
one row per violation. Each check is a grouping or an anti join on the
referenced key; clean tables give no rows. Jobs that write forum tables check the
rows that they change before they write any.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora import schema as S
from agora.functions.keys import distinct_likes
from agora.operators.threads import BROKEN, thread_paths
from agora.session import checkpoint
from agora.sources.forum import Forum


# Up to this many values without a parent are broadcast to the rows that name them, some ten megabytes of ids.
BROADCAST_VALUES = 1_000_000


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _repeated_ids(table: str, rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("id").isNull() | (F.col("copies") > 1))
        .select(F.lit(table).alias("table_name"), "id", "copies")
    )


def _suspect_rows(rows: DataFrame) -> DataFrame:
    """Ids of all ranges that hold a NULL or repeated id.

    A range whose rows outnumber the bits of its ids holds repeats. Tables are stored
    by id, so a task meets few ranges, and a clean table shuffles a bit for each id.
    """
    ids = rows.select("id", F.bitmap_bucket_number("id").alias("_range"))
    bits = F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("id")))
    ranges = ids.groupBy("_range").agg(F.count("*").alias("_rows"), bits.alias("_ids"))
    suspect = ranges.where("_range IS NULL OR _rows > _ids").select(F.col("_range").alias("_suspect"))
    return ids.join(suspect, F.col("_range").eqNullSafe(F.col("_suspect")), "left_semi").select("id")


def primary_key_violations(forum: Forum) -> DataFrame:
    """``table_name, id, copies`` for each NULL or repeated id."""
    return _union([_repeated_ids(name, _suspect_rows(rows)) for name, rows in forum.tables().items()])


def _nulls(table: str, rows: DataFrame) -> DataFrame:
    """One pass for all columns: the names of a row's NULL required columns are exploded."""
    names = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in S.required_columns(table)]))
    return rows.select(F.lit(table).alias("table_name"), F.explode(names).alias("column_name"), "id")


def not_null_violations(forum: Forum) -> DataFrame:
    """``table_name, column_name, id`` for each NULL in a required column."""
    return _union([_nulls(name, rows) for name, rows in forum.tables().items()]).distinct()


def _without_parent(children: DataFrame, parents: DataFrame, fk: S.ForeignKey) -> DataFrame:
    ids = parents.select(F.col("id").alias(fk.column)).where(F.col(fk.column).isNotNull())
    return children.where(F.col(fk.column).isNotNull()).join(ids, fk.column, "left_anti").select(
        F.lit(fk.table).alias("table_name"),
        F.lit(fk.column).alias("column_name"),
        "id",
        F.col(fk.column).alias("missing"),
    )


def _missing_values(children: DataFrame, parents: DataFrame, fk: S.ForeignKey) -> DataFrame:
    """``table_name, column_name, missing``: each value without a parent once."""
    values = children.select(F.col(fk.column).alias("id")).where("id IS NOT NULL").distinct()
    return values.join(parents.select("id"), "id", "left_anti").select(
        F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column_name"), F.col("id").alias("missing")
    )


def foreign_key_violations(forum: Forum, include_reply_parents: bool = False) -> DataFrame:
    """``table_name, column_name, id, missing`` for each reference without a parent."""
    keys = [
        fk
        for fk in S.FOREIGN_KEYS
        if include_reply_parents or fk.parent != fk.table
    ]
    # Values are compared with the parents once each, however many rows name them.
    missing = checkpoint(_union([_missing_values(forum.table(fk.table), forum.table(fk.parent), fk) for fk in keys]))
    few = missing.count() <= BROADCAST_VALUES
    found = []
    for fk in keys:
        values = missing.where((F.col("table_name") == fk.table) & (F.col("column_name") == fk.column)).select("missing")
        rows = forum.table(fk.table).select(
            F.lit(fk.table).alias("table_name"), F.lit(fk.column).alias("column_name"), "id", F.col(fk.column).alias("missing")
        )
        found.append(rows.join(F.broadcast(values) if few else values, "missing", "left_semi").select(*rows.columns))
    return _union(found).distinct()


def reply_parent_violations(replies: DataFrame) -> DataFrame:
    """``id, reference_id`` of replies whose parent reply does not exist."""
    parents = replies.select(F.col("id").alias("reference_id")).where(
        F.col("reference_id").isNotNull()
    )
    return (
        replies.where(F.col("reference_id").isNotNull())
        .join(parents, "reference_id", "left_anti")
        .select("id", "reference_id")
        .distinct()
    )


def validate_forum(forum: Forum) -> DataFrame:
    """Every violation: ``table_name, column_name, rule, id``, without repeats."""
    pk = primary_key_violations(forum).select(
        "table_name", F.lit("id").alias("column_name"), F.lit("primary_key").alias("rule"), "id"
    )
    nn = not_null_violations(forum).select(
        "table_name", "column_name", F.lit("not_null").alias("rule"), "id"
    )
    fk = foreign_key_violations(forum, include_reply_parents=True).select(
        "table_name", "column_name", F.lit("foreign_key").alias("rule"), "id"
    )
    return pk.unionByName(nn).unionByName(fk).distinct()


def change_violations(forum: Forum, changes: dict[str, DataFrame], references: bool = True) -> DataFrame:
    """``table_name, column_name, rule, id``: every rule that rows about to be written break.

    ``changes`` holds the new and changed rows by table, ``forum`` the tables as
    they are stored. Stored rows aren't checked again: only ids that changed rows may
    refer to are read, and none without ``references``. A changed row may refer to
    another one.
    """
    columns = ["table_name", "column_name", "rule", "id"]
    found = [
        _repeated_ids(name, rows).select("table_name", F.lit("id").alias("column_name"), F.lit("primary_key").alias("rule"), "id")
        for name, rows in changes.items()
    ]
    found += [_nulls(name, rows).withColumn("rule", F.lit("not_null")).select(*columns) for name, rows in changes.items()]
    for fk in S.FOREIGN_KEYS if references else ():
        if fk.table in changes:
            parents = forum.table(fk.parent).select("id")
            if fk.parent in changes:
                parents = parents.unionByName(changes[fk.parent].select("id"))
            found.append(_without_parent(changes[fk.table], parents, fk).withColumn("rule", F.lit("foreign_key")).select(*columns))
    return _union(found).distinct()


def _judged(rows: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows' ids and references, with ``valid`` by the tables as given and ``kept`` beside kept parents.

    ``parents`` holds ``id, kept`` of every table judged before.
    """
    references = [fk for fk in S.FOREIGN_KEYS if fk.table == table and fk.parent != table]
    whole = reduce(Column.__and__, [F.col(c).isNotNull() for c in S.required_columns(table)])
    carried = [fk.column for fk in references] + (["reference_id"] if table == "replies" else [])
    judged = rows.select("id", *carried, whole.alias("valid")).withColumn("kept", F.col("valid"))
    for fk in references:
        parent = parents[fk.parent].select(F.col("id").alias(fk.column), F.col("kept").alias("_parent_kept"))
        judged = (
            judged.join(parent, fk.column, "left")
            .withColumn("valid", F.col("valid") & F.col("_parent_kept").isNotNull())
            .withColumn("kept", F.col("kept") & F.coalesce("_parent_kept", F.lit(False)))
            .drop("_parent_kept")
        )
    return judged


def removed_rows(forum: Forum) -> DataFrame:
    """``table_name, id, cascaded``: the fewest rows to remove so that every rule holds.

    Tables are judged in dependency order. A reply also goes when any reply
    above it goes; replies that only lead into a loop have all their parents and
    stay. ``cascaded`` marks rows that keep every rule in the tables as given.
    Copies of a like count as one row.
    """
    forum = forum.replace(question_likes=distinct_likes(forum.question_likes))
    judged: dict[str, DataFrame] = {}
    for name in S.FORUM_TABLES:
        rows = _judged(forum.table(name), name, judged)
        if name == "replies":
            rows = checkpoint(rows)
            broken = thread_paths(rows.where("kept")).where(F.col("status") == BROKEN).select("id")
            exists = rows.select(F.col("id").alias("reference_id"), F.lit(True).alias("_exists"))
            rows = (
                rows.join(broken.withColumn("_broken", F.lit(True)), "id", "left")
                .join(exists, "reference_id", "left")
                .withColumn("valid", F.col("valid") & (F.col("reference_id").isNull() | F.col("_exists").isNotNull()))
                .withColumn("kept", F.col("kept") & F.col("_broken").isNull())
            )
        judged[name] = checkpoint(rows.select("id", "valid", "kept"))
    return _union(
        [
            rows.where("NOT kept").select(F.lit(name).alias("table_name"), "id", F.col("valid").alias("cascaded"))
            for name, rows in judged.items()
        ]
    )


def split_forum(forum: Forum, removed: DataFrame) -> tuple[Forum, Forum]:
    """The forum without the rows named by :func:`removed_rows`, and those rows in full.

    Where few rows of a table go, their ids are broadcast and its rows stay where they are.
    """
    sizes = {row["table_name"]: row["count"] for row in removed.groupBy("table_name").count().collect()}
    kept, gone = {}, {}
    for name, rows in forum.tables().items():
        ids = removed.where(F.col("table_name") == name).select(F.col("id").alias("_id"))
        if sizes.get(name, 0) <= BROADCAST_VALUES:
            ids = F.broadcast(ids)
        named = F.col("id").eqNullSafe(F.col("_id"))
        kept[name] = rows.join(ids, named, "left_anti")
        gone[name] = rows.join(ids, named, "left_semi")
    # Copies of a like go or stay together.
    for part in (kept, gone):
        part["question_likes"] = distinct_likes(part["question_likes"])
    return Forum(**kept), Forum(**gone)


class IntegrityError(ValueError):
    """Raised by :func:`require_valid_changes` when rows to be written break the forum's rules."""


def require_valid_changes(
    forum: Forum, changes: dict[str, DataFrame], references: bool = True, sample: int = 20
) -> None:
    """Fail with a few examples if rows about to be written break a rule; see :func:`change_violations`."""
    examples = change_violations(forum, changes, references).limit(sample).collect()
    if examples:
        shown = ", ".join(f"{r.table_name}.{r.column_name} {r.rule} id={r.id}" for r in examples)
        raise IntegrityError(f"rows to be written break the forum's rules: {shown}")
