"""Tables kept in ranges of ids, so that a change rewrites the ranges it touches and no others.

A range is a folder of the table, named for the width of all its ranges:
``<table>.parquet/ids_by_262144=3`` holds ids from 3 * 262144 on. New rows are added
as new files. Changed rows replace their range's files by Spark's dynamic partition
overwrite. Ids are given in ascending order, so a batch of new rows lands in the last
ranges, and recent rows, which change most, lie together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.session import checkpoint
from agora.sources.forum import read_table, table_path

#: Ids in a range, so that one holds some hundred megabytes at most.
RANGE_WIDTHS = {"users": 1 << 22, "questions": 1 << 18, "replies": 1 << 20, "question_follows": 1 << 24, "question_likes": 1 << 24}
_PREFIX = "ids_by_"


def stored_width(spark: SparkSession, folder: str, table: str) -> int | None:
    """The width of a stored table's ranges; None if it isn't kept in ranges."""
    columns = spark.read.parquet(table_path(folder, table)).columns
    return next((int(c.removeprefix(_PREFIX)) for c in columns if c.startswith(_PREFIX)), None)


def _range(width: int) -> Column:
    return F.floor(F.col("id") / width)


def _write(rows: DataFrame, folder: str, table: str, width: int, mode: str) -> None:
    # One task for each range gives it one file; widths bound what a task gets.
    ranged = rows.select(*S.ALL_SCHEMAS[table].names, _range(width).alias(f"{_PREFIX}{width}")).repartition(f"{_PREFIX}{width}")
    writer = ranged.write.mode(mode).partitionBy(f"{_PREFIX}{width}")
    writer.option("partitionOverwriteMode", "dynamic").parquet(table_path(folder, table))


def write_ranges(rows: DataFrame, folder: str, table: str, width: int | None = None) -> None:
    """Write a new table in ranges; an existing one is an error."""
    width = width or RANGE_WIDTHS[table]
    if rows.isEmpty():  # leaves files with the declared columns all the same
        rows.select(*S.ALL_SCHEMAS[table].names).write.parquet(table_path(folder, table))
    else:
        _write(rows, folder, table, width, "errorifexists")


def save_rows(rows: DataFrame, folder: str, table: str, out: str, new: bool = False) -> None:
    """Put ``rows`` into a table: those with a stored id replace its row, the others are added.

    Where ``out`` is ``folder`` and the table is kept in ranges, only what changes
    is written. Otherwise ``out`` gets a table of its own, in ranges, and the one in
    ``folder`` stays as it is. ``new`` says that no row has a stored id, so that
    nothing has to be compared.
    """
    spark = rows.sparkSession
    width = stored_width(spark, folder, table) if out == folder else None
    stored = read_table(spark, folder, table)
    if width is None:
        kept = stored if new else stored.join(rows.select("id"), "id", "left_anti")
        write_ranges(kept.unionByName(rows.select(*stored.columns)), out, table)
        return
    rows = checkpoint(rows.select(*stored.columns))  # what is replaced may be read to make them
    if new:
        _write(rows, folder, table, width, "append")
        return
    # At most as many as the table has folders, which the driver lists anyway.
    touched = [r[0] for r in rows.select(_range(width)).distinct().collect()]
    ranges = spark.read.parquet(table_path(folder, table)).where(F.col(f"{_PREFIX}{width}").isin(touched))
    kept = ranges.select(*stored.columns).join(rows.select("id"), "id", "left_anti")
    _write(kept.unionByName(rows), folder, table, width, "overwrite")
