"""Consecutive numbering and top-n in a global order, without one-task windows.

A ``row_number()`` over an unpartitioned window moves every row into one task.
Instead rows are range-partitioned on the ordering, numbered inside each
partition, and shifted by the sizes of the partitions before them. Range
boundaries are sampled, so the numbered rows are checkpointed before anything
reads the numbers twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agora.session import checkpoint

# monotonically_increasing_id() keeps the partition index above this bit.
_PARTITION_SHIFT = 33

# Top-n with n at most this many rows sorts inside map tasks and keeps n per
# task (TakeOrderedAndProject); larger n use the distributed numbering.
SMALL_TOP_N = 100_000

# A batch of at most this many rows is numbered by one ordered window in a
# single task; larger ones range-partition.
SMALL_INPUT_ROWS = 1_000_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """Whether ``df`` has at most ``rows`` rows. Counts them where they are, so no rows move."""
    return df.count() <= rows


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "id",
    start: Column | int = 0,
    bound_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = start + 1, start + 2, ... following ``order``.

    ``order`` must be a total order (unique per row). ``start`` may be a
    column holding one value for every row, such as a scalar subquery of a
    table's largest id. ``bound_by`` is a DataFrame with at least as many rows
    as ``df``, such as the stored batch it was derived from; when it holds at
    most ``SMALL_INPUT_ROWS`` rows, one ordered window numbers the rows, which
    is deterministic and needs no checkpoint.
    """
    cols = _as_columns(order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    if bound_by is not None and has_at_most(bound_by, SMALL_INPUT_ROWS):
        # Bounded by the row check above: at most SMALL_INPUT_ROWS in one task.
        rank = F.row_number().over(Window.orderBy(*cols))
        return df.withColumn(name, (start_col + rank).cast("bigint"))
    ranged = df.repartitionByRange(*cols).sortWithinPartitions(*cols)
    tagged = checkpoint(ranged.withColumn("_mono", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_part", F.shiftright("_mono", _PARTITION_SHIFT)).withColumn(
        "_local", F.col("_mono").bitwiseAND((1 << _PARTITION_SHIFT) - 1)
    )
    # One row per non-empty partition: bounded by the partition count.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, (start_col + F.col("_offset") + F.col("_local") + 1).cast("bigint")
    )
    return numbered.drop("_mono", "_part", "_local", "_offset")


def number_within(df: DataFrame, group: str, order: str) -> DataFrame:
    """``group, order, position, following``: each row's place within its group.

    ``position`` counts from 1 in ascending ``order``, which is unique within a
    group; ``following`` is the next row's ``order``, NULL for the last. All rows
    are numbered in one global order of (group, order), so a group of any size
    is spread over many tasks.
    """
    numbered = number_rows(df.select(group, order), [group, order], name="_n")
    firsts = numbered.groupBy(group).agg(F.min("_n").alias("_first"))
    after = numbered.select(
        (F.col("_n") - 1).alias("_n"), F.col(group).alias("_next_group"), F.col(order).alias("_next")
    )
    return numbered.join(after, "_n", "left").join(firsts, group).select(
        group,
        order,
        (F.col("_n") - F.col("_first") + 1).alias("position"),
        F.when(F.col("_next_group") == F.col(group), F.col("_next")).alias("following"),
    )


def top_n(
    df: DataFrame,
    order: Sequence[Column | str],
    n: int,
    position: str = "position",
) -> DataFrame:
    """The first ``n`` rows of ``order`` with their 1-based ``position``.

    All rows when ``n`` is negative, none when it is 0. ``order`` must be total.
    """
    cols = _as_columns(order)
    if 0 <= n <= SMALL_TOP_N:
        head = df.orderBy(*cols).limit(n)
        # At most n rows reach this window.
        return head.withColumn(
            position, F.row_number().over(Window.orderBy(*cols)).cast("int")
        )
    numbered = number_rows(df, cols, name=position).withColumn(
        position, F.col(position).cast("int")
    )
    if n >= 0:
        numbered = numbered.where(F.col(position) <= n)
    return numbered


def largest_id(table: DataFrame, column: str = "id") -> Column:
    """The table's largest id, 0 when it is empty, as a scalar subquery."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("bigint")).scalar()
