"""Binding parameters to columns, and edge rows identified by their id."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType


def bind(value: object, dtype: DataType) -> Column:
    """A literal converted to ``dtype``; NULL when it does not convert.

    Comparing a column with the result never raises, even under ANSI mode, and
    a value that does not convert (or is None) matches no row.
    """
    if value is None:
        return F.lit(None).cast(dtype)
    if isinstance(value, Column):
        return value.try_cast(dtype)
    if isinstance(dtype, IntegralType) and isinstance(value, (int, float, Decimal)):
        # True, 1.5 and numbers beyond a bigint are no ids.
        exact = not isinstance(value, bool) and value == value and abs(value) < 2**63 and value == int(value)
        return F.lit(int(value) if exact else None).try_cast(dtype)
    return F.lit(value if isinstance(value, (str, int, float)) else None).try_cast(dtype)


def equals(df: DataFrame, column: str, value: object) -> Column:
    """``column = value`` after binding ``value`` to the column's type."""
    return F.col(column) == bind(value, df.schema[column].dataType)


def distinct_likes(likes: DataFrame) -> DataFrame:
    """One row per like id.

    The likes export can deliver a like twice: the same id with identical
    values. A like is its id, so every count of likes starts here. The
    deduplication shuffles on ``id``, which spreads evenly however skewed the
    questions and users are.
    """
    return likes.dropDuplicates(["id"])


def distinct_saves(saves: DataFrame) -> DataFrame:
    """One row per save event; a save delivered twice is the same save."""
    return saves.dropDuplicates(["save_id"])


def digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns' values: compares long rows without moving their texts."""
    exact = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.sha2(F.to_json(F.struct(*columns), exact), 256)
