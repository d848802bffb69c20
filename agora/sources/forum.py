"""Reading, writing, creating and resetting the forum's tables.

The dataset is one folder holding one Parquet table per name,
``<folder>/<table>.parquet``. Tables are always read with their declared
schema; a stored column that is missing or has another type is an error, never
silently NULL.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from agora import schema as S


class SchemaMismatch(ValueError):
    """A stored table does not carry its declared columns and types."""


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def _check_stored_schema(stored: StructType, declared: StructType, path: str) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{path}: " + "; ".join(problems))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one table with its declared schema, after checking the stored one.

    The check reads only Parquet footers. The scan itself uses the declared
    schema, so Spark never infers types and prunes columns to what the plan uses.
    """
    declared = S.ALL_SCHEMAS[table]
    path = table_path(folder, table)
    stored = spark.read.parquet(path).schema
    _check_stored_schema(stored, declared, path)
    # Tables kept in ranges of ids have a column for their folders, too.
    return spark.read.schema(declared).parquet(path).select(*declared.names)


def write_table(df: DataFrame, folder: str, table: str, mode: str = "errorifexists") -> str:
    """Write one table with its declared columns in declared order."""
    path = table_path(folder, table)
    df.select(*S.ALL_SCHEMAS[table].names).write.mode(mode).parquet(path)
    return path


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], S.ALL_SCHEMAS[table])


@dataclass(frozen=True)
class Forum:
    """The five forum tables as DataFrames; an immutable value."""

    users: DataFrame
    questions: DataFrame
    question_follows: DataFrame
    replies: DataFrame
    question_likes: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Forum":
        return cls(**{t: read_table(spark, folder, t) for t in S.FORUM_TABLES})

    @classmethod
    def empty(cls, spark: SparkSession) -> "Forum":
        return cls(**{t: empty_table(spark, t) for t in S.FORUM_TABLES})

    def table(self, name: str) -> DataFrame:
        if name not in S.FORUM_SCHEMAS:
            raise ValueError(f"unknown forum table {name!r}")
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {t: getattr(self, t) for t in S.FORUM_TABLES}

    def replace(self, **tables: DataFrame) -> "Forum":
        current = self.tables()
        current.update(tables)
        return Forum(**current)

    def row_ids(self) -> DataFrame:
        """``table_name, id`` of every row."""
        ids = [rows.select(F.lit(name).alias("table_name"), "id") for name, rows in self.tables().items()]
        return reduce(DataFrame.unionByName, ids)

    def write(self, folder: str, mode: str = "errorifexists") -> str:
        """Write all five tables under ``folder``.

        Five Parquet writes are not one transaction: a failure part way leaves
        some tables written. Callers write to a new folder and switch readers
        over only after every table is in place.
        """
        for t in S.FORUM_TABLES:
            write_table(self.table(t), folder, t, mode)
        return folder


def reset_tables(spark: SparkSession, folder: str) -> list[str]:
    """Empty the five forum tables under ``folder``, dependents first.

    Each table ends up existing, empty and with its declared schema, whether it
    held rows, was empty or was missing before; a second run changes nothing.
    Returns the tables in the order they were emptied.
    """
    for t in S.RESET_ORDER:
        write_table(empty_table(spark, t), folder, t, mode="overwrite")
    return list(S.RESET_ORDER)


def create_tables(spark: SparkSession, folder: str) -> Forum:
    """Create the five empty tables under ``folder``; an existing table is an error."""
    for t in S.FORUM_TABLES:
        write_table(empty_table(spark, t), folder, t)
    return Forum.read(spark, folder)
