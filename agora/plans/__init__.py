"""Runnable jobs: each reads a forum dataset folder and returns one DataFrame.

A job takes the ``SparkSession`` and the folder holding the tables, plus its
own parameters with documented defaults, and composes operators from
:mod:`agora.operators`. Jobs that write tables take an output folder and,
without one, write under a fresh folder in the cluster's shared
``spark.checkpoint.dir``. Where a job's answer can be stated in SQL, the SQL
sits beside the job as a constant named ``<JOB>_SQL``, over views named like
the tables, and the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from agora.operators.integrity import require_valid_changes
from agora.sources.forum import Forum, read_table
from agora.sources.ranges import save_rows


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def forum(spark: SparkSession, folder: str) -> Forum:
    return Forum.read(spark, folder)


def write_changes(
    spark: SparkSession,
    folder: str,
    out: str,
    changes: dict[str, DataFrame],
    new: bool = False,
    references: bool = True,
) -> None:
    """Check new and changed rows of forum tables, then write the tables with them to ``out``.

    Nothing is written if a row breaks a rule. Where ``out`` is ``folder``, a copy
    that an earlier job wrote, only the ranges of ids that change are rewritten.
    """
    require_valid_changes(forum(spark, folder), changes, references)
    for name, rows in changes.items():
        save_rows(rows, folder, name, out, new)
