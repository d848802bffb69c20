"""Where jobs keep checkpoints and the tables they write.

A cluster names one shared folder in ``spark.checkpoint.dir``. Jobs read it from
the session, cut long lineages with reliable ``DataFrame.checkpoint()`` into it,
and write their output tables under it unless the caller gives a location. Only
a ``local`` master without that setting gets a private folder of its own, since
there the machine's disk is the whole cluster's disk.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output."""
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        _ensure_context_dir(spark, configured)
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext.setCheckpointDir adds a unique child folder; use its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder that every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="agora-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    sc.setCheckpointDir(folder)
    return folder


def _ensure_context_dir(spark: SparkSession, folder: str) -> None:
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder under the shared folder, for one run."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` reliably in the shared folder and cut its lineage.

    Used after nondeterministic steps (sampled range boundaries, row numbers of
    arrival order) and every few rounds of iterative jobs, so that a lost
    executor recomputes from stored data rather than replaying a long plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bucketed_table(df: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Write ``df`` as a table bucketed on ``keys`` in the shared folder and read it back.

    The table is stored as ``spark.sql.shuffle.partitions`` buckets, so joins
    and groupings on ``keys`` read it as already hash-partitioned: an
    iterative job joins it round after round without shuffling it again, and a
    lost executor re-reads its files rather than replaying the plan that
    built it.

    The catalog entry exists only while the table is opened: the returned
    DataFrame keeps its bucketed file listing, and the entry, which this call
    created, is dropped so no metastore accumulates one table per run. The
    files stay in the shared folder.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{label.replace('-', '_')}_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", fresh_dir(spark, label)).saveAsTable(name)
    opened = spark.table(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return opened
