"""Streaming sources and sinks that stay right when a batch is replayed.

A forum table is read as a stream of its Parquet files. The changelog sink keeps
every micro-batch in its own ``batch_id=<n>`` folder. The versions sink writes a
small table anew with each batch, and readers take the latest complete one. The
upsert sink writes the rows that a batch changes and merges them with earlier ones
now and then, so a small batch costs little however large its table is.
A batch replayed after a failure replaces what it wrote before, so a restarted
query never duplicates or loses a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora import schema as S
from agora.sources.forum import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def stream_table(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` as a stream with its declared schema.

    A table stored as a folder streams its files as they arrive; a table
    stored as one file streams from its folder, filtered to that file name.
    """
    path = table_path(folder, table)
    reader = spark.readStream.schema(S.ALL_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[1]).parquet(folder)


def changelog_sink(path: str):
    """A ``foreachBatch`` function writing each batch to ``<path>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batches written by :func:`changelog_sink`, with their ``batch_id``."""
    if not exists(spark, path):
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    return spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the values written by the latest batch."""
    values = [c for c in changes.columns if c not in (*keys, "batch_id")]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _finished(spark: SparkSession, path: str, kind: str) -> list[str]:
    """What the names of the finished folders ``<path>/<kind>=<name>`` end in."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}=*/_SUCCESS")
    fs = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getParent().getName().split("=")[1] for f in fs.globStatus(done) or []]


def _delete(spark: SparkSession, folder: str) -> None:
    old = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


def versions_sink(path: str, build: Callable[[DataFrame, int], DataFrame]):
    """A ``foreachBatch`` function writing ``build(batch, batch_id)`` as the table's next version.

    Each version is a whole table in a folder of its own, so readers always find a
    complete one with :func:`read_current`. A replayed batch writes its version again.
    Of the versions of one run, the last two stay, so that a reader can finish with
    the one before.
    """
    written: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch, batch_id).write.mode("overwrite").parquet(f"{path}/version={batch_id}")
        written.append(batch_id)
        if len(written) > 2:
            _delete(batch.sparkSession, f"{path}/version={written.pop(0)}")

    return write


def read_current(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The latest complete version of a table kept by :func:`versions_sink`; empty before the first."""
    versions = _finished(spark, path, "version")
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/version={max(map(int, versions))}")


def _parts_until(parts: Sequence[tuple[int, int]], last: int) -> list[tuple[int, int]]:
    """The parts that together hold all batches up to ``last``, latest first."""
    chosen: list[tuple[int, int]] = []
    for part in sorted(parts, key=lambda p: (-p[1], p[0])):
        if part[1] <= last:
            chosen.append(part)
            last = part[0] - 1
    return chosen


def _stored_parts(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    return [tuple(map(int, name.split("-"))) for name in _finished(spark, path, "batches")]


def _merged(parts: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the first of ``parts`` that has one."""
    if len(parts) == 1:
        return parts[0]
    numbered = [rows.withColumn("batch_id", F.lit(-i)) for i, rows in enumerate(parts)]
    return latest_per_key(reduce(DataFrame.unionByName, numbered), keys)


def upsert_sink(path: str, keys: Sequence[str]):
    """A ``foreachBatch`` function that keeps a table with one row per key current.

    A batch's rows, one per key, replace the stored rows of the same keys. Read the
    table with :func:`read_upserts`.

    Batches are stored in parts named for the first and last batch they hold. Every
    second batch is merged with the one before, every fourth with the three before,
    and so on. Of ``n`` batches, a row is therefore rewritten ``log2(n)`` times at
    most, and readers merge no more than that many parts. Parts written by this run
    are deleted once neither the latest table nor the one before needs them.
    """
    written: set[tuple[int, int]] = set()

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first = batch_id & (batch_id + 1)
        before = _parts_until(_stored_parts(spark, path), batch_id - 1)
        earlier = [spark.read.schema(batch.schema).parquet(f"{path}/batches={a}-{b}") for a, b in before if a >= first]
        _merged([batch, *earlier], keys).write.mode("overwrite").parquet(f"{path}/batches={first}-{batch_id}")
        written.add((first, batch_id))
        needed = {*before, *_parts_until([*before, (first, batch_id)], batch_id)}
        for a, b in written - needed:
            _delete(spark, f"{path}/batches={a}-{b}")
        written.intersection_update(needed)

    return write


def read_upserts(spark: SparkSession, path: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The table kept by :func:`upsert_sink` as its latest complete batch left it; empty before the first."""
    parts = _stored_parts(spark, path)
    if not parts:
        return spark.createDataFrame([], schema)
    chosen = _parts_until(parts, max(last for _, last in parts))
    return _merged([spark.read.schema(schema).parquet(f"{path}/batches={a}-{b}") for a, b in chosen], keys)
