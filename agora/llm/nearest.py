"""Approximate nearest neighbours by cosine, with early abandoning of candidates.

Vectors are dealt into lists by their nearest centroid, and a query searches the
lists nearest to it. Within a list all vectors are turned by one random rotation
and compared in blocks of dimensions. After a rotation a few dimensions are a
fair sample of all, so a hypothesis test on the partial distance tells which
candidates can no longer be among the nearest; they are given up at once. What
remains is scored exactly on the original vectors.

Equal vectors are searched for and compared once, however many rows hold them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.textbytes import small_batches
from agora.session import checkpoint

#: Vectors that centroids and the number of lists to search are learned from, at most.
SAMPLE_VECTORS = 20_000
SAMPLE_QUERIES = 400
LIST_VECTORS = 2_000
BLOCK_VECTORS = 4_096
BLOCK_DIMENSIONS = 16
#: Share of true neighbours in the sample whose lists are searched.
LIST_RECALL = 0.97
#: Width of the hypothesis test; a true neighbour fails it about once in a thousand times.
CONFIDENCE = 2.1
SEED = 11


def is_usable(vector: Column) -> Column:
    """True for vectors with a direction: no null or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column as float64, for vectors of one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _learn(sample: np.ndarray, lists: int, near: int) -> tuple[np.ndarray, int]:
    """Centroids by spherical k-means, and how many lists hold a query's ``near`` nearest."""
    random = np.random.default_rng(SEED)
    centroids = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(12):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-300), centroids)
    nearest = (sample @ centroids.T).argmax(axis=1)
    queries = sample[:SAMPLE_QUERIES]
    close = queries @ sample.T
    np.fill_diagonal(close, -2)
    found = np.argpartition(-close, min(near, len(sample)) - 1, axis=1)[:, :near]
    place = np.argsort(np.argsort(-(queries @ centroids.T), axis=1), axis=1)
    needed = np.take_along_axis(place, nearest[found], axis=1)
    return centroids, int(np.quantile(needed, LIST_RECALL, method="higher")) + 1


def search_block(
    vectors: np.ndarray, queries: np.ndarray, rotation: np.ndarray, near: int
) -> Iterator[tuple[int, np.ndarray]]:
    """For each query, the places of its ``near`` nearest vectors, best first."""
    size = vectors.shape[1]
    turned = _unit(vectors) @ rotation
    columns = [np.ascontiguousarray(turned[:, a : a + BLOCK_DIMENSIONS]) for a in range(0, size, BLOCK_DIMENSIONS)]
    for number, query in enumerate(_unit(queries) @ rotation):
        parts = [query[a : a + BLOCK_DIMENSIONS] for a in range(0, size, BLOCK_DIMENSIONS)]
        partial = np.square(columns[0] - parts[0]).sum(axis=1)
        alive = np.arange(len(turned))
        if len(alive) > 4 * near:
            # The most promising candidates set the distance that all others have to beat.
            first = np.argpartition(partial, 4 * near)[: 4 * near]
            bound = np.partition(np.square(turned[first] - query).sum(axis=1), near - 1)[near - 1] * (1 + 1e-9)
            seen = BLOCK_DIMENSIONS
            for column, part in zip(columns[1:], parts[1:]):
                keep = partial <= bound * seen / size * (1 + CONFIDENCE / np.sqrt(seen)) ** 2
                alive, partial = alive[keep], partial[keep]
                partial = partial + np.square(column[alive] - part).sum(axis=1)
                seen += len(part)
            alive = np.union1d(alive[partial <= bound], first)
        distance = np.square(turned[alive] - query).sum(axis=1)
        yield number, alive[np.argsort(distance, kind="stable")[: 2 * near]]


def cosine(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    return (rows * vector).sum(axis=1) / (np.sqrt((rows * rows).sum(axis=1)) * np.sqrt((vector * vector).sum()))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, near: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest of ``vectors`` for each row of ``queries``.

    Both have the columns ``vec_id`` and ``embedding``. A query is not its own
    neighbour. ``score`` is the cosine in double precision; equal scores are
    ranked by ``vec_id``. Vectors without a direction take no part, nor do those
    of another length than most have, nor rows without an id. Fewer rows come
    back where there are fewer candidates.
    """
    spark = vectors.sparkSession
    result = "query_id bigint, rank int, vec_id bigint, score double"

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & is_usable(F.col("embedding")))

    rows = usable(vectors)
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    size = lengths["n"]
    rows, asked = rows.where(F.size("embedding") == size), usable(queries).where(F.size("embedding") == size)
    # More than near + 1 rows of one vector are never needed: the query itself and near others.
    order = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = checkpoint(
        rows.withColumn("_n", F.dense_rank().over(order)).where(F.col("_n") <= near + 1)
        .groupBy("embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids"))
    )
    asked_for = asked.groupBy("embedding").agg(F.min("vec_id").alias("query"))
    total = distinct.count()
    sample = _unit(_matrix(distinct.orderBy(F.xxhash64("embedding")).limit(SAMPLE_VECTORS).select("embedding").toArrow()["embedding"]))
    lists = max(1, min(total // LIST_VECTORS, len(sample) // 40))
    centroids, probes = _learn(sample, lists, near)
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(size, size)))[0]

    def dealt(table: DataFrame, count: int) -> DataFrame:
        """Add the number of a list for each of the ``count`` nearest centroids."""

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                closeness = _unit(_matrix(batch.column(0))) @ centroids.T if batch.num_rows else np.zeros((0, lists))
                found = np.argsort(-closeness, axis=1, kind="stable")[:, :count]
                taken = batch.take(pa.array(np.repeat(np.arange(batch.num_rows), found.shape[1])))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found.ravel().astype(np.int32))], [*batch.schema.names, "list"])

        return table.transform(small_batches).mapInArrow(deal, table.withColumn("list", F.lit(0)).schema)

    def blocks(table: DataFrame, name: str) -> DataFrame:
        """Into how many parts each list is cut; a row for each list at most."""
        return table.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias(name))

    stored, wanted = dealt(distinct, 1), checkpoint(dealt(asked_for, probes))
    parts = F.broadcast(blocks(stored, "_stored").join(blocks(wanted, "_wanted"), "list"))

    def placed(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side and beside every part of the other."""
        return table.join(parts, "list").withColumns(
            {own: F.pmod(F.xxhash64("embedding"), F.col(own)).cast("int"), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, list[int], float]] = []
        if left.num_rows and right.num_rows:
            vectors, wanted = _matrix(left["embedding"]), _matrix(right["embedding"])
            ids, names = left["ids"].to_pylist(), right["query"].to_pylist()
            for number, places in search_block(vectors, wanted, rotation, near + 1):
                scores = cosine(vectors[places], wanted[number])
                found += [(names[number], ids[p], s) for p, s in zip(places.tolist(), scores.tolist())]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({"query": pa.array(columns[0], pa.int64()), "ids": pa.array(columns[1], pa.list_(pa.int64())), "score": pa.array(columns[2], pa.float64())})

    keys = ["list", "_stored", "_wanted"]
    found = (
        placed(stored, "_stored", "_wanted").groupBy(*keys)
        .cogroup(placed(wanted, "_wanted", "_stored").groupBy(*keys))
        .applyInArrow(search, "query bigint, ids array<bigint>, score double")
    )
    owners = asked.select(F.col("vec_id").alias("query_id"), "embedding").distinct().join(asked_for, "embedding").select("query_id", "query")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.join(owners, "query")
        .select("query_id", F.explode("ids").alias("vec_id"), "score")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= near)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector under ``folder``, among all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
