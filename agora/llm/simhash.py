"""Near-duplicate documents by SimHash fingerprints and Golay-code keys.

Fingerprints of similar texts differ in few of their 64 bits. To find such
pairs without comparing all of them, a fingerprint is cut into three segments,
each of which is read as a word of the binary Golay code (23, 12). Two words at
a distance of one have a codeword in common: the nearest of one is among those
within four bits of the other, which are six at most. Three differing bits
spread over three segments leave at least two segments with one bit or none, so
the codewords of two segments together make a join key that no pair misses.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.textbytes import slices, small_batches
from agora.operators.components import component_labels
from agora.session import checkpoint

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42

#: Lowest bit and width of each segment; each fits the 23 bits of a Golay word.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
_GENERATOR = 0b101011100011


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash over the shingles of a text, repeats included.

    A bit is set if it is set in more than half of the shingles' hashes. A text
    with fewer words than a shingle is a single one; one without words gives 0.
    """
    words = text.lower().split()  # of bytes: only A-Z and ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[: len(words) - size + 1]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, len(starts), 1 << 14):
        part = slice(first, first + (1 << 14))
        hashes = np.array(
            [digest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[size - 1 :][part].tolist())], "<u8"
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``key, fingerprint`` of every document, the fingerprint as a bigint. Null counts as empty."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in slices(batches, text):
            raw = data.tobytes()
            found = [fingerprint(raw[a:b], shingle) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.int64())], [key, "fingerprint"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(key, text).transform(small_batches).mapInArrow(of, f"`{key}` {kind}, fingerprint bigint")


def _syndrome(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial; 0 for codewords."""
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (_GENERATOR << (bit - 11)), word)
    return word


@cache
def _errors() -> tuple[np.ndarray, np.ndarray]:
    """For each syndrome, the bits to the nearest codeword, and to all within four bits (-1: none left)."""
    nearest, around = np.zeros(2048, np.int64), np.full((2048, 6), -1)
    used = np.zeros(2048, int)
    for weight in range(5):
        for places in combinations(range(23), weight):
            error = sum(1 << p for p in places)
            at = int(_syndrome(np.array(error)))
            if weight < 4:
                nearest[at] = error
            around[at, used[at]] = error
            used[at] += 1
    return nearest, around


def nearest_codeword(words: np.ndarray) -> np.ndarray:
    """Index (0 to 4095) of the one codeword within three bits of each 23-bit word."""
    return (words ^ _errors()[0][_syndrome(words)]) >> 11


def codewords_around(words: np.ndarray) -> np.ndarray:
    """Indices of the one or six codewords within four bits of each word, padded with -1."""
    errors = _errors()[1][_syndrome(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def _keys(batches: Iterator[pa.RecordBatch], probe: bool) -> Iterator[pa.RecordBatch]:
    """A row for each join key of a fingerprint: of all nearby codewords, or of the nearest alone."""
    for batch in batches:
        for first in range(0, batch.num_rows, 1 << 14):
            rows = batch.slice(first, 1 << 14)
            prints = rows.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            parts = [((prints >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
            near = [codewords_around(p) if probe else nearest_codeword(p)[:, None] for p in parts]
            for number, (i, j) in enumerate(combinations(range(len(SEGMENTS)), 2)):
                left, right = near[i][:, :, None], near[j][:, None, :]
                keys = np.where((left < 0) | (right < 0), -1, number << 24 | left << 12 | right).reshape(rows.num_rows, -1)
                row, column = np.nonzero(keys >= 0)
                taken = rows.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([pa.array(keys[row, column].astype(np.int32)), *taken.columns], ["key", "id", "print"])


def near_fingerprints(classes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b``: ids of all rows of ``id, print`` whose fingerprints differ in 1 to ``max_bits`` bits.

    Complete for up to three bits; a larger distance is refused.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"fingerprints can be linked at 0 to {MAX_BITS} bits, not {max_bits}")
    schema = "key int, id bigint, print bigint"
    stored = classes.transform(small_batches).mapInArrow(lambda rows: _keys(rows, False), schema).toDF("key", "a", "print_a")
    probes = classes.transform(small_batches).mapInArrow(lambda rows: _keys(rows, True), schema).toDF("key", "b", "print_b")
    close = F.bit_count(F.col("print_a").bitwiseXOR(F.col("print_b"))) <= max_bits
    # A pair meets from both sides; the order of the ids keeps one of them.
    return stored.hint("merge").join(probes, (stored.key == probes.key) & close & (F.col("a") != F.col("b"))).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )


def _grouped(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    """``doc_id, fingerprint, component_id, first`` of every document.

    ``first`` marks the rows with the smallest ``doc_id`` and fingerprint of a
    group. Fingerprints are linked, not ids, so different texts under one id
    don't join their groups.
    """
    prints = checkpoint(fingerprints(documents, shingle=shingle))
    classes = prints.where("doc_id is not null").groupBy(F.col("fingerprint").alias("print")).agg(F.min("doc_id").alias("id"))
    labels = component_labels(near_fingerprints(classes.select(F.col("print").alias("id"), "print"), max_bits))
    members = labels.unionByName(labels.select(F.col("component").alias("node"), "component").distinct())
    # The smallest of each group comes from a grouped minimum, as a group can hold a large part of all fingerprints.
    # All these tables grow with the corpus, so they are joined by sorting: a broadcast would pass them through the driver.
    firsts = members.join(classes.hint("merge"), F.col("node") == F.col("print")).groupBy("component").agg(F.min(F.struct("id", "print")).alias("_first"))
    linked = members.join(firsts.hint("merge"), "component").select("node", "_first")
    groups = classes.join(linked.hint("merge"), F.col("print") == F.col("node"), "left").select(
        F.col("print").alias("fingerprint"), F.coalesce("_first", F.struct("id", "print")).alias("_first")
    )
    known = F.col("doc_id").isNotNull()
    return prints.join(groups.hint("merge"), "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(known, F.col("_first.id")).alias("component_id"),
        (known & (F.col("_first") == F.struct(F.col("doc_id").alias("id"), F.col("fingerprint").alias("print")))).alias("first"),
    )


def near_duplicate_groups(
    documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document with its group.

    Documents are in a group if links between fingerprints that differ in at
    most ``max_bits`` bits join them; ``component_id`` is the smallest
    ``doc_id`` of the group. Equal fingerprints are compared once, whatever
    their number. Texts without words all have the fingerprint 0. Repeated rows
    are returned as often as they come; rows with a null id only group among
    themselves and have a null component.
    """
    return _grouped(documents, shingle, max_bits).drop("first")


def without_near_duplicates(documents: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, that with the smallest ``doc_id``.

    Of repeated rows with that id, one stays. Different texts under one id are
    different documents. Documents with a null id stay.
    """
    # Other columns get plain names, so that none can clash with those added here.
    names = [name if name in ("doc_id", "text") else f"c{i}" for i, name in enumerate(documents.columns)]
    return _first_of_each_group(documents.toDF(*names), shingle, max_bits).toDF(*documents.columns)


def _first_of_each_group(documents: DataFrame, shingle: int, max_bits: int) -> DataFrame:
    rows = _grouped(documents.select("doc_id", "text"), shingle, max_bits).where("doc_id is not null")
    ids = rows.groupBy("doc_id").agg(F.count("*").alias("n"), F.max("first").alias("first"))
    # Ids that don't stay as they are: of those with a first row, some rows stay.
    changed = checkpoint(ids.where("n > 1 or not first").select("doc_id", "first"))
    kept = documents.join(changed.select("doc_id").hint("merge"), "doc_id", "left_anti").select(documents.columns)
    repeated = changed.where("first").select("doc_id")
    if repeated.isEmpty():
        return kept
    # Texts of repeated ids are read again to tell their rows apart.
    again = documents.join(repeated.hint("merge"), "doc_id", "left_semi").withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")), 256))
    prints = fingerprints(again, "_digest", shingle=shingle).distinct().withColumnRenamed("fingerprint", "_print")
    firsts = rows.where("first").select("doc_id", F.col("fingerprint").alias("_print")).distinct()
    place = F.row_number().over(Window.partitionBy("doc_id", "_print").orderBy("_digest"))
    one = again.join(prints.hint("merge"), "_digest").join(firsts.hint("merge"), ["doc_id", "_print"], "left_semi").withColumn("_place", place).where("_place = 1")
    return kept.unionByName(one.select(documents.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document under ``folder``."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(documents).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
