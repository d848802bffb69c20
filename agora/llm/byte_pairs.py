"""Byte-level BPE encoding and decoding of whole texts.

A text is split into words, and each distinct word is encoded once and
remembered: its bytes are merged pair by pair, always the adjacent pair of
lowest rank first, until none has a rank. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.textbytes import small_batches
from agora.llm.vocabulary import default_vocabulary, read_ranks

_WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words remembered by a worker before it starts anew; only memory and speed depend on it.
REMEMBERED_WORDS = 200_000
SLICE_ROWS = 256
LONG_WORD = 300
NO_RANK = 1 << 62


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Ids of a word after all ranked merges, the leftmost first among equal ranks."""
    if word in ranks:
        return (ranks[word],)
    if len(word) > LONG_WORD:
        return _merge_long(word, ranks)
    parts = [word[i : i + 1] for i in range(len(word))]
    pairs = [ranks.get(word[i : i + 2], NO_RANK) for i in range(len(word) - 1)]
    while pairs and (lowest := min(pairs)) != NO_RANK:
        i = pairs.index(lowest)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], NO_RANK)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], NO_RANK)
    return tuple(ranks[part] for part in parts)


def _merge_long(word: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same merges from a heap, whose time hardly grows faster than the word."""
    # parts[i] starts at byte i and ends where the next part starts; merged ones are None.
    parts: list[bytes | None] = [word[i : i + 1] for i in range(len(word))]
    after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
    queue = [(ranks[pair], i, pair) for i in range(len(word) - 1) if (pair := word[i : i + 2]) in ranks]
    heapify(queue)
    while queue:
        _, left, pair = heappop(queue)
        right = after[left]
        if parts[left] is None or right == len(word) or parts[left] + parts[right] != pair:
            continue  # one of the two has since been merged
        parts[left], parts[right] = pair, None
        after[left] = end = after[right]
        if end < len(word):
            before[end] = left
            if (longer := pair + parts[end]) in ranks:
                heappush(queue, (ranks[longer], left, longer))
        if (start := before[left]) >= 0 and (longer := parts[start] + pair) in ranks:
            heappush(queue, (ranks[longer], start, longer))
    return tuple(ranks[part] for part in parts if part is not None)


class WordIds(dict):
    """The ids of each word, found when it is first asked for."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __missing__(self, word: str) -> tuple[int, ...]:
        ids = self[word] = merge_pairs(word.encode(), self.ranks)
        return ids

    def encode(self, text: str) -> np.ndarray:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return np.fromiter(chain.from_iterable(map(self.__getitem__, _WORDS.findall(text))), np.int32)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(rows) if rows else np.zeros(0, np.int32))


def encode_texts(documents: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of each text as ``array<int>``; null and empty texts have none.

    ``vocabulary`` is a file of byte-level BPE ranks that the session's machine
    can read. Special tokens are encoded like any other text.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))
    documents = documents.drop(ids)  # a column of that name is replaced
    schema = documents.withColumn(ids, F.lit(None).cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(ranks.value)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS)
                found = [words.encode(value.as_py() or "") for value in rows.column(rows.schema.get_field_index(text))]
                yield pa.RecordBatch.from_arrays([*rows.columns, _lists(found)], schema.names)

    return documents.transform(small_batches).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, vocabulary: str, ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of each row stand for; a null or empty list gives none.

    The result is binary, as any cut through a list of ids can split a character.
    An id outside the vocabulary is an error.
    """
    ranks = read_ranks(vocabulary)
    pieces = np.full(max(ranks.values()) + 1, None, object)
    for piece, rank in ranks.items():
        pieces[rank] = piece
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)
    encoded = encoded.drop(decoded)  # a column of that name is replaced
    schema = encoded.withColumn(decoded, F.lit(None).cast("binary")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                rows = batch.slice(first, SLICE_ROWS)
                lists = rows.column(rows.schema.get_field_index(ids))
                found = [b"".join(known[x.values.to_numpy()]) if x.is_valid else b"" for x in lists]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found, pa.binary())], schema.names)

    return encoded.transform(small_batches).mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Number and digest of every document's ids, and the digest of the text they decode to."""
    vocabulary = vocabulary or default_vocabulary()
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, vocabulary).select("doc_id", "ids")
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
