"""Line up the tokens that two tokenizers make of the same texts.

Both token sequences are cut wherever a token of each ends at the same byte. The
pieces between such cuts are groups: the shortest stretches that both tokenizers
cover with whole tokens.

A long text is aligned in parts, by tasks that each see a range of its bytes only.
A part can't know what happens to the words at its edges. It therefore keeps these
as they are, as an open prefix and an open suffix, and between them the groups that
are closed for good. Two neighbouring parts compose into one: what was open between
them closes. Composing is associative, so parts meet pair by pair or many at a time
in a tree, and no task ever needs more than its own branch.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.textbytes import slices, small_batches
from agora.session import checkpoint, fresh_dir

#: Longer texts are aligned in parts of this many bytes.
PART_BYTES = 1 << 18
#: Parts composed by one task at a time.
BRANCHES = 16
#: Words remembered by a worker before it starts anew; only memory and speed depend on it.
REMEMBERED_WORDS = 250_000
#: Most token pairs whose counts are sent to every executor; more are joined by a shuffle.
BROADCAST_PAIRS = 3_000_000

LISTS = ("a_ids", "b_ids", "a_sizes", "b_sizes")


def word_starts(data: np.ndarray) -> np.ndarray:
    """Places of the spaces at which both tokenizers surely start a new token.

    These follow a character that isn't white space and have another byte after
    them. Neither tokenizer has tokens with a space behind another character.
    Only characters that the bytes before a space clearly show count as such.
    """
    at = np.flatnonzero(data[:-1] == 32)
    at = at[at > 2]
    last, second, third = data[at - 1], data[at - 2], data[at - 3]
    two = (last >= 0x80) & (second >= 0xC3) & (second < 0xE0)
    three = (last >= 0x80) & (second >= 0x80) & (second < 0xC0) & (third >= 0xE4) & (third < 0xEF)
    return at[((last > 32) & (last < 127)) | two | three]


def _byte_level() -> dict[str, int]:
    """The character that stands for each byte in vocabularies of byte-level tokenizers."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [byte for byte in range(256) if byte not in shown]
    return {chr(byte): byte for byte in shown} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


@dataclass
class Groups:
    """Aligned tokens: ids of both tokenizers, and how many of each every group holds."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[Groups]) -> Groups:
        parts = list(parts)
        empty = np.zeros(0, np.int32)
        return cls(*(np.concatenate([empty, *(getattr(p, name) for p in parts)]) for name in LISTS))


@dataclass
class Lists:
    """Rows of numbers of any length, one after another."""

    values: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0, np.int32)])
    lengths: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0, np.int64)])

    def add(self, values: np.ndarray, lengths: np.ndarray) -> None:
        self.values.append(values.astype(np.int32))
        self.lengths.append(lengths)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of ``rows`` together, and the length of each."""
        if len(self.values) > 1:
            self.values, self.lengths = [np.concatenate(self.values)], [np.concatenate(self.lengths)]
        lengths = self.lengths[0][rows]
        first = (np.cumsum(self.lengths[0]) - self.lengths[0])[rows]
        shift = np.repeat(first - (np.cumsum(lengths) - lengths), lengths)
        return self.values[0][np.arange(len(shift)) + shift], lengths


class Aligner:
    """Both tokenizers with the words they have met so far.

    ``a`` is the JSON of a byte-level BPE tokenizer, ``b`` a sentence-piece model
    that puts a space before each text and falls back to bytes.
    """

    def __init__(self, a: str, b: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already keeps every core busy
        self.a = Tokenizer.from_str(a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=b)
        byte = _byte_level()
        entries = sorted((number, entry) for entry, number in self.a.get_vocab(with_added_tokens=True).items())
        known = {number: bytes(byte[c] for c in entry) for number, entry in entries}
        self.a_bytes = pa.array([known.get(i, b"") for i in range(entries[-1][0] + 1)], pa.large_binary())
        self.b_bytes = pa.array([self._piece(i) for i in range(self.b.vocab_size())], pa.large_binary())
        self.forget()

    def _piece(self, number: int) -> bytes:
        piece = self.b.id_to_piece(number)
        if self.b.is_byte(number):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    @cached_property
    def a_lengths(self) -> np.ndarray:
        return _lengths(self.a_bytes)

    @cached_property
    def b_lengths(self) -> np.ndarray:
        return _lengths(self.b_bytes)

    def forget(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.lists = {name: Lists() for name in LISTS}
        self.same = np.zeros(0, bool)

    def _learn(self, words: list[bytes]) -> None:
        """Align words that weren't met before. Each starts with a space."""
        texts = [word.decode() for word in words]
        a = [found.ids for found in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        b = self.b.encode([text[1:] for text in texts], num_threads=1)
        same = np.array([
            b"".join(self.a_table[i] for i in x) == word == b"".join(self.b_table[i] for i in y) for word, x, y in zip(words, a, b)
        ], bool)
        # Words that a tokenizer changes have no tokens.
        a, b = ([ids if ok else [] for ids, ok in zip(lists, same)] for lists in (a, b))
        ids = [np.fromiter((i for row in lists for i in row), np.int32) for lists in (a, b)]
        ends = [np.cumsum(self.a_lengths[ids[0]]), np.cumsum(self.b_lengths[ids[1]])]
        cuts = np.intersect1d(*ends, assume_unique=True)
        word_ends = np.cumsum([len(word) if ok else 0 for word, ok in zip(words, same)])
        groups = np.diff(np.searchsorted(cuts, word_ends, "right"), prepend=0)
        for name, lists, flat in (("a_ids", a, ids[0]), ("b_ids", b, ids[1])):
            self.lists[name].add(flat, np.fromiter(map(len, lists), np.int64, len(lists)))
        for name, end in (("a_sizes", ends[0]), ("b_sizes", ends[1])):
            self.lists[name].add(np.diff(np.searchsorted(end, cuts, "right"), prepend=0), groups)
        self.same = np.append(self.same, same)
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))

    @cached_property
    def a_table(self) -> list[bytes]:
        return self.a_bytes.to_pylist()

    @cached_property
    def b_table(self) -> list[bytes]:
        return self.b_bytes.to_pylist()

    def align(self, data: np.ndarray, at: np.ndarray) -> tuple[Groups, dict[str, np.ndarray]]:
        """Groups of several texts, and the length of each text's lists.

        Every text that isn't empty starts with a space, at its offset in ``at``.
        A text that a tokenizer changes has no tokens.
        """
        if len(self.numbers) > REMEMBERED_WORDS:
            self.forget()
        cuts = word_starts(data)
        # A text's closing space stays with the word before it.
        cuts = np.union1d(cuts[~np.isin(cuts + 1, at)], at)
        words = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]
        ).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [word for word in distinct if word not in self.numbers]:
            self._learn(new)
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        firsts = np.searchsorted(cuts, at)
        changed = np.diff(np.append(0, np.cumsum(~self.same[numbers]))[firsts]) > 0
        if changed.any():
            kept = ~np.repeat(changed, np.diff(firsts))
            numbers, firsts = numbers[kept], np.append(0, np.cumsum(kept))[firsts]
        found, lengths = {}, {}
        for name, lists in self.lists.items():
            found[name], each = lists.take(numbers)
            lengths[name] = np.diff(np.append(0, np.cumsum(each))[firsts])
        return Groups(**found), lengths

    def close(self, text: bytes) -> tuple[Groups, bool]:
        """Groups of one stretch of text that starts with a space, and whether they give its bytes back."""
        groups, _ = self.align(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        return groups, bool(len(groups.a_ids)) or not text


def _lengths(values: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(values.buffers()[1], np.int64)[: len(values) + 1])


@lru_cache(1)
def aligner(a: str, b: bytes) -> Aligner:
    """One aligner for all tasks that a worker process runs."""
    return Aligner(a, b)


@dataclass
class Fragment:
    """A range of a text's bytes: open prefix, closed groups, open suffix.

    A range without a sure start of a word is all prefix, and not ``cut``.
    ``same`` turns false once a tokenizer has changed a closed word.
    """

    prefix: bytes
    cut: bool = False
    groups: Groups = field(default_factory=lambda: Groups.joined([]))
    suffix: bytes = b""
    same: bool = True

    @classmethod
    def of(cls, part: bytes, words: Aligner) -> Fragment:
        starts = word_starts(np.frombuffer(part, np.uint8))
        if not len(starts):
            return cls(part)
        groups, same = words.close(part[starts[0] : starts[-1]])
        return cls(part[: starts[0]], True, groups, part[starts[-1] :], same)

    def compose(self, right: Fragment, words: Aligner) -> Fragment:
        """The fragment of both ranges together, ``right`` following this one."""
        if not self.cut:
            return Fragment(self.prefix + right.prefix, right.cut, right.groups, right.suffix, right.same)
        if not right.cut:
            return Fragment(self.prefix, True, self.groups, self.suffix + right.prefix, self.same)
        between, same = words.close(self.suffix + right.prefix)
        groups = Groups.joined([self.groups, between, right.groups])
        return Fragment(self.prefix, True, groups, right.suffix, self.same and same and right.same)

    def finish(self, words: Aligner) -> Groups:
        """Groups of the whole text, once this fragment covers it."""
        (first, one), (last, two) = words.close(self.prefix), words.close(self.suffix)
        return Groups.joined([first, self.groups, last] if self.same and one and two else [])


_FRAGMENT = "prefix binary, cut boolean, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>, suffix binary, same boolean"


def _list(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)).astype(np.int32), values.astype(np.int32, copy=False))


def _group_columns(groups: Groups) -> list[pa.ListArray]:
    return [_list(values, np.array([len(values)])) for values in (getattr(groups, name) for name in LISTS)]


def _stored(fragment: Fragment) -> list[pa.Array]:
    return [
        pa.array([fragment.prefix], pa.binary()), pa.array([fragment.cut]), *_group_columns(fragment.groups),
        pa.array([fragment.suffix], pa.binary()), pa.array([fragment.same]),
    ]


def _fragments(rows: pa.RecordBatch | pa.Table) -> Iterator[Fragment]:
    for i in range(rows.num_rows):
        groups = Groups(*(rows.column(name)[i].values.to_numpy() for name in LISTS))
        prefix, cut, suffix, same = (rows.column(name)[i].as_py() for name in ("prefix", "cut", "suffix", "same"))
        yield Fragment(prefix, cut, groups, suffix, same)


def _align_in_parts(texts: DataFrame, kind: str, longest: int, part: int, load) -> DataFrame:
    """``key`` and the lists of long texts, each aligned by many tasks. ``longest`` is in bytes."""
    # Stored first, so that a lost executor doesn't number the rows anew.
    numbered = checkpoint(texts.select("key", F.concat(F.lit(" "), "text").cast("binary").alias("bytes"), F.monotonically_increasing_id().alias("row")))
    parts = numbered.select("row", "key", "bytes", F.explode(F.sequence(F.lit(0), F.floor((F.octet_length("bytes") - 1) / part))).alias("at"))
    parts = parts.select("row", "key", "at", F.substring("bytes", (F.col("at") * part + 1).cast("int"), F.lit(part)).alias("part"))
    schema = f"row bigint, key {kind}, at bigint, {_FRAGMENT}"
    names = ["row", "key", "at", *(column.split()[0] for column in _FRAGMENT.split(", "))]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = Fragment.of(batch.column(3)[i].as_py(), load())
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns[:3], *_stored(found)], names)

    def compose(branch: pa.Table) -> pa.Table:
        branch, words = branch.sort_by("at"), load()
        whole, *others = _fragments(branch)
        for fragment in others:
            whole = whole.compose(fragment, words)
        return pa.Table.from_arrays([*(column.combine_chunks() for column in branch.slice(0, 1).columns[:3]), *_stored(whole)], names)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, fragment in enumerate(_fragments(batch)):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(i, 1), *_group_columns(fragment.finish(load()))], ["key", *LISTS])

    fragments, width = parts.repartition("row", "at").transform(small_batches).mapInArrow(cut, schema), 1
    while width * part <= longest:
        width *= BRANCHES
        fragments = fragments.groupBy("row", F.floor(F.col("at") / width)).applyInArrow(compose, schema)
    return fragments.mapInArrow(finish, f"key {kind}, " + ", ".join(f"{name} array<int>" for name in LISTS))


def align_tokens(
    documents: DataFrame, a: str, b: str, key: str = "doc_id", text: str = "text", part_bytes: int = PART_BYTES
) -> DataFrame:
    """Tokens of every text by two tokenizers, cut into the groups on which both agree.

    ``a`` names the JSON file of a byte-level BPE tokenizer and ``b`` a
    sentence-piece model. Both encode the text behind a space, without special
    tokens. The result has a row for each document: its ``key``, all ids in
    ``a_ids`` and ``b_ids``, and in ``a_sizes`` and ``b_sizes`` how many of them
    each group takes. Null and empty texts, and texts that a tokenizer changes,
    have no tokens. Repeated rows are returned as often as they come.
    """
    with open(a, encoding="utf-8") as first, open(b, "rb") as second:
        files = documents.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def load() -> Aligner:
        return aligner(*files.value)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in slices(batches, "text"):
            full = np.diff(at) > 0
            spaced = np.insert(data, at[:-1][full], 32)
            groups, lengths = load().align(spaced, at + np.append(0, np.cumsum(full)))
            lists = [_list(getattr(groups, name), lengths[name]) for name in LISTS]
            yield pa.RecordBatch.from_arrays([rows.column(0), *lists], ["key", *LISTS])

    kind = documents.schema[key].dataType.simpleString()
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    longest = texts.agg(F.max(size)).first()[0] or 0
    schema = f"key {kind}, " + ", ".join(f"{name} array<int>" for name in LISTS)
    found = texts.where(size <= part_bytes).transform(small_batches).mapInArrow(align, schema)
    if longest > part_bytes:
        found = found.unionByName(_align_in_parts(texts.where(size > part_bytes), kind, longest, part_bytes, load))
    return found.withColumnRenamed("key", key)


def linked_tokens(aligned: DataFrame, a: str, b: str, key: str = "doc_id") -> DataFrame:
    """For rows of ``align_tokens``: how often tokens of both sides overlap, and a digest of the groups.

    ``links`` holds ``pair, times`` for each pair of ids whose tokens overlap in
    the text. A pair is the number ``a_id * vocabulary of b + b_id``.
    """
    with open(a, encoding="utf-8") as first, open(b, "rb") as second:
        files = aligned.sparkSession.sparkContext.broadcast((first.read(), second.read()))
    kind = aligned.schema[key].dataType.simpleString()

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = aligner(*files.value)
        printed = _printed(max(len(words.a_bytes), len(words.b_bytes)))
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                columns = [rows.column(rows.schema.get_field_index(name)) for name in LISTS]
                groups = Groups(*(column.flatten().to_numpy() for column in columns))
                n_a, n_b, n_groups, _ = (column.value_lengths().to_numpy() for column in columns)
                links = _links(groups, n_a, words)
                digests = [hashlib.sha256(text).hexdigest() if len(text) else "" for text in _texts(groups, n_a + n_b, printed)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), *(pa.array(n.astype(np.int64)) for n in (n_a, n_b, n_groups)), pa.array(digests), links],
                    [key, "n_a", "n_b", "n_groups", "groups_sha256", "links"],
                )

    return aligned.select(key, *LISTS).mapInArrow(
        link, f"`{key}` {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<struct<pair:bigint,times:int>>"
    )


def _links(groups: Groups, n_a: np.ndarray, words: Aligner) -> pa.ListArray:
    """Distinct pairs of overlapping tokens in each text, with their number."""
    a_ends, b_ends = np.cumsum(words.a_lengths[groups.a_ids]), np.cumsum(words.b_lengths[groups.b_ids])
    # Between two neighbouring ends of any token lies one overlap.
    b_at = np.searchsorted(b_ends, a_ends)
    inner = np.flatnonzero(~np.isin(np.arange(len(b_ends)), b_at[b_ends[b_at] == a_ends])) if len(b_ends) else b_at
    a_of, b_of = np.append(np.arange(len(a_ends)), np.searchsorted(a_ends, b_ends[inner])), np.append(b_at, inner)
    text = np.repeat(np.arange(len(n_a)), n_a)[a_of]
    pairs = groups.a_ids[a_of].astype(np.int64) * len(words.b_bytes) + groups.b_ids[b_of]
    order = np.lexsort((pairs, text))
    text, pairs = text[order], pairs[order]
    first = np.flatnonzero(np.append(True, (np.diff(text) != 0) | (np.diff(pairs) != 0))[: len(pairs)])
    times = np.diff(np.append(first, len(pairs)))
    ends = np.append(0, np.cumsum(np.bincount(text[first], minlength=len(n_a)))).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([pa.array(pairs[first]), pa.array(times.astype(np.int32))], ["pair", "times"]))


@lru_cache(1)
def _printed(size: int) -> pa.Array:
    """Every id with each of the marks that can follow it."""
    return pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(size)], pa.large_binary())


def _texts(groups: Groups, n_tokens: np.ndarray, printed: pa.Array) -> Iterator[memoryview]:
    """The groups of each text written out, like ``a1,a2|b1;a3|b2,b3``."""
    size, a_sizes, b_sizes = len(printed) // 3, groups.a_sizes, groups.b_sizes
    marked = np.empty(len(groups.a_ids) + len(groups.b_ids), np.int64)
    a_marks, b_marks = np.zeros(len(groups.a_ids), np.int64), np.zeros(len(groups.b_ids), np.int64)
    a_marks[np.cumsum(a_sizes) - 1], b_marks[np.cumsum(b_sizes) - 1] = size, 2 * size
    marked[np.arange(len(a_marks)) + np.repeat(np.cumsum(b_sizes) - b_sizes, a_sizes)] = groups.a_ids + a_marks
    marked[np.arange(len(b_marks)) + np.repeat(np.cumsum(a_sizes), b_sizes)] = groups.b_ids + b_marks
    joined = printed.take(pa.array(marked))
    _, offsets, data = joined.buffers()
    ends = np.frombuffer(offsets, np.int64)[np.append(0, np.cumsum(n_tokens))]
    whole = memoryview(data or b"")
    return (whole[start : max(start, end - 1)] for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()))


def _vocabulary_size(b: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=b).vocab_size()


def document_alignment(spark: SparkSession, folder: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """How two tokenizers divide every document, and how usual the links between their tokens are.

    A link's count is the number of links between the same two ids in all
    documents. ``n_best`` counts the links to the partner that the second
    tokenizer's id has most often.
    """
    a = a or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    b = b or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    path = fresh_dir(spark, "token-links")
    linked_tokens(align_tokens(documents, a, b), a, b).withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    links = stored.select("row", F.inline("links"))
    counts = checkpoint(links.groupBy("pair").agg(F.sum("times").alias("count")))
    # As many rows as the second vocabulary at most.
    width = _vocabulary_size(b)
    highest = counts.groupBy((F.col("pair") % width).alias("b_id")).agg(F.max("count").alias("highest"))
    known = counts.join(F.broadcast(highest), F.col("pair") % width == F.col("b_id")).select(
        "pair", "count", (F.col("count") == F.col("highest")).alias("best")
    )
    if counts.count() <= BROADCAST_PAIRS:
        known = F.broadcast(known)
    sums = links.join(known, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum")
    )
    zero = F.lit(0).cast("bigint")
    return stored.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", (F.col("n_a") + F.col("n_b") - F.col("n_groups")).alias("n_links"),
        F.coalesce("n_best", zero).alias("n_best"), F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256",
    )
