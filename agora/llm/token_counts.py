"""Token counts that follow edits without encoding whole documents again.

A text is cut into segments where white space follows a visible character. The
tokenizer splits there whatever stands around, so the counts of the segments add
up. They are the leaves of a tree of sums. An edit encodes the segments it
touches anew, with a neighbour where it reaches a border, and renews the sums
above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.textbytes import small_batches
from agora.llm.vocabulary import read_ranks

#: How a text is split into pieces before they are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SEGMENT_CHARS = 512
_BORDER = re.compile(r"(?<=\S)[ \n]")


def make_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer without special tokens."""
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class TokenTree:
    """A text in segments with their token counts and the sums over them.

    ``sums[0]`` holds the counts of the segments, and each further level the
    sums of pairs of the one below.
    """

    def __init__(self, text: str, encoding: tiktoken.Encoding):
        self.encoding, self.encoded_chars = encoding, 0
        self.segments = self._cut(text)
        self.sums = self._tree(self._count(self.segments))

    def _cut(self, text: str) -> list[str]:
        segments, start = [], 0
        while border := _BORDER.search(text, start + SEGMENT_CHARS):
            segments.append(text[start : border.start()])
            start = border.start()
        return [*segments, text[start:]]

    def _count(self, segments: list[str]) -> list[int]:
        self.encoded_chars += sum(map(len, segments))
        return [len(self.encoding.encode_ordinary(s)) for s in segments]

    @staticmethod
    def _tree(counts: list[int]) -> list[list[int]]:
        levels = [counts]
        while len(levels[-1]) > 1:
            below = levels[-1]
            levels.append([sum(below[i : i + 2]) for i in range(0, len(below), 2)])
        return levels

    @property
    def total(self) -> int:
        """Tokens of the whole text."""
        return self.sums[-1][0]

    def edit(self, at: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``at`` on by ``inserted``; both ends are held to the text."""
        first, before = 0, 0
        at = max(0, at)
        while first < len(self.segments) - 1 and before + len(self.segments[first]) <= at:
            before += len(self.segments[first])
            first += 1
        last, end = first + 1, before + len(self.segments[first])
        while last < len(self.segments) and end < at + removed:
            end += len(self.segments[last])
            last += 1
        # A border holds while the characters on both its sides stay as they are.
        if first and at <= before:
            first -= 1
            before -= len(self.segments[first])
        if last < len(self.segments) and at + removed >= end:
            last += 1
        old = "".join(self.segments[first:last])
        start = min(at - before, len(old))
        new = self._cut(old[:start] + inserted + old[start + max(0, removed) :])
        counts = self._count(new)
        self.segments[first:last] = new
        if len(new) != last - first:
            self.sums = self._tree(self.sums[0][:first] + counts + self.sums[0][last:])
            return
        self.sums[0][first:last] = counts
        low, high = first, last
        for below, level in zip(self.sums, self.sums[1:]):
            low, high = low // 2, (high + 1) // 2
            level[low:high] = [sum(below[2 * i : 2 * i + 2]) for i in range(low, high)]


def count_tokens_after_edits(documents: DataFrame, edits: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts of every document before and after its edits.

    ``documents`` has ``doc_id`` and ``text``. ``edits`` has ``doc_id``, ``step``
    (their order), ``at``, ``removed`` (both in characters of the text as it
    then is) and ``inserted``. ``vocabulary`` is a file of BPE ranks.

    Returns ``doc_id, tokens_before, tokens_after, n_chars, encoded_chars``: the
    last two are the length of the edited text and how many characters the edits
    had to encode. Null texts count as empty, edits with a null place are left
    out, and other nulls in them mean nothing removed or inserted. Edits without
    a document are ignored; repeated rows of a document are all edited alike.
    """
    ranks = read_ranks(vocabulary)
    each = edits.where("at is not null").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("step", "at", "removed", "inserted"))).alias("edits")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = make_encoding(ranks)
        for batch in batches:
            found = []
            for text, changes in zip(batch.column(1), batch.column(2)):
                tree = TokenTree(text.as_py() or "", encoding)
                before, tree.encoded_chars = tree.total, 0
                for change in changes.as_py() or []:
                    tree.edit(change["at"], change["removed"] or 0, change["inserted"] or "")
                found.append((before, tree.total, sum(map(len, tree.segments)), tree.encoded_chars))
            columns = [pa.array(c, pa.int64()) for c in zip(*found)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "tokens_before", "tokens_after", "n_chars", "encoded_chars"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").join(each, "doc_id", "left").transform(small_batches).mapInArrow(
        count, f"doc_id {kind}, tokens_before bigint, tokens_after bigint, n_chars bigint, encoded_chars bigint"
    )
