"""Find and remove benchmark passages in training text with an FM-index per shard.

A worker turns each shard of documents into word codes and builds an FM-index
over them: the Burrows-Wheeler transform of the codes in a wavelet matrix, and
a sample of suffix positions. All benchmark phrases are searched backwards at
once. Walking from a match to the next sampled position locates it, and
overlapping matches merge into spans to remove.

Only words of the benchmark can be part of a match, so the index leaves out
every run of them that is shorter than the shortest phrase. For the usual long
phrases that is nearly all text, and the index stays far smaller than its shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agora.llm.textbytes import LOWER, slices, small_batches
from agora.session import checkpoint

WINDOW_WORDS = 10
#: Benchmark text searched for in one pass over the documents. Cutting it into phrases takes 40 times that in memory.
BLOCK_BYTES = 16 << 20
SAMPLE_EVERY = 8

#: Bytes that belong to words: 0-9, a-z (after lower-casing) and everything beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, n: int) -> np.ndarray:
    """``base ** (0, 1, ..., n - 1)`` modulo 2**64, kept between calls."""
    if len(_powers.get(name, ())) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def find_words(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word of lower-cased ``data``, and a hash of its bytes.

    ``at`` holds the texts' offsets; no word reaches over one.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IS_WORD[data]
    opens, closes = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
    opens[cuts] = inside[1:-1][cuts]
    closes[cuts - 1] = inside[1:-1][cuts - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power("up", _BASE, len(data) or 1)[: len(data)], out=sums[1:])
    down = _power("down", pow(_BASE, -1, 1 << 64), len(data) or 1)
    return starts, ends, (sums[ends] - sums[starts]) * down[starts]


@dataclass(frozen=True)
class Phrases:
    """The distinct windows of a block of benchmark items, ready to be searched.

    A window is a place in the items' words, so a word is stored once and not in
    each window that it is part of.
    """

    hashes: np.ndarray  # of the known words, ascending; a word's code is its place here, from 1
    words: list[bytes]
    twins: dict[bytes, int]  # codes of words that share their hash with another one before them
    codes: np.ndarray  # of all items' words, one item after another
    starts: np.ndarray  # first place in ``codes`` of each phrase
    lengths: np.ndarray
    names: list[str]
    named: np.ndarray  # numbers of the items that have each phrase, phrase by phrase
    edges: np.ndarray  # where each phrase begins in ``named``

    def matrix(self, chosen: np.ndarray, width: int) -> np.ndarray:
        """A row of codes for each of the ``chosen`` phrases, right-aligned, 0 before shorter ones."""
        place = np.arange(width) - (width - self.lengths[chosen, None])
        return np.where(place < 0, 0, self.codes[self.starts[chosen, None] + np.maximum(place, 0)])

    def within(self, present: np.ndarray) -> np.ndarray:
        """The phrases all of whose words are ``present``, a flag for each code."""
        absent = np.append(0, np.cumsum(~present[self.codes], dtype=np.int32))
        return np.flatnonzero(absent[self.starts + self.lengths] == absent[self.starts])

    def items_of(self, phrases: Iterable[int]) -> set[str]:
        """Ids of the items that have any of the phrases."""
        return {self.names[i] for phrase in phrases for i in self.named[self.edges[phrase] : self.edges[phrase + 1]].tolist()}


def phrases_of(items: Iterable[tuple], window: int = WINDOW_WORDS) -> Phrases:
    """Cut ``(item_id, text)`` rows into phrases of ``window`` words.

    An item with fewer words is one phrase; one without words gives none.
    """
    numbers: dict[bytes, int] = {}
    keys, texts = [], [np.zeros(0, np.int32)]
    for key, text in items:
        data = LOWER[np.frombuffer((text or "").encode(), np.uint8)]
        starts, ends, _ = find_words(data, np.array([0, len(data)]))
        raw = data.tobytes()
        found = (numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(starts.tolist(), ends.tolist()))
        texts.append(np.fromiter(found, np.int32, len(starts)))
        keys.append(key)
    words = list(numbers)
    hashes = find_words(np.frombuffer(b"".join(words), np.uint8), np.cumsum([0, *map(len, words)]))[2]
    order = np.argsort(hashes, kind="stable")
    again = np.append(False, np.diff(hashes[order]) == 0)[: len(words)]
    order = np.concatenate([order[~again], order[again]])
    code = np.zeros(len(words), np.int32)
    code[order] = np.arange(1, len(words) + 1)
    words, alone = [words[i] for i in order], len(words) - int(again.sum())
    known, codes = hashes[order[:alone]], code[np.concatenate(texts)]

    sizes = np.array([len(text) for text in texts[1:]], np.int64)
    count = np.where(sizes > 0, np.maximum(1, sizes - window + 1), 0)
    owner = np.repeat(np.arange(len(sizes)), count)
    starts = np.arange(len(owner)) + np.repeat((np.cumsum(sizes) - sizes) - (np.cumsum(count) - count), count)
    lengths = np.minimum(sizes, window)[owner]

    def following(i: int) -> np.ndarray:
        """The code at place ``i`` of each window, 0 behind shorter ones."""
        return np.where(i < lengths, codes[np.minimum(starts + i, len(codes) - 1)], 0) if len(codes) else codes

    mixed = np.zeros(len(owner), np.uint64)
    for i in range(window):
        mixed = (mixed + following(i).astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)
        mixed ^= mixed >> np.uint64(32)
    # Equal windows lie together now; their words tell where the next phrase begins.
    order = np.argsort(mixed, kind="stable")
    fresh = np.append(True, np.zeros(max(0, len(order) - 1), bool))[: len(order)]
    for i in range(window):
        column = following(i)[order]
        fresh[1:] |= column[1:] != column[:-1]
    first = order[fresh]
    phrase = np.cumsum(fresh) - 1
    has_name = np.array([key is not None for key in keys], bool)[owner[order]]
    pairs = np.unique(phrase[has_name] * len(keys) + owner[order][has_name])
    edges = np.searchsorted(pairs, np.arange(len(first) + 1) * len(keys))
    return Phrases(
        known, words, {word: i + 1 for i, word in enumerate(words) if i >= alone}, codes,
        starts[first].astype(np.int32), lengths[first].astype(np.int32),
        [str(key) for key in keys], (pairs % max(1, len(keys))).astype(np.int32), edges.astype(np.int32),
    )


class FMIndex:
    """Search index over a sequence of codes, in which 0 separates segments."""

    def __init__(self, codes: np.ndarray, sample_every: int = SAMPLE_EVERY):
        n, walls = len(codes), codes == 0
        # Every separator sorts as a letter of its own, so suffixes differ at the latest where their segments end.
        rank = np.where(walls, np.cumsum(walls) - 1, walls.sum() + codes)
        width = 1
        while True:
            keys = np.stack([rank, np.append(rank[width:], np.full(min(width, n), -1))])
            order = np.lexsort(keys[::-1])
            changes = np.any(np.diff(keys[:, order], axis=1) != 0, axis=0)
            rank[order] = np.concatenate([[0], np.cumsum(changes)])
            width *= 2
            if changes.all():
                break
        last = codes[order - 1]  # of the text's first suffix, the final separator
        self.before = np.concatenate([[0], np.cumsum(np.bincount(codes))])
        self.levels = []
        self.bits = max(1, int(codes.max()).bit_length())
        for bit in reversed(range(self.bits)):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((np.concatenate([[0], np.cumsum(ones)]), len(last) - int(ones.sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.last = codes[order - 1]
        # Segment starts are always sampled, so that no walk has to cross a separator.
        keep = (order % sample_every == 0) | (self.last == 0)
        self.sampled, self.positions = np.concatenate([[0], np.cumsum(keep)]), order[keep]
        self.keep = keep

    def rank(self, code: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``code`` stands in the transform before ``row``."""
        low, high = np.zeros_like(row), row
        for bit, (ones, zeros) in zip(reversed(range(self.bits)), self.levels):
            right = (code >> bit & 1).astype(bool)
            low = np.where(right, zeros + ones[low], low - ones[low])
            high = np.where(right, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of the suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        top = len(self.before) - 1
        for code in phrases.T[::-1]:
            more = code > 0
            known = np.where(code < top, code, 0)
            start = self.before[known]
            low = np.where(more, start + self.rank(known, low), low)
            high = np.where(more, np.where(code < top, start + self.rank(known, high), low), high)
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows, each walked back to its nearest sample."""
        steps, out = np.zeros(len(rows), np.int64), np.full(len(rows), -1)
        todo = np.arange(len(rows))
        while len(todo):
            done = self.keep[rows[todo]]
            hit = todo[done]
            out[hit] = self.positions[self.sampled[rows[hit]]] + steps[hit]
            todo = todo[~done]
            code = self.last[rows[todo]]
            rows[todo] = self.before[code] + self.rank(code, rows[todo])
            steps[todo] += 1
        return out


def find_phrases(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, owner: np.ndarray, phrases: Phrases
) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of phrases among a shard's words: first word and phrase number.

    ``owner`` is the document of each word; a phrase never reaches over two.
    """
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(hashes):
        return none
    place = np.minimum(np.searchsorted(phrases.hashes, hashes), len(phrases.hashes) - 1)
    code = np.where(phrases.hashes[place] == hashes, place + 1, 0)
    while True:
        breaks = np.flatnonzero(np.diff(code > 0) | (np.diff(owner) != 0)) + 1
        edges = np.concatenate([[0], breaks, [len(code)]])
        runs = (code[edges[:-1]] > 0) & (np.diff(edges) >= phrases.lengths.min())
        first, size = edges[:-1][runs], np.diff(edges)[runs]
        if not len(first):
            return none
        # Words of each kept run, and one place for the separator behind it.
        word = np.repeat(first - np.concatenate([[0], np.cumsum(size + 1)[:-1]]), size + 1) + np.arange((size + 1).sum())
        wall = np.zeros(len(word), bool)
        wall[np.cumsum(size + 1) - 1] = True
        kept = word[~wall]
        text = data.tobytes() if len(kept) else b""
        wrong = [i for i in kept.tolist() if text[starts[i] : ends[i]] != phrases.words[code[i] - 1]]
        if not wrong:
            break
        code[wrong] = [phrases.twins.get(text[starts[i] : ends[i]], 0) for i in wrong]  # other words with the same hash
    text_codes = np.where(wall, 0, code[np.minimum(word, len(code) - 1)])
    # A phrase with a word that the shard lacks needs no search.
    present = np.bincount(text_codes, minlength=len(phrases.words) + 1) > 0
    asked = phrases.within(present)
    index = FMIndex(text_codes)
    low, high = index.search(phrases.matrix(asked, int(phrases.lengths.max())))
    count = high - low
    number = np.repeat(asked, count)
    rows = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    return word[index.locate(rows)], number


SPAN = T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_ARROW_SPAN = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch], text: str, phrases: Phrases) -> Iterator[pa.RecordBatch]:
    """Add word counts, merged spans of hit words and item ids; spans and ids found before are kept."""
    for rows, data, at in slices(batches, text):
        data = LOWER[data]
        starts, ends, hashes = find_words(data, at)
        edge = np.searchsorted(starts, at)
        owner = np.repeat(np.arange(rows.num_rows), np.diff(edge))
        first, number = find_phrases(data, starts, ends, hashes, owner, phrases)
        hits: dict[int, tuple[list, set]] = {}
        for doc, word, phrase in sorted(zip(owner[first].tolist(), (first - edge[owner[first]]).tolist(), number.tolist())):
            spans, matched = hits.setdefault(doc, ([], set()))
            spans.append((word, word + int(phrases.lengths[phrase])))
            matched.add(phrase)
        old_spans, old_items = rows.column("_spans"), rows.column("_items")
        merged, named = [], []
        for i in range(rows.num_rows):
            spans, matched = hits.get(i, ([], set()))
            spans = sorted(spans + [(s["start"], s["end"]) for s in old_spans[i].as_py() or []])
            joined: list[list[int]] = []
            for a, b in spans:
                if joined and a <= joined[-1][1]:
                    joined[-1][1] = max(joined[-1][1], b)
                else:
                    joined.append([a, b])
            merged.append([{"start": a, "end": b} for a, b in joined])
            named.append(sorted(phrases.items_of(matched).union(old_items[i].as_py() or [])))
        new = {
            "_words": pa.array(np.diff(edge), pa.int64()),
            "_spans": pa.array(merged, _ARROW_SPAN),
            "_items": pa.array(named, pa.list_(pa.string())),
        }
        yield pa.RecordBatch.from_arrays(
            [new.get(name, rows.column(i)) for i, name in enumerate(rows.schema.names)], rows.schema.names
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``_words``, ``_spans`` and ``_items`` to every document, in place of columns named so.

    ``_words`` counts its words, ``_spans`` are the merged ranges of words inside
    benchmark phrases and ``_items`` the sorted ids of the items they come from.
    Words are runs of digits, letters and characters beyond ASCII, with A-Z
    lower-cased. Null and empty texts have no words. Items with a null or
    wordless text match nothing; those with a null id match, but are not named.

    The benchmark (columns ``item_id`` and ``text``) is searched for in blocks
    of about ``block_bytes``, one pass over the documents each, so workers hold
    one block however large the benchmark is.
    """
    items = benchmark.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // block_bytes
    found = documents.drop("_words", "_spans", "_items").withColumns(
        {"_words": F.lit(0).cast("bigint"), "_spans": F.lit(None).cast(SPAN), "_items": F.lit(None).cast("array<string>")}
    )
    schema = found.schema
    for block in range(blocks):
        part = items if blocks == 1 else items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        phrases = documents.sparkSession.sparkContext.broadcast(phrases_of(part.toLocalIterator(), window))
        found = found.transform(small_batches).mapInArrow(lambda batches, p=phrases: _scan(batches, text, p.value), T.StructType(
            [T.StructField(f.name, f.dataType) for f in schema]
        ))
        if block + 1 < blocks:
            found = checkpoint(found)
    return found


def _cut(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = batch.schema.get_field_index(text)
        texts, spans = batch.column(column).to_pylist(), batch.column("_spans").to_pylist()
        for i, found in enumerate(spans):
            if not found:
                continue
            raw = texts[i].encode()
            starts, ends, _ = find_words(LOWER[np.frombuffer(raw, np.uint8)], np.array([0, len(raw)]))
            parts, done = [], 0
            for span in found:
                parts.append(raw[done : starts[span["start"]]])
                done = ends[span["end"] - 1]
            texts[i] = b"".join([*parts, raw[done:]]).decode()
        names = [n for n in batch.schema.names if n not in ("_words", "_spans", "_items")]
        yield pa.RecordBatch.from_arrays(
            [pa.array(texts, pa.string()) if n == text else batch.column(n) for n in names], names
        )


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the benchmark's phrases from the documents' texts.

    Each merged span goes from its first word to its last; what stands around
    it stays, as do all documents and their other columns.
    """
    names = [f"c{i}" for i in range(len(documents.columns))]
    plain = documents.toDF(*names)  # so that no column can clash with those added here
    column = names[documents.columns.index(text)]
    found = find_contamination(plain, benchmark, column, window)
    return found.transform(small_batches).mapInArrow(lambda batches: _cut(batches, column), plain.schema).toDF(*documents.columns)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how much of it is benchmark text and from which items.

    Reads ``documents`` and ``benchmark`` under ``folder``.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_contamination(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.aggregate("_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        F.col("_words").alias("n_words"),
        hit.alias("n_hit"),
        F.size("_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
