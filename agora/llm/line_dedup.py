"""Remove runs of lines that an earlier document, or an earlier place, already has.

Runs are found by winnowing. The lines from each line on that together have
``gram_words`` words are hashed, and of the hashes inside every run of
``min_words`` words the smallest is kept as a fingerprint. Equal runs keep equal
fingerprints, so each repeated run of ``min_words`` words or more is found
through at least one of them, while most hashes are never moved.

A match grows in both directions by further hashes: one for the fingerprint
together with each line up to its neighbours. A line goes if such a range, seen
from its own place, also occurs earlier. Only the first place of each hash is
compared with the others, so a passage in a third of all documents makes no
pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.llm.textbytes import small_batches

MIN_WORDS = 50
GRAM_WORDS = 25


def _digest(*parts: bytes) -> bytes:
    return hashlib.blake2b(b"".join(parts), digest_size=16).digest()


def _ends(sizes: list[int], least: int) -> list[int | None]:
    """For each first line, the end of the shortest run with ``least`` words, or None."""
    ends, end, words = [], 0, 0
    for first, size in enumerate(sizes):
        while end < len(sizes) and words < least:
            words += sizes[end]
            end += 1
        ends.append(end if words >= least else None)
        words -= size
    return ends


def _selected(hashes: list[bytes | None], gram_ends: list[int | None], run_ends: list[int | None]) -> list[int]:
    """First lines of the smallest hash in every run; of equal ones the last."""
    kept: list[int] = []
    queue: list[int] = []  # candidates in ascending order of hash; its head is the smallest
    head = nxt = 0
    for first, end in enumerate(run_ends):
        if end is None:
            break
        while nxt < len(hashes) and gram_ends[nxt] is not None and gram_ends[nxt] <= end:
            while len(queue) > head and hashes[queue[-1]] >= hashes[nxt]:
                queue.pop()
            queue.append(nxt)
            nxt += 1
        while queue[head] < first:
            head += 1
        if not kept or kept[-1] != queue[head]:
            kept.append(queue[head])
    return kept


def line_ranges(text: str, min_words: int = MIN_WORDS, gram_words: int = GRAM_WORDS) -> list[tuple[bytes, int, int]]:
    """Hash, first line and end line of each fingerprint of a text and of its extensions.

    Blank lines and white space around a line are ignored, but lines keep
    their numbers.
    """
    numbers, lines = [], []
    for number, line in enumerate(text.split("\n")):
        if line := line.strip():
            numbers.append(number)
            lines.append(line)
    sizes = [len(line.split()) for line in lines]
    run_ends = _ends(sizes, min_words)
    if not run_ends or run_ends[0] is None:
        return []
    marks = [_digest(line.encode("utf-8", "surrogatepass")) for line in lines]
    gram_ends = _ends(sizes, gram_words)
    grams = [None if end is None else _digest(*marks[first:end]) for first, end in enumerate(gram_ends)]
    chosen = _selected(grams, gram_ends, run_ends)
    found = []
    for first in chosen:
        end, mark = gram_ends[first], grams[first]
        found.append((mark, numbers[first], numbers[end - 1] + 1))
        # A line further away shares a run of min_words with another fingerprint.
        line, words = end, 0
        while line < len(lines) and words < min_words:
            mark = _digest(b">", mark, marks[line])
            found.append((mark, numbers[first], numbers[line] + 1))
            words += sizes[line]
            line += 1
        line, words, mark = first - 1, 0, grams[first]
        while line >= 0 and words < min_words:
            mark = _digest(b"<", mark, marks[line])
            found.append((mark, numbers[line], numbers[end - 1] + 1))
            words += sizes[line]
            line -= 1
    return found


def without_ranges(text: str, ranges: list[tuple[int, int]], min_words: int = MIN_WORDS) -> str:
    """Drop the lines that ``ranges`` cover, where they come to ``min_words`` words on end."""
    lines, merged = text.split("\n"), []
    for first, end in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([first, end])
    for first, end in reversed(merged):
        if sum(len(line.split()) for line in lines[first:end]) >= min_words:
            del lines[first:end]
    return "\n".join(lines)


def without_repeated_lines(
    documents: DataFrame, min_words: int = MIN_WORDS, gram_words: int = GRAM_WORDS
) -> DataFrame:
    """Remove from ``text`` every later copy of a run of lines with ``min_words`` words or more.

    The first place in order of ``doc_id`` and line keeps the run, so every
    distinct line stays somewhere. All documents stay, with an empty text where
    nothing is new. Equal texts of one ``doc_id`` count as one document and are
    treated alike; different ones are documents of their own. Null texts stay
    null, and rows without an id stay as they are.
    """
    if not 0 < gram_words <= min_words:
        raise ValueError("gram_words must be positive and at most min_words")
    names = [f"c{i}" for i in range(len(documents.columns))]
    plain = documents.toDF(*names)  # so that no column can clash with those added here
    key, text = names[documents.columns.index("doc_id")], names[documents.columns.index("text")]
    kind = plain.schema[key].dataType.simpleString()
    version = F.hash(text)  # tells different texts of one id apart

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                at, found = [], []
                for i, value in enumerate(rows.column(1)):
                    new = line_ranges(value.as_py() or "", min_words, gram_words)
                    at += [i] * len(new)
                    found += new
                marks, first, end = zip(*found) if found else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks, pa.binary()), *(rows.column(i).take(pa.array(at, pa.int64())) for i in (0, 2)),
                     pa.array(first, pa.int64()), pa.array(end, pa.int64())],
                    ["mark", "doc", "version", "first", "end"],
                )

    places = plain.where(F.col(key).isNotNull()).select(key, text, version).transform(small_batches).mapInArrow(
        ranges, f"mark binary, doc {kind}, version int, first bigint, end bigint"
    )
    place = F.struct("doc", "version", "first")
    earliest = places.groupBy("mark").agg(
        F.min(place).alias("origin"), F.max(place).alias("latest")
    ).where("origin <> latest").select("mark", "origin")
    repeated = (
        places.join(earliest, "mark")
        .where(place > F.col("origin"))
        .groupBy("doc", "version")
        .agg(F.collect_set(F.struct("first", "end")).alias("ranges"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column = names.index(text)
        for batch in batches:
            texts, found = batch.column(column).to_pylist(), batch.column(len(names)).to_pylist()
            new = [
                without_ranges(t, [(r["first"], r["end"]) for r in ranges], min_words) if t and ranges else t
                for t, ranges in zip(texts, found)
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(new, pa.string()) if i == column else batch.column(i) for i in range(len(names))], names
            )

    joined = plain.join(repeated, (plain[key] == repeated.doc) & (version == repeated.version), "left").select(*names, "ranges")
    return joined.transform(small_batches).mapInArrow(cut, plain.schema).toDF(*documents.columns)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document under ``folder`` without the runs of lines that earlier ones have."""
    return without_repeated_lines(spark.read.parquet(f"{folder}/documents.parquet"))
