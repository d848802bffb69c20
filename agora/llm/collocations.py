"""Phrases whose words occur together more often than their parts would by chance.

Occurrences are counted in stripes: for a phrase, how often each word follows it.
A task builds the stripes of its own texts, and Spark adds them up element by
element. The sums give the counts of all phrases and, for the empty phrase, the
number of words in a language.

Most phrases are rare, and their stripes would fill the shuffle. So hashes of phrases
are counted before, from one word to the longest phrase, and only where the phrases
without the last and without the first word were frequent already. Tasks learn this
from a bit table for each length. A table has a bounded size, and a bit set by another
phrase only lets more phrases through, to be counted exactly and left out then.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from agora.llm.textbytes import LOWER, slices, small_batches
from agora.session import checkpoint

LEAST_COUNT = 100
MOST_WORDS = 5
PER_LANGUAGE = 2000

SLICE_BYTES = 4 << 20
#: Bits for each frequent phrase, and the most a bit table has: 64 MB for each length are sent to every executor at most.
BITS_PER_PHRASE, MOST_BITS = 32, 1 << 29
#: Elements of stripes that a task adds up before it hands them on.
HELD_ELEMENTS = 1_000_000
#: Parts of a language that are ranked by themselves before the language is.
RANKED_PARTS = 64

_ELEMENTS = ["lang", "prefix", "next", "count"]
_BREAK, _BLANK = 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_KINDS[list(b" \t")] = _BLANK
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of several texts, as numbers of a dictionary."""

    def __init__(self, data: np.ndarray, at: np.ndarray, langs: pa.Array):
        data = LOWER[data]
        kinds = _KINDS[data]
        inside = kinds == 0
        opens, closes = np.append(True, ~inside[:-1])[: len(data)], np.append(~inside[1:], True)[: len(data)]
        borders = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
        opens[borders] = closes[borders - 1] = True
        starts, ends = np.flatnonzero(inside & opens), np.flatnonzero(inside & closes) + 1
        words = pa.Array.from_buffers(
            pa.large_utf8(), len(starts), [None, pa.py_buffer(np.append(0, np.cumsum(ends - starts))), pa.py_buffer(data[inside])]
        ).dictionary_encode()
        self.words, self.codes = words.dictionary, words.indices.to_numpy().astype(np.int64)
        text = np.searchsorted(at, starts, "right") - 1
        #: Equal for words that no break or end of a text separates.
        self.pieces = np.cumsum(kinds == _BREAK)[starts] + text
        coded = langs.dictionary_encode()
        self.langs, self.lang_codes = coded.dictionary, coded.indices.to_numpy().astype(np.int64)[text]

        self.word_hashes, self.lang_hashes = (
            np.fromiter((xxhash.xxh64_intdigest(value) for value in values.to_pylist()), np.uint64, len(values))
            for values in (self.words, self.langs)
        )

    def hashes(self, length: int) -> np.ndarray:
        """A hash of 40 bits of the language and the ``length`` words from each place on."""
        each, found = self.word_hashes[self.codes], self.lang_hashes[self.lang_codes]
        for i in range(length):
            found = found[: len(each) - i] * _STEP + each[i:]
        return (found ^ found >> np.uint64(29)) * _STEP >> np.uint64(24)

    def frequent(self, length: int, table: np.ndarray) -> np.ndarray:
        """Whether the table has the phrase of ``length`` words from each place on."""
        bits = self.hashes(length) & np.uint64(8 * len(table) - 1)
        return (table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    def within(self, length: int) -> np.ndarray:
        """Whether the phrase of ``length`` words from each place on lies in one piece."""
        return self.pieces[length - 1 :] == self.pieces[: len(self.pieces) - length + 1]

    def stripes(self, length: int, places: np.ndarray) -> pa.Table:
        """For each phrase of ``length`` words at ``places``, the words that follow it and how often, one in a row."""
        size = len(self.words)
        phrase = self.lang_codes[places]
        for i in range(length):
            phrase = np.unique(phrase * size + self.codes[places + i], return_inverse=True)[1]
        _, first, counts = np.unique(phrase * size + self.codes[places + length], return_index=True, return_counts=True)
        at = places[first]
        words = [self.words.take(pa.array(self.codes[at + i])) for i in range(length)]
        prefix = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_utf8())) if words else pa.array([""] * len(at), pa.large_utf8())
        return pa.table([
            self.langs.take(pa.array(self.lang_codes[at])), prefix.cast(pa.utf8()),
            self.words.take(pa.array(self.codes[at + length])).cast(pa.utf8()), pa.array(counts.astype(np.int64)),
        ], _ELEMENTS)

    def others(self, places: np.ndarray) -> pa.Table:
        """The number of words at ``places`` in each language, without the words."""
        counts = np.bincount(self.lang_codes[places], minlength=len(self.langs))
        size = len(counts)
        return pa.table([self.langs, pa.array([""] * size), pa.nulls(size, pa.utf8()), pa.array(counts.astype(np.int64))], _ELEMENTS)


def _added_up(parts: list[pa.Table]) -> pa.Table:
    """The elements of several stripes, each once."""
    summed = pa.concat_tables(parts).group_by(_ELEMENTS[:3], use_threads=False).aggregate([("count", "sum")])
    return summed.rename_columns([*_ELEMENTS[:3], "count"])


def _in_stripes(elements: pa.Table) -> pa.RecordBatch:
    """A row for each phrase, with the words that follow it."""
    elements = elements.sort_by([("lang", "ascending"), ("prefix", "ascending")]).combine_chunks()
    lang, prefix, following, count = (column.combine_chunks() for column in elements.columns)
    keys = [column.dictionary_encode().indices.to_numpy() for column in (lang, prefix)]
    starts = np.flatnonzero(np.append(True, (np.diff(keys[0]) != 0) | (np.diff(keys[1]) != 0))[: len(count)])
    stripes = pa.StructArray.from_arrays([following, count], ["next", "count"])
    lists = pa.ListArray.from_arrays(np.append(starts, len(count)).astype(np.int32), stripes)
    return pa.RecordBatch.from_arrays([lang.take(pa.array(starts)), prefix.take(pa.array(starts)), lists], ["lang", "prefix", "stripe"])


def _frequent_hashes(texts: DataFrame, length: int, shorter, least_count: int) -> DataFrame:
    """``hash`` of all phrases of ``length`` words that can be frequent. ``shorter`` is the table of those with a word less."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, at in slices(batches, "text", SLICE_BYTES):
            words = Words(data, at, rows.column(0))
            if len(words.codes) < length:
                continue
            places = words.within(length)
            if length > 1:
                known = words.frequent(length - 1, shorter.value)
                places &= known[:-1] & known[1:]
            hashes, counts = np.unique(words.hashes(length)[places], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.astype(np.int64)), pa.array(counts.astype(np.int64))], ["hash", "count"])

    counted = texts.transform(small_batches).mapInArrow(count, "hash bigint, count bigint")
    return counted.groupBy("hash").agg(F.sum("count").alias("count")).where(F.col("count") >= least_count).select("hash")


def _bit_table(hashes: DataFrame) -> np.ndarray:
    """A table with a bit for each hash; it has a power of two of bytes."""
    hashes = checkpoint(hashes)
    size = min(MOST_BITS, max(1 << 20, 1 << (BITS_PER_PHRASE * hashes.count()).bit_length()))
    bit = F.pmod("hash", F.lit(size)) + 1  # bitmaps count from 1
    parts = hashes.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    table = np.zeros(size // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        table[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return table


def next_words(texts: DataFrame, tables: list) -> DataFrame:
    """``lang, prefix, next, count``: the stripes of all texts added up.

    ``tables`` are the broadcast tables of frequent phrases, from one word on.
    Words outside the first one count as a null ``next`` of the empty prefix.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for rows, data, at in slices(batches, "text", SLICE_BYTES):
            words = Words(data, at, rows.column(0))
            for length, table in enumerate(tables[: len(words.codes)]):
                known = words.frequent(length + 1, table.value)
                held.append(words.stripes(length, np.flatnonzero(known & words.within(length + 1))))
                if not length:
                    held.append(words.others(~known))
            if sum(map(len, held)) > HELD_ELEMENTS:
                held = [_added_up(held)]
                if len(held[0]) > HELD_ELEMENTS // 2:
                    yield _in_stripes(held.pop())
        if held:
            yield _in_stripes(_added_up(held))

    stripes = texts.transform(small_batches).mapInArrow(count, "lang string, prefix string, stripe array<struct<next:string,count:bigint>>")
    return stripes.select("lang", "prefix", F.inline("stripe")).groupBy("lang", "prefix", "next").agg(F.sum("count").alias("count"))


def frequent_phrases(
    documents: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS, text: str = "text", lang: str = "lang"
) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, count`` of all phrases of up to ``most_words`` words, and ``lang, n`` of all words.

    Phrases lie between marks and line breaks, and overlapping occurrences count.
    """
    texts = documents.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"))
    tables: list = []
    for length in range(1, most_words + 1):
        hashes = _frequent_hashes(texts, length, tables[-1] if tables else None, least_count)
        tables.append(documents.sparkSession.sparkContext.broadcast(_bit_table(hashes)))
    counts = checkpoint(next_words(texts, tables))
    phrase = F.concat_ws(" ", F.when(F.col("prefix") != "", F.col("prefix")), "next").alias("phrase")
    frequent = counts.where((F.col("count") >= least_count) & F.col("next").isNotNull())
    totals = counts.where("prefix = ''").groupBy("lang").agg(F.sum("count").alias("n"))
    return frequent.select("lang", phrase, F.size(F.split(phrase, " ")).alias("words"), "count"), checkpoint(totals)


def _part(first: Column | int, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, length), " ")


def collocations(
    documents: DataFrame, least_count: int = LEAST_COUNT, most_words: int = MOST_WORDS, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of every phrase that no longer one accounts for.

    ``a`` counts the phrase, ``n`` all words of the language. Of all ways to cut
    the phrase in two, that with the lowest score counts, the first one if
    several have it: ``l`` and ``r`` count its parts, and the score is
    ``1000 * a * n / (l * r)``, rounded down. A phrase that is always part of the
    same longer one is left out. Only A-Z are lower-cased. Null texts are empty,
    and texts with a null language make up the language ``und``.
    """
    phrases, totals = frequent_phrases(documents, least_count, most_words, text, lang)
    size = F.col("words")
    longer = phrases.where("words > 2").select("lang", F.explode(F.array(_part(1, size - 1), _part(2, size - 1))).alias("phrase"), "count")
    longest = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longest"))
    kept = phrases.where("words > 1").join(longest, ["lang", "phrase"], "left").where("longest is null or longest < count")
    cuts = kept.select("lang", "phrase", "words", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("left"), _part(F.col("cut") + 1, size).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("count").alias(count)), ["lang", side])
    wide = {name: f"cast({name} as decimal(19,0))" for name in "anlr"}
    score = F.expr(f"(1000 * ({wide['a']} * {wide['n']})) div ({wide['l']} * {wide['r']})")
    scored = cuts.join(F.broadcast(totals) if totals.count() < 10_000 else totals, "lang").withColumn("score", score)
    return scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")).select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score"
    )


def top_collocations(spark: SparkSession, folder: str, least_count: int = LEAST_COUNT, n: int = PER_LANGUAGE) -> DataFrame:
    """The ``n`` phrases of each language in ``documents`` with the highest scores."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    first = F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    leading = collocations(documents, least_count).withColumn("place", first).where(F.col("place") <= n)
    return leading.withColumn("rank", rank).where(F.col("rank") <= n).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
