"""Full-text search over questions, ranked by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agora.session import checkpoint

WORD = r"[\p{L}\p{M}\p{N}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# BM25: how soon repeats of a word stop counting, and how much long texts are marked down.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of Unicode letters, marks and numbers, A-Z lower-cased; NULL has none."""
    return F.regexp_extract_all(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), F.lit(WORD), F.lit(0))


def search_questions(questions: DataFrame, query: str | None) -> DataFrame:
    """``id, title, num_matched, score`` of each question with a word of ``query``.

    One pass over the texts leaves a few numbers per question; the number of
    questions, their mean length and the spread of each word come from those.
    """
    wanted = F.array_distinct(words(F.lit(query).cast("string")))
    counted = questions.select("id", "title", F.concat(words(F.col("title")), words(F.col("body"))).alias("_words"))
    counted = counted.select(
        "id",
        F.size("_words").alias("_length"),
        F.transform(wanted, lambda w: F.size(F.filter("_words", lambda x: x == w))).alias("_found"),
        "title",
    )
    matched = F.exists("_found", lambda n: n > 0)
    counted = checkpoint(counted.withColumn("title", F.when(matched, F.col("title"))))
    totals = counted.agg(F.count(F.lit(1)).cast("double").alias("n"), F.avg("_length").alias("length"))
    holders = (
        counted.where(matched)
        .select(F.posexplode("_found").alias("word", "times"))
        .where("times > 0")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # One row of totals, and one entry for each word of the query.
    totals = totals.select(F.struct("n", "length")).scalar()
    holders = holders.agg(F.map_from_entries(F.collect_list(F.struct("word", "n")))).scalar()
    scored = counted.where(matched).withColumn("_totals", totals).withColumn("_holders", holders)
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("_length") / F.col("_totals.length"))

    def part(times: Column, word: Column) -> Column:
        n = F.col("_holders")[word]
        rarity = F.log(1 + (F.col("_totals.n") - n + 0.5) / (n + 0.5))
        return F.when(times > 0, rarity * (SATURATION + 1) * times / (times + norm)).otherwise(0.0)

    return scored.select(
        "id",
        "title",
        F.size(F.filter("_found", lambda n: n > 0)).alias("num_matched"),
        F.aggregate(F.transform("_found", part), F.lit(0.0), lambda a, b: a + b).alias("score"),
    )
