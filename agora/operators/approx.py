"""Approximate and sampled summaries of likes.

Sketches are aggregates: each map task folds its rows into a small sketch per
key and only sketches cross the network, so a question holding a tenth of all
likes costs one sketch per task rather than one task's worth of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agora.functions.keys import distinct_likes
from agora.operators.engagement import like_counts, question_num_likes

# HLL sketch size as log2 of its registers: 2^14 registers give a relative
# standard error near 0.8%; small sets are counted exactly in the sketch's
# list mode.
HLL_LG_K = 14

QUANTILES = (0.5, 0.9, 0.99)

# Rank accuracy of percentile_approx: 1/accuracy is the relative rank error.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_likers(likes: DataFrame, questions: DataFrame) -> DataFrame:
    """``question_id, est_likers`` for every liked question in questions.

    Repeated likes and copies of a like add the same user again and so do not
    change a distinct count; no deduplication shuffle is needed.
    """
    sketches = likes.groupBy("question_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("est_likers")
    )
    known = questions.select(F.col("id").alias("question_id"))
    return sketches.join(known, "question_id").select("question_id", "est_likers")


def approx_like_quantiles(questions: DataFrame, likes: DataFrame) -> DataFrame:
    """``q, likes``: quantiles of like counts over all questions, unliked as 0.

    ``q = 1.0`` is the exact maximum; the others come from percentile_approx,
    whose answers are counts that some question has.
    """
    counts = question_num_likes(questions, likes)
    stats = counts.agg(
        F.percentile_approx("num_likes", list(QUANTILES), PERCENTILE_ACCURACY).alias("_p"),
        F.max("num_likes").alias("_max"),
    )
    qs = F.array(*[F.lit(q) for q in (*QUANTILES, 1.0)])
    values = F.concat(F.col("_p"), F.array(F.col("_max")))
    return stats.select(F.explode(F.arrays_zip(qs.alias("q"), values.alias("likes"))).alias("_z")).select(
        F.col("_z.q").cast("double").alias("q"), F.col("_z.likes").cast("double").alias("likes")
    )


def heavy_hitter_questions(likes: DataFrame, share: float = 0.001) -> DataFrame:
    """``question_id, est_likes`` for questions drawing at least ``share`` of all likes.

    Per-question counts are exact: the grouping combines map-side, so it costs
    one partial count per question and task. The total is a scalar subquery.
    """
    counts = like_counts(likes)
    total = counts.agg(F.sum("num_likes")).scalar()
    return counts.where(F.col("num_likes") >= F.lit(share) * total).select(
        "question_id", F.col("num_likes").alias("est_likes")
    )


def sample_likes_per_question(likes: DataFrame, seed: int, per_question: int = 100) -> DataFrame:
    """At most ``per_question`` likes per question, uniformly without replacement.

    Each like gets a pseudo-random key from a hash of (seed, like id); the
    smallest keys of each question form the sample. Catalyst plans the rank
    filter as a ``WindowGroupLimit`` that keeps ``per_question`` rows per
    question inside every map task before the shuffle, so even the most liked
    question moves only that many rows per task.
    """
    keyed = distinct_likes(likes).withColumn("_key", F.xxhash64(F.lit(seed), F.col("id")))
    rank = F.row_number().over(Window.partitionBy("question_id").orderBy("_key", "id"))
    return (
        keyed.withColumn("_rank", rank)
        .where(F.col("_rank") <= per_question)
        .select(F.col("id").alias("like_id"), "user_id", "question_id")
    )
