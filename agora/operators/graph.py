"""User graphs derived from the forum: communities and influence.

Both jobs first reduce the edge tables (likes, follows, replies) to distinct
user-to-user links, which are far fewer than the edge rows, and then iterate
joins over those links. Iteration state is checkpointed into the shared folder
every few rounds, so a lost executor recomputes a few rounds at most.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.functions.keys import distinct_likes
from agora.operators.components import connected_components
from agora.session import bucketed_table, checkpoint
from agora.sources.forum import Forum


def _user_ids(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("node")).where(F.col("node").isNotNull()).distinct()


def interaction_links(forum: Forum) -> DataFrame:
    """Distinct undirected links ``a < b`` between existing users.

    A user is linked to the author of each question they liked, followed or
    replied to, and to the author of each reply they replied to.
    """
    authors = forum.questions.select(F.col("id").alias("qid"), F.col("user_id").alias("author"))
    on_questions = (
        forum.question_likes.select("user_id", F.col("question_id").alias("qid"))
        .unionByName(forum.question_follows.select("user_id", F.col("question_id").alias("qid")))
        .unionByName(forum.replies.select("user_id", F.col("question_id").alias("qid")))
        .join(authors, "qid")
        .select(F.col("user_id").alias("u"), F.col("author").alias("v"))
    )
    reply_authors = forum.replies.select(F.col("id").alias("pid"), F.col("user_id").alias("v"))
    on_replies = (
        forum.replies.where(F.col("reference_id").isNotNull())
        .select(F.col("user_id").alias("u"), F.col("reference_id").alias("pid"))
        .join(reply_authors, "pid")
        .select("u", "v")
    )
    pairs = on_questions.unionByName(on_replies).where(F.col("u") != F.col("v"))
    ordered = pairs.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")).distinct()
    nodes = _user_ids(forum.users)
    return ordered.join(nodes.select(F.col("node").alias("a")), "a", "left_semi").join(
        nodes.select(F.col("node").alias("b")), "b", "left_semi"
    )


def user_interaction_components(forum: Forum) -> DataFrame:
    """``user_id, component_id, component_size`` for every user."""
    comp = connected_components(_user_ids(forum.users), interaction_links(forum))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("user_id"), F.col("component").alias("component_id"), "component_size"
    )


def like_flow(forum: Forum) -> DataFrame:
    """``src, dst, weight``: distinct likes from liker to author, both existing, differing."""
    nodes = _user_ids(forum.users)
    authors = forum.questions.select(F.col("id").alias("question_id"), F.col("user_id").alias("dst"))
    flow = (
        distinct_likes(forum.question_likes)
        .select(F.col("user_id").alias("src"), "question_id")
        .join(authors, "question_id")
        .where(F.col("src") != F.col("dst"))
        .join(nodes.select(F.col("node").alias("src")), "src", "left_semi")
        .join(nodes.select(F.col("node").alias("dst")), "dst", "left_semi")
    )
    return flow.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def user_influence_rank(
    forum: Forum,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    checkpoint_every: int = 5,
    edges_per_slice: int = 100_000,
) -> DataFrame:
    """``user_id, score``: PageRank over likes flowing from likers to authors.

    Users without outgoing likes spread their score evenly over all users.
    Scores sum to 1. Iterates until no score moves by more than ``tolerance``
    relative to itself; the remaining error is then within a few times that.
    Changes shrink by ``damping`` each round, so a factor below 1 always ends.
    A user's edges are dealt to slices of about ``edges_per_slice``, each with its own
    copy of the score, so even the most active user is spread over many tasks.
    """
    if not (0 <= damping < 1 and tolerance > 1e-12):
        raise ValueError("damping must be below 1 and tolerance above 1e-12")
    nodes = checkpoint(_user_ids(forum.users))
    n = nodes.count()
    spark = forum.users.sparkSession
    if n == 0:
        return spark.createDataFrame([], "user_id bigint, score double")
    flow = like_flow(forum)
    out_weight = flow.groupBy("src").agg(
        F.sum("weight").alias("_w"), F.ceil(F.count(F.lit(1)) / edges_per_slice).cast("int").alias("slices")
    )
    # Edges are stored bucketed on their source and slice, so every round joins
    # them with the scores without moving them; only scores and partial sums move.
    edges = bucketed_table(
        flow.join(out_weight, "src").select(
            "src",
            (F.pmod(F.xxhash64("dst"), "slices") + 1).cast("int").alias("slice"),
            "dst",
            (F.col("weight") / F.col("_w")).alias("p"),
        ),
        ["src", "slice"],
        "rank-edges",
    )
    senders = out_weight.select(F.col("src").alias("node"), F.lit(False).alias("dangling"), "slices")
    scores = checkpoint(
        nodes.join(senders, "node", "left").select(
            "node",
            F.coalesce("dangling", F.lit(True)).alias("dangling"),
            "slices",
            F.lit(1.0 / n).alias("score"),
        )
    )
    base = (1.0 - damping) / n
    dangling_mass = scores.where("dangling").agg(F.sum("score")).first()[0] or 0.0
    previous = None
    for round_no in count(1):
        copies = scores.where("NOT dangling").select(
            F.col("node").alias("src"), F.explode(F.sequence(F.lit(1), "slices")).alias("slice"), "score"
        )
        received = (
            edges.join(copies, ["src", "slice"])
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("score") * F.col("p")).alias("_in"))
        )
        spread = base + damping * dangling_mass / n
        fresh = scores.join(received, "node", "left").select(
            "node",
            "dangling",
            "slices",
            (F.lit(spread) + damping * F.coalesce("_in", F.lit(0.0))).alias("score"),
            F.col("score").alias("_old"),
        )
        fresh = checkpoint(fresh) if round_no % checkpoint_every == 0 else fresh.persist()
        # One pass gives both the convergence test and the next round's
        # dangling mass, so each round runs a single job.
        worst, dangling_mass = fresh.agg(
            F.max(F.abs(F.col("score") - F.col("_old")) / F.col("score")),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("score"))), F.lit(0.0)),
        ).first()
        if previous is not None:
            previous.unpersist()
        previous = fresh
        scores = fresh.drop("_old")
        if worst is None or worst < tolerance:
            break
    return scores.select(F.col("node").alias("user_id"), "score")
