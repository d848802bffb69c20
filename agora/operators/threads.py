"""Reply threads: depth and root of every reply, thread sizes, loops.

Replies form a forest through ``reference_id``, dirtied by missing parents and
loops. Following a chain one link per step would take as many rounds as the
deepest thread. These jobs use pointer jumping instead: every pending reply
keeps a pointer to an ancestor and the number of links to it, and each round
replaces the pointer by the ancestor's own pointer, doubling the distance
covered. A chain of length L resolves in about log2(L) rounds, each one join.

A round in which no reply reaches a root or a broken link proves that every
reply still pending leads into a loop: a pending chain that ends at a root
would contain a reply whose distance to the end lies in the range the round
just covered. Replies still walking are checkpointed every round, and each
settled reply is stored once, in the round it settles, so a lost executor
recomputes from the last round, not from the first.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.session import checkpoint

OK, BROKEN, CYCLE = "ok", "broken", "cycle"


def _links(replies: DataFrame) -> DataFrame:
    return replies.select("id", F.col("reference_id").alias("parent")).where(
        F.col("id").isNotNull()
    ).dropDuplicates(["id"])


def thread_paths(replies: DataFrame) -> DataFrame:
    """``id, status, depth, root_id`` for every reply.

    ``status`` is 'ok' when the chain reaches a top-level reply, 'broken' when
    a link names a missing reply and 'cycle' when it loops (or leads into a
    loop). ``depth`` counts the replies on the path, both ends included (a
    top-level reply has depth 1); ``depth`` and ``root_id`` are NULL unless ok.
    """
    links = _links(replies)
    known = links.select(F.col("id").alias("parent"), F.lit(True).alias("_exists"))
    start = links.join(known, "parent", "left").select(
        "id",
        F.when(F.col("parent").isNull(), F.lit(OK))
        .when(F.col("_exists").isNull(), F.lit(BROKEN))
        .alias("status"),
        F.when(F.col("parent").isNull(), F.lit(1)).alias("depth"),
        F.when(F.col("parent").isNull(), F.col("id")).alias("root_id"),
        F.col("parent").alias("ptr"),
        F.lit(1).alias("dist"),
    )
    start = checkpoint(start)
    # Replies are stored once, in the round they settle; each round rewrites
    # only the replies still walking.
    settled_parts = [start.where(F.col("status").isNotNull()).select("id", "status", "depth", "root_id")]
    walking = start.where(F.col("status").isNull()).select("id", "ptr", "dist")
    pending = walking.count()
    while pending:
        settled = reduce(DataFrame.unionByName, settled_parts)
        target = settled.select(
            F.col("id").alias("ptr"),
            F.col("status").alias("t_status"),
            F.col("depth").alias("t_depth"),
            F.col("root_id").alias("t_root"),
            F.lit(None).cast("bigint").alias("t_ptr"),
            F.lit(None).cast("int").alias("t_dist"),
        ).unionByName(
            walking.select(
                F.col("id").alias("ptr"),
                F.lit(None).cast("string").alias("t_status"),
                F.lit(None).cast("int").alias("t_depth"),
                F.lit(None).cast("bigint").alias("t_root"),
                F.col("ptr").alias("t_ptr"),
                F.col("dist").alias("t_dist"),
            )
        )
        stepped = walking.join(target, "ptr", "left").select(
            "id",
            F.col("t_status").alias("status"),
            F.when(F.col("t_status") == OK, F.col("dist") + F.col("t_depth")).alias("depth"),
            F.when(F.col("t_status") == OK, F.col("t_root")).alias("root_id"),
            F.when(F.col("t_status").isNull(), F.col("t_ptr")).alias("ptr"),
            F.when(F.col("t_status").isNull(), F.col("dist") + F.col("t_dist")).alias("dist"),
        )
        stepped = checkpoint(stepped)
        settled_parts.append(stepped.where(F.col("status").isNotNull()).select("id", "status", "depth", "root_id"))
        walking = stepped.where(F.col("status").isNull()).select("id", "ptr", "dist")
        still = walking.count()
        if still == pending:  # every round settles some replies of each open path, so only loops are left
            break
        pending = still
    looping = walking.select(
        "id",
        F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("int").alias("depth"),
        F.lit(None).cast("bigint").alias("root_id"),
    )
    everything = reduce(DataFrame.unionByName, [*settled_parts, looping])
    return everything.select(
        "id",
        F.coalesce("status", F.lit(CYCLE)).alias("status"),
        F.col("depth").cast("int").alias("depth"),
        "root_id",
    )


def thread_sizes(replies: DataFrame) -> DataFrame:
    """Per top-level reply: replies, deepest level and distinct users of its thread."""
    paths = thread_paths(replies).where(F.col("status") == OK)
    members = paths.join(replies.select("id", "user_id").dropDuplicates(["id"]), "id")
    sizes = members.groupBy("root_id").agg(
        F.count(F.lit(1)).alias("num_replies"),
        F.max("depth").cast("int").alias("max_depth"),
        F.count_distinct("user_id").alias("num_users"),
    )
    roots = replies.where(F.col("reference_id").isNull()).select(
        F.col("id").alias("root_id"), "question_id"
    )
    return roots.join(sizes, "root_id").select(
        "root_id", "question_id", "num_replies", "max_depth", "num_users"
    )


def thread_participants(replies: DataFrame) -> DataFrame:
    """Per top-level reply and user: ``root_id, question_id, user_id, num_replies``.

    Counts the replies each user wrote anywhere in the thread under a
    top-level reply, the top-level reply included. The grouping combines
    map-side, so a thread with hundreds of replies ships one partial count
    per user and task.
    """
    paths = thread_paths(replies).where(F.col("status") == OK)
    members = paths.join(replies.select("id", "user_id").dropDuplicates(["id"]), "id")
    counts = members.groupBy("root_id", "user_id").agg(F.count(F.lit(1)).alias("num_replies"))
    roots = replies.where(F.col("reference_id").isNull()).select(
        F.col("id").alias("root_id"), "question_id"
    )
    return roots.join(counts, "root_id").select("root_id", "question_id", "user_id", "num_replies")


def reply_cycles(replies: DataFrame) -> DataFrame:
    """Replies on a loop of parent links: ``id, cycle_id, cycle_length``.

    Only replies whose chain never ends take part. After k doubling rounds
    with 2^k at least their number, every pointer lands on a loop, and every
    reply on a loop is such a landing point. A second doubling pass carries the
    smallest id around each loop.
    """
    looping = thread_paths(replies).where(F.col("status") == CYCLE).select("id")
    links = _links(replies).join(looping, "id", "left_semi").select(
        "id", F.col("parent").alias("ptr")
    )
    links = checkpoint(links)
    size = links.count()
    if size == 0:
        return links.select(
            "id", F.col("id").alias("cycle_id"), F.lit(0).cast("int").alias("cycle_length")
        ).limit(0)
    rounds = max(1, math.ceil(math.log2(size)) + 1)
    jump = links
    for _ in range(rounds):
        nxt = jump.select(F.col("id").alias("ptr"), F.col("ptr").alias("_next"))
        jump = checkpoint(jump.join(nxt, "ptr").select("id", F.col("_next").alias("ptr")))
    on_loop = jump.select(F.col("ptr").alias("id")).distinct()
    ring = links.join(on_loop, "id", "left_semi").withColumn("low", F.least("id", "ptr"))
    ring = checkpoint(ring)
    for _ in range(rounds):
        ahead = ring.select(
            F.col("id").alias("ptr"), F.col("ptr").alias("_next"), F.col("low").alias("_low")
        )
        ring = checkpoint(
            ring.join(ahead, "ptr").select(
                "id", F.col("_next").alias("ptr"), F.least("low", "_low").alias("low")
            )
        )
    lengths = ring.groupBy("low").agg(F.count(F.lit(1)).cast("int").alias("cycle_length"))
    return ring.join(lengths, "low").select(
        "id", F.col("low").alias("cycle_id"), "cycle_length"
    )


def cross_question_replies(replies: DataFrame) -> DataFrame:
    """Replies whose existing parent belongs to another question."""
    child = replies.where(F.col("reference_id").isNotNull()).select(
        "id", "question_id", F.col("reference_id").alias("parent_id")
    )
    parent = replies.select(
        F.col("id").alias("parent_id"), F.col("question_id").alias("parent_question_id")
    )
    return child.join(parent, "parent_id").where(
        ~F.col("question_id").eqNullSafe(F.col("parent_question_id"))
    ).select("id", "question_id", "parent_id", "parent_question_id")
