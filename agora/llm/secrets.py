"""Find credentials in texts: by the form they have, and by how random they look.

Three patterns find assignments of passwords and keys, cloud access keys and long
hexadecimal strings. Beyond these, every long run of token characters is a
candidate. A window slides over it while the count of each character in the window
is kept up to date, and with the counts the window's Shannon entropy. Where that
passes the threshold of the run's character class, the run holds a span that looks
generated. Runs that fit the allow-list are left alone.

All work is done by SQL functions within one pass over the texts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Assigned values of any length; matches with a value of fewer than ``VALUE_LENGTH`` characters are dropped.
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
VALUE_LENGTH = 6
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Least entropy of a window, in bits a character, for runs of hexadecimal digits and for all others.
HEX_BITS, TEXT_BITS = 3.0, 3.85
#: Kinds of spans, in the order that decides between equal starts.
KINDS = ("assign", "access", "hex", "random")
#: Strings that look random but are known to be harmless. Each pattern must fit the whole run.
ALLOWED = (
    r"[a-z/_=+-]*|[A-Z/_=+-]*",  # words, paths and rules of one case, without digits
    r"[0-9/_=+-]*",  # numbers, dates and telephone numbers
    r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r".*(EXAMPLE|example).*",  # keys printed in manuals
    r".*(0123456789|abcdefghij|ABCDEFGHIJ).*",  # alphabets
)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _sums_before(numbers: Column, start: Column) -> Column:
    """For each of ``numbers``, ``start`` and all numbers before it added up; the whole sum comes last."""
    return F.aggregate(numbers, F.array(start), lambda sums, x: F.array_append(sums, F.element_at(sums, -1) + x))


def _places(steps: Column, start: Column) -> Column:
    """``_sums_before`` for long arrays, without the whole sum.

    An element is appended by copying the sums so far, so they are kept in
    blocks of about the root of the array's length.
    """

    def of(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")
        return _bound(F.transform(F.sequence(F.lit(1), F.size(items), width), lambda i: F.slice(items, i, width)), joined)

    def joined(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, x: a + x))
        firsts = F.slice(_sums_before(totals, start), F.lit(1), F.size(blocks))
        return F.flatten(F.zip_with(blocks, firsts, lambda block, first: F.slice(_sums_before(block, first), F.lit(1), F.size(block))))

    return _bound(steps, of)


def _matches(text: Column, pattern: str) -> Column:
    """``start, match`` of every match from left to right, the start in characters."""

    def placed(found: Column, between: Column) -> Column:
        steps = F.zip_with(found, F.slice(between, F.lit(2), F.size(found)), lambda match, gap: F.char_length(match) + gap)
        return F.zip_with(_places(steps, between[0]), found, lambda start, match: F.struct(start.alias("start"), match.alias("match")))

    # What lies between the matches gives their places.
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), _bound(found, lambda m: _bound(gaps, lambda g: placed(m, g)))).otherwise(
        F.array().cast("array<struct<start:int,match:string>>")
    )


def _spans(matches: Column, kind: str) -> Column:
    return F.transform(matches, lambda m: _span(m["start"], F.lit(kind), m["start"] + F.char_length(m["match"])))


def _span(start: Column, kind: Column, end: Column) -> Column:
    """A span that sorts by its start, then by the order of ``KINDS``."""
    order = F.array_position(F.lit(list(KINDS)), kind).cast("int")
    return F.struct(start.alias("start"), order.alias("order"), kind.alias("kind"), end.alias("end"))


def _weight(count: int) -> int:
    """``count * log2(count)`` in millionths, whole so that adding and taking away leaves no trace."""
    return round(1e6 * count * math.log2(count)) if count else 0


def _random_part(run: Column) -> Column:
    """``first, last``: ends of the first and the last window whose entropy is high enough, null without any.

    The entropy of a window is ``log2(WINDOW)`` less the mean weight of its
    counts, so only the weights of the entering and the leaving character change.
    """
    weights = F.lit([_weight(count) for count in range(WINDOW + 2)])
    most = F.when(run.rlike("^[0-9A-Fa-f]*$"), _weight(WINDOW) - HEX_BITS * WINDOW * 1e6).otherwise(_weight(WINDOW) - TEXT_BITS * WINDOW * 1e6)

    def slide(codes: Column, limit: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            return _bound(F.struct(codes[i].alias("enters"), F.when(i >= WINDOW, codes[i - WINDOW]).alias("leaves")), lambda c: moved(state, i, c["enters"], c["leaves"]))

        def moved(state: Column, i: Column, enters: Column, leaves: Column) -> Column:
            more, less = state["counts"][enters], state["counts"][leaves]
            change = F.when(enters == leaves, 0).otherwise(
                weights[more + 1] - weights[more] + F.when(leaves.isNull(), 0).otherwise(weights[less - 1] - weights[less])
            )
            counts = F.transform(state["counts"], lambda n, code: n + (code == enters).cast("int") - F.coalesce((code == leaves).cast("int"), F.lit(0)))
            return _bound(state["weight"] + change, lambda weight: F.struct(
                counts.alias("counts"), weight.alias("weight"), *hits(state, i, (i >= WINDOW - 1) & (weight <= limit))
            ))

        def hits(state: Column, i: Column, hit: Column) -> tuple[Column, Column]:
            return F.coalesce(state["first"], F.when(hit, i)).alias("first"), F.when(hit, i).otherwise(state["last"]).alias("last")

        none = F.lit(None).cast("int")
        start = F.struct(
            F.array_repeat(F.lit(0), F.array_max(codes) + 1).alias("counts"), F.lit(0).alias("weight"), none.alias("first"), none.alias("last")
        )
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))

    def coded(characters: Column) -> Column:
        known = F.array_distinct(characters)
        return _bound(known, lambda k: F.transform(characters, lambda c: (F.array_position(k, c) - 1).cast("int")))

    return _bound(_bound(F.split(run, ""), coded), lambda codes: _bound(most, lambda limit: slide(codes, limit)))


def _random_spans(text: Column, allowed: Sequence[str]) -> Column:
    harmless = "^(" + "|".join(f"(?:{pattern})" for pattern in allowed) + ")$"
    runs = _matches(text, CANDIDATE)
    if allowed:
        runs = F.filter(runs, lambda run: ~run["match"].rlike(harmless))
    parts = F.transform(runs, lambda run: F.struct(run["start"].alias("start"), _random_part(run["match"]).alias("part")))
    return F.transform(
        F.filter(parts, lambda p: p["part"]["first"].isNotNull()),
        lambda p: _span(p["start"] + p["part"]["first"] - (WINDOW - 1), F.lit("random"), p["start"] + p["part"]["last"] + 1),
    )


def secret_spans(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """All spans of a text as ``array<struct<start, order, kind, end>>``, by start and then by kind.

    Starts and ends count characters, and the end is the first one after the
    span. Matches of one kind don't overlap; those of different kinds may. A
    null or empty text has none. ``allowed`` holds patterns of harmless strings;
    it only concerns the kind ``random``.
    """
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(
        _matches(text, ASSIGNED), lambda m: F.char_length(F.regexp_extract(m["match"], ASSIGNED, 2)) >= VALUE_LENGTH
    )
    return F.array_sort(F.concat(
        _spans(assigned, "assign"),
        _spans(_matches(text, ACCESS_KEY), "access"),
        _spans(_matches(text, HEX_STRING), "hex"),
        _random_spans(text, allowed),
    ))


def with_secrets(documents: DataFrame, text: str = "text", secrets: str = "secrets", allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """``documents`` with the spans of ``secret_spans`` in the column ``secrets``.

    A column of that name is replaced. Every row is judged by itself, so
    repeated rows stay as they come.
    """
    return documents.withColumn(secrets, secret_spans(F.col(text), allowed))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the fixed forms, a digest of their places, and all places."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    found = with_secrets(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")).select("doc_id", "secrets")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
