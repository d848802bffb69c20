"""Judge URLs by host and path rules and by a list of unwanted addresses.

Where no rule fits, the list decides. Its canonical addresses are entered in a
blocked Bloom filter: a hash picks one 64-bit block and six bits in it. The
filter grows with the list up to a bound, so it can be sent to every executor
however long the list is. Only addresses that pass it are joined with the list itself,
which removes false positives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Addresses for each block of the filter, and the most blocks, which are the rows that are broadcast.
URLS_PER_BLOCK, MOST_BLOCKS = 4, 1 << 21
BITS_PER_URL = 6


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased."""
    raw = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(raw, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(host: Column, path: Column) -> Column:
    """One spelling for addresses of one page: no ``www.`` or port, no index page and no closing slash."""
    plain = F.regexp_replace(path, r"(/index\.html?|/+)$", "")
    return F.concat(F.regexp_replace(host, r"^www\.|:\d+$", ""), plain)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """Rule and verdict of the longest of ``(host, path, verdict)`` that fits, else nulls.

    A rule fits its host and all subdomains, and paths that start with its own.
    """
    rule = verdict = F.lit(None).cast("string")
    for name, start, decides in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]))):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        rule = F.when(fits, name + start).otherwise(rule)
        verdict = F.when(fits, decides).otherwise(verdict)
    return rule, verdict


def filter_blocks(n_addresses: int) -> int:
    """Blocks of a filter for so many addresses."""
    return min(MOST_BLOCKS, n_addresses // URLS_PER_BLOCK + 1)


def _block(address: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(address), F.lit(blocks)).cast("int")


def _bits(address: Column) -> Column:
    """The bits of an address within its block, from a second hash."""
    hashed = F.xxhash64(address, F.lit("bits"))
    bits = F.lit(0).cast("bigint")
    for i in range(BITS_PER_URL):
        place = F.shiftright(hashed, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def bloom_filter(addresses: DataFrame, blocks: int) -> DataFrame:
    """``block, filter``: the set bits of each used block, for a column ``address``."""
    return addresses.groupBy(_block(F.col("address"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("address"))).alias("filter"))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``, by its ``url``.

    The longest fitting rule decides; otherwise addresses in ``listed`` (column
    ``url``) are blocked and all others allowed. A null url, or one without
    ``://``, has an empty host and path and is never in the list. Repeated rows
    are returned as often as they come.
    """
    url = F.col("url")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    judged = parts.select("page_id", "host", "path", rule.alias("rule"), verdict.alias("decided"), canonical_url(F.col("host"), F.col("path")).alias("address"))
    addresses = (
        listed.select(canonical_url(host_of(url), path_of(url)).alias("address")).where("address <> ''").distinct()
    )
    blocks = filter_blocks(addresses.count())
    own = judged.withColumn("block", F.when(F.col("decided").isNull(), _block(F.col("address"), blocks)))
    passed = own.join(F.broadcast(bloom_filter(addresses, blocks)), "block", "left").withColumn(
        "possible", F.coalesce(F.col("filter").bitwiseAND(_bits(F.col("address"))) == _bits(F.col("address")), F.lit(False))
    )
    exact = passed.where("possible").join(addresses.withColumn("in_list", F.lit(True)), "address", "left")
    default = F.when(F.col("in_list"), "block").otherwise("allow")
    columns = ["page_id", "host", "path", "rule"]
    return passed.where("not possible").select(*columns, F.coalesce("decided", F.lit("allow")).alias("verdict")).unionByName(
        exact.select(*columns, default.alias("verdict"))
    )
