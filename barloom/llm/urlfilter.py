"""Block and allow lists for URLs, held in Bloom filter cascades.

A rule is a host and the beginning of a path, such as ``example.com/de/``; it fits the host,
its subdomains and every path that begins so. All keys that a URL could match form the
corpus's universe. A cascade encodes exactly which keys of that universe are listed: the
first filter holds the listed keys, the second those that the first lets through by mistake,
the third the listed keys among what the second lets through, and so on until no mistake is
left. URLs are then judged by probing a few bits, without a join. Where filters would grow
too large to travel with a plan, the keys are dealt into ranges of a hash; each range has a
cascade of its own, and the URLs are judged range by range.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

HASHES = 4
BITS_PER_KEY = 10
#: Keys that a filter should hold at most; its bits travel with the plan (10 MB).
FILTER_KEYS = 8_000_000
#: With 4 hashes and 10 bits a key, a filter lets 1.2 % of other keys through.
MISTAKEN = 0.012


def url_parts(url: str = "url") -> tuple[Column, Column]:
    """The URL's host, with A-Z in lower case, and path; both empty without ``://``."""
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def _place(key: Column, level: int, i: int, words: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(64 * words).cast("long"))


def _filter(keys: DataFrame, level: int) -> tuple[str, int] | None:
    """A Bloom filter of ``keys`` (key) as 64-bit words, or None if there are none."""
    n = keys.count()
    if not n:
        return None
    words = -(-n * BITS_PER_KEY // 64)
    place = F.explode(F.array(*[_place(F.col("key"), level, i, words) for i in range(HASHES)]))
    found = (keys.select(place.alias("place"))
             .groupBy(F.expr("cast(place div 64 as int)").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).collect())
    bits = dict(map(tuple, found))
    return ",".join(str(bits.get(i, 0)) for i in range(words)), words


def _holds(held: tuple[str, int], key: Column, level: int) -> Column:
    words = F.split(F.lit(held[0]), ",").cast("array<bigint>")  # folded to a constant by Spark
    result = F.lit(True)
    for i in range(HASHES):
        place = _place(key, level, i, held[1])
        word = F.element_at(words, (F.floor(place / 64) + 1).cast("int"))
        result = result & (F.getbit(word, (place % 64).cast("int")) == 1)
    return result


def cascade(listed: DataFrame, universe: DataFrame):
    """A function from a key column to whether it is listed, exact for keys of ``universe``.

    Both tables have the column key; listed keys outside the universe are of no account."""
    inside = universe.join(listed.distinct(), "key", "left_semi")
    outside = universe.join(listed, "key", "left_anti")
    filters, held, other = [], inside, outside
    while made := _filter(held, len(filters)):
        filters.append(made)
        wrong = other.where(_holds(made, F.col("key"), len(filters) - 1))
        held, other = wrong, held

    def is_listed(key: Column) -> Column:
        answer = F.lit(len(filters) % 2 == 1)
        for level in reversed(range(len(filters))):
            answer = F.when(_holds(filters[level], key, level), answer).otherwise(level % 2 == 1)
        return answer
    return is_listed


def _ranges(listed: DataFrame, universe: DataFrame) -> int:
    """Into how many ranges keys are dealt so that no filter of a cascade grows too large."""
    most = max(listed.count(), MISTAKEN * universe.count())
    return max(1, math.ceil(most / FILTER_KEYS))


def _range_of(key: str | Column, ranges: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit("range")), F.lit(ranges))


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``pages`` (url, ...) with host, path, rule and verdict.

    ``rules`` has host, path and verdict (allow or block). rule is the longest rule that fits
    (of equally long ones, that with the longer host), as host and path in one; URLs that no
    rule fits have a null rule and are allowed. Null URLs and those without ``://`` have an
    empty host and path. Other columns of any name stay, but for host, path, rule and verdict,
    which are replaced. A rule that is both allowed and blocked allows."""
    rules = rules.select(F.concat("host", "path").alias("key"), "verdict",
                         F.size(F.split("host", r"\.")).alias("labels"),
                         F.char_length("path").alias("length")).distinct()
    host, path = url_parts()
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    pages = pages.select(F.struct(*kept).alias("page"), host.alias("host"), path.alias("path"))
    # the forms that rules take: so many labels of a host, so many characters of a path
    shapes = [tuple(x) for x in rules.select("labels", "length").distinct()
              .orderBy(F.desc("labels"), F.desc("length")).collect()]
    keys = F.array_compact(F.array(*[
        F.when((F.col("host") != "") & (F.char_length("path") >= length),
               F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length)))
        for labels, length in shapes])) if shapes else F.array().cast("array<string>")
    universe = materialize(pages.sparkSession, pages.select(F.explode(keys).alias("key")).distinct(), "url-keys")
    ranges = _ranges(rules, universe)
    none = F.array().cast("array<string>")
    pages = pages.withColumns({"allow": none, "block": none})
    for i in range(ranges):
        own = _range_of("key", ranges) == i
        for verdict in ("allow", "block"):
            is_listed = cascade(rules.where((F.col("verdict") == verdict) & own), universe.where(own))
            found = F.filter(keys, lambda key: (_range_of(key, ranges) == i) & is_listed(key))
            pages = pages.withColumn(verdict, F.concat(verdict, found))
        if ranges > 1:
            pages = materialize(pages.sparkSession, pages, "judged-urls")
    # of equally long rules, that with the longer host
    fits = F.filter(keys, lambda key: F.array_contains("allow", key) | F.array_contains("block", key))
    longest = F.aggregate(fits, F.lit(None).cast("string"), lambda best, key: F.when(
        best.isNull() | (F.char_length(key) > F.char_length(best)), key).otherwise(best))
    pages = pages.withColumn("rule", longest)
    allowed = F.col("rule").isNull() | F.array_contains("allow", F.col("rule"))
    return pages.select("page.*", "host", "path", "rule",
                        F.when(allowed, "allow").otherwise("block").alias("verdict"))
