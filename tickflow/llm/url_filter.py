"""URL rules by host and path, looked up in a cascade of Bloom filters.

A rule's key is a host and the start of a path, such as ``example.net/en/``.  The
keys that a corpus's URLs could match are known, so filters can be exact for them:
the first holds the listed keys, the next those that the first takes for listed by
mistake, the third the listed ones that the second takes for mistakes, and so on
until no key is mistaken.  URLs are then judged row by row, without a join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.tables import stored, table

HASHES = 6  # positions of a key in a filter
BITS = 9  # of a filter for each key: one in 64 others is mistaken

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url) -> tuple[Column, Column]:
    """Host (in lower case) and path of a URL; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring({url}, instr({url}, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return F.translate(host, _UPPER, _LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def _positions(key: Column, level: int, bits: int) -> Column:
    one, two = F.xxhash64(key, F.lit(level)), F.xxhash64(F.lit(level), key)
    return F.array(*[F.pmod(one.bitwiseXOR(F.shiftleft(two, 5 * k)), F.lit(bits)) for k in range(HASHES)])


class BloomFilter:
    """A filter as a constant array of 64-bit words, tested by built-in functions."""

    def __init__(self, keys: DataFrame, level: int):
        self.level = level
        self.bits = 64 * math.ceil(BITS * max(1, keys.count()) / 64)
        at = keys.select(F.explode(_positions(F.col("key"), level, self.bits)).alias("at"))
        words = at.groupBy(F.expr("at div 64").alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(at % 64 as int)))").alias("set"))
        found = {r["word"]: r["set"] for r in words.collect()}
        self.words = ",".join(str(found.get(k, 0)) for k in range(self.bits // 64))

    def holds(self, key: Column) -> Column:
        words = F.split(F.lit(self.words), ",").cast("array<bigint>")
        at = _positions(key, self.level, self.bits)
        return F.forall(at, lambda p: F.getbit(F.element_at(words, (F.floor(p / 64) + 1).cast("int")), (p % 64).cast("int")) == 1)


def cascade(keys: DataFrame) -> list[BloomFilter]:
    """Filters that tell apart the ``key`` rows with ``listed`` true and false.

    Their size grows with the number of listed keys.
    """
    levels: list[BloomFilter] = []
    held, others = keys.where("listed"), keys.where("not listed")
    while not held.isEmpty():
        levels.append(BloomFilter(held, len(levels)))
        held, others = others.where(levels[-1].holds(F.col("key"))), held
    return levels


def is_listed(levels: list[BloomFilter], key: Column) -> Column:
    """Whether a key is listed: it is if the last filter in a row that holds it is one of listed keys."""
    answer = F.lit(False) if len(levels) % 2 == 0 else F.lit(True)
    for level in reversed(levels):
        answer = F.when(level.holds(key), answer).otherwise(F.lit(level.level % 2 == 1))
    return answer


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Judge the ``url`` of each page by the longest rule that fits.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``block`` or ``allow``).  A rule
    fits its host and all subdomains if the URL's path starts with the rule's.
    If the same rule is listed both ways, it blocks.  Adds ``host``, ``path``,
    ``rule`` (the rule's key or null) and ``verdict``, which is ``allow`` where no
    rule fits, as for null URLs and those without a host; columns of these names
    are replaced.
    """
    host, path = host_and_path("url")
    pages = pages.withColumns({"host": host, "path": path})
    rules = rules.select(F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("start"), "verdict")
    # Rules come in few forms: so many labels of the host, so many characters of the path.
    forms = rules.select("labels", "start").distinct().collect()
    labels = F.size(F.split("host", r"\."))
    keys = F.array_compact(F.array(*[
        F.when((labels >= f.labels) & (F.length("path") >= f.start), F.concat(F.substring_index("host", ".", -f.labels), F.substring("path", 1, f.start)))
        for f in forms
    ])) if forms else F.array().cast("array<string>")
    universe = pages.select(F.explode(keys).alias("key")).distinct()
    listed = rules.groupBy("key").agg(F.min(F.col("verdict") != "block").alias("allow"))
    universe = stored(universe.join(listed, "key", "left"), "url-keys")
    blocked, allowed = (cascade(universe.select("key", F.coalesce(F.col("allow") == way, F.lit(False)).alias("listed"))) for way in (False, True))
    fits = F.filter(keys, lambda k: is_listed(blocked, k) | is_listed(allowed, k)) if blocked or allowed else F.filter(keys, lambda k: F.lit(False))
    longest = F.array_max(F.transform(fits, lambda k: F.struct(F.length(k).alias("length"), k.alias("key"))))
    verdict = F.when(F.col("rule").isNotNull() & is_listed(blocked, F.col("rule")), "block").otherwise("allow")
    return pages.withColumn("rule", longest.key).withColumn("verdict", verdict)


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all pages by the example rules: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``."""
    rules = spark.createDataFrame(
        [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")],
        "host string, path string, verdict string",
    )
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")
