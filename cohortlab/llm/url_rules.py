"""URL rules looked up in a cascade of Bloom filters.

A rule names a host and the start of a path; the keys that a URL could match are the
ends of its host joined to the starts of its path.  Level one of a cascade encodes the
listed keys; level two the unlisted keys of the corpus that level one lets through;
level three the listed keys that level two lets through, and so on until none is
left.  For every key of the corpus the first level that rejects it then tells exactly
whether it is listed, and judging a URL needs neither a join nor the list itself.

All work is done by DataFrame functions.  Levels are sized by the number of rules and
the logarithm of the number of keys, and only their bytes reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.storage import Scratch
from cohortlab.sources.tables import read_table

# (verdict, host, start of the path): kept and refused parts of the crawl.
RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
         ("block", "net", "/es/"), ("block", "net", "/fr/")]
MAX_RULES = 20_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Bits in one byte of a filter: values below 128 are also characters.
_BITS = 7


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path) of a URL: host lower-cased in A-Z; both empty without "://" or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return F.translate(host, _UPPER, _LOWER), path


def _positions(key: Column, bits: int, hashes: int, level: int) -> list[Column]:
    return [F.pmod(F.xxhash64(F.lit(level * 64 + i), key), F.lit(bits)) for i in range(hashes)]


class _Level:
    """One Bloom filter, kept as the bytes of a literal."""

    def __init__(self, keys: DataFrame, count: int, rate: float, number: int):
        self.hashes = max(1, round(-math.log2(rate)))
        self.bits = max(64, math.ceil(1.45 * count * -math.log2(rate)))
        self.number = number
        set_bits = keys.select(F.explode(F.array(*_positions(F.col("key"), self.bits, self.hashes, number)))
                               .alias("bit"))
        place = (F.col("bit") % _BITS).cast("int")
        rows = (set_bits.groupBy(F.floor(F.col("bit") / _BITS).alias("byte"))
                .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), place)).alias("value")))
        data = bytearray(self.bits // _BITS + 1)
        for byte, value in rows.toLocalIterator():
            data[byte] = value
        self.data = F.lit(data)

    def has(self, key: Column) -> Column:
        tests = []
        for bit in _positions(key, self.bits, self.hashes, self.number):
            byte = F.substring(self.data, (F.floor(bit / _BITS) + 1).cast("int"), F.lit(1))
            value = F.ascii(byte.cast("string"))
            tests.append(F.call_function("getbit", value, (bit % _BITS).cast("int")) == 1)
        return reduce(Column.__and__, tests)


class KeyCascade:
    """Exact membership in a list of keys, for every key of a given universe."""

    def __init__(self, listed: DataFrame, universe: DataFrame, scratch: Scratch, name: str):
        """listed: distinct keys, at most MAX_RULES.  universe: every key that will be asked for."""
        count = listed.count()
        if count > MAX_RULES:
            raise ValueError(f"{count} rules; filters are made for at most {MAX_RULES}")
        self.levels: list[_Level] = []
        if not count:
            return
        keys = universe.agg(F.approx_count_distinct("key")).first()[0]
        first = _Level(listed, count, min(0.5, count / max(1, keys)), 0)
        self.levels.append(first)
        # About as many as the listed keys, whatever the size of the universe.
        passed = scratch.store(universe.filter(first.has(F.col("key"))).join(listed, "key", "left_anti").distinct(),
                               f"{name}-0")
        held, other = passed, listed
        while count := held.count():
            level = _Level(held, count, 0.5, len(self.levels))
            self.levels.append(level)
            wrong = scratch.store(other.filter(level.has(F.col("key"))), f"{name}-{len(self.levels)}")
            held, other = wrong, held

    def has(self, key: Column) -> Column:
        listed = F.lit(len(self.levels) % 2 == 1)
        for n in reversed(range(len(self.levels))):
            listed = F.when(self.levels[n].has(key), listed).otherwise(F.lit(n % 2 == 1))
        return listed


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]]) -> DataFrame:
    """(verdict, host, path) rows of a short list of rules."""
    rows = F.array(*(F.struct(*(F.lit(v).alias(n) for v, n in zip(r, ("verdict", "host", "path")))) for r in rules))
    return spark.range(1).select(F.inline(rows))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add host, path, rule and verdict to every row, by its url.

    A rule (verdict, host, path) fits its host and all subdomains when the URL's path
    starts with the rule's.  The longest host and path wins, then the longer host, then
    block.  A URL that no rule fits is on no list: its rule is null and it is allowed.
    Null URLs and those without "://" have an empty host and path.  Repeated rows are
    judged alike; columns that are named like the four new ones are replaced.
    """
    scratch = Scratch(pages.sparkSession, "url-rules")
    rules = scratch.store(rules.select("verdict", F.translate("host", _UPPER, _LOWER).alias("host"), "path")
                          .distinct(), "rules")
    shapes = sorted((r.labels, r.length) for r in rules.select(
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect())
    host, path = url_parts(F.col("url"))
    judged = pages.withColumns({"host": host, "path": path})

    def candidate(labels: int, length: int) -> Column:
        key = F.concat(F.substring_index("host", ".", -labels), F.left("path", F.lit(length)))
        return F.when(F.length("path") >= length, key)

    keys = [candidate(*shape) for shape in shapes]
    if not keys:
        return judged.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    universe = judged.select(F.explode(F.array(*keys)).alias("key")).filter("key IS NOT NULL")
    named = rules.select("verdict", F.concat("host", "path").alias("key"))
    blocked, allowed = (KeyCascade(named.filter(F.col("verdict") == v).select("key").distinct(), universe,
                                   scratch, v) for v in ("block", "allow"))

    def rule(key: Column, labels: int, verdict: str) -> Column:
        return F.struct(F.length(key).alias("size"), F.lit(labels).alias("labels"), F.lit(verdict).alias("verdict"),
                        key.alias("rule"))

    # A path that is shorter than a rule's has no key, and filters know nothing of missing keys.
    found = F.array(*(F.when(k.isNotNull() & blocked.has(k), rule(k, labels, "block"))
                      .when(k.isNotNull() & allowed.has(k), rule(k, labels, "allow"))
                      for k, (labels, _) in zip(keys, shapes)))
    best = F.array_max(F.filter(found, lambda x: x.isNotNull()))
    return (judged.withColumn("_best", best)
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit("allow"))})
            .drop("_best"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page's URL by the crawl's allow and block rules."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).select("page_id", "host", "path", "rule", "verdict")
