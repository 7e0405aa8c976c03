"""Judge URLs by a list of canonical host and path prefixes.

A blocked Bloom filter of the listed entries, whose size has a fixed bound, lets only
possible hits through to an exact join with the list, which removes false positives.
The same addresses are judged once, however many pages share them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agripanel.llm.common import read_table

WORDS = 4  # of 64 bits in a block of the filter; each entry sets one bit in each
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host with A-Z lower-cased, path without query and fragment); both empty for a null or a text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> list[Column]:
    """For each word of a block the bit that ``key`` sets."""
    mixed = F.xxhash64(key, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(mixed, 6 * i).bitwiseAND(63).cast("int")) for i in range(WORDS)]


def bloom_filter(keys: DataFrame, bits_per_key: int = 12, most_blocks: int = 1 << 18) -> tuple[DataFrame, int]:
    """(table of the filter's non-empty blocks, number of blocks) for the column ``key``.

    At most ``most_blocks`` rows of 40 bytes whatever the length of the list; a fuller filter
    only lets more through to the exact join.
    """
    blocks = min(most_blocks, max(1, math.ceil(keys.count() * bits_per_key / (64 * WORDS))))
    bits = [F.bit_or(bit).alias(f"word_{i}") for i, bit in enumerate(_bits(F.col("key")))]
    return keys.groupBy(_block(F.col("key"), blocks).alias("block")).agg(*bits), blocks


def judge_urls(urls: DataFrame, rules: DataFrame, url_column: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``urls`` (columns of these names are replaced).

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains where the URL's path starts
    with the rule's; the longest wins, and of equal ones the greater verdict.  URLs that no rule fits
    get a null rule and the verdict ``otherwise``.
    """
    listed = rules.select(F.concat("host", "path").alias("key"), "path", "verdict").groupBy("key").agg(
        F.max("verdict").alias("listed_verdict"), F.max(F.length("path")).alias("path_length")
    )
    lengths = [r[0] for r in listed.select("path_length").distinct().orderBy("path_length").collect()]  # no more than a path is long
    filter_blocks, blocks = bloom_filter(listed)

    host, path = url_parts(F.col(url_column))
    placed = urls.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.filter(F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]), lambda p: p.isNotNull())
    addresses = placed.select("host", "path").distinct()
    keys = addresses.withColumn("suffix", F.explode(suffixes)).withColumn("prefix", F.explode(prefixes)).select(
        "host", "path", F.concat("suffix", "prefix").alias("key")
    )
    possible = keys.withColumn("block", _block(F.col("key"), blocks)).join(F.broadcast(filter_blocks), "block").where(_all_set())
    best = possible.join(listed, "key").groupBy("host", "path").agg(F.max(F.struct(F.length("key"), "listed_verdict", "key")).alias("best"))
    found = best.select("host", "path", F.col("best.key").alias("rule"), F.col("best.listed_verdict").alias("verdict"))
    return placed.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(otherwise)))


def _all_set() -> Column:
    """Whether a key's bits are set in the block joined to it."""
    found = F.lit(True)
    for i, bit in enumerate(_bits(F.col("key"))):
        found &= F.col(f"word_{i}").bitwiseAND(bit) != 0
    return found


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, the rule that decides on it and the verdict."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
