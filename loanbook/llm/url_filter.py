"""Judges pages by their address: rules for sites and folders, and a list of unwanted ones.

An entry is an address without scheme, query and fragment, its host in lower
case. It stands for its host and all subdomains. If its path ends in a slash it
covers whatever lies below, otherwise just this page. So an entry covers a page
if it equals one of the page's own broader addresses, and only those are made
that are as broad as some entry (labels of the host, folders of the path).

A blocked Bloom filter of the entries is small enough for every task. It turns
away nearly all addresses that aren't listed, and a hash join with the entries
removes those that pass by chance. All of it is built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.scratch import saved, small

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
UNWANTED = ["spam-farm.example.org/", "cheap-pills.example.com/"]  # sites made for search engines

WORDS = 8  # 64-bit words of a block; an entry sets one bit in each
ENTRIES_A_BLOCK = 40  # 13 bits for each: of 300 addresses that aren't listed, about one passes
MOST_BLOCKS = 1 << 18  # some 20 MB. Beyond 10 million entries more addresses pass, and the join has more to remove


def address(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    text, parts = F.coalesce(url, F.lit("")), "://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, parts, 1), upper, upper.lower()), F.regexp_extract(text, parts, 2)


def _count(text: str, mark: str) -> Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit(mark), F.lit("")))


def _entries(rules: DataFrame, unwanted: DataFrame) -> DataFrame:
    """(entry, labels, folders, is_rule, verdict), once each; ``folders`` is 0 for a single page."""
    listed = rules.select("address", "verdict", F.lit(True).alias("is_rule")).union(
        unwanted.select("address", F.lit("block"), F.lit(False)))
    host, path = address(F.when(F.contains("address", F.lit("://")), F.col("address")).otherwise(F.concat(F.lit("://"), "address")))
    return (listed.select(host.alias("host"), path.alias("path"), F.struct("is_rule", "verdict").alias("says")).where("host <> ''")
            .groupBy("host", "path").agg(F.max("says").alias("says"))
            .select(F.concat("host", "path").alias("entry"), (_count("host", ".") + 1).alias("labels"),
                    F.when(F.endswith("path", F.lit("/")), _count("path", "/")).otherwise(0).alias("folders"), "says.*"))


def _with_bits(rows: DataFrame, blocks: int) -> DataFrame:
    """Adds the block of ``entry`` and its bit in each of the block's words."""
    hashed = rows.withColumns({"block": F.pmod(F.xxhash64("entry"), F.lit(blocks)), "places": F.xxhash64("entry", F.lit("places"))})
    return hashed.withColumns({f"bit{i}": F.expr(f"shiftleft(1L, CAST(shiftright(places, {6 * i}) & 63 AS INT))") for i in range(WORDS)})


def _bloom_filter(entries: DataFrame, blocks: int) -> DataFrame:
    return _with_bits(entries, blocks).groupBy("block").agg(*[F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(WORDS)])


def judged(pages: DataFrame, rules: DataFrame, unwanted: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` has address and verdict (allow or block), ``unwanted`` has address.
    The longest rule that covers a page decides; of equally long ones, the one with
    more host labels. Where no rule does, ``rule`` is null and the page is blocked
    if it is unwanted, else allowed. Entries may be written with a scheme. Null and
    empty ones are ignored, and a rule given twice with both verdicts blocks. Null
    urls and those without ``://`` have an empty host, which no entry covers.
    """
    entries = saved(_entries(rules, unwanted), "url-entries")
    blocks = min(MOST_BLOCKS, entries.count() // ENTRIES_A_BLOCK + 1)
    host, path = address(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))

    # There are no more kinds than host labels times folders.
    kinds = F.broadcast(entries.select("labels", "folders").distinct())
    broader = urls.where("host <> ''").join(kinds, (F.col("labels") <= _count("host", ".") + 1) & (F.col("folders") <= _count("path", "/"))).select(
        "host", "path", F.expr("concat(substring_index(host, '.', -labels), "
                               "if(folders = 0, path, concat(substring_index(path, '/', folders), '/')))").alias("entry"))
    in_filter = reduce(Column.__and__, [F.col(f"word{i}").bitwiseAND(F.col(f"bit{i}")) != 0 for i in range(WORDS)])
    possible = (_with_bits(broader, blocks).join(F.broadcast(_bloom_filter(entries, blocks)), "block").where(in_filter)
                .select("host", "path", "entry").distinct())
    best = F.max(F.struct("is_rule", F.length("entry").alias("length"), "labels", "verdict", "entry")).alias("best")
    covered = saved(possible.join(small(entries), "entry").groupBy("host", "path").agg(best), "url-verdicts")
    return urls.join(small(covered), ["host", "path"], "left").select(
        "page_id", "host", "path", F.when(F.col("best.is_rule"), F.col("best.entry")).alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by ``RULES`` and ``UNWANTED``."""
    rules = F.array(*[F.struct(F.lit(a).alias("address"), F.lit(v).alias("verdict")) for a, v in RULES])
    unwanted = F.explode(F.array(*map(F.lit, UNWANTED))).alias("address")
    one = spark.range(1)
    return judged(spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet"), one.select(F.inline(rules)), one.select(unwanted))
