"""Judge URLs by a list of hosts and path beginnings.

Every beginning of a URL that could be listed is looked up in a blocked Bloom filter of
the list; possible hits go to an exact join, which removes false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.tables import save, small

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
KEYS_PER_BLOCK, MOST_BLOCKS, BITS = 4, 1 << 23, 5


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def bloom_blocks(keys: DataFrame, n: int) -> tuple[int, np.ndarray]:
    """The filter: 64-bit blocks, each key setting up to ``BITS`` bits of one block.
    It has at most ``MOST_BLOCKS`` blocks (64 MB); a longer list gives more false hits,
    which the join removes."""
    blocks = min(n // KEYS_PER_BLOCK + 1, MOST_BLOCKS)
    mask = F.lit(0).cast("long")
    for k in range(BITS):
        mask = mask.bitwiseOR(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {34 + 6 * k}) & 63 as int))"))
    made = keys.select(F.xxhash64("key").alias("hash")).groupBy(F.pmod("hash", F.lit(blocks)).alias("block")).agg(F.bit_or(mask).alias("bits"))
    bits = np.zeros(blocks, np.uint64)
    rows = made.toPandas()
    bits[rows["block"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return blocks, bits


def _possible(filter_):
    @F.arrow_udf("boolean")
    def possible(hashes: pa.Array) -> pa.Array:
        blocks, bits = filter_.value
        signed = hashes.to_numpy(zero_copy_only=False).astype(np.int64)
        own, mask = signed.view(np.uint64), np.zeros(len(signed), np.uint64)
        for k in range(BITS):
            mask |= np.uint64(1) << ((own >> np.uint64(34 + 6 * k)) & np.uint64(63))
        return pa.array((bits[signed % blocks] & mask) == mask)
    return possible


def judged(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``urls`` (page_id, url) with host, path, rule and verdict.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all
    subdomains if the URL's path starts with the rule's; the longest wins (then the one
    with the longer host, then block). A URL that no rule fits is allowed, rule null. A
    null URL, or one without ``://``, has an empty host and path. Repeated rows stay.
    """
    key = F.concat("host", "path")
    listed = save(rules.where("host is not null and path is not null").groupBy("host", "path")
                  .agg(F.max("verdict").alias("verdict")).withColumn("key", key), "url-rules")
    lengths = [r[0] for r in listed.select(F.length("path")).distinct().collect()] or [0]
    filter_ = urls.sparkSession.sparkContext.broadcast(bloom_blocks(listed, listed.count()))
    parsed = urls.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    head = F.substring("path", 1, max(lengths))
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size("labels")),
                        lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    sizes = F.filter(F.array(*map(F.lit, sorted(lengths))), lambda n: n <= F.length("head"))
    heads = parsed.select("host", head.alias("head")).distinct().withColumn("labels", labels)
    tried = (heads.select("host", "head", F.explode(hosts).alias("of")).select("host", "head", "of", F.explode(sizes).alias("n"))
             .select("host", "head", "of", F.expr("substring(head, 1, n)").alias("start")))
    hits = tried.where(_possible(filter_)(F.xxhash64(F.concat("of", "start"))))
    rule = F.struct(F.length("key").alias("length"), F.length("rule_host").alias("host_length"), F.col("verdict"), F.col("key").alias("rule"))
    exact = listed.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), "verdict", "key")
    best = save(hits.join(small(exact), (F.col("of") == F.col("rule_host")) & (F.col("start") == F.col("rule_path")))
                .groupBy(F.col("host").alias("for_host"), F.col("head").alias("for_head")).agg(F.max(rule).alias("best")), "fitting-rules")
    return (parsed.join(small(best), (F.col("host") == F.col("for_host")) & (head == F.col("for_head")), "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
