"""Near duplicates by SimHash fingerprints, found with BK-trees.

Two fingerprints within ``radius`` bits agree on all but ``radius`` of any ``blocks``
blocks of bits. Fingerprints that share such a choice of blocks meet in a shard; there
each shard's BK-tree answers which are within the radius, following only the edges that
can lead to one.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected, grouped
from platewise.llm.tables import save, small

SHARD = 512
QUERIES = 8


def fingerprint(text: bytes, words: int) -> int:
    """A bit is set if over half of the shingles' hashes have it; zero without words."""
    parts = text.lower().split()
    if not parts:
        return 0
    shingles = [b" ".join(parts)] if len(parts) < words else map(b" ".join, zip(*(parts[i:] for i in range(words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def _fingerprints(words: int):
    def make(batches):
        for batch in batches:
            prints = [fingerprint(t or b"", words) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "print"])
    return make


class BKTree:
    """Fingerprints in a tree whose edges carry the Hamming distance to the parent."""

    def __init__(self, prints: np.ndarray):
        """Built level by level: of the nodes at one distance from a parent, the first
        becomes its child and the others go below that child."""
        self.prints = prints
        edges, parent, members = [], np.zeros(len(prints) - 1, np.int64), np.arange(1, len(prints))
        while len(members):
            distance = np.bitwise_count(prints[members] ^ prints[parent]).astype(np.int64)
            _, first, group = np.unique(parent * 65 + distance, return_index=True, return_inverse=True)
            edges.append(np.stack([parent[first], distance[first], members[first]]))
            child = members[first][group]
            below = child != members
            members, parent = members[below], child[below]
        table = np.concatenate(edges, axis=1) if edges else np.zeros((3, 0), np.int64)
        table = table[:, np.argsort(table[0], kind="stable")]
        self.distance, self.child = table[1], table[2]
        self.first = np.searchsorted(table[0], np.arange(len(prints) + 1))

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions (query, node) of all pairs at most ``radius`` bits apart."""
        query, node, found = np.arange(len(queries)), np.zeros(len(queries), np.int64), []
        while len(query):
            distance = np.bitwise_count(queries[query] ^ self.prints[node]).astype(np.int64)
            near = distance <= radius
            found.append((query[near], node[near]))
            fan = self.first[node + 1] - self.first[node]
            edge = np.arange(fan.sum()) + np.repeat(self.first[node] - np.cumsum(fan) + fan, fan)
            query, distance = np.repeat(query, fan), np.repeat(distance, fan)
            follow = np.abs(self.distance[edge] - distance) <= radius
            query, node = query[follow], self.child[edge[follow]]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _shard_links(radius: int):
    """Within a shard, link every fingerprint to the smallest of its group, so that the
    links grow with the fingerprints and not with their pairs."""
    def search(rows: pa.Table) -> pa.Table:
        prints, in_tree = rows["print"].to_numpy(), rows["in_tree"].to_numpy()
        nodes, queries = np.unique(prints[in_tree]), np.unique(prints)
        node, label = np.zeros((2, 0), np.int64)
        if len(nodes):
            query, found = BKTree(nodes.view(np.uint64)).within(queries.view(np.uint64), radius)
            node, label = grouped(queries[query], nodes[found])
        return pa.table({"a": node, "b": label})
    return search


def _keys(masks: list[int], *within: str) -> Column:
    return F.explode(F.array(*(F.xxhash64(*within, F.lit(i), F.col("print").bitwiseAND(F.lit(m - 2**64 if m >= 2**63 else m)))
                               for i, m in enumerate(masks))))


def _split(keyed: DataFrame, radius: int) -> DataFrame:
    """Crowded keys made more specific. Of ``radius + 1`` classes of bits, two fingerprints
    within the radius agree on one at least, so they still meet; each pass deals the bits to
    classes that cut across the blocks and the classes before."""
    n = radius + 1
    for step in (1, n):
        crowded = save(keyed.groupBy(F.col("key").alias("of")).count().where(F.col("count") > SHARD).select("of"), "crowded-keys")
        if crowded.isEmpty():
            break
        crowded, masks = small(crowded), [sum(1 << i for i in range(64) if i // step % n == c) for c in range(n)]
        finer = keyed.join(crowded, F.col("key") == F.col("of"), "left_semi").select("print", _keys(masks, "key").alias("key"))
        keyed = save(keyed.join(crowded, F.col("key") == F.col("of"), "left_anti").unionByName(finer), "fingerprint-keys")
    return keyed


def _links(prints: DataFrame, radius: int, blocks: int) -> DataFrame:
    """Keys that stay crowded get several trees, and each tree's queries several tasks."""
    size = 64 // blocks
    whole = [((1 << (64 if i == blocks - 1 else size * (i + 1))) - 1) & ~((1 << size * i) - 1) for i in range(blocks)]
    masks = [sum(whole[i] for i in chosen) for chosen in combinations(range(blocks), blocks - radius)]
    keyed = _split(save(prints.select("print", _keys(masks).alias("key")), "fingerprint-keys"), radius)
    hot = save(keyed.groupBy("key").count().where(F.col("count") > SHARD).select(
        F.col("key").alias("of"), "count", F.ceil(F.col("count") / SHARD).alias("trees"),
        F.ceil(F.col("count") / (QUERIES * SHARD)).alias("parts")), "hot-keys")
    tree, part = F.pmod(F.xxhash64("print"), F.col("trees")), F.pmod(F.xxhash64("print", F.lit(1)), F.col("parts"))
    places = F.array_union(F.transform(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1), lambda t: F.struct(t.alias("tree"), part.alias("part"))),
                           F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda p: F.struct(tree.alias("tree"), p.alias("part"))))
    one = F.lit(1).cast("long")
    dealt = (keyed.join(small(hot.drop("count")), F.col("key") == F.col("of"), "left")
             .withColumn("trees", F.coalesce("trees", one)).withColumn("parts", F.coalesce("parts", one))
             .select("key", "print", tree.alias("own"), F.explode(places).alias("at")))
    more = hot.agg(F.sum(F.col("count") * (F.col("trees") + F.col("parts")))).first()[0] or 0
    shards = (keyed.count() + more) // SHARD + 1
    return (dealt.select("print", (F.col("own") == F.col("at.tree")).alias("in_tree"),
                         F.pmod(F.xxhash64("key", "at.tree", "at.part"), F.lit(shards)).alias("shard"))
            .groupBy("shard").applyInArrow(_shard_links(radius), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, blocks: int = 4) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) linked by fingerprints within ``radius`` bits.

    Returns one row per input row: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id reachable over links. Words are separated by ASCII white space and
    compared with A-Z in lower case; a text without words (or null) has fingerprint zero and
    is linked like any other. A null doc_id never names a component unless all of its ids
    are null. ``blocks`` above ``radius`` sets how specific a shard's key is: 4 blocks have
    16 bits in common, 6 have 32, for billions of different fingerprints.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = save(docs.select("doc_id", "text").mapInArrow(_fingerprints(words), f"doc_id {id_type}, print bigint"), "fingerprints")
    prints = save(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected(save(_links(prints, radius, blocks), "fingerprint-links"))
    rooted = save(prints.join(roots, F.col("print") == F.col("node"), "left")
                  .select("print", "first", F.coalesce("root", "print").alias("root")), "fingerprint-roots")
    named = rooted.groupBy(F.col("root").alias("group")).agg(F.min("first").alias("component_id"))
    names = rooted.join(named, F.col("root") == F.col("group")).select(F.col("print").alias("of"), "component_id")
    return (marked.join(names, F.col("print") == F.col("of"))
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))


def one_of_each(docs: DataFrame, words: int = 3, radius: int = 3, blocks: int = 4) -> DataFrame:
    """One row of each group of near duplicates in ``docs``, with its own columns: the one with
    the smallest doc_id. Rows are told apart by a number of their own, so different texts that
    share a doc_id, or have none, are each judged by their text."""
    rows = save(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-rows")
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    groups = near_duplicates(rows.select(place.alias("doc_id"), F.col("doc.text").alias("text")), words, radius, blocks)
    kept = groups.where("doc_id.row = component_id.row").select("doc_id.row")
    return rows.join(kept, "row", "left_semi").select("doc.*")
