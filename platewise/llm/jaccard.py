"""Near duplicates by Jaccard similarity of word shingles, joined as points of a metric space.

``1 - similarity`` is a distance, so texts close to each other are about equally far from any
third one. Texts are compared only inside regions around pivots, and a text near a border
belongs to the regions on both sides. Texts that share nothing are all at distance one, where
no pivot tells them apart. Therefore texts too much of which occurs nowhere else are set
aside first, and the first pivots are taken from texts that share a rare shingle. Regions too
large for one task are divided around more pivots, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.components import connected, grouped
from platewise.llm.tables import save, small

MIX = np.uint64(0x9E3779B97F4A7C15)
PIVOTS = 16
TEXTS = 4096
SHINGLES = 1 << 21
COLUMNS = 4096


def shingles(text: bytes, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; of all words, if they are fewer."""
    parts = [xxhash.xxh3_64_intdigest(w) for w in text.lower().split()]
    if not parts:
        return np.zeros(0, np.int64)
    size = min(words, len(parts))
    hashes, mixed = np.array(parts, np.uint64), np.zeros(len(parts) - size + 1, np.uint64)
    for k in range(size):
        mixed = (mixed ^ hashes[k:len(parts) - size + 1 + k]) * MIX
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed.view(np.int64))


def _lists(rows: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    return pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(np.concatenate([np.zeros(0, np.int64), *rows]))).cast(pa.list_(pa.int64()))


def _shingled(words: int, share: int):
    """Adds to each text the size of its set, a digest of the set, and every ``share``-th of
    its shingles by hash."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t or b"", words) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary())
            kept = sets if share == 1 else [s[s % share == 0] for s in sets]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).columns, pa.array([len(s) for s in sets], pa.int64()), digests, _lists(kept)],
                                             [*batch.drop_columns(["text"]).schema.names, "n", "digest", "shingles"])
    return add


def overlaps(sets: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many shingles each set has in common with each of the others."""
    flat, other = np.concatenate(sets), np.concatenate(others)
    common = np.intersect1d(flat, other)
    row, column = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.repeat(np.arange(len(others)), [len(s) for s in others])
    at, to = np.searchsorted(common, flat), np.searchsorted(common, other)
    fits = at < len(common), to < len(common)
    fits[0][fits[0]] = common[at[fits[0]]] == flat[fits[0]]
    fits[1][fits[1]] = common[to[fits[1]]] == other[fits[1]]
    at, row, to, column = at[fits[0]], row[fits[0]], to[fits[1]], column[fits[1]]
    total = np.zeros((len(sets), len(others)), np.float32)
    for start in range(0, len(common), COLUMNS):
        left, right = np.zeros((len(sets), COLUMNS), np.float32), np.zeros((len(others), COLUMNS), np.float32)
        here, there = (at >= start) & (at < start + COLUMNS), (to >= start) & (to < start + COLUMNS)
        left[row[here], at[here] - start] = 1
        right[column[there], to[there] - start] = 1
        total += left @ right.T
    return total.astype(np.int64)


def _sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [s for chunk in column.chunks for s in np.split(chunk.flatten().to_numpy(), np.cumsum(chunk.value_lengths().to_numpy())[:-1])]


def _links(percent: int):
    """Within a region, link every text to the first of those it is connected with."""
    def compare(rows: pa.Table) -> pa.Table:
        node, n, sets = rows["node"].to_numpy(), rows["n"].to_numpy(), _sets(rows["shingles"])
        both = overlaps(sets, sets)
        a, b = np.nonzero(100 * both >= percent * (n[:, None] + n - both))
        member, root = grouped(node[a], node[b])
        return pa.table({"a": member, "b": root})
    return compare


def _may_differ(n: Column, percent: int) -> Column:
    """How many of its shingles a text can have that a text it is linked with lacks."""
    return F.floor(n * (100 - percent) / 100)


def _around_shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """First regions (region, node, n). Two linked texts have one of their rarest shingles in
    common, since neither can lack more than a few of the other's; the first text with that
    shingle is their pivot."""
    each = sets.select("node", "n", F.explode("shingles").alias("shingle"))
    spread = save(each.groupBy("shingle").agg(F.count("*").alias("texts")).where(F.col("texts") > 1), "shared-shingles")
    rare = (each.join(spread, "shingle").groupBy("node", "n").agg(F.sort_array(F.collect_list(F.struct("texts", "shingle"))).alias("shared"))
            .withColumn("needed", _may_differ(F.col("n"), percent) + 1 - (F.col("n") - F.size("shared"))).where(F.col("needed") > 0)
            .select("node", "n", F.explode(F.slice("shared", F.lit(1), F.col("needed").cast("int"))).alias("of"))
            .select("node", "n", F.col("of.shingle").alias("shingle")))
    rare = save(rare, "rare-shingles")
    pivots = save(rare.groupBy("shingle").agg(F.min("node").alias("region"), F.count("*").alias("texts")).where(F.col("texts") > 1).drop("texts"), "pivots")
    return rare.join(pivots, "shingle").select("region", "node", "n").distinct()


def _around_pivots(large: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Divide regions around up to ``PIVOTS`` texts of each, as rows (region, node, n, pivot).

    A text belongs to its nearest pivot, and to every other that is farther by at most twice
    the greatest distance of a link: by the triangle inequality all texts linked with it lie
    within that window. Texts far from all pivots form a region of their own (pivot null),
    which also takes in those near its border.
    """
    link, far = 1 - percent / 100 + 1e-9, 0.5
    parts = save(large.groupBy("region").agg(F.ceil(F.sum("n") / SHINGLES).cast("int").alias("parts")), "region-parts")
    slot = F.pmod(F.xxhash64("region", "node"), F.lit(PIVOTS))
    chosen = save(large.groupBy("region", slot).agg(F.min("node").alias("node")).select("region", "node"), "chosen-pivots")
    pivots = save(chosen.join(sets, "node").join(parts, "region").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                  .select("region", "part", F.col("node").alias("pivot"), "n", "shingles"), "pivot-sets")
    members = (large.join(parts, "region").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
               .join(sets.select("node", "shingles"), "node").select("region", "part", "node", "n", "shingles"))

    def place(rows: pa.Table, pivots: pa.Table) -> pa.Table:
        n, size = rows["n"].to_numpy(), pivots["n"].to_numpy()
        both = overlaps(_sets(rows["shingles"]), _sets(pivots["shingles"])) if len(rows) else np.zeros((0, len(size)), np.int64)
        distance = 1 - both / (n[:, None] + size - both)
        near = distance.min(axis=1, initial=1)
        text, pivot = np.nonzero((distance <= near[:, None] + 2 * link) & (distance <= far + link))
        out = np.flatnonzero(near > far - link)
        placed = rows.select(["region", "node", "n"]).take(pa.array(np.concatenate([text, out])))
        return placed.append_column("pivot", pa.concat_arrays([pivots["pivot"].combine_chunks().take(pa.array(pivot)), pa.nulls(len(out), pa.int64())]))

    return (members.groupBy("region", "part").cogroup(pivots.groupBy("region", "part"))
            .applyInArrow(place, "region bigint, node bigint, n bigint, pivot bigint"))


def _in_blocks(large: DataFrame, weights: DataFrame) -> DataFrame:
    """Divide regions into blocks and make a region of every two of them, so that all their
    texts still meet."""
    blocks = F.greatest(F.lit(2), F.ceil(2 * F.greatest(F.col("texts") / TEXTS, F.col("total") / SHINGLES))).cast("int")
    dealt = large.join(weights.withColumn("blocks", blocks), "region").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("own != other")
            .select(F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other")).alias("region"), "node", "n"))


def _weights(regions: DataFrame) -> DataFrame:
    return regions.groupBy("region").agg(F.count("*").alias("texts"), F.sum("n").alias("total"))


def _regions(sets: DataFrame, percent: int) -> DataFrame:
    """Regions (region, node, n) that fit a task each and hold all linked texts together."""
    regions, ready = save(_around_shared_shingles(sets, percent), "regions"), []
    while True:
        weights = save(_weights(regions).where((F.col("texts") > 2) & ((F.col("texts") > TEXTS) | (F.col("total") > SHINGLES))), "large-regions")
        ready.append(regions.join(small(weights.select("region")), "region", "left_anti"))
        if weights.isEmpty():
            break
        large = regions.join(small(weights.select("region")), "region", "left_semi")
        placed = save(_around_pivots(large, sets, percent).distinct(), "regions-around-pivots")
        cost = placed.groupBy("region", "pivot").count().groupBy("region").agg(F.sum(F.col("count").cast("double") ** 2).alias("cost"))
        better = save(cost.join(weights, "region").where("cost <= texts * double(texts) / 2").select("region"), "divided-regions")
        ready.append(_in_blocks(large.join(better, "region", "left_anti"), weights))
        regions = save(placed.join(better, "region", "left_semi").select(F.xxhash64("region", "pivot").alias("region"), "node", "n"), "regions")
    for more in ready[1:]:
        ready[0] = ready[0].unionByName(more)
    return ready[0]


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) linked by a Jaccard similarity of at least
    ``percent`` percent between their sets of ``words``-word shingles.

    Returns one row per input row: doc_id, n_shingles (the size of its set) and component_id,
    the smallest doc_id reachable over links. Words are separated by ASCII white space and
    compared with A-Z in lower case; a text of fewer words has them all as its one shingle.
    A null text or one without words has no shingles and is linked with nothing, not even
    its like. Rows that repeat an id are grouped by their own texts; a null doc_id names a
    component only if all of its ids are null.
    """
    text = docs.select("doc_id", F.xxhash64("text").alias("of"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = "n bigint, digest binary, shingles array<bigint>"
    marked = save(text.mapInArrow(_shingled(words, 4), f"doc_id {id_type}, of bigint, {found}"), "shingle-sets")
    groups = save(marked.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("n").alias("n"), F.min("of").alias("of"))
                  .withColumn("node", F.monotonically_increasing_id()), "distinct-sets")
    single = (marked.select(F.xxhash64("digest").alias("set"), F.explode("shingles").alias("shingle"))
              .groupBy("shingle").agg(F.min("set").alias("set"), F.max("set").alias("last")).where("set = last").groupBy("set").agg(F.count("*").alias("own")))
    partnered = save(groups.join(single, F.xxhash64("digest") == F.col("set"), "left")
                     .where(F.coalesce("own", F.lit(0)) <= _may_differ(F.col("n"), percent)).select("node", "digest", "of"), "partnered-sets")
    again = text.join(small(partnered.select("of").distinct()), "of", "left_semi").select("text").mapInArrow(_shingled(words, 1), found)
    sets = save(again.join(small(partnered.select("digest", "node")), "digest").groupBy("node")
                .agg(F.any_value("n").alias("n"), F.any_value("shingles").alias("shingles")), "compared-sets")
    links = save(_regions(sets, percent).join(sets.select("node", "shingles"), "node").groupBy("region").applyInArrow(_links(percent), "a bigint, b bigint"), "text-links")
    rooted = save(groups.join(connected(links), "node", "left").select("digest", "first", F.coalesce("root", "node").alias("root")), "text-roots")
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    names = rooted.join(named, "root").select("digest", "component_id")
    return (marked.join(names, "digest", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")))
