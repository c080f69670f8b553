"""Hard negatives for contrastive training, found with an inverted multi-index.

Each half of a vector has its own codebook, and the two nearest codes are the vector's
cell. A product with a query is at most the sum of what its halves can reach: the product
with the code, plus the query's length times the code's radius. A search visits cells in
falling order of these sums, and is over once no cell left can change its result. Rows lie
in shards of neighbouring cells; a query first searches its most promising shard, then
those others that could still hold something better. What is found is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.tables import save, small
from platewise.llm.vectors import block, finite, usual_length

SAMPLE = 1 << 14
SHARD = 1 << 16
QUERIES = 1 << 12
FAR = 1 << 62


def codebook(points: np.ndarray, codes: int, rounds: int = 12) -> np.ndarray:
    """Centres of k-means clusters, started from points spread over the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(codes, len(points))).astype(int)]
    for _ in range(rounds):
        member = nearest(points, centres)[0]
        centres = np.stack([points[member == c].mean(axis=0) if (member == c).any() else centres[c] for c in range(len(centres))])
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centre, and how far away it is."""
    code = ((centres**2).sum(axis=1) - 2 * points @ centres.T).argmin(axis=1)
    return code, np.sqrt(((points - centres[code]) ** 2).sum(axis=1))


def by_falling_sum(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int, int]]:
    """All pairs (sum, i, j) of ``first[i] + second[j]``, highest first, by the
    multi-sequence algorithm: a heap holds only the next pair of each row begun."""
    a, b = np.argsort(-first), np.argsort(-second)
    heap = [(-(first[a[0]] + second[b[0]]), 0, 0)]
    while heap:
        total, i, j = heappop(heap)
        yield -total, a[i], b[j]
        if j + 1 < len(b):
            heappush(heap, (-(first[a[i]] + second[b[j + 1]]), i, j + 1))
        if j == 0 and i + 1 < len(a):
            heappush(heap, (-(first[a[i + 1]] + second[b[0]]), i + 1, 0))


class MultiIndex:
    """The rows that take part, each in a shard of neighbouring cells."""

    def __init__(self, rows: DataFrame, width: int, codes: int, steps: int):
        self.steps, self.half = steps, (width + 1) // 2
        sample = self.whole(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toArrow()["embedding"])
        self.books = [codebook(h, codes) for h in self.halves(sample)]
        self.codes = len(self.books[1])
        coded = save(self._coded(rows), "coded-vectors")
        cells = coded.groupBy("cell").agg(F.count("*"), F.max("far1"), F.max("far2")).orderBy("cell").collect()
        cell, count, *far = (np.array(c) for c in zip(*cells))
        # Half a step more than the radius covers rounding: products are whole numbers.
        self.radii = [np.zeros(len(b)) for b in self.books]
        for h, code in enumerate((cell // self.codes, cell % self.codes)):
            np.maximum.at(self.radii[h], code, far[h])
        size = min(SHARD, -(-int(count.sum()) // rows.sparkSession.sparkContext.defaultParallelism))
        self._lay_out(cell.tolist(), count.tolist(), size)
        layout = rows.sparkSession.createDataFrame([(c, s[0], len(s)) for c, s in self.shards.items()], "cell int, first int, parts int")
        self.rows = coded.join(F.broadcast(layout), "cell").select(
            "vec_id", "label", "embedding", "cell", (F.col("first") + F.pmod(F.xxhash64("vec_id"), F.col("parts"))).cast("int").alias("shard"))

    def __getstate__(self) -> dict:
        """What tasks need: all but the table."""
        return {k: v for k, v in self.__dict__.items() if k != "rows"}

    def _lay_out(self, cells: list[int], counts: list[int], size: int) -> None:
        """Cells in a row share a shard while they fit; a larger cell has several."""
        self.shards, shard, filled = {}, 0, 0
        for cell, count in zip(cells, counts):
            if filled and filled + count > size:
                shard, filled = shard + 1, 0
            self.shards[cell] = list(range(shard, shard + max(1, -(-count // size))))
            shard, filled = self.shards[cell][-1], filled + count

    def whole(self, vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
        return np.floor(block(vectors).astype(float) * self.steps)

    def halves(self, x: np.ndarray) -> list[np.ndarray]:
        return [x[:, :self.half], x[:, self.half:]]

    def _coded(self, rows: DataFrame) -> DataFrame:
        def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    (i, far1), (j, far2) = (nearest(h, b) for h, b in zip(self.halves(self.whole(batch.column(2))), self.books))
                    more = [pa.array((i * self.codes + j).astype(np.int32)), pa.array(far1), pa.array(far2)]
                    yield pa.RecordBatch.from_arrays([*batch.columns, *more], [*batch.schema.names, "cell", "far1", "far2"])
        kept = rows.select("vec_id", "label", "embedding")
        kinds = ", ".join(f"{n} {t}" for n, t in kept.dtypes)
        return kept.mapInArrow(code, f"{kinds}, cell int, far1 double, far2 double")

    def reach(self, x: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For both halves, the least and the greatest product of each query with the rows of each code."""
        least, most = [], []
        for h, book, radius in zip(self.halves(x), self.books, self.radii):
            middle, spread = h @ book.T, np.sqrt((h**2).sum(axis=1))[:, None] * radius + 0.25
            least.append(middle - spread)
            most.append(middle + spread)
        return least, most

    def visits(self, asked: DataFrame, best: bool) -> DataFrame:
        """The queries with a shard to search: the most promising one each, or all others that
        can hold products from ``low`` to ``high``."""
        cell = np.array([c for c, s in self.shards.items() for _ in s])
        shard = np.array([s for parts in self.shards.values() for s in parts])
        order = np.argsort(shard, kind="stable")
        cell, (shard, start) = cell[order], np.unique(shard[order], return_index=True)

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not len(batch):
                    continue
                least, most = self.reach(self.whole(batch.column("embedding")))
                i, j = cell // self.codes, cell % self.codes
                top = np.maximum.reduceat(most[0][:, i] + most[1][:, j], start, axis=1)
                low = np.minimum.reduceat(least[0][:, i] + least[1][:, j], start, axis=1)
                first = np.arange(len(shard)) == top.argmax(axis=1)[:, None]
                may = (top >= batch.column("low").to_numpy()[:, None]) & (low <= batch.column("high").to_numpy()[:, None])
                query, at = np.nonzero(first if best else may & ~first)
                rows = batch.take(pa.array(query))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(shard[at].astype(np.int32))], [*rows.schema.names, "shard"])

        return asked.mapInArrow(choose, ", ".join(f"{n} {t}" for n, t in asked.dtypes) + ", shard int")

    def search(self, visits: DataFrame, most: int, same: bool) -> DataFrame:
        """The first ``most`` rows of each query in each shard that it visits."""
        visits = save(visits, "shard-visits")
        parts = small(save(visits.groupBy("shard").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("parts")), "shard-parts"))
        rows = self.rows.join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        queries = visits.join(parts, "shard").withColumn("part", F.pmod(F.xxhash64("anchor_id"), F.col("parts")).cast("int")).drop("parts")

        def scan(rows: pa.Table, queries: pa.Table) -> pa.Table:
            found = list(self._scan(rows, queries, most, same)) if len(rows) and len(queries) else []
            columns = list(zip(*found)) or [()] * 4
            return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("anchor_id", "mark", "found_id", "score"), columns)})

        return (rows.groupBy("shard", "part").cogroup(queries.groupBy("shard", "part"))
                .applyInArrow(scan, "anchor_id bigint, mark bigint, found_id bigint, score bigint"))

    def _scan(self, rows: pa.Table, queries: pa.Table, most: int, same: bool) -> Iterator[tuple[int, int, int, int]]:
        rows, queries = rows.sort_by("cell"), queries.sort_by("anchor_id")
        cell, ids, labels, x = rows["cell"].to_numpy(), rows["vec_id"].to_numpy(), rows["label"].to_numpy(), self.whole(rows["embedding"])
        start = dict(zip(*(v.tolist() for v in np.unique(cell, return_index=True))))
        end = dict(zip(start, [*list(start.values())[1:], len(cell)]))
        codes = np.unique(cell // self.codes), np.unique(cell % self.codes)
        asked = self.whole(queries["embedding"])
        least, reach = ([side[h][:, codes[h]] for h in (0, 1)] for side in self.reach(asked))
        before, scores = None, {}
        for q, (anchor, mark, label, low, high) in enumerate(zip(*(queries[c].to_pylist() for c in ("anchor_id", "mark", "label", "low", "high")))):
            if anchor != before:
                before, scores = anchor, {}
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            for bound, i, j in by_falling_sum(reach[0][q], reach[1][q]):
                if bound < low or len(best) == most and best[-1] > bound:
                    break
                at = int(codes[0][i] * self.codes + codes[1][j])
                if at not in start or least[0][q, i] + least[1][q, j] > high:
                    continue
                here = slice(start[at], end[at])
                if at not in scores:
                    scores[at] = x[here] @ asked[q]
                score = scores[at]
                fits = (score >= (best[-1] if len(best) == most else low)) & (score <= high) & ((labels[here] == label) == same)
                if fits.any():
                    fits &= ids[here] != anchor
                    best_ids, best = np.concatenate([best_ids, ids[here][fits]]), np.concatenate([best, score[fits]])
                    order = np.lexsort((best_ids, -best))[:most]
                    best_ids, best = best_ids[order], best[order]
            yield from ((anchor, mark, i, int(s)) for i, s in zip(best_ids.tolist(), best.tolist()))

    def first(self, asked: DataFrame, most: int, same: bool) -> DataFrame:
        """For each query (anchor_id, mark, label, embedding, low, high) the first ``most`` rows, by
        falling product and rising vec_id, with a product from low to high and with the
        query's label or, unless ``same``, another one."""
        near = save(self.search(self.visits(asked, best=True), most, same), "found-near")
        enough = near.groupBy("anchor_id", "mark").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") == most)
        rest = asked.join(enough.drop("n"), ["anchor_id", "mark"], "left").withColumn("low", F.greatest("low", "least")).drop("least")
        found = near.unionByName(self.search(self.visits(rest, best=False), most, same))
        order = Window.partitionBy("anchor_id", "mark").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def hard_negatives(embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), steps: int = 256, codes: int = 16) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other
    labels that score clearly lower.

    Takes vec_id, label and embedding; ``anchors`` is a condition on them. A score is the
    inner product of vectors whose entries count in whole steps of ``1/steps``, rounded down.
    A negative's score is from ``window[0]`` to ``window[1]`` percent of the positive's.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score, in order of falling score, then rising vec_id.

    Rows with a null vec_id or label, a null vector or a null or non-finite entry take no part,
    nor do vectors whose length differs from most. Of rows that share a vec_id the first by
    label and vector takes part. A positive without a negative in its window has no row.
    The codebooks are fitted on up to 16,384 rows; all rows are indexed.
    """
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite(F.col("embedding")))
    rows = save(usable.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "vectors")
    width = usual_length(rows, "embedding")
    rows = rows.where(F.size("embedding") == width)
    if not width:
        return embeddings.sparkSession.createDataFrame(
            [], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")
    index = MultiIndex(rows, width, codes, steps)
    asked = rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), F.lit(0).cast("long").alias("mark"), "label", "embedding",
                                       F.lit(-FAR).alias("low"), F.lit(FAR).alias("high"))
    pairs = save(index.first(asked, positives, same=True).select(
        "anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    edge = lambda percent: F.col("mark").cast("decimal(20,0)") * percent / 100
    windows = (pairs.select("anchor_id", F.col("positive_score").alias("mark")).distinct()
               .withColumns({"low": F.ceil(edge(window[0])).cast("long"), "high": F.floor(edge(window[1])).cast("long")}).where("low <= high"))
    asked = save(asked.drop("mark", "low", "high").join(windows, "anchor_id").select(*asked.columns), "score-windows")
    found = index.first(asked, negatives, same=False)
    return (pairs.join(found.withColumnRenamed("mark", "positive_score"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))
