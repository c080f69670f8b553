"""Exact duplicates by content-defined chunk recipes.

Each text is cut where its own bytes say so, every chunk gets a short identifier, and
texts are compared by their ordered identifier lists. A document's bytes never leave
the task that reads them, however long the document is.
"""

from __future__ import annotations

import hashlib
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.tables import BROADCAST_ROWS, save

MIN_CHUNK, MEAN_CHUNK, MAX_CHUNK = 1 << 10, 1 << 12, 1 << 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def chunk_ends(body: bytes) -> list[int]:
    """End offsets of the chunks. A cut follows an 8-byte window whose hash is small,
    so an edit moves only the cuts beside it."""
    ends, start = [], 0
    if len(body) > MIN_CHUNK:
        windows = np.ndarray(len(body) - 7, "<u8", body, strides=(1,))
        hits = np.flatnonzero(windows * MIX < np.uint64(2**64 // MEAN_CHUNK)) + 8
        for end in [*hits.tolist(), len(body)]:
            while end - start > MAX_CHUNK:
                start += MAX_CHUNK
                ends.append(start)
            if end - start >= MIN_CHUNK and end < len(body):
                ends.append(end)
                start = end
    return ends if ends and ends[-1] == len(body) else [*ends, len(body)]


def _recipes(seed: int):
    def cut(batches):
        for batch in batches:
            out = ([], [], [])
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                body = text or b""
                whole, start, ids, digests = hashlib.sha256(body), 0, [], []
                ends = chunk_ends(body)
                for end in ends:
                    chunk = body[start:end]
                    ids.append(xxhash.xxh3_64_intdigest(chunk, seed) - 2**63)
                    digests.append(hashlib.sha256(chunk).digest() if len(ends) > 1 else whole.digest())
                    start = end
                for column, value in zip(out, (whole.hexdigest(), ids, digests)):
                    column.append(value)
            types = (pa.string(), pa.list_(pa.int64()), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(v, t) for v, t in zip(out, types))],
                                             ["doc_id", "text_sha256", "recipe", "digests"])
    return cut


def chunk_recipes(docs: DataFrame, first_seed: int = 0) -> DataFrame:
    """``doc_id, text_sha256, recipe, digests`` for each row, saved.

    The identifiers are verified: if two chunks with different SHA-256 digests share
    one, all identifiers are made anew with the next seed.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_sha256 string, recipe array<bigint>, digests array<binary>"
    for seed in count(first_seed):
        recipes = save(docs.select("doc_id", "text").mapInArrow(_recipes(seed), schema), "chunk-recipes")
        chunks = recipes.select(F.explode(F.arrays_zip("recipe", "digests")).alias("chunk")).select("chunk.*")
        clashes = chunks.groupBy("recipe").agg(F.min("digests").alias("low"), F.max("digests").alias("high"))
        if clashes.where("low != high").isEmpty():
            return recipes


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Mark the rows of ``docs`` (doc_id, text) whose text another row repeats.

    Returns one row per input row: doc_id, keep_id (largest doc_id with that text),
    group_size, kept, text_sha256. A null text counts as empty. Rows that repeat both
    id and text are marked alike. A null doc_id is kept only if no row of its group
    has an id. Other columns are ignored.
    """
    recipes = chunk_recipes(docs).drop("digests")
    groups = save(recipes.groupBy(F.col("recipe").alias("of")).agg(F.max("doc_id").alias("largest"), F.count(F.lit(1)).alias("copies"))
                  .where("copies > 1"), "equal-texts")
    # Saved, so that a text with very many copies is either met by broadcast or split over tasks.
    if (groups.agg(F.sum(F.size("of"))).first()[0] or 0) <= BROADCAST_ROWS:
        groups = F.broadcast(groups)
    keep_id = F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("largest"))
    return recipes.join(groups, F.col("recipe") == F.col("of"), "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")
