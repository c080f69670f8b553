"""Remove passages that occur more than once, judged by sorted windows.

A byte goes if a string of ``length`` bytes covers it that also starts elsewhere. Such
strings are found in two steps:

1. Every window of ``length`` bytes picks an anchor, its smallest ``ANCHOR``-byte hash. Equal
   windows pick equal anchors, and neighbouring windows mostly share one, so the corpus shrinks
   to one row for each run of windows. Runs that are equal as a whole are repeats.
2. Runs with one anchor but different bytes may still overlap. Their windows are sorted, equal
   ones by position, so that a window's neighbours show whether it also starts earlier or later.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.tables import save, small

ANCHOR = 64
SLICE = 1 << 18
SHARD = 2048
POSITION_BITS = 28
MIX, STIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from the hashes of their two parts."""
    out = left * MIX
    out ^= out >> np.uint64(29)
    out += right
    out *= STIR
    out ^= out >> np.uint64(32)
    return out


def _hashes(text: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """Hashes of the strings at every offset, for ``length`` and the powers of two below."""
    hashes = {1: (text.astype(np.uint64) + np.uint64(1)) * MIX}
    size = 1
    while size * 2 <= length:
        hashes[2 * size] = _joined(hashes[size][:-size], hashes[size][size:])
        size *= 2
    whole, done = hashes[size], size
    while done < length:
        part = 1 << ((length - done).bit_length() - 1)
        n = len(text) - done - part + 1
        whole, done = _joined(whole[:n], hashes[part][done:done + n]), done + part
    return hashes | {length: whole}


def window_runs(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: anchor hash, hash of the run, first
    window (index into ``starts``) and number of windows."""
    hashes = _hashes(text, length)
    low = np.uint64((1 << POSITION_BITS) - 1)
    best = (hashes[ANCHOR] & ~low) | np.arange(len(hashes[ANCHOR]), dtype=np.uint64)
    span, size = length - ANCHOR + 1, 1
    while size * 2 <= span:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    best = np.minimum(best[:len(best) - span + size], best[span - size:])
    at = (best[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (at[1:] != at[:-1]) | (np.diff(starts) != 1)]))
    whole = np.add.reduceat(_joined(hashes[length][starts], STIR), first)
    return hashes[ANCHOR][at[first]], whole, first, np.diff(np.append(first, len(starts)))


def _slices(batches, length: int):
    """Parts of texts (row, offset, bytes, CRC-32 of the text), about ``SLICE`` bytes at a time:
    short texts go together, long ones are cut so that no window is lost."""
    for batch in batches:
        held, parts, texts = 0, [], batch.column(1).cast(pa.binary())
        for row in range(len(texts)):
            text = texts[row].as_py() or b""
            check = zlib.crc32(text)
            for at in range(0, max(len(text) - length + 1, 0), SLICE):
                part = text[at:at + SLICE + length - 1]
                parts.append((row, at, part, check))
                held += len(part)
                if held >= SLICE:
                    yield batch, parts
                    held, parts = 0, []
        if parts:
            yield batch, parts


def _run_finder(length: int):
    def find(batches):
        for batch, parts in _slices(batches, length):
            sizes = np.array([len(p[2]) for p in parts])
            begin, windows = np.cumsum(sizes) - sizes, sizes - length + 1
            part = np.repeat(np.arange(len(parts)), windows)
            offset = np.arange(len(part)) - np.repeat(np.cumsum(windows) - windows, windows)
            anchor, whole, first, n = window_runs(np.frombuffer(b"".join(p[2] for p in parts), np.uint8), begin[part] + offset, length)
            of = part[first]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(np.array([p[0] for p in parts])[of])), pa.array(np.array([p[3] for p in parts], np.int64)[of]),
                pa.array(anchor.view(np.int64)), pa.array(whole.view(np.int64)),
                pa.array(np.array([p[1] for p in parts])[of] + offset[first]), pa.array(n.astype(np.int32))],
                ["doc_id", "check", "anchor", "run", "start", "n"])
    return find


def equal_windows(segments: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window of the segments, in order: whether an earlier one equals it, and
    whether a later one does."""
    text = b"".join(segments)
    sizes = np.array([len(s) for s in segments])
    windows = sizes - length + 1
    starts = np.arange(windows.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(windows) + windows, windows)
    suffixes = np.ndarray(len(text) - length + 1, f"S{length}", text, strides=(1,))[starts]
    order = np.argsort(suffixes, kind="stable")
    ranked = suffixes[order]
    equal = ranked[1:] == ranked[:-1]
    earlier, later = np.zeros((2, len(starts)), bool)
    earlier[order[1:]], later[order[:-1]] = equal, equal
    return earlier, later


def _shard_repeats(length: int, keep_first: bool):
    def search(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("check", "ascending"), ("start", "ascending")])
        earlier, later = equal_windows(rows["segment"].to_pylist(), length)
        gone = np.flatnonzero(earlier if keep_first else earlier | later)
        windows = rows["n"].to_numpy().astype(np.int64)
        of = np.searchsorted(np.cumsum(windows), gone, side="right")
        first = np.flatnonzero(np.concatenate([[True], (np.diff(gone) != 1) | (np.diff(of) != 0)])) if len(gone) else gone
        row = of[first]
        start = rows["start"].to_numpy()[row] + gone[first] - (np.cumsum(windows) - windows)[row]
        return pa.table({"doc_id": rows["doc_id"].take(pa.array(row)), "check": rows["check"].take(pa.array(row)),
                         "start": start, "n": np.diff(np.append(first, len(gone))).astype(np.int32)})
    return search


def _segments(length: int):
    def cut(batches):
        for batch in batches:
            for row, text in enumerate(batch.column("text").cast(pa.binary())):
                wanted, body = batch.column("wanted")[row].as_py(), text.as_py()
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").take(pa.array([row] * len(wanted))), pa.array([batch.column("check")[row].as_py()] * len(wanted)),
                    pa.array([w["anchor"] for w in wanted], pa.int64()), pa.array([w["start"] for w in wanted], pa.int64()),
                    pa.array([w["n"] for w in wanted], pa.int32()),
                    pa.array([body[w["start"]:w["start"] + w["n"] + length - 1] for w in wanted], pa.binary())],
                    ["doc_id", "check", "anchor", "start", "n", "segment"])
    return cut


def repeated_windows(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """``doc_id, check, start, n``: runs of window starts in ``docs`` (doc_id, text) whose
    ``length`` bytes also start elsewhere (with ``keep_first``: at an earlier place, by
    doc_id and offset). ``check`` is the text's CRC-32; it tells texts apart that repeat an id."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    same = lambda a, b: a.eqNullSafe(b)
    runs = save(docs.select("doc_id", "text").mapInArrow(
        _run_finder(length), f"doc_id {id_type}, check bigint, anchor bigint, run bigint, start bigint, n int"), "window-runs")
    shared = save(runs.groupBy(F.col("anchor").alias("of")).agg(F.count("run").alias("times"), (F.min("run") != F.max("run")).alias("open"))
                  .where("times > 1").drop("times"), "shared-anchors")
    runs = save(runs.join(shared, F.col("anchor") == F.col("of")).drop("of"), "shared-runs")
    place = F.struct("doc_id", "check", "start", "n")
    kinds = save(runs.groupBy("anchor", "run").agg(F.count("n").alias("times"), F.min(place).alias("first"), F.first("open").alias("open")), "run-kinds")
    copied = kinds.where("times > 1").select(F.col("anchor").alias("of"), F.col("run").alias("kind"), "first")
    whole = runs.join(copied, (F.col("anchor") == F.col("of")) & (F.col("run") == F.col("kind")))
    whole = (whole.where(~same(place, F.col("first"))) if keep_first else whole).select("doc_id", "check", "start", "n")

    firsts = kinds.where("open").select("anchor", "first.*")
    wanted = firsts.groupBy(F.col("doc_id").alias("for_id"), F.col("check").alias("for_check")).agg(
        F.collect_list(F.struct("anchor", "start", "n")).alias("wanted"))
    texts = docs.select("doc_id", "text", F.crc32("text").alias("check")).where("text is not null")
    once = texts.join(wanted, same(F.col("doc_id"), F.col("for_id")) & (F.col("check") == F.col("for_check"))).select("doc_id", "check", "text", "wanted")
    segments = save(once.mapInArrow(_segments(length), f"doc_id {id_type}, check bigint, anchor bigint, start bigint, n int, segment binary")
                    .dropDuplicates(["doc_id", "check", "start"]), "segments")
    hot = small(save(segments.groupBy(F.col("anchor").alias("of")).count().where(F.col("count") > SHARD), "hot-anchors"))
    shards = segments.count() // SHARD + 1
    part = (segments.join(hot, F.col("anchor") == F.col("of"), "left_anti").withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
            .groupBy("shard").applyInArrow(_shard_repeats(length, keep_first), f"doc_id {id_type}, check bigint, start bigint, n int"))
    return whole.unionByName(part).unionByName(_hot_repeats(segments.join(hot, F.col("anchor") == F.col("of"), "left_semi"), length, keep_first))


def _hot_repeats(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for anchors with too many different runs for one task: their windows are
    compared one by one, by an aggregation that any number of tasks can share."""
    windows = segments.select("doc_id", "check", "start", "segment", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("at"))
    text = F.substring("segment", F.col("at") + 1, F.lit(length))
    windows = save(windows.select("doc_id", "check", (F.col("start") + F.col("at")).alias("start"),
                                  F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b")), "hot-windows")
    place = F.struct("doc_id", "check", "start")
    counts = save(windows.groupBy(F.col("a").alias("of_a"), F.col("b").alias("of_b"))
                  .agg(F.count("start").alias("times"), *([F.min(place).alias("first")] if keep_first else [])).where("times > 1"), "hot-repeats")
    found = windows.join(small(counts), (F.col("a") == F.col("of_a")) & (F.col("b") == F.col("of_b")))
    return (found.where(~place.eqNullSafe(F.col("first"))) if keep_first else found).select("doc_id", "check", "start", F.lit(1).alias("n"))


def _remover(length: int):
    @F.arrow_udf("struct<kept:binary, n_removed:bigint, n_spans:bigint>")
    def remove(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts.cast(pa.binary()), runs):
            if not text.is_valid:
                out.append(None)
                continue
            body, kept, end, spans, removed = text.as_py(), [], 0, 0, 0
            values = own.values
            starts, sizes = values.field("start").to_numpy(), values.field("n").to_numpy()
            for i in np.argsort(starts, kind="stable").tolist():
                start, stop = int(starts[i]), int(starts[i] + sizes[i]) + length - 1
                if start > end or not spans:
                    kept.append(body[end:start])
                    spans += 1
                    end = start
                removed += max(stop - end, 0)
                end = max(end, stop)
            out.append({"kept": b"".join([*kept, body[end:]]), "n_removed": removed, "n_spans": spans})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))
    return remove


def without_repeats(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without its repeated passages.

    Returns doc_id, n_bytes, kept (the remaining UTF-8 bytes), n_removed and n_spans. By
    default every copy goes; with ``keep_first`` the earliest stays. Repeats are judged on the
    texts as given, within one document too. A null text is empty, and a row that occurs
    twice is a repeat of itself.
    """
    runs = save(repeated_windows(docs, length, keep_first).groupBy(F.col("doc_id").alias("for_id"), F.col("check").alias("for_check"))
                .agg(F.collect_list(F.struct("start", "n")).alias("runs")), "repeats")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = texts.withColumn("check", F.crc32("text")).join(
        runs, F.col("doc_id").eqNullSafe(F.col("for_id")) & (F.col("check") == F.col("for_check")), "left")
    done = joined.withColumn("done", _remover(length)(F.when(F.col("runs").isNotNull(), F.col("text")), F.col("runs")))
    return done.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                       F.coalesce("done.kept", F.encode("text", "utf-8")).alias("kept"),
                       F.coalesce("done.n_removed", F.lit(0).cast("long")).alias("n_removed"),
                       F.coalesce("done.n_spans", F.lit(0).cast("long")).alias("n_spans"))
