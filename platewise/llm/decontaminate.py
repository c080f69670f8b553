"""Find passages of benchmark items in documents with an Aho-Corasick automaton."""

from __future__ import annotations

import re
import uuid

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.tables import save

#: Bytes that part words become blanks, A-Z become a-z; lengths and offsets stay.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
WORD = re.compile(rb"[^ ]+")
PATTERN_BYTES = 8 << 20
FOUND = "struct<n_words:bigint, spans:array<struct<first:int, last:int, start:int, stop:int>>, items:array<string>>"
ITEM = pa.list_(pa.string())
SPAN = pa.list_(pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "stop")]))
_automata: dict[tuple[str, int], ahocorasick.Automaton] = {}


def _item_windows(n: int, least: int):
    def cut(batches):
        for batch in batches:
            ids, windows = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                words = (text or b"").translate(FOLD).split()
                for i in range(max(len(words) - n, 0) + 1 if len(words) >= max(least, 1) else 0):
                    ids.append(item)
                    windows.append(b" ".join(words[i:i + n]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.string()), pa.array(windows, pa.binary())], ["item", "window"])
    return cut


def _automaton(patterns) -> ahocorasick.Automaton:
    """The automaton of a broadcast (job, part, patterns), built once for each Python worker.
    Those of other jobs are dropped; a job's own take turns on every batch, so all stay."""
    job, part, windows = patterns.value
    if (job, part) not in _automata:
        for old in [k for k in _automata if k[0] != job]:
            del _automata[old]
        made = ahocorasick.Automaton()
        for window, items in windows:
            made.add_word(f" {window.decode('latin-1')} ", (window.count(b" ") + 1, items))
        made.make_automaton()
        _automata[job, part] = made
    return _automata[job, part]


def find_passages(text: bytes, automaton) -> tuple[int, list[dict], list[str]]:
    """Number of words, merged hit runs (words ``first`` to ``last``, bytes ``start`` to
    ``stop`` of the original text) and the items found."""
    folded = text.translate(FOLD)
    words = folded.split()
    line = f" {b' '.join(words).decode('latin-1')} "
    found = list(automaton.iter(line)) if len(automaton) else []
    if not found:
        return len(words), [], []
    ends = np.cumsum([len(w) + 1 for w in words])
    runs: list[list[int]] = []
    for first, last in sorted((last - n + 1, last) for last, n in
                              {(int(np.searchsorted(ends, end)), n) for end, (n, _) in found}):
        if runs and first <= runs[-1][1] + 1:
            runs[-1][1] = max(runs[-1][1], last)
        else:
            runs.append([first, last])
    at = [m.span() for m in WORD.finditer(folded)]
    spans = [{"first": a, "last": b, "start": at[a][0], "stop": at[b][1]} for a, b in runs]
    return len(words), spans, sorted({i for _, (_, items) in found for i in items})


def _finder(patterns):
    @F.arrow_udf(FOUND)
    def find(texts: pa.Array) -> pa.Array:
        automaton = _automaton(patterns)
        rows = [find_passages(t or b"", automaton) for t in texts.cast(pa.binary()).to_pylist()]
        n, spans, items = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(spans, SPAN), pa.array(items, ITEM)],
                                          ["n_words", "spans", "items"])
    return find


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, least: int = 1, pattern_bytes: int = PATTERN_BYTES) -> DataFrame:
    """``docs`` with one more column, ``passages``: a list of ``FOUND`` structs.

    A passage is ``window`` consecutive words of an item (all words of a shorter one),
    compared in lower case without punctuation. The list has one entry for each
    automaton: windows are dealt over as many as keep each under ``pattern_bytes`` of
    patterns, and pass through the driver one automaton at a time. A worker keeps all of them,
    so its memory grows with the benchmark, never with ``docs``. Items of fewer than ``least`` words are not searched for. A null text has no words, an item
    without words or without id finds nothing, and repeated rows get equal results.
    """
    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text")
    windows = save(items.mapInArrow(_item_windows(window, least), "item string, window binary").groupBy("window")
                   .agg(F.collect_set("item").alias("items")), "item-windows")
    total = windows.agg(F.sum(F.octet_length("window"))).first()[0] or 0
    parts = total // pattern_bytes + 1
    job, found = uuid.uuid4().hex, []
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        patterns = docs.sparkSession.sparkContext.broadcast((job, part, [(bytes(r[0]), r[1]) for r in rows]))
        found.append(_finder(patterns)(F.col("text")))
    return docs.withColumn("passages", F.array(*found))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, items, spans`` for each row of ``docs``: words in all,
    words inside benchmark passages, the items found and the passages' byte offsets."""
    found = benchmark_passages(docs.select("doc_id", "text"), benchmark, window).select("doc_id", "passages")
    at = F.flatten(F.transform("passages.spans", lambda s: s))
    hit = F.array_distinct(F.flatten(F.transform(at, lambda s: F.sequence(s["first"], s["last"]))))
    return found.select("doc_id", F.col("passages")[0]["n_words"].alias("n_words"), F.size(hit).cast("long").alias("n_hit"),
                        F.array_sort(F.array_distinct(F.flatten("passages.items"))).alias("items"), at.alias("spans"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 10, least: int = 8) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with their own columns. Items of fewer
    than ``least`` words, such as one name, are no evidence: clean texts hold them too."""
    rows = docs.select(F.struct("*").alias("doc"), "text")
    clean = F.forall("passages", lambda p: F.size(p["spans"]) == 0)
    return benchmark_passages(rows, benchmark, window, least).where(clean).select("doc.*")
