"""Mix sources to target weights with Efraimidis-Spirakis sampling.

Each document draws an exponential key scaled by its quality weight. A source gives
whole epochs first; the rest of its budget is filled in key order. The cut is found
from sums by key range, so no source has to be sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.tables import save, small

WORDS = r"[^\x20\x09-\x0D]+"
RANGES_PER_E = 512


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORDS)), F.lit(0)).cast("long")


def prose_weight(text: Column, size: Column) -> Column:
    """A quality weight in (0, 1]: highest for a mean word length near six letters,
    and 1 for a text without words."""
    return F.coalesce(1 / (1 + F.abs(F.try_divide(F.length(text), size) - 6) / 6), F.lit(1.0))


def sampling_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """``E / weight`` for an exponential E drawn from the id, the same in every run. It has
    no upper bound, so that keys of very small weights stay apart."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 0.5) / float(2**53)
    return -F.ln(uniform) / weight


def key_range(key: Column) -> Column:
    """Numbers ranges of keys that grow by the same factor. Whatever the weights, no range is
    expected to hold more than 1 in ``e * RANGES_PER_E`` rows of a source, as the density of
    an exponential's logarithm is at most 1 / e."""
    return F.floor(F.ln(F.greatest(key, F.lit(1e-300))) * RANGES_PER_E)


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` from one row per source.

    Sources in code-point order, null last, take the weights in turn. Targets share
    ``share`` of all sizes by weight and stop at ``most`` times their source's size; what
    is over is shared again, so there is one level up to which every source is filled.
    """
    ranked = sizes.withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    weighted = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                        (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")))
    limit = F.col("source_size") * float(most)
    everything = Window.partitionBy()
    up_to = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    filled = (weighted.withColumn("limit", limit).withColumn("full_at", limit / F.col("weight"))
              .withColumn("budget", F.sum("source_size").over(everything) * float(share))
              .withColumn("open", F.sum("weight").over(everything) - F.sum("weight").over(up_to))
              .withColumn("full", F.sum("limit").over(up_to) + F.col("full_at") * F.col("open") <= F.col("budget")))
    left = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(everything)
    level = F.try_divide(left, F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything))
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", F.col("weight") * F.col("level")))
    return filled.withColumn("level", F.when(~F.col("full"), level)).select("source", "source_size", target.alias("target"))


def source_cuts(rows: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source, source_size, target, epochs, cut`` from rows of (source, size, key): every
    row is taken ``epochs`` times, and once more if its key is at most ``cut``."""
    ranges = save(rows.groupBy("source", key_range(F.col("key")).alias("range"))
                  .agg(F.sum("size").alias("size"), F.max("key").alias("top")), "key-ranges")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = save(targets.withColumn("epochs", epochs.cast("long"))
                   .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")), "source-targets")
    sums = Window.partitionBy("source").orderBy("range")
    budgets = small(targets.select(F.col("source").alias("of"), "rest"))
    placed = (ranges.withColumn("end", F.sum("size").over(sums))
              .join(budgets, F.col("source").eqNullSafe(F.col("of"))).drop("of"))
    whole = placed.where("end <= rest").groupBy("source").agg(F.max("top").alias("cut"))
    split = small(placed.where("end > rest and end - size < rest")
                  .select(F.col("source").alias("of"), F.col("range").alias("in"), (F.col("rest") - F.col("end") + F.col("size")).alias("room")))
    inside = (F.col("source").eqNullSafe(F.col("of"))) & (key_range(F.col("key")) == F.col("in"))
    tied = rows.join(split, inside).groupBy("source", "key", "room").agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("source").orderBy("key")) - F.col("size")
    part = tied.withColumn("before", before).where("before + size / 2 <= room").groupBy("source").agg(F.max("key").alias("cut"))
    cuts = whole.unionByName(part).groupBy(F.col("source").alias("of")).agg(F.max("cut").alias("cut"))
    return save(targets.join(cuts, F.col("source").eqNullSafe(F.col("of")), "left")
                .select("source", "source_size", "target", "epochs", F.coalesce("cut", F.lit(-1.0)).alias("cut")), "source-cuts")


def _keyed(docs: DataFrame, quality: Column | None, seed: int, *more: Column) -> DataFrame:
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                        *([F.lit(None).alias("w")] if quality is None else [quality.alias("w")]), "text", *more)
    weight = prose_weight(F.col("text"), F.col("size")) if quality is None else F.greatest(F.coalesce("w", F.lit(0.0)), F.lit(1e-3))
    return sized.withColumn("key", sampling_key(F.col("doc_id"), weight, seed)).drop("w", "text")


def mixture(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
            quality: Column | None = None, seed: int = 42) -> DataFrame:
    """What each row of ``docs`` (doc_id, source, text) gives to the mix.

    Returns doc_id, size (words), source_size, target, copies, taken (``copies * size``).
    A null text has no words; a null source is a source of its own; rows that repeat an
    id are taken alike. ``quality`` weighs a document's chance of the last, partial epoch.
    """
    rows = save(_keyed(docs, quality, seed), "sampling-keys")
    cuts = small(source_cuts(rows, weights, share, most).withColumnRenamed("source", "of"))
    copies = F.col("epochs") + F.when(F.col("key") <= F.col("cut"), 1).otherwise(0)
    return (rows.join(cuts, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies)
            .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")))


def mixed(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
          quality: Column | None = None, seed: int = 42) -> DataFrame:
    """The rows of ``docs`` with their own columns, each as often as the mix takes it."""
    rows = _keyed(docs, quality, seed, F.struct("*").alias("doc"))
    cuts = source_cuts(save(rows.drop("doc"), "sampling-keys"), weights, share, most)
    taken = rows.join(small(cuts.select(F.col("source").alias("of"), "epochs", "cut")), F.col("source").eqNullSafe(F.col("of")))
    copies = F.col("epochs") + F.when(F.col("key") <= F.col("cut"), 1).otherwise(0)
    return taken.select("doc", F.explode(F.array_repeat(F.lit(0), copies.cast("int")))).select("doc.*")
