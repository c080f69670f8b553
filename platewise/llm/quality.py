"""A quality classifier that needs no labelled documents.

Heuristic labellers vote on every document. Expectation maximisation over all vote
patterns estimates how far each labeller can be trusted, and the resulting label
probabilities train a linear scorer on hashed words, word pairs and letter triples. Scrambled copies of the
training texts serve as bad examples, so that letters without words score low.
"""

from __future__ import annotations

import operator
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#$%&*+<=>@[\\]^_`{|}~"
CAPITALS = bytes(range(65, 91))
SIGNS = frozenset(bytes([c]) for c in SYMBOLS)
#: All digits count as one.
PLAIN = bytes(48 if 48 <= c <= 57 else c for c in range(256))
#: A statistic up to the first number votes for good text, from the second on for bad text.
LABELLERS = {"symbols": (0.01, 0.02), "capitals": (0.1, 0.2), "exclamations": (0.02, 0.05), "repeated neighbours": (0.05, 0.1),
             "repeated words": (0.5, 0.75), "long words": (7.5, 8.5), "lone signs": (0.05, 0.2)}
FEWEST_WORDS = 20
GOOD, BAD, NONE = "g", "b", "-"
FEATURES = 1 << 18
#: Weight of letter triples beside words.
TRIPLES = 2.0
#: Documents that the scorer is fitted on, at most about this many, drawn by hash.
SAMPLE = 2_000
#: Texts whose slope is computed at once.
BLOCK = 256


def statistics(text: bytes, words: list[bytes]) -> list[float]:
    """The labellers' statistics, as shares of bytes or words (``long words``: bytes per word)."""
    n, size = max(len(words), 1), max(len(text), 1)
    return [1 - len(text.translate(None, SYMBOLS)) / size if text else 0.0, 1 - len(text.translate(None, CAPITALS)) / size if text else 0.0,
            text.count(b"!") / n, sum(map(operator.eq, words, words[1:])) / n, 1 - len(set(words)) / n if words else 0.0, len(text) / n,
            sum(map(SIGNS.__contains__, words)) / n]


def votes(values: list[float], n_words: int) -> str:
    """One letter for each labeller; too few words are no evidence."""
    if n_words < FEWEST_WORDS:
        return NONE * len(LABELLERS)
    return "".join(GOOD if v <= good else BAD if v >= bad else NONE for v, (good, bad) in zip(values, LABELLERS.values()))


def features(text: bytes) -> tuple[list[int], list[float]]:
    """Places and values of hashed words, pairs of neighbours and letter triples, weighed by the
    root of their share. Triples speak for words that the scorer hasn't seen. All pairs of
    equal neighbours are one feature. Place 0 holds what is known without reading, which counts
    less for texts of few words."""
    words = text.translate(PLAIN).split()
    places, values = [0], [min(len(words) / FEWEST_WORDS, 1.0)]
    for found in (Counter(words), Counter(b"=" if a == b else a + b" " + b for a, b in zip(words, words[1:]))):
        places += [1 + zlib.crc32(word) % (FEATURES - 1) for word in found]
        values += [(times / len(words)) ** 0.5 for times in found.values()]
    letters = np.frombuffer(b" %s " % b" ".join(words), np.uint8).astype(np.int64)
    triples, times = np.unique(letters[:-2] * 40_503 + letters[1:-1] * 10_007 + letters[2:] * 211, return_counts=True)
    return places + (1 + triples % (FEATURES - 1)).tolist(), values + (TRIPLES * np.sqrt(times / max(len(letters), 1))).tolist()


def scrambled(text: bytes) -> bytes:
    """The text with its letters swapped for others, the same way in every run."""
    order = random.Random(zlib.crc32(text)).sample(range(26), 26)
    return text.translate(bytes.maketrans(bytes(range(65, 91)) + bytes(range(97, 123)), bytes(65 + i for i in order) + bytes(97 + i for i in order)))


NUMBERS = [("at", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))]
VOTED = pa.struct([("votes", pa.string()), *NUMBERS, *[(f"noise_{n}", t) for n, t in NUMBERS]])


def vote_pattern(texts: pa.Array) -> pa.Array:
    split = ((t or b"", (t or b"").split()) for t in texts.cast(pa.binary()).to_pylist())
    return pa.array([votes(statistics(text, words), len(words)) for text, words in split], pa.string())


def voted_features(texts: pa.Array) -> pa.Array:
    """The votes on each text, its features and those of its scrambled copy."""
    rows = []
    for text in texts.cast(pa.binary()).to_pylist():
        text = text or b""
        real, noise = features(text), features(scrambled(text))
        rows.append({"votes": votes(statistics(text, text.split()), len(text.split())), "at": real[0], "value": real[1],
                     "noise_at": noise[0], "noise_value": noise[1]})
    return pa.array(rows, VOTED)


def label_model(patterns: dict[str, int], rounds: int = 200) -> tuple[dict[str, float], dict[str, tuple[float, float]]]:
    """Expectation maximisation over vote patterns and their counts.

    Returns the probability of good text for each pattern, and each labeller's accuracy on
    good and on bad text. It starts from the belief that a vote for bad text is mostly right.
    """
    seen = list(patterns)
    count = np.array([patterns[p] for p in seen], float)
    cast = np.array([[[v == kind for kind in (GOOD, BAD, NONE)] for v in p] for p in seen], float).reshape(len(seen), len(LABELLERS), 3)
    good = np.where(cast[:, :, 1].any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        belief = np.stack([good, 1 - good]) * count
        rates = (np.einsum("cp,pjv->cjv", belief, cast) + 0.5) / (belief.sum(axis=1)[:, None, None] + 1.5)
        log = np.einsum("pjv,cjv->cp", cast, np.log(rates)) + np.log((belief.sum(axis=1) + 1) / (count.sum() + 2))[:, None]
        good = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
    accuracy = {name: (float(rates[0, j, 0]), float(rates[1, j, 1])) for j, name in enumerate(LABELLERS)} if len(seen) else {}
    return dict(zip(seen, good.tolist())), accuracy


def fit_scorer(at: np.ndarray, value: np.ndarray, lengths: np.ndarray, target: np.ndarray, steps: int = 60, decay: float = 3e-4) -> np.ndarray:
    """Logistic regression. ``at`` and ``value`` hold the features of all texts in a row, of which
    text i has ``lengths[i]``; ``target`` is each text's probability of being good. Each step
    adds up the slope over blocks of texts, to need little memory beside the features. The result is the mean over the
    second half of the steps, which single texts sway less."""
    weights, mean, square = np.zeros(FEATURES), np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    for step in range(steps if len(lengths) else 0):
        slope = decay * weights
        for first in range(0, len(lengths), BLOCK):
            texts, part = slice(first, first + BLOCK), slice(ends[first], ends[min(first + BLOCK, len(lengths))])
            row = np.repeat(np.arange(len(lengths[texts])), lengths[texts])
            guess = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[at[part]] * value[part], len(lengths[texts])), -50, 50)))
            slope += np.bincount(at[part], (guess - target[texts])[row] * value[part], FEATURES) / len(lengths)
        square += slope**2
        weights -= 0.5 * slope / np.sqrt(square)
        if 2 * step >= steps:
            mean += weights * 2 / steps
    return mean


def train(docs: DataFrame, sample: int = SAMPLE, seed: int = 42) -> tuple[np.ndarray, dict[str, float]]:
    """The scorer's weights and the label model's probabilities for ``docs`` (doc_id, text).
    The label model counts the votes of all rows; the scorer is fitted on the sample."""
    patterns = {r["votes"]: r["count"] for r in docs.select(F.arrow_udf(vote_pattern, "string")("text").alias("votes")).groupBy("votes").count().collect()}
    probability, _ = label_model(patterns)
    share = sample / max(sum(patterns.values()), 1)
    chosen = docs.where(F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1_000_003)) < share * 1_000_003)
    voted = F.arrow_udf(voted_features, "struct<votes:string, at:array<int>, value:array<float>, noise_at:array<int>, noise_value:array<float>>")
    rows = chosen.select(voted("text").alias("f")).select("f.*").limit(2 * sample).toArrow()
    flat = [np.concatenate([c.flatten().to_numpy() for name in (n, f"noise_{n}") for c in rows[name].chunks] or [np.zeros(0, np.int32)]) for n in ("at", "value")]
    lengths = np.concatenate([c.value_lengths().to_numpy() for name in ("at", "noise_at") for c in rows[name].chunks] or [np.zeros(0, np.int32)])
    target = np.array([probability[v] for v in rows["votes"].to_pylist()] + [0.0] * len(rows))
    del rows
    return fit_scorer(*flat, lengths, target), probability


def with_quality(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with one more column, ``quality``: the score, from 0 (bad) to 1 (good).

    Only ``text`` and ``doc_id`` are read. A null text counts as empty; equal texts get equal
    scores. A text without words gives no evidence and is scored by what is common.
    """
    weights = docs.sparkSession.sparkContext.broadcast(train(docs.select("doc_id", "text"), sample)[0])

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()).to_pylist():
            places, values = features(text or b"")
            out.append(float(weights.value[places] @ np.array(values)))
        return pa.array(1 / (1 + np.exp(-np.clip(np.array(out, float), -50, 50))))
    return docs.withColumn("quality", score("text"))


def accepted(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score ``least`` or more, with their own columns."""
    return with_quality(docs.select(F.struct("*").alias("doc"), "doc_id", "text")).where(F.col("quality") >= least).select("doc.*")
