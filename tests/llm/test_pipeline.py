"""The stages from raw documents to token files, on a small collection made up for the test."""

import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality string"


def sentence(pick: random.Random, words: int) -> str:
    known = ["the", "house", "old", "river", "walks", "under", "a", "bright", "morning", "and", "sings", "to", "every", "small", "garden", "with", "quiet", "hands"]
    return " ".join(pick.choice(known) + pick.choice(["", "", "s", "ly"]) for _ in range(words))


@pytest.mark.parametrize("size", [60, 0])
def test_all_stages(spark, tmp_path, size):
    pick = random.Random(1)
    texts = [sentence(pick, 80) for _ in range(size)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 4 else None, len(t), "x") for i, t in enumerate(texts)]
    if rows:
        rows += [rows[5], (100, texts[5], "en", "s1", 1, None), (None, sentence(pick, 70), None, None, None, None), (101, None, None, None, None, None),
                 (102, "", "", "", 0, ""), (103, sentence(pick, 20) + " " + texts[7], "en", "s1", 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    item = " ".join(texts[7].split()[10:40]) if rows else "nothing to find in this collection of no texts"
    spark.createDataFrame([("a", item), ("b", "the"), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in got}
    assert all(r.n_tokens >= 1 for r in got) and 7 not in ids and 103 not in ids and 100 not in ids
    assert len(ids) > size / 2 if size else not got
