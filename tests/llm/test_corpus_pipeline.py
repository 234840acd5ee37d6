"""The corpus pipeline on documents whose ids repeat or are missing.  All texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline

SYLLABLES = "an be ti on re la de que sch ung né the of and".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words))


def test_documents_are_judged_by_row_and_not_by_id(spark, tmp_path):
    rng = random.Random(11)
    twice, first, second, leak, shared = (prose(rng, 80) for _ in range(5))
    rude = lambda: f"{prose(rng, 40)} grumbleface grumbleface {prose(rng, 40)}"
    learnt = [(100 + i, rude() if i % 2 else prose(rng, 80)) for i in range(300)]
    single, ends = prose(rng, 80), [prose(rng, 60) for _ in range(2)]
    rows = [(1, twice), (1, twice), (2, first), (2, second), (None, single), (None, single), (None, f"{prose(rng, 40)} {leak}"), (None, rude()),
            (3, f"{ends[0]} {shared}"), (3, f"{ends[1]} {shared}"), (4, None), (4, None), *learnt]
    docs = spark.createDataFrame([(k, t, len(t or ""), "x") for k, t in rows], "doc_id long, text string, n_chars long, n_removed string")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2) for k, _ in learnt], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("a", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
    kept = [(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is None or r["doc_id"] < 100]
    plain = [x for x in kept if x[0] != 3]
    assert sorted(plain, key=str) == sorted([(1, twice), (2, first), (2, second), (None, single), (4, None), (4, None)], key=str)
    # Each keeps its own beginning and loses the passage that both have.
    assert sorted(t.strip() for k, t in kept if k == 3) == sorted(ends)
    assert {r["n_removed"] for r in docs.collect()} == {"x"}
    packed = corpus_pipeline.pack(spark, docs, str(tmp_path)).filter("start = 0").collect()
    assert sorted(str(r["doc_id"]) for r in packed) == sorted(str(r["doc_id"]) for r in docs.collect())
