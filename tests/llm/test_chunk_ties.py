"""Passages shared only by texts of equal or missing ids.  All texts are made up."""

from __future__ import annotations

import random

import pytest

from costforest.llm import chunk_dedup


@pytest.mark.parametrize("key", [None, 5])
def test_one_text_keeps_a_passage_that_texts_of_one_id_share(spark, key):
    rng = random.Random(6)
    prose = lambda words: " ".join("".join(rng.choices("abcdeinorst", k=6)) for _ in range(words))
    passage = prose(80)
    rows = [(key, f"{prose(40)} {passage} {prose(40)}") for _ in range(4)]
    got = chunk_dedup.drop_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["n_removed"] > 300 for r in got) == [False, True, True, True]
    assert sum(passage in r["text"] for r in got) == 1
