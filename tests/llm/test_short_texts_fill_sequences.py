"""Packing of very short texts, which are made up."""

from __future__ import annotations

import collections

from costforest.llm import packing


def test_short_texts_leave_little_padding(spark, tmp_path):
    texts = ["one two", None, "a b c", "", "three"] * 4000
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    used = collections.Counter()
    for r in packing.packed_documents(spark, str(tmp_path)).select("sequence_id", "length").collect():
        used[r["sequence_id"]] += r["length"]
    # A power of two needs no padding.
    padding = sum(4096 - n for n in used.values() if n & (n - 1))
    assert max(used.values()) <= 4096 and padding < 0.02 * sum(used.values())
