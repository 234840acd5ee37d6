"""Fingerprints against plain Python, in several scripts.  All texts are made up."""

from __future__ import annotations

import collections
import random
import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from costforest.llm import order_minhash

ALPHABETS = {
    "latin": ["an", "be", "tion", "re", "ker", "vi", " ", " ", ", ", "\n", "0", "15"],
    "chinese": [chr(c) for c in range(0x4E00, 0x5200)] + ["，", "。"],
    "thai": [chr(c) for c in range(0x0E01, 0x0E2F)],
    "base64": list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
    "cyrillic": [chr(c) for c in range(0x430, 0x450)] + [" "] * 5,
}


def chain(*values: str | bytes) -> int:
    """Spark's 64-bit hash of several columns: each is hashed with the last one's hash as its seed."""
    seed = 42
    for v in values:
        seed = xxhash.xxh64_intdigest(v, seed)
    return seed - (1 << 64) if seed >> 63 else seed


def order_min_hash(text: str) -> list[int]:
    pieces = re.findall("[^ \nbgkpvzBGKPVZ05\u0E00-\U0010FFFF]{0,11}[^ ] *| +", text)
    seen: collections.Counter = collections.Counter()
    slots = collections.defaultdict(list)
    for place in range(max(min(len(pieces), 1), len(pieces) - 2)):
        h = chain(*pieces[place:place + 3]) >> 24
        if seen[h]:
            numbered = chain(struct.pack("<q", h), struct.pack("<i", seen[h] - 1)) >> 24
        else:
            numbered = h
        seen[h] += 1
        slots[(numbered >> 34) & 63].append((numbered, place))
    found = []
    for slot, kmers in slots.items():
        chosen = sorted(sorted(kmers)[:2], key=lambda k: k[1])
        found.append(slot << 32 | chain(*[struct.pack("<q", h) for h, _ in chosen]) & 0xFFFFFFFF)
    return sorted(found)


@pytest.mark.parametrize("script", ALPHABETS)
def test_fingerprints_equal_plain_python_and_bear_an_insertion(spark, script):
    rng = random.Random(script)
    texts = ["".join(rng.choices(ALPHABETS[script], k=n)) for n in (0, 1, 2, 5, 40, 300, 3000, 3000)] + ["".join(ALPHABETS[script][:7]) * 60]
    rows = spark.createDataFrame([(t, "x" + t) for t in texts], "t string, u string")
    got = rows.select("t", order_minhash.fingerprint(F.col("t")).alias("p"), order_minhash.fingerprint(F.col("u")).alias("q"))
    got = got.select("*", order_minhash.likeness(F.col("p"), F.col("q")).alias("near")).collect()
    assert [sorted(r["p"]) for r in got] == [order_min_hash(t) for t in texts]
    assert all(r["near"] > 0.9 for r in got if len(r["t"]) >= 3000)


def test_next_rows_follow_each_other_over_crowded_and_null_keys(spark):
    rng = random.Random(2)
    keys = [None] * 150 + [7] * 200 + [8] * 90 + list(range(-20, 60)) + [10**15, -10**15]
    rows = [(k, f"t{i if rng.random() < 0.8 else 0}") for i, k in enumerate(keys)]
    table = spark.createDataFrame(rows, "k long, text string").repartition(5).checkpoint()
    dealt = table.withColumn("tie", F.xxhash64("text"))
    sizes = dealt.groupBy(order_minhash._ranges(dealt, "k", "tie").alias("range")).count()
    assert sizes.agg(F.max("count")).first()[0] < 100
    got = [(r["k"], r["text"], r["next_k"], r["next_text"]) for r in order_minhash.with_next(table, "k", "text", ["k", "text"]).collect()]
    assert collections.Counter(g[:2] for g in got) == collections.Counter(g[2:] for g in got) == collections.Counter(rows)
    falling = sorted({k for k in keys if k is not None}, reverse=True) + [None]
    steps = {(a, b) for a, _, b, _ in got if a != b}
    assert steps == set(zip(falling, falling[1:] + falling[:1]))
