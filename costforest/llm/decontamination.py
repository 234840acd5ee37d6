"""Find benchmark passages in documents by Wu-Manber multi-pattern search.

Patterns are windows of consecutive benchmark words.  The search looks at the
last two words of a window's place in the document: a shift table says how far
the place can move on before any pattern could match.  Where the shift is zero,
a hash of the last words chooses a bucket of patterns, and the words themselves
are then compared.  Windows of equal length are searched together, so one very
short item does not shorten the shifts of the rest.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable
from uuid import uuid4

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.llm.batches import keep_tables, map_texts
from costforest.llm.spans import merge_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
WINDOW = 10
#: Words at a window's end that choose its bucket.
SUFFIX = 4
#: Odd factor of the word hashes.
FACTOR = 0x9E3779B1
#: Benchmark text searched for in one pass, with tables of a few hundred MB; more is searched in further passes.
BLOCK_CHARS = 16 << 20


def words_of(text: str | None) -> list[str]:
    """Words of a text with A to Z in lower case."""
    # Lower-casing bytes changes A to Z only.
    return WORD.findall(text.encode().lower().decode()) if text else []


class Patterns:
    """Shift and bucket tables over windows of one length.

    Words are numbers here, and both tables are arrays addressed by a hash, so
    they take a few bytes for each benchmark word.
    """

    def __init__(self, size: int):
        self.size = size
        #: Words of all items one after another, and where each item begins.
        self.words = array("i")
        self.begins = array("q")
        self.items: list[list[str]] = []

    def add(self, numbers: list[int], items: list[str]) -> None:
        self.begins.append(len(self.words))
        self.words.extend(numbers)
        self.items.append(items)

    def build(self) -> None:
        m = self.size
        words = np.frombuffer(self.words, np.int32).astype(np.uint64)
        begins = np.frombuffer(self.begins, np.int64)
        place = np.arange(len(words)) - np.repeat(begins, np.diff(np.append(begins, len(words))))
        self.mask = (1 << max(10, (2 * len(words)).bit_length())) - 1
        pairs = words.copy()
        if m > 1:
            pairs[1:] += words[:-1] * np.uint64(FACTOR)
        at = np.flatnonzero(place >= min(m, 2) - 1)
        # By last two words: the shift that no pattern forbids.  A pair in no pattern can still overlap the first word of one.
        shift = np.full(self.mask + 1, min(max(1, m - 1), 255), np.uint8)
        np.minimum.at(shift, (pairs[at] & np.uint64(self.mask)).astype(np.int64), np.clip(m - 1 - place[at], 0, 255).astype(np.uint8))
        self.shift = shift.tobytes()
        # By last words: where the windows that end in them begin.
        ends = np.flatnonzero(place >= m - 1)
        suffix = np.zeros(len(ends), np.uint64)
        for back in range(min(m, SUFFIX) - 1, -1, -1):
            suffix = suffix * np.uint64(FACTOR) + words[ends - back]
        suffix = (suffix & np.uint64(self.mask)).astype(np.int32)
        order = np.argsort(suffix, kind="stable")
        self.starts = array("i", (ends[order] - (m - 1)).astype(np.int32).tobytes())
        self.buckets = array("i", np.concatenate([[0], np.cumsum(np.bincount(suffix, minlength=self.mask + 1))]).astype(np.int32).tobytes())

    def search(self, words: array) -> Iterable[tuple[int, list[str]]]:
        """First word of every occurrence, and the items that hold it; words that no item has are -1."""
        m, n, mask, shift, buckets = self.size, len(words), self.mask, self.shift, self.buckets
        i = m - 1
        while i < n:
            word = words[i]
            if word < 0:
                i += m
                continue
            before = words[i - 1] if m > 1 else 0
            # An unknown word lies in no window: the next one can begin here at the earliest.
            step = shift[(before * FACTOR + word) & mask] if before >= 0 else m - 1
            if step:
                i += step
                continue
            key = 0
            for w in words[i - min(m, SUFFIX) + 1:i + 1]:
                key = key * FACTOR + w
            key &= mask
            first, past = buckets[key], buckets[key + 1]
            if first < past:
                window = words[i - m + 1:i + 1]
                for start in self.starts[first:past]:
                    if self.words[start:start + m] == window:
                        yield i - m + 1, self.items[bisect_right(self.begins, start) - 1]
            i += 1


class Benchmark:
    """Tables for the windows of all items; an item of fewer words is one window."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW):
        self.numbers: dict[str, int] = {}
        by_text: dict[str, list[str]] = defaultdict(list)
        for item, text in items:
            by_text[text or ""] += [str(item)] if item is not None else []
        sizes: dict[int, Patterns] = {}
        for text, names in by_text.items():
            numbers = [self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)]
            if numbers:
                size = min(window, len(numbers))
                sizes.setdefault(size, Patterns(size)).add(numbers, names)
        self.patterns = list(sizes.values())
        for patterns in self.patterns:
            patterns.build()

    def search(self, text: str) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, disjoint runs of hit words and sorted items of a text."""
        numbers = self.numbers
        words = array("i", [numbers.get(w, -1) for w in words_of(text)])
        hit, items = [], set()
        for patterns in self.patterns:
            for start, names in patterns.search(words):
                hit.append((start, start + patterns.size))
                items.update(names)
        return len(words), merge_spans(hit), sorted(items)


def _blocks(benchmark: DataFrame, text: str, block_chars: int) -> list[DataFrame]:
    size = benchmark.agg(F.sum(F.length(text))).first()[0] or 0
    n = -(-size // block_chars) or 1
    return [benchmark.filter(F.pmod(F.xxhash64(text), F.lit(n)) == k) for k in range(n)]


def _merged(spans: Column) -> Column:
    """Disjoint runs of sorted spans."""
    def add(runs: Column, s: Column) -> Column:
        end = F.get(runs, F.size(runs) - 1)
        longer = F.struct(end["first"].alias("first"), F.greatest(end["last"], s["last"]).alias("last"))
        return (F.when(end["last"] >= s["first"], F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))), F.array(longer)))
                .otherwise(F.concat(runs, F.array(s))))

    return F.aggregate(spans, F.array().cast("array<struct<first:long,last:long>>"), add)


def find_benchmark_passages(rows: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                            item: str = "item_id", item_text: str = "text", window: int = WINDOW,
                            block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Words of every row's text, and which of them lie in benchmark windows.

    Returns the key, ``n_words``, ``spans`` (disjoint runs of hit words, first
    and past-last) and ``items`` (ids with an occurring window, as sorted
    strings).  Null texts have no words, items without words match nothing,
    those without id hit words but are not listed, repeated rows each get a row, and other columns are not read.

    Patterns reach the tasks in blocks of about ``block_chars``; with more than
    one block the rows pass through the search once for each.
    """
    found = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.array().cast("array<struct<first:long,last:long>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"))
    benchmark = benchmark.filter(F.col(item_text).isNotNull())
    parts = _blocks(benchmark, item_text, block_chars)
    for k, part in enumerate(parts):
        shared = rows.sparkSession.sparkContext.broadcast(
            [(r[0], r[1]) for r in part.select(item, item_text).distinct().collect()])

        def make(shared=shared, name=f"benchmark-{uuid4().hex}"):
            tables = keep_tables(name, lambda: Benchmark(shared.value, window))

            def compute(texts: list[str]) -> dict:
                n_words, spans, items = zip(*map(tables.search, texts))
                return {"words_now": n_words, "spans_now": [[{"first": a, "last": b} for a, b in s] for s in spans], "items_now": items}

            return compute

        found = map_texts(found, "text", ["key", "spans", "items"] + ["text"] * (k < len(parts) - 1),
                          "words_now long, spans_now array<struct<first:long,last:long>>, items_now array<string>", make)
        found = (found.withColumn("spans", F.concat("spans", "spans_now")).withColumn("items", F.array_union("items", "items_now"))
                 .withColumnRenamed("words_now", "n_words").drop("spans_now", "items_now"))
        if k < len(parts) - 1:
            found = found.drop("n_words").checkpoint()
    if len(parts) > 1:
        found = found.withColumn("spans", _merged(F.array_sort("spans")))
    return found.select(F.col("key").alias(key), "n_words", "spans", F.array_sort("items").alias("items"))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = find_benchmark_passages(spark.read.parquet(os.path.join(folder, "documents.parquet")),
                                    spark.read.parquet(os.path.join(folder, "benchmark.parquet")))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.size("spans") > 0).alias("contaminated"))
