"""Audit how the filters of a corpus interact, for every order of applying them.

What a filter removes depends on the filters before it.  All orders are judged
from one count of documents by the set of filters they fail.  Per part of the
corpus these counts form a decision diagram: a level for each filter, a branch
for passing and one for failing it, and at every node the number of documents
that reach it.  Exchanging two neighbouring levels turns the diagram into that
of another order, and a chain of such exchanges visits all orders.  In each, the
path of documents that pass everything shows what every step keeps and removes.

Spark reads the documents and counts them; a diagram has 2^f leaves at most for
f filters, however many documents there are.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from costforest.session import materialize

WORD_BREAK = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Node(NamedTuple):
    """Documents that passed and failed the same filters so far; ``None`` stands for no documents."""

    counts: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """Counts of documents by the filters they fail, ordered by ``order``; equal nodes are shared."""

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int):
        self.order = list(range(filters))
        self.nodes: dict[Node, Node] = {}
        self.none = (0,) * len(next(iter(counts.values())))
        self.root = self._build(counts, 0, 0)

    def _build(self, counts: dict[int, tuple[int, ...]], level: int, failed: int) -> Node | None:
        if level == len(self.order):
            return Node(counts[failed]) if failed in counts else None
        return self._join(self._build(counts, level + 1, failed), self._build(counts, level + 1, failed | 1 << level))

    def _join(self, passed: Node | None, failed: Node | None) -> Node | None:
        if not (passed or failed):
            return None
        node = Node(tuple(map(sum, zip(*[n.counts for n in (passed, failed) if n]))), passed, failed)
        return self.nodes.setdefault(node, node)

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and of the next one."""
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]
        self.root = self._swapped(self.root, level)

    def _swapped(self, node: Node | None, level: int) -> Node | None:
        if node is None:
            return None
        if level:
            return self._join(self._swapped(node.passed, level - 1), self._swapped(node.failed, level - 1))
        (both, second), (first, neither) = ((n.passed, n.failed) if n else (None, None) for n in (node.passed, node.failed))
        return self._join(self._join(both, first), self._join(second, neither))

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """Filter, counts kept and counts removed at every step of the present order."""
        node = self.root
        for f in self.order:
            removed = node.failed.counts if node and node.failed else self.none
            node = node and node.passed
            yield f, node.counts if node else self.none, removed


def neighbour_swaps(n: int) -> list[int]:
    """Levels to exchange with the next one, in turn, so that ``n`` levels take every order once."""
    if n < 2:
        return []
    down, up = range(n - 2, -1, -1), range(n - 1)
    # The last level wanders through the others; at each end they make one move of their own.
    moves, at_front = [*down], True
    for move in neighbour_swaps(n - 1):
        moves += [move + at_front, *(up if at_front else down)]
        at_front = not at_front
    return moves


def order_effects(counts: dict[int, tuple[int, ...]], filters: int) -> Iterator[tuple]:
    """Order, step, and the counts below of every step of every order, from counts by failed filters (as bits).

    A count starts with the number of documents; the others count marked ones.
    Yields kept, removed, redundant, unique, Shapley sum, and marked ones removed.
    """
    diagram = Diagram(counts, filters)
    orders = [(tuple(diagram.order), list(diagram.steps()))]
    for level in neighbour_swaps(filters):
        diagram.swap(level)
        orders.append((tuple(diagram.order), list(diagram.steps())))
    alone, first, shapley = [0] * filters, [0] * filters, [0] * filters
    for order, steps in orders:
        # The first filter removes all that fail it, the last one those that fail nothing else.
        first[order[0]], alone[order[-1]] = steps[0][2][0], steps[-1][2][0]
        for f, _, removed in steps:
            shapley[f] += removed[0]
    for order, steps in orders:
        for i, (f, kept, removed) in enumerate(steps):
            yield order, i + 1, kept[0], removed[0], first[f] - removed[0], alone[f], shapley[f], *removed[1:]


def audit_filters(rows: DataFrame, part: str, filters: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """What each filter removes at each step of every order, per value of the string column ``part``.

    ``filters`` are boolean columns with names of one letter, true for rows that
    fail; ``marks`` are boolean columns of rows whose loss is counted apart.
    Returns ``part``, ``filter_order`` (the letters in order), ``step`` from 1,
    and numbers of rows: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail the step's filter but were removed before),
    ``unique_fails`` (fail this filter only), ``<mark>_lost`` (marked and
    removed here) and ``shapley`` (removed by this filter, summed over all
    orders).  Null booleans count as false and a null part as an empty one;
    repeated rows count each; a table without rows has no parts.  There are
    f * f! result rows per part for f filters.
    """
    failed = sum((F.when(F.col(c), 1 << i).otherwise(0) for i, c in enumerate(filters)), F.lit(0))
    counted = (rows.groupBy(F.coalesce(part, F.lit("")).alias("part"), failed.alias("failed"))
               .agg(F.array(F.count("*"), *[F.count_if(m) for m in marks]).alias("counts")))
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", "counts")).alias("found"))
    numbers = ["kept", "removed", "redundant", "unique_fails", "shapley", *[f"{m}_lost" for m in marks]]
    out = StructType([*StructType.fromDDL("part string, filter_order string, step int").fields, *[StructField(n, LongType()) for n in numbers]])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, found in zip(batch.column("part").to_pylist(), batch.column("found").to_pylist()):
                counts = {x["failed"]: tuple(x["counts"]) for x in found}
                made = [(name, "".join(filters[f] for f in order), *rest) for order, *rest in order_effects(counts, len(filters))]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.string() if i < 2 else pa.int32() if i == 2 else pa.int64())
                                                  for i, c in enumerate(zip(*made))], out.names)

    return parts.mapInArrow(judge, out)


def text_failures(text: Column) -> dict[str, Column]:
    """Rules that a text of low quality breaks, by letter."""
    words = F.array_remove(F.split(text, WORD_BREAK), "")
    return {"A": F.size(words) < 50, "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
            "C": 100 * (F.char_length(text) - F.char_length(F.translate(text, CAPITALS, ""))) > 5 * F.char_length(text),
            "D": text.rlike(r"[#$%&*|]")}


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of five quality filters on each source's documents, in all 120 orders.

    A: under 50 words; B: too few distinct words; C: too many capitals; D: holds
    markup characters; E: repeats the text of a document with a smaller id.
    """
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    labels = (spark.read.parquet(os.path.join(folder, "labels.parquet")).groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")))
    texts = documents.select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    # Only texts that stand more than once are joined back; a null id ranks last.  They are written first,
    # so that the join has a shuffle of its own, whose crowded partitions Spark can split.
    firsts = materialize(texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).filter("copies > 1").drop("copies"),
                         "repeated_texts")
    judged = (texts.select("doc_id", "source", "digest", *[c.alias(f) for f, c in text_failures(F.col("text")).items()])
              .join(labels, "doc_id", "left").join(firsts, "digest", "left")
              .withColumn("E", F.col("first").isNotNull() & F.coalesce(F.col("doc_id") > F.col("first"), F.lit(True))))
    return audit_filters(judged, "source", list("ABCDE"), ["good", "toxic"])
