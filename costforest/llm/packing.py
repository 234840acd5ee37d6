"""Pack tokenized examples into training sequences by vector bin packing.

A sequence has three limits at once: tokens, segments (pieces of examples) and
loss-bearing tokens (those of a response, not of its prompt).  Sequences are
filled by the dot-product heuristic: of the waiting examples that fit, take
the one whose demand vector has the largest dot product with what is left of
the limits.  When none fits, the best one is cut to fill the sequence.

Each task packs the rows it scans, so nothing is shuffled and memory holds a
window of waiting examples.  What is left at a task's end goes to sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from costforest.llm import word_bpe
from costforest.llm.batches import slices

#: Characters tokenized at once: the ids of a portion wait in memory until they are placed.
SLICE_CHARS = 1 << 19
#: Waiting examples among which the heuristic chooses; more wait if they are too short to fill a sequence.
WINDOW = 512


class Limits(NamedTuple):
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


class Piece(NamedTuple):
    """Consecutive ids of one example, placed in a sequence."""

    example: int
    start: int
    length: int
    loss: int
    sequence: int
    offset: int


class Packer:
    """Places examples, given by length and the position where their loss begins."""

    def __init__(self, limits: Limits):
        self.limits = np.array(limits, np.int64)
        # Per slot: first unplaced id, number of ids, first id that bears loss, example.
        self.slots = np.zeros((WINDOW, 4), np.int64)
        self.free = list(range(WINDOW))
        self.sequence = 0

    def waiting(self) -> int:
        """Ids not yet placed."""
        return int((self.slots[:, 1] - self.slots[:, 0]).sum())

    def add(self, example: int, n: int, loss_start: int) -> None:
        if not self.free:
            self.free = list(range(len(self.slots), 2 * len(self.slots)))
            self.slots = np.concatenate([self.slots, np.zeros_like(self.slots)])
        self.slots[self.free.pop()] = 0, n, loss_start, example

    def _choose(self, left: np.ndarray) -> tuple[int, int]:
        """Slot to place next and how many of its ids; 0 ids if nothing can be placed."""
        start, end, loss_start, _ = self.slots.T
        size = end - start
        loss = end - np.maximum(start, loss_start)
        demand = np.stack([size, np.minimum(size, 1), np.maximum(loss, 0)], axis=1)
        merit = (demand / self.limits) @ (left / self.limits)
        fits = (demand <= left).all(axis=1) & (size > 0)
        if left[1] == 1:
            # The last segment must fill the sequence, if any example can.
            fits &= size == left[0]
        if fits.any():
            slot = int(np.argmax(np.where(fits, merit, -1.0)))
            return slot, int(size[slot])
        # Ids that can be cut off the front: all before the loss, then as many as the loss limit allows.
        room = np.minimum(np.minimum(size, left[0]), np.maximum(loss_start - start, 0) + left[2])
        slot = int(np.lexsort((merit, room))[-1])
        return slot, int(room[slot])

    def fill(self, last: bool = False) -> Iterator[Piece]:
        """Fill one sequence; when ``last``, no more examples will come."""
        left = self.limits.copy()
        waiting = self.waiting()
        if last and waiting < left[0]:
            left[0] = 1 << (waiting.bit_length() - 1)
        offset = 0
        while left[0] and left[1]:
            slot, n = self._choose(left)
            if not n:
                break
            start, end, loss_start, example = (int(x) for x in self.slots[slot])
            loss = max(0, start + n - max(start, loss_start))
            yield Piece(example, start, n, loss, self.sequence, offset)
            offset += n
            left -= (n, 1, loss)
            self.slots[slot, 0] += n
            if start + n == end:
                self.slots[slot] = 0
                self.free.append(slot)
        self.sequence += 1


def pack_examples(rows: DataFrame, spec: str, key: str = "doc_id", text: str = "text", prompt: str | None = None,
                  limits: Limits = Limits(), end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack every row's ids, followed by ``end_id``, into sequences within ``limits``.

    Returns one row per piece: the key, ``start`` and ``length`` in the
    example's ids, ``ids_crc32`` of the piece (little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``loss_tokens``, and the ids themselves if ``with_ids``.  Each id lies in
    exactly one piece.  ``prompt`` names a text that comes first and bears no
    loss.  Null and empty texts are one ``end_id``; repeated rows are packed
    each; other columns are not read.

    Sequence ids come from the task's number and its order of rows, so
    ``rows`` should be a stored table, which a repeated task reads alike.
    """
    if min(limits) < 1:
        raise ValueError("every limit must be at least 1")
    chosen = rows.select(F.col(key).alias("key"), F.col(text).alias("text"),
                         (F.col(prompt) if prompt else F.lit(None).cast("string")).alias("prompt"))
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "loss_tokens"]
    out = StructType([StructField(key, chosen.schema["key"].dataType), *[StructField(n, LongType()) for n in names],
                      *[StructField("ids", ArrayType(IntegerType()))] * with_ids])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, tokenizer, packer = to_arrow_schema(out), word_bpe.load(spec), Packer(limits)
        first = TaskContext.get().partitionId() << 40
        examples: dict[int, tuple[object, np.ndarray, int]] = {}
        made: list[tuple] = []

        def fill(last: bool = False) -> None:
            for p in packer.fill(last):
                name, ids, left = examples[p.example]
                part = ids[p.start:p.start + p.length]
                made.append((name, p.start, p.length, zlib.crc32(part.tobytes()), len(ids), first + p.sequence, p.offset, p.loss,
                             *[part.astype(np.int32)] * with_ids))
                if left == p.length:
                    del examples[p.example]
                else:
                    examples[p.example] = name, ids, left - p.length

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*made), arrow)]
            made.clear()
            return pa.RecordBatch.from_arrays(columns, schema=arrow)

        n = 0
        for batch in batches:
            for rows_, texts in slices(batch, "text", SLICE_CHARS):
                coded = tokenizer.ids(texts)
                prompts = [p or "" for p in rows_.column("prompt").to_pylist()]
                heads = tokenizer.ids(prompts) if any(prompts) else [np.zeros(0, np.uint32)] * len(texts)
                for name, head, body in zip(rows_.column("key").to_pylist(), heads, coded):
                    while not packer.free and packer.waiting() >= limits.tokens:
                        fill()
                    ids = np.concatenate([head, body, [end_id]]).astype("<u4")
                    examples[n] = name, ids, len(ids)
                    packer.add(n, len(ids), len(head))
                    n += 1
                if made:
                    yield flush()
        while examples:
            fill(last=True)
            if len(made) > 50_000:
                yield flush()
        if made:
            yield flush()

    return chosen.mapInArrow(run, out)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    # As many segments as tokens, so that very short texts fill a sequence too.
    limits = Limits(segments=Limits().tokens)
    return pack_examples(spark.read.parquet(os.path.join(folder, "documents.parquet")), word_bpe.read_spec(), limits=limits)
