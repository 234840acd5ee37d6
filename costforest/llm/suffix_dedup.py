"""Remove every long byte string that stands more than once in a corpus, by suffix arrays.

Which windows of ``WIDTH`` bytes repeat is found in three steps:

1. Every window is assigned to its anchor, the place in it whose ``GRAM`` bytes
   hash lowest.  Equal windows have equal anchors, so an anchor seen once rules
   out all its windows; anchors are counted over all texts.
2. The stretches of text around repeated anchors are dealt out by anchor.  Each
   shard builds the suffix array of its stretches, and common prefixes of
   neighbouring suffixes tell which windows repeat.  A task first settles and
   drops copies among its own stretches, so common passages travel once a task.
3. An anchor with more stretches than a shard holds, such as a common line in
   ever other surroundings, does not gather them: each of their windows is dealt
   out by its own digest instead, so they spread over all tasks.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from costforest.llm.batches import slices
from costforest.llm.hashing import maybe_present, mix, presence, rolling
from costforest.llm.spans import merge_spans
from costforest.llm.suffix_array import repeated_windows
from costforest.session import materialize

WIDTH = 200
GRAM = 64
#: Bytes of stretches in one suffix array.
SHARD_BYTES = 1 << 20
#: Stretches of one anchor that may meet in one task; each has up to ``2 * WIDTH - GRAM`` bytes.
CROWD = SHARD_BYTES // (2 * WIDTH - GRAM)
#: Positions are kept in the low bits beside the hash; longer texts are worked through in parts.
PLACE_BITS = 24
PART = 1 << 22


def _parts(texts: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[int, int, int]]]]:
    """Bytes to search together, and (end, text, offset in the text) of the parts of texts in them.

    Parts of one text overlap by less than a window, so each window lies in one part.
    """
    held, ends, size = [], [], 0
    for i, text in enumerate(texts):
        data = text.encode()
        for offset in range(0, max(1, len(data) - WIDTH + 1), PART):
            piece = data[offset:offset + PART + WIDTH - 1]
            held.append(piece)
            size += len(piece)
            ends.append((size, i, offset))
            if size > PART:
                yield np.frombuffer(b"".join(held), np.uint8), ends
                held, ends, size = [], [], 0
    if held:
        yield np.frombuffer(b"".join(held), np.uint8), ends


def stretches(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start and end of each run of windows that share one anchor; no window crosses ``ends``."""
    if len(data) < WIDTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = mix(rolling(data, GRAM))
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, width, places = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1, WIDTH - GRAM + 1
    while width * 2 <= places:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (places - width)], least[places - width:])
    anchor = (least & low).astype(np.int64)
    inside = np.zeros(len(anchor) + 1, bool)
    begins = np.concatenate([[0], ends[:-1]])
    change = np.zeros(len(data) + 1, np.int32)
    long_ = ends - begins >= WIDTH
    np.add.at(change, begins[long_], 1)
    np.add.at(change, ends[long_] - WIDTH + 1, -1)
    inside[:-1] = np.cumsum(change)[:len(anchor)] > 0
    first = inside[:-1].copy()
    text_start = np.zeros(len(data) + 1, bool)
    text_start[begins] = True
    first[1:] &= ~inside[:-2] | (anchor[1:] != anchor[:-1]) | text_start[1:len(anchor)]
    starts = np.flatnonzero(first)
    after = np.flatnonzero(inside[:-1] & np.append(first[1:] | ~inside[1:-1], True))
    return hashes[anchor[starts]].view(np.int64), starts, after + WIDTH


def _anchors(rows: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(batch, "text"):
                for data, ends in _parts(texts):
                    yield pa.RecordBatch.from_pydict({"anchor": stretches(data, np.array([e for e, _, _ in ends]))[0]})

    return rows.select("text").mapInArrow(run, "anchor long")


SPAN = "anchor long, row long, start long, stop long, bytes binary"


def window_digests(body: bytes) -> Iterator[tuple[int, bytes]]:
    """The digest of every window, as a number to deal it out by and the bytes that tell it from others of that number."""
    for i in range(len(body) - WIDTH + 1):
        digest = hashlib.blake2b(body[i:i + WIDTH], digest_size=16).digest()
        yield int.from_bytes(digest[:8], "little", signed=True), digest


def _candidates(rows: DataFrame, repeated: DataFrame) -> DataFrame:
    """Stretches around anchors that may repeat, and (without bytes) spans already known to repeat.

    Of crowded anchors come single windows, with their digest as anchor and as bytes.
    """
    context = rows.sparkSession.sparkContext
    bitmap, crowded = context.broadcast(presence(repeated, "anchor")), context.broadcast(presence(repeated.filter(F.col("n") > CROWD), "anchor"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows_, texts in slices(batch, "text"):
                names, known, seen, out = rows_.column("row").to_pylist(), [], {}, []
                for data, ends in _parts(texts):
                    edges = np.array([e for e, _, _ in ends])
                    anchors, starts, stops = stretches(data, edges)
                    chosen = np.flatnonzero(maybe_present(bitmap.value, anchors))
                    owner = np.searchsorted(edges, starts[chosen], side="right")
                    is_crowded = maybe_present(crowded.value, anchors[chosen])
                    raw = data.tobytes()
                    for k, o, single in zip(chosen.tolist(), owner.tolist(), is_crowded.tolist()):
                        a, b = int(starts[k]), int(stops[k])
                        begin = ends[o][2] + a - (ends[o - 1][0] if o else 0)
                        here = names[ends[o][1]], begin, begin + b - a
                        body = raw[a:b]
                        if body in seen:
                            known += [here, seen[body]]
                            continue
                        seen[body] = here
                        if not single:
                            out.append((int(anchors[k]), *here, body))
                            continue
                        for i, (anchor, digest) in enumerate(window_digests(body), begin):
                            window = here[0], i, i + WIDTH
                            if digest in seen:
                                known += [window, seen[digest]]
                            else:
                                seen[digest] = window
                                out.append((anchor, *window, digest))
                spans: dict[int, list[tuple[int, int]]] = {}
                for row, a, b in known:
                    spans.setdefault(row, []).append((a, b))
                out += [(row, row, a, b, None) for row, found in spans.items() for a, b in merge_spans(found)]
                yield _table(out, SPAN_TYPES)

    return rows.select("row", "text").mapInArrow(run, SPAN)


SPAN_TYPES = {"anchor": pa.int64(), "row": pa.int64(), "start": pa.int64(), "stop": pa.int64(), "bytes": pa.binary()}


def _table(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(types)
    return pa.RecordBatch.from_pydict({n: pa.array(c, t) for (n, t), c in zip(types.items(), columns)})


class Shard:
    """Distinct stretches on hand, which whole anchors fill until there are enough to search."""

    def __init__(self):
        self.spans: list[tuple[int, int, int]] = []
        self.ready_size = 0
        self.anchor: int | None = None
        self.group: dict[bytes, list[tuple[int, int, int]]] = {}
        self.ready: list[tuple[bytes, tuple[int, int, int]]] = []

    def add(self, anchor: int, place: tuple[int, int, int], body: bytes) -> None:
        if anchor != self.anchor:
            self.close_anchor()
            self.anchor = anchor
        if body in self.group:
            self.spans += [place, *self.group[body]]
            self.group[body] = []
        else:
            self.group[body] = [place]

    def close_anchor(self) -> None:
        """No more stretches of this anchor come; alone, one cannot repeat."""
        if len(self.group) > 1:
            self.ready += [(body, places[0] if places else None) for body, places in self.group.items()]
            self.ready_size += sum(map(len, self.group))
        self.group = {}
        if self.ready_size > SHARD_BYTES:
            self.search()

    def search(self) -> None:
        if self.ready:
            for (_, place), windows in zip(self.ready, repeated_windows([b for b, _ in self.ready], WIDTH)):
                if place:
                    self.spans += [(place[0], place[1] + a, place[1] + b + WIDTH - 1) for a, b in runs(windows)]
        self.ready, self.ready_size = [], 0


def runs(flags: np.ndarray) -> list[tuple[int, int]]:
    """Begin and past-end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], flags, [False]]).astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = {n: t for n, t in SPAN_TYPES.items() if n in ("row", "start", "stop")}
    shard = Shard()
    for batch in batches:
        for anchor, row, start, stop, body in zip(*[batch.column(n).to_pylist() for n in SPAN_TYPES]):
            if body is None:
                shard.spans.append((row, start, stop))
            else:
                shard.add(anchor, (row, start, stop), body)
        yield _table(shard.spans, types)
        shard.spans = []
    shard.close_anchor()
    shard.search()
    yield _table(shard.spans, types)


def remove_repeated_strings(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut every byte covered by a ``WIDTH``-byte string that also starts elsewhere, in this text or another.

    Returns the key, the remaining ``text`` (characters cut in part are left
    out), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept_sha256`` of the remaining bytes.  Strings are judged on the input,
    so all copies go.  A null text counts as empty, texts shorter than
    ``WIDTH`` stay whole, repeated rows are texts of their own, and other
    columns are not read.
    """
    named = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("row", _row_name())
    repeated = materialize(_anchors(named).groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1"), "anchors")
    found = (_candidates(named, repeated).repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_search_shards, "row long, start long, stop long"))
    spans = found.groupBy("row").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    out = StructType([StructField(key, named.schema["key"].dataType), StructField("text", StringType()),
                      *[StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")], StructField("kept_sha256", StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out)
        for batch in batches:
            for rows_, texts in slices(batch, "text"):
                made = []
                for name, body, spans_ in zip(rows_.column("key").to_pylist(), texts, rows_.column("spans").to_pylist()):
                    data = body.encode()
                    gone = merge_spans([(s["start"], s["stop"]) for s in spans_ or ()])
                    edges = [0, *[e for span in gone for e in span], len(data)]
                    kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])) if gone else data
                    made.append((name, kept.decode(errors="ignore") if gone else body, len(data), len(data) - len(kept), len(gone),
                                 hashlib.sha256(kept).hexdigest()))
                yield _table(made, {f.name: f.type for f in arrow})

    return named.join(spans, "row", "left").select("key", "text", "spans").mapInArrow(cut, out)


def _row_name() -> Column:
    """A hash of key and text; rows that are equal in both share it, and share their spans."""
    return F.xxhash64(F.col("key"), F.col("text"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats word for word elsewhere, and what is left without it."""
    return remove_repeated_strings(spark.read.parquet(os.path.join(folder, "documents.parquet"))).drop("text")
