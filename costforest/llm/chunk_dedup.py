"""Remove repeated passages by content-defined chunking with a gear rolling hash.

A chunk ends where the gear hash of the last bytes has given bits all zero, so
chunk borders follow the content and realign after an insertion.  Chunks are
compared by digest over all texts.  The text with the smallest key keeps a
chunk; later copies go, if they stand in a run of repeated chunks of at least
``LEAST_RUN`` bytes, so that stock phrases stay.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from costforest.llm.batches import slices

#: A fixed random number for every byte.
GEAR = np.random.default_rng(22).integers(0, 1 << 32, 256, dtype=np.uint32)
#: Bits 11 to 15 of the hash depend on the last 16 bytes only.
MASK = np.uint32(0b11111 << 11)
SHORTEST, LONGEST = 16, 1024
LEAST_RUN = 80
#: Bytes of a chunk's digest: among 10**12 chunks, any two differ in it but for a chance of about 1 in 100,000.
DIGEST = 12


def chunk_ends(data: bytes) -> list[int]:
    """Past-end positions of the chunks of a text."""
    if not data:
        return []
    h, width = GEAR[np.frombuffer(data, np.uint8)], 1
    while width < 16:
        # The hash of 2w bytes is that of the last w plus that of the w before, shifted by w.
        h[width:] += h[:-width] << np.uint32(width)
        width *= 2
    ends, last = [], 0
    for end in [*(np.flatnonzero(h & MASK == 0) + 1).tolist(), len(data)]:
        while end - last > LONGEST:
            last += LONGEST
            ends.append(last)
        if end - last >= SHORTEST or end == len(data) > last:
            ends.append(end)
            last = end
    return ends


def chunks(data: bytes) -> list[tuple[bytes, int, int]]:
    """Digest, begin and past-end of every chunk."""
    ends = chunk_ends(data)
    return [(hashlib.blake2b(data[a:b], digest_size=DIGEST).digest(), a, b) for a, b in zip([0, *ends[:-1]], ends)]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch, "text"):
            found = [(digest, i) for i, text in enumerate(texts) for digest in {c[0] for c in chunks(text.encode())}]
            digest, place = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(digest, pa.binary()), rows.column("row").take(pa.array(place, pa.int64())),
                                              rows.column("order").take(pa.array(place, pa.int64()))], ["digest", "row", "order"])


def drop_repeated_chunks(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's text without chunks that an earlier text has.

    Returns the key, the remaining ``text`` (characters cut in part are left
    out), ``n_bytes``, ``n_chunks``, ``n_repeated`` (bytes in runs that stand
    elsewhere too), ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256`` of the remaining bytes.  Texts rank by integer key, then by
    a hash; a null text counts as empty, rows equal in key and text keep the
    same chunks, and other columns are not read.
    """
    named = rows.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    named = named.withColumn("row", F.struct(F.xxhash64("key", "text").alias("a"), F.hash("text", "key").alias("b"))).withColumn("order", F.coalesce(F.col("key").cast("long"), F.lit((1 << 63) - 1)))
    found = named.select("row", "order", "text").mapInArrow(_digests, "digest binary, row struct<a long, b int>, order long")
    rank = F.struct("order", "row")
    shared = (found.groupBy("digest").agg(F.count("*").alias("n"), F.min(rank).alias("first")).filter("n > 1").drop("n"))
    repeated = (found.join(shared, "digest").groupBy("row")
                .agg(F.collect_set(F.struct("digest", (rank > F.col("first")).alias("later"))).alias("repeated")))
    counts = ["n_bytes", "n_chunks", "n_repeated", "n_removed", "n_spans"]
    out = StructType([StructField(key, named.schema["key"].dataType), StructField("text", StringType()),
                      *[StructField(n, LongType()) for n in counts], StructField("kept_sha256", StringType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(out)
        for batch in batches:
            for rows_, texts in slices(batch, "text"):
                made = []
                for name, body, marks in zip(rows_.column("key").to_pylist(), texts, rows_.column("repeated").to_pylist()):
                    made.append((name, *without_copies(body, {m["digest"]: m["later"] for m in marks or ()})))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made), arrow)], schema=arrow)

    return named.join(repeated, "row", "left").select("key", "text", "repeated").mapInArrow(cut, out)


def without_copies(text: str, marks: dict[bytes, bool]) -> tuple[str, int, int, int, int, int, str]:
    """Cut a text, given the digests that other texts share and whether those come first."""
    data, seen, run = text.encode(), set(), []
    kept, repeated, spans, n, open_ = [], 0, 0, 0, False
    for digest, a, b in [*chunks(data), (None, len(data), len(data))]:
        if digest is not None:
            n += 1
            if digest in marks or digest in seen:
                run.append((a, b, digest in seen or marks[digest]))
                seen.add(digest)
                continue
            seen.add(digest)
        long_ = run and run[-1][1] - run[0][0] >= LEAST_RUN
        repeated += run[-1][1] - run[0][0] if long_ else 0
        for c, d, later in [*run, (a, b, False)]:
            if long_ and later:
                spans, open_ = spans + (not open_), True
            elif d > c:
                kept.append(data[c:d])
                open_ = False
        run = []
    left = b"".join(kept)
    return (left.decode(errors="ignore") if spans else text, len(data), n, repeated, len(data) - len(left), spans, hashlib.sha256(left).hexdigest())


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents hold already, and what is left without it."""
    return drop_repeated_chunks(spark.read.parquet(os.path.join(folder, "documents.parquet"))).drop("text")
