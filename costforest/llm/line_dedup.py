"""Drop lines that many documents share, such as menus, notices and footers.

Lines are compared without surrounding white space and the case of A to Z, by a
128-bit digest.  A line long enough to mean something that stands in enough
documents goes from all of them but one.

Each document sends a digest once.  The digests are counted by document, joined
back to the documents that hold them, and the rest of the lines are put together
again in their order.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costforest.llm.batches import slices
from costforest.session import materialize

WHITE = " \t\n\v\f\r"


def line_digest(line: str, shortest: int) -> bytes | None:
    """Digest of the normalised line; none for one under ``shortest`` characters."""
    line = line.strip(WHITE)
    # Bytes have a lower case for A to Z only.
    return hashlib.blake2b(line.encode().lower(), digest_size=16).digest() if len(line) >= shortest else None


def drop_common_lines(rows: DataFrame, shortest: int = 20, documents: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's text without lines of at least ``shortest`` characters that ``documents`` documents or more hold.

    The document with the largest key keeps its lines.  Returns the key, the
    remaining ``text``, ``n_lines`` (before), ``n_dropped`` and ``kept_sha256``.
    A null or empty text has one empty line; rows of equal key count as one
    document and keep the same lines; rows with a null key count as one document
    that ranks first; other columns are not read.
    """
    # The hash only spreads rows of equal key: what a row loses depends on its key and lines alone.
    named = rows.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text")).withColumn("row", F.xxhash64("text"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                found = [(d, i) for i, body in enumerate(texts) for d in {line_digest(line, shortest) for line in body.split("\n")} - {None}]
                digest, place = zip(*found) if found else ((), ())
                place = pa.array(place, pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(digest, pa.binary()), part.column("key").take(place), part.column("row").take(place)],
                                                 ["digest", "key", "row"])

    held = named.mapInArrow(digests, StructType([*StructType.fromDDL("digest binary").fields, named.schema["key"], *StructType.fromDDL("row long").fields]))
    counted = held.groupBy("digest").agg((F.count_distinct("key") + F.max(F.col("key").isNull().cast("int"))).alias("n"), F.max("key").alias("last"))
    # Written first, so that the join has a shuffle of its own, whose crowded partitions Spark can split.
    common = materialize(counted.filter(F.col("n") >= documents).drop("n"), "common_lines")
    dropped = (held.join(common, "digest").filter(~F.col("key").eqNullSafe(F.col("last")))
               .groupBy(F.col("key").alias("of_key"), F.col("row").alias("of_row")).agg(F.collect_set("digest").alias("dropped")))
    out = StructType([named.schema["key"], *StructType.fromDDL("text string, n_lines long, n_dropped long, kept_sha256 string").fields])

    def rejoin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "text"):
                made = []
                for body, gone in zip(texts, part.column("dropped").to_pylist()):
                    lines, gone = body.split("\n"), set(gone or ())
                    kept = [line for line in lines if line_digest(line, shortest) not in gone] if gone else lines
                    left = "\n".join(kept)
                    made.append((left, len(lines), len(lines) - len(kept), hashlib.sha256(left.encode()).hexdigest()))
                yield pa.RecordBatch.from_arrays([part.column("key"), *map(pa.array, zip(*made))], out.names)

    own = (F.col("row") == F.col("of_row")) & F.col("key").eqNullSafe(F.col("of_key"))
    return named.join(dropped, own, "left").select("key", "text", "dropped").mapInArrow(rejoin, out).withColumnRenamed("key", key)


def documents_without_common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses to documents with the same lines, and what is left."""
    return drop_common_lines(spark.read.parquet(os.path.join(folder, "documents.parquet"))).drop("text")
