"""Language identification by multinomial naive Bayes over character n-grams.

Lower-cased texts become n-grams of one to three characters, hashed into a
fixed number of buckets.  The model is one matrix of log-probabilities, bucket
by language; a text's score is the sum of the rows its n-grams hit.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.llm.batches import map_texts, slices
from costforest.llm.holdout import bounded_sample, held_out

BUCKETS = 1 << 15
ORDERS = 3
#: Documents learnt from per language, at most (about).
SAMPLE = 5000
UNDETERMINED = "und"


def _ngrams(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket of the n-gram at every character, one array per order; starts and lengths of texts.

    Texts are set apart by ``ORDERS`` line ends, where the bucket is ``BUCKETS`` (none).
    """
    gap = "\n" * ORDERS
    low = [t.lower() for t in texts]
    codes = np.frombuffer(gap.join([*low, ""]).encode("utf-32-le"), "<u4")
    lengths = np.array([len(t) for t in low])
    starts = np.cumsum(lengths + ORDERS) - lengths - ORDERS
    apart = ((starts + lengths)[:, None] + np.arange(ORDERS)).ravel()
    found, mixed = [], np.zeros(len(codes), np.uint32)
    for order in range(ORDERS):
        mixed = mixed * np.uint32(0x01000193)
        mixed[:len(codes) - order] += codes[order:] + np.uint32(order + 1)
        bucket = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        bucket[apart] = BUCKETS
        found.append(bucket)
    return found, starts, lengths


def train(rows: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages, and log-probabilities by bucket and language, from a bounded sample."""
    chosen = bounded_sample(rows.select(key, text, lang).filter(F.col(text).isNotNull()), lang, key, sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows_, texts in slices(batch, text):
                found, starts, lengths = _ngrams(texts)
                names = rows_.column(lang).to_pylist()
                for name in set(names):
                    mine = np.repeat([n == name for n in names], lengths + ORDERS)
                    total = seen.setdefault(name, np.zeros(BUCKETS + 1, np.int64))
                    for bucket in found:
                        total += np.bincount(bucket[mine], minlength=BUCKETS + 1)
        for name, total in seen.items():
            hit = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(hit), pa.string()), "bucket": hit, "n": total[hit]})

    sums = (chosen.mapInArrow(count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(sums["lang"].unique())
    counts = np.full((BUCKETS + 1, len(names)), 0.1)
    counts[sums["bucket"], np.searchsorted(names, sums["lang"])] += sums["n"]
    table = np.log(counts / counts[:BUCKETS].sum(axis=0))
    table[BUCKETS] = 0
    return names, table.astype(np.float32)


def identify_languages(rows: DataFrame, names: list[str], table: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The likeliest language of every row's text with its posterior probability.

    The prediction is ``und`` with score 0 for a text that is null or has no
    letter, and for every text if no language was learnt.  Repeated rows each
    get a row; other columns are not read.
    """
    model = rows.sparkSession.sparkContext.broadcast(table)

    def make():
        weights = model.value
        block = max(1, (1 << 22) // max(1, len(names)))

        def compute(texts: list[str]) -> dict:
            known = np.array([any(map(str.isalpha, t)) for t in texts]) & bool(names)
            if not known.any():
                return {"lang_pred": [UNDETERMINED] * len(texts), "score": np.zeros(len(texts))}
            found, starts, _ = _ngrams(texts)
            total = np.zeros((len(texts), len(names)))
            for bucket in found:
                for a in range(0, len(bucket), block):
                    part = weights[bucket[a:a + block]]
                    first = np.searchsorted(starts, a, side="right") - 1
                    last = np.searchsorted(starts, a + len(part), side="left")
                    cuts = np.maximum(starts[first:last] - a, 0)
                    total[first:last] += np.add.reduceat(part, cuts, axis=0, dtype=np.float64)
            best = total.argmax(axis=1)
            score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            return {"lang_pred": [names[b] if k else UNDETERMINED for b, k in zip(best, known)], "score": np.where(known, score, 0.0)}

        return compute

    return map_texts(rows, text, [key], "lang_pred string, score double", make)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learnt from the rows not held out."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    found = identify_languages(documents, *train(documents))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score")
