"""Exact token counts of whole texts by a compiled finite-state tokenizer."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.llm import word_bpe
from costforest.llm.batches import map_texts


def count_tokens(rows: DataFrame, spec: str, key: str = "doc_id", text: str = "text", limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every row's text, and whether it has over ``limit`` tokens.

    ``spec`` is the text of a word-level BPE tokenizer file.  A null or empty
    text has no tokens; repeated rows each get a row; other columns are not
    read.  Texts are counted where they are scanned, without a shuffle.
    """
    rows = rows.select(key, text, F.octet_length(F.coalesce(text, F.lit(""))).cast("long").alias("n_bytes"))

    def make():
        tokenizer = word_bpe.load(spec)
        return lambda texts: {"n_tokens": tokenizer.counts(texts)}

    counted = map_texts(rows, text, [key, "n_bytes"], "n_tokens long", make)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document, to plan sequence lengths and training budgets."""
    return count_tokens(spark.read.parquet(os.path.join(folder, "documents.parquet")), word_bpe.read_spec())
