"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, written as Parquet,
and the folder of tables.  All but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costforest.llm import decontamination, ngram_join, packing, suffix_dedup, toxicity, word_bpe
from costforest.session import materialize


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column ``row`` beside its text: operators hand it on as their key, so ids may repeat or be null."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity network accepts."""
    network = toxicity.fit(docs, spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("rest"), "text")
    return toxicity.score_toxicity(rows, network, ["rest", "text"]).filter("score < 0.5").select("rest.*", "text").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    A document is known by its place in the stored table; of equal ids the first place stays, and a null id comes last.
    """
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_file", "_index")
    groups = ngram_join.group_similar_texts(placed.select(rank.alias("rank"), "text"), "rank")
    others = groups.filter(~F.col("component_id").eqNullSafe(F.col("rank"))).select("rank._file", "rank._index")
    return placed.join(others, ["_file", "_index"], "left_anti").select(docs.columns)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without byte strings that stand more than once in the corpus; those of which nothing is left go."""
    rest = F.struct(*[c for c in docs.columns if c != "text"], F.col("text").isNull().alias("_no_text"))
    cut = suffix_dedup.remove_repeated_strings(docs.select(rest.alias("rest"), "text"), "rest")
    is_changed = F.col("n_removed") > 0
    n_chars = F.when(is_changed, F.char_length("text")).otherwise(F.col("rest")["n_chars"]).cast(docs.schema["n_chars"].dataType)
    changed = {"text": F.when(~F.col("rest._no_text"), F.col("text")), "n_chars": n_chars}
    return cut.filter(~is_changed | (F.trim("text") != "")).select(*[changed.get(c, F.col("rest")[c]).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = decontamination.find_benchmark_passages(_whole_rows(docs), spark.read.parquet(os.path.join(sf_dir, "benchmark.parquet")), "row")
    return found.filter(F.size("spans") == 0).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack_examples(docs, word_bpe.read_spec(), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated strings", cut_repeated_strings),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
