"""Keyed hold-out and bounded training samples shared by the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the rows that no classifier may learn from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """Learnable rows with a label, about ``per_label`` of each label at most.

    Rows are kept by a hash of their key, so a repeated task draws the same.
    """
    # A null key hashes to null, and its row is then neither held out nor learnt from.
    rows = rows.filter(~held_out(key) & F.col(label).isNotNull())
    sizes = rows.groupBy(F.col(label).alias("sampled_label")).agg(F.count("*").alias("label_rows"))
    keep = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) * F.col("label_rows") < per_label * (1 << 30)
    return rows.join(F.broadcast(sizes), F.col(label) == F.col("sampled_label")).filter(keep).drop("sampled_label", "label_rows")
