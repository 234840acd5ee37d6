"""Train/test splits that do not depend on partitioning.

A split decided by a hash of each line's identity is reproducible across
runs, partitionings and executor loss, and costs one projection: no sort,
no second pass.  ``DataFrame.randomSplit`` is the fallback for tables
without a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLIT = "split"


def identity_hash(file_col="file_path", line_col="line_no", salt: str = "0") -> Column:
    """First 8 hex digits of MD5('<salt>:<file_path>:<line_no>') as a number."""
    text = F.concat(F.lit(f"{salt}:"), F.col(file_col), F.lit(":"),
                    F.col(line_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_split(df: DataFrame, test_per_10000: int = 2000, salt: str = "0",
                file_col="file_path", line_col="line_no") -> DataFrame:
    """Add ``split``: 'test' when the identity hash mod 10000 is below the cut."""
    h = identity_hash(file_col, line_col, salt)
    return df.withColumn(
        SPLIT, F.when(h % 10000 < test_per_10000, F.lit("test")).otherwise(F.lit("train")))


def fold_of(k: int = 5, salt: str = "0", file_col="file_path", line_col="line_no") -> Column:
    """Cross-validation fold of a line: identity hash mod k."""
    return (identity_hash(file_col, line_col, salt) % k).cast("int")


def seeded_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 0,
                 key_cols=("file_path", "line_no")) -> DataFrame:
    """Add ``split`` by a seeded 64-bit hash of the key: a random split.

    Each line lands on one side with probability ``test_fraction`` for
    test, independently of every other line, so the test count is binomial.
    """
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in key_cols])
    u = F.pmod(h, F.lit(1 << 30)) / float(1 << 30)
    return df.withColumn(
        SPLIT, F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def random_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 0,
                 key_cols=None) -> DataFrame:
    """A seeded random split; keyed when ``key_cols`` are given."""
    if key_cols:
        return seeded_split(df, test_fraction, seed, key_cols)
    train, test = df.randomSplit([1 - test_fraction, test_fraction], seed=seed)
    return (train.withColumn(SPLIT, F.lit("train"))
            .unionByName(test.withColumn(SPLIT, F.lit("test"))))
