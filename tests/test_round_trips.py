"""CSV folders and message payloads return what was written."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from costforest.operators.messages import encode_payload, parse_messages
from costforest.plans.messaging import read_csv, write_csv
from costforest.spec import EXPENSE_SPEC

SCHEMA = ("file_path STRING, line_no BIGINT, age INT, sex STRING, bmi DOUBLE, children INT, "
          "smoker STRING, region STRING")

# Made-up rows with awkward text: commas, quotes, spaces, a line break, a
# long tail and very large or small numbers.
AWKWARD = [
    ("f.csv", 2, 30, "male", 27.9, 1, "no", "plains, north"),
    ("f.csv", 3, None, ' say "hi" ', 1e7, None, "yes", None),
    ("f.csv", 4, -1, "", 0.1 + 0.2, 0, " no ", "valley\nsecond line"),
    ("f.csv", 5, 999, "female", 1e-7, 5, "no", "metro / " + "note " * 160),
    ("f.csv", 5, 999, "female", 1e-7, 5, "no", "metro / " + "note " * 160),
]


def test_csv_folder_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/csv"
    back = read_csv(spark, write_csv(df, path), SCHEMA)
    norm = F.when(F.col("sex") == "", None).otherwise(F.col("sex")).alias("sex")
    cols = ["file_path", "line_no", "age", norm, "bmi", "children", "smoker", "region"]
    assert sorted(map(tuple, back.select(*cols).collect()), key=str) == \
        sorted(map(tuple, df.select(*cols).collect()), key=str)


def test_message_round_trip(spark):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    enc = encode_payload(df, EXPENSE_SPEC)
    msgs = enc.select(F.col("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                      F.col("line_no").alias("offset"), F.current_timestamp().alias("timestamp"))
    parsed = parse_messages(msgs, EXPENSE_SPEC)
    got = sorted(((r["age"], r["sex"], r["bmi"], r["children"], r["smoker"], r["region"])
                  for r in parsed.collect()), key=repr)
    want = sorted(((a, s if s != "" else None, b, c, sm, rg)
                   for _, _, a, s, b, c, sm, rg in AWKWARD), key=repr)
    assert got == want
