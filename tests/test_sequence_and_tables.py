"""Bucketed sequence operators against brute force; incremental tables across runs."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

from pyspark.sql import functions as F

from costforest.operators.sequence import previous_row, running_max_before
from costforest.sources.training_table import IncrementalTable, TrainingTable
from costforest.spec import EXPENSE_SPEC


def _sequence_rows(seed: int = 7):
    rnd = random.Random(seed)
    rows = []
    for part in range(3):
        offset = rnd.randint(0, 50)
        for _ in range(rnd.randint(1, 60)):
            offset += rnd.choice([1, 1, 1, 2, 5, 17])
            ts = dt.datetime(2026, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 5000))
            rows.append(("t", part, offset, rnd.choice(["a", "b", None]), ts))
    return rows


def test_previous_row_matches_brute_force(spark):
    rows = _sequence_rows()
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v string, ts timestamp")
    got = {(r["partition"], r["offset"]): (r["prev_offset"], r["prev_v"], r["prev_ts"])
           for r in previous_row(df, ["topic", "partition"], "offset", ["v", "ts"], bucket=7)
           .collect()}
    want = {}
    for part in {r[1] for r in rows}:
        seq = sorted((r for r in rows if r[1] == part), key=lambda r: r[2])
        prev = (None, None, None)
        for r in seq:
            want[(part, r[2])] = prev
            prev = (r[2], r[3], r[4])
    assert got == want


def test_running_max_matches_brute_force(spark):
    rows = _sequence_rows(11)
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v string, ts timestamp")
    got = {(r["partition"], r["offset"]): r["max_before"]
           for r in running_max_before(df, ["topic", "partition"], "offset", "ts", bucket=5)
           .collect()}
    want = {}
    for part in {r[1] for r in rows}:
        best = None
        for r in sorted((r for r in rows if r[1] == part), key=lambda r: r[2]):
            want[(part, r[2])] = best
            best = r[4] if best is None else max(best, r[4])
    assert got == want


def _landing(spark, names):
    ts = dt.datetime(2026, 1, 1)
    header = "age,sex,bmi,children,smoker,region,expenses"
    return spark.createDataFrame(
        [(f"landing/{n}", "landing", n, 10, ts, header) for n in names],
        "file_path string, zone string, file_name string, size_bytes bigint, "
        "modified_at timestamp, header string")


def _rows(spark, names, lines=3):
    rows = [(f"landing/{n}", i, "30", "male", "25.0", "1", "no", "metro", "100.0")
            for n in names for i in range(2, 2 + lines)]
    rows.append(rows[0])  # a line delivered twice
    return spark.createDataFrame(
        rows, "file_path string, line_no bigint, age string, sex string, bmi string, "
              "children string, smoker string, region string, expenses string")


def test_training_table_takes_each_file_once(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    table = TrainingTable(spark, path)
    rows = _rows(spark, ["a.csv", "b.csv", "c.csv", "_d.csv"])
    assert table.ingest(_landing(spark, ["a.csv"]), rows, EXPENSE_SPEC) == 1
    assert table.ingest(_landing(spark, ["a.csv", "b.csv", "_d.csv"]), rows, EXPENSE_SPEC) == 1
    assert table.ingest(_landing(spark, ["a.csv", "b.csv"]), rows, EXPENSE_SPEC) == 0
    assert table.ingest(_landing(spark, ["a.csv", "b.csv", "c.csv"]), rows, EXPENSE_SPEC) == 1
    got = table.read()
    assert got.count() == 9
    assert got.select("file_path", "line_no").distinct().count() == 9


def test_uncommitted_run_is_invisible_and_redone(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    table = IncrementalTable(spark, path, "file_path STRING, n BIGINT")
    files = spark.createDataFrame([("x",), ("y",)], "file_path string")

    def crash(staged):
        staged.withColumn("n", F.lit(1)).write.parquet(f"{path}/data/run_id=lost")
        raise RuntimeError("stopped before commit")

    try:
        table.run(files, crash)
    except RuntimeError:
        pass
    assert table.read().count() == 0
    assert table.run(files, lambda staged: staged.withColumn("n", F.lit(1))) == 2
    assert sorted(r["file_path"] for r in table.read().collect()) == ["x", "y"]
    assert table.run(files, lambda staged: staged.withColumn("n", F.lit(1))) == 0
