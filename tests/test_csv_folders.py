"""A folder of real CSV files scans into the zone tables the jobs read."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from costforest.sources.csv_files import numbered_lines, scan_zone
from costforest.sources.landing import LANDING, accepted_lines, file_decisions
from costforest.sources.training_table import TrainingTable
from costforest.spec import EXPENSE_SPEC

HEADER = "age,sex,bmi,children,smoker,region,expenses"


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")


def _zone():
    # Made-up landing files: a good one, one without region, one reordered,
    # one with a byte-order mark, and files the rules must skip.
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "members_20260101_1.csv",
           [HEADER, "30,male,25.0,1,no,metro,100.50", ' 41 ,FEMALE,27.9,0,yes,"plains, north",200'])
    _write(folder, "members_20260102_2.csv",
           ["age,sex,bmi,children,smoker,expenses", "50,female,31.2,2,no,300"])
    _write(folder, "members_20260103_3.csv",
           ["sex,age,bmi,children,smoker,region,expenses", "male,60,22.0,0,no,valley,400"])
    _write(folder, "members_20260104_4.csv", ["\ufeff" + HEADER.upper(), "22,male,19.5,0,no,harbor,500"])
    _write(folder, "notes.txt", [HEADER, "1,male,1,1,no,x,1"])
    _write(folder, "_partial.csv", [HEADER, "2,male,2,2,no,x,2"])
    return folder


def test_line_numbers_span_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(folder, "big.csv", [HEADER] + [f"{i % 60},male,25.0,1,no,metro,{i}.00"
                                          for i in range(2, 20001)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = numbered_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 1
        got = lines.filter(F.col("line_no") > 1).select(
            "line_no", F.split("value", ",")[6].alias("e")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(got) == 19999
    assert all(int(r["e"].split(".")[0]) == r["line_no"] for r in got)


def test_scan_zone_maps_fields_by_header(spark):
    files, rows = scan_zone(spark, _zone(), EXPENSE_SPEC, LANDING)
    names = {r["file_name"]: r["reason"] for r in file_decisions(files, EXPENSE_SPEC).collect()}
    assert names == {"members_20260101_1.csv": None, "members_20260102_2.csv": None,
                     "members_20260103_3.csv": "header", "members_20260104_4.csv": None,
                     "notes.txt": "suffix"}
    got = {(os.path.basename(r["file_path"]), r["line_no"]): r
           for r in accepted_lines(files, rows, EXPENSE_SPEC, LANDING).collect()}
    assert set(got) == {("members_20260101_1.csv", 2), ("members_20260101_1.csv", 3),
                        ("members_20260102_2.csv", 2), ("members_20260104_4.csv", 2)}
    second = got[("members_20260101_1.csv", 3)]
    assert second["age"] == " 41 " and second["region"] == "plains, north"
    assert got[("members_20260102_2.csv", 2)]["region"] is None
    assert got[("members_20260102_2.csv", 2)]["expenses"] == "300"


def test_csv_folder_ingests_into_training_table(spark):
    folder = _zone()
    table = TrainingTable(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t")
    files, rows = scan_zone(spark, folder, EXPENSE_SPEC, LANDING)
    assert table.ingest(files, rows, EXPENSE_SPEC) == 3
    _write(folder, "members_20260105_5.csv", [HEADER, "33,male,24.0,1,no,metro,600"])
    files, rows = scan_zone(spark, folder, EXPENSE_SPEC, LANDING)
    assert table.ingest(files, rows, EXPENSE_SPEC) == 1
    assert table.ingest(files, rows, EXPENSE_SPEC) == 0
    assert table.read().count() == 5
