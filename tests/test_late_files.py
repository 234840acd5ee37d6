"""Late file detection skips names without a valid calendar date."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from costforest.plans.ingestion import late_file_arrivals


def test_only_valid_name_dates_count(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    arrived = dt.datetime(2026, 3, 10, 23, 30)
    # Made-up inventory: valid dates, impossible dates and names without one.
    names = ["members_20260301_1.csv", "members_20260309_2.csv", "members_20260230_3.csv",
             "members_20250229_4.csv", "history_bulk_export.csv", "members_2026031_5.csv"]
    rows = [(f"landing/{n}", "landing", n, 1, arrived, "h") for n in names]
    spark.createDataFrame(rows, "file_path string, zone string, file_name string, "
                                "size_bytes bigint, modified_at timestamp, header string") \
        .write.parquet(os.path.join(folder, "landing_files.parquet"))
    got = {r["file_path"]: r["days_late"] for r in late_file_arrivals(spark, folder).collect()}
    assert got == {"landing/members_20260301_1.csv": 9}
