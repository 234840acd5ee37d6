"""Property: bucketed sequence operators equal a plain scan in offset order."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from costforest.operators.sequence import previous_row, running_max_before

MESSAGES = st.lists(
    st.tuples(st.integers(0, 2), st.integers(0, 200), st.sampled_from(["a", "b", None]),
              st.integers(0, 50)),
    min_size=1, max_size=40, unique_by=lambda m: (m[0], m[1]))


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(MESSAGES, st.integers(1, 17))
def test_bucketed_operators_match_a_scan(spark, messages, bucket):
    base = dt.datetime(2026, 1, 1)
    rows = [("t", p, o, v, base + dt.timedelta(seconds=s)) for p, o, v, s in messages]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, v string, ts timestamp")
    prev = {(r["partition"], r["offset"]): (r["prev_offset"], r["prev_v"])
            for r in previous_row(df, ["topic", "partition"], "offset", ["v"], bucket).collect()}
    best = {(r["partition"], r["offset"]): r["max_before"]
            for r in running_max_before(df, ["topic", "partition"], "offset", "ts", bucket).collect()}
    for part in {r[1] for r in rows}:
        last, top = (None, None), None
        for r in sorted((r for r in rows if r[1] == part), key=lambda r: r[2]):
            assert prev[(part, r[2])] == last
            assert best[(part, r[2])] == top
            last, top = (r[2], r[3]), r[4] if top is None else max(top, r[4])
