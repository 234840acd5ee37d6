"""Property: any text fields survive CSV encoding and positional parsing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from costforest.operators.messages import encode_payload, parse_messages
from costforest.spec import EXPENSE_SPEC

# Text with the characters CSV cares about, plus spaces and non-ASCII.
TEXT = st.one_of(st.none(), st.text(
    alphabet=st.sampled_from(list('ab ,"\n\r\txyzé€ß日')), max_size=12))
ROW = st.tuples(st.one_of(st.none(), st.integers(-10**9, 10**9)), TEXT,
                st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=64)),
                st.one_of(st.none(), st.integers(-1000, 1000)), TEXT, TEXT)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(ROW, min_size=1, max_size=20))
def test_encode_then_parse_returns_fields(spark, rows):
    data = [("f", i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(
        data, "file_path string, line_no bigint, age int, sex string, bmi double, "
              "children int, smoker string, region string")
    msgs = encode_payload(df, EXPENSE_SPEC).select(
        "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("line_no").alias("offset"), F.current_timestamp().alias("timestamp"))
    got = {r["offset"]: (r["age"], r["sex"], r["bmi"], r["children"], r["smoker"], r["region"])
           for r in parse_messages(msgs, EXPENSE_SPEC).collect()}
    for i, (age, sex, bmi, children, smoker, region) in enumerate(rows):
        def text(v):
            return None if v in (None, "") else v
        assert got[i] == (age, text(sex), bmi, children, text(smoker), text(region)), rows[i]
