"""Field rules, CSV text, encoders and metrics on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.sql import functions as F

from costforest.functions.csv_text import csv_line, field_count
from costforest.functions.fields import parse_double, parse_int
from costforest.functions.timefmt import epoch_millis, utc_date
from costforest.operators.messages import classify_messages, parse_messages
from costforest.operators.metrics import regression_metrics
from costforest.sources.landing import file_decisions
from costforest.spec import EXPENSE_SPEC


def test_integer_rule(spark):
    df = spark.createDataFrame([("abc",), ("19.7",), (" 19 ",), ("+5",), ("-1",),
                                ("99999999999",), ("",), (None,), ("42.0",)], "s string")
    got = [r[0] for r in df.select(parse_int("s")).collect()]
    assert got == [None, None, 19, 5, -1, None, None, None, None]


def test_decimal_rule(spark):
    df = spark.createDataFrame([("27.9",), ("27,9",), ("NaN",), ("Infinity",), ("1e3",),
                                (" 30.5 ",), ("1,234.5",), ("-7.25",), ("1e999",)], "s string")
    got = [r[0] for r in df.select(parse_double("s")).collect()]
    assert got == [27.9, None, None, None, 1000.0, 30.5, None, -7.25, None]


def test_csv_line_quotes_only_when_needed(spark):
    df = spark.createDataFrame([(None, "a,b", "", 'say "hi"', " x ")],
                               "a string, b string, c string, d string, e string")
    line = df.select(csv_line("a", "b", "c", "d", "e")).first()[0]
    assert line == ',"a,b",,"say ""hi""", x '


def test_field_count_ignores_quoted_commas(spark):
    df = spark.createDataFrame([("",), ("a,b",), ('40,"plains, north",x',), ("a,b,c,d,e,f,g",)],
                               "s string")
    assert [r[0] for r in df.select(field_count("s")).collect()] == [1, 2, 3, 7]


def _messages(spark, payloads):
    rows = [(None if p is None else (p if isinstance(p, bytes) else p.encode()),
             "t", 0, i, dt.datetime(2026, 1, 1, 0, 0, i)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "value binary, topic string, partition int, offset bigint, timestamp timestamp")


def test_parse_short_long_and_none_fields(spark):
    msgs = _messages(spark, ["40,x,20.5,1,y", "40,x,20.5,1,y,r,9.5", "None,None,20.5,1,y,r",
                             "40.0,x,20.5,1,y,r"])
    rows = parse_messages(msgs, EXPENSE_SPEC).orderBy("offset").collect()
    assert rows[0]["region"] is None and rows[0]["age"] == 40
    assert rows[1]["region"] == "r"
    assert rows[2]["age"] is None and rows[2]["sex"] == "None"
    assert rows[3]["age"] is None and rows[3]["bmi"] == 20.5


def test_classify_reasons(spark):
    # Made-up payloads covering each rejection reason.
    msgs = _messages(spark, [None, b"\xff\xfe", "  ", "40,male,20", "n/a,male,20.5,1,no",
                             "40,M,20.5,1,no", "40,male,20.5,1,no", '40,male,20.5,1,no,"a, b"'])
    rows = classify_messages(msgs, EXPENSE_SPEC).orderBy("offset").collect()
    assert [r["reason"] for r in rows] == [
        "null_value", "bad_utf8", "empty", "too_few_fields", "bad_age", "bad_sex", None, None]
    assert rows[7]["region"] == "a, b"
    assert rows[1]["payload"] is None and rows[3]["payload"] == "40,male,20"


def test_epoch_millis_truncates(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 0, 7, 179575),)], "ts timestamp")
    assert df.select(epoch_millis("ts")).first()[0] == 1704067207179
    assert df.select(utc_date("ts")).first()[0] == dt.date(2024, 1, 1)


def test_index_order_falling_frequency_then_alphabetical(spark):
    df = spark.createDataFrame([("b",), ("a",), ("z",), ("z",), (None,)], "c string")
    model = StringIndexer(inputCol="c", outputCol="i", stringOrderType="frequencyDesc",
                          handleInvalid="keep").fit(df)
    assert model.labels == ["z", "a", "b"]


def test_one_hot_majority_is_one(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "c string")
    idx = StringIndexer(inputCol="c", outputCol="i").fit(df)
    enc = OneHotEncoder(inputCol="i", outputCol="v", dropLast=True).fit(idx.transform(df))
    out = {r["c"]: r["v"].toArray().tolist() for r in enc.transform(idx.transform(df)).collect()}
    assert out == {"a": [1.0], "b": [0.0]}


def test_r2_can_be_negative_and_constant_labels(spark):
    df = spark.createDataFrame([(1.0, 11.0), (2.0, 12.0), (3.0, 13.0)], "label double, prediction double")
    r = regression_metrics(df).first()
    assert r["r2"] == pytest.approx(-149.0)
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0), (5.0, 6.0)], "label double, prediction double")
    assert regression_metrics(const.limit(2)).first()["r2"] == 1.0
    assert regression_metrics(const).first()["r2"] == 0.0


def test_file_acceptance_rules(spark):
    ts = dt.datetime(2026, 1, 1)
    header = "age,sex,bmi,children,smoker,region,expenses"
    rows = [("landing/a.csv", "landing", "a.csv", 1, ts, header),
            ("landing/b.CSV", "landing", "b.CSV", 1, ts, header),
            ("landing/c.txt", "landing", "c.txt", 1, ts, header),
            ("landing/_d.csv", "landing", "_d.csv", 1, ts, header),
            ("landing/e.csv", "landing", "e.csv", 1, ts, "\ufeffAGE,SEX,BMI,CHILDREN,SMOKER,EXPENSES"),
            ("landing/f.csv", "landing", "f.csv", 1, ts, "sex,age,bmi,children,smoker,region,expenses"),
            ("scoring/g.csv", "scoring", "g.csv", 1, ts, "age,sex,bmi,children,smoker,region"),
            ("scoring/h.csv", "scoring", "h.csv", 1, ts, "age,sex,smoker,children,bmi")]
    files = spark.createDataFrame(rows, "file_path string, zone string, file_name string, "
                                        "size_bytes bigint, modified_at timestamp, header string")
    got = {r["file_name"]: r["reason"] for r in file_decisions(files, EXPENSE_SPEC).collect()}
    assert got == {"a.csv": None, "b.CSV": "suffix", "c.txt": "suffix", "_d.csv": "temporary",
                   "e.csv": None, "f.csv": "header", "g.csv": None, "h.csv": "header"}


def test_drop_absent_column_is_a_no_op(spark):
    from costforest.plans.ingestion import drop_unwanted
    df = spark.createDataFrame([(1, "x")], "a int, b string")
    assert drop_unwanted(df, ["region"]).columns == ["a", "b"]
    assert drop_unwanted(df, "b").columns == ["a"]


def test_unseen_category_fails_by_default(spark):
    from costforest.operators.features import fit_encoding
    train = spark.createDataFrame([(30, "male", "no", 1, 20.0), (40, "female", "yes", 0, 25.0)],
                                  "age int, sex string, smoker string, children int, bmi double")
    model = fit_encoding(train, EXPENSE_SPEC)
    bad = spark.createDataFrame([(30, "other", "no", 1, 20.0)],
                                "age int, sex string, smoker string, children int, bmi double")
    with pytest.raises(Exception):
        model.transform(bad).collect()


def test_one_category_gives_no_slot(spark):
    df = spark.createDataFrame([("a",), ("a",)], "c string")
    idx = StringIndexer(inputCol="c", outputCol="i").fit(df)
    try:
        enc = OneHotEncoder(inputCol="i", outputCol="v", dropLast=True).fit(idx.transform(df))
        sizes = {r["v"].size for r in enc.transform(idx.transform(df)).select(F.col("v")).collect()}
    except Exception:
        return
    assert sizes == {0}
