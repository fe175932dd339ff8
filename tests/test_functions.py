"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from orderlake.functions import (
    alert_message,
    cold_price,
    cold_quantity,
    default_order_date,
    file_extension,
    hot_amount,
    parse_order_date,
    raw_key,
    round_total,
    silver_key,
    url_decode,
)


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_order_date(spark):
    cases = {
        "2025-03-04": dt.date(2025, 3, 4),
        "03/04/2025": dt.date(2025, 4, 3),  # day first when ambiguous
        "25/03/2025": dt.date(2025, 3, 25),
        "03/25/2025": dt.date(2025, 3, 25),
        "31/02/2025": None,
        "2025-3-4": None,
        " 2025-03-04": None,
        "2025-03-04 10:00:00": None,
        "TBD": None,
        "": None,
        None: None,
    }
    df = _one_column(spark, list(cases)).select("v", parse_order_date("v").alias("d"))
    got = {r.v: r.d for r in df.collect()}
    assert got == cases
    clean = _one_column(spark, ["TBD"]).select(default_order_date(parse_order_date("v")).alias("d")).first().d
    assert clean == dt.date(1970, 1, 1)


def test_cold_casts(spark):
    q = {"12": 12, "-3": -3, "007": 7, "2.5": None, "3.0": None, "two": None, "3 pcs": None, "": None,
         "99999999999": None, None: None}
    got = {r.v: r.q for r in _one_column(spark, list(q)).select("v", cold_quantity("v").alias("q")).collect()}
    assert got == q
    p = {"12.50": 12.5, "-1": -1.0, "+2.5": 2.5, "N/A": None, "inf": None, "$12.00": None, "1,299.00": None, "": None}
    got = {r.v: r.p for r in _one_column(spark, list(p)).select("v", cold_price("v").alias("p")).collect()}
    assert got == p
    nan = _one_column(spark, ["NaN"]).select(cold_price("v").alias("p")).first().p
    assert math.isnan(nan)


def test_hot_amount(spark):
    rows = [("2.5", True, False), ("1e3", True, False), ("INF", True, False), ("nan", True, False),
            ("two", True, False), (None, True, True), ("5", False, False)]
    df = spark.createDataFrame(rows, "v string, present boolean, missing boolean")
    got = [r.a for r in df.select(hot_amount("v", F.col("present"), F.col("missing")).alias("a")).collect()]
    assert got[0] == 2.5 and got[1] == 1000.0 and got[2] == float("inf") and math.isnan(got[3])
    assert got[4] is None and got[5] is None and got[6] == 0.0


def test_round_and_message(spark):
    df = spark.createDataFrame([("SO-1", 1234.5), ("007", 1000.004), ("x", 2.675)], "id string, amount double")
    rows = df.select(round_total("amount").alias("t"), alert_message("id", round_total("amount")).alias("m")).collect()
    assert str(rows[0].t) == "1234.50" and rows[0].m == "High-value order SO-1: $1234.50"
    assert rows[1].m == "High-value order 007: $1000.00"
    assert str(rows[2].t) in ("2.67", "2.68")  # a half-cent tie may round either way


def test_keys_and_extensions(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 2), 42, "Q2.Orders.CSV")], "d date, uid long, name string")
    row = df.select(
        raw_key("d", "uid").alias("raw"),
        file_extension("name").alias("ext"),
        silver_key(raw_key("d", "uid"), file_extension("name"), "name").alias("silver"),
    ).first()
    assert row.raw == "raw/2025/01/02/42.eml"
    assert row.ext == "csv"
    assert row.silver == "silver/csv/2025/01/02/Q2.Orders.CSV"
    exts = [r.e for r in _one_column(spark, ["a.csv.gz", "noext", None]).select(file_extension("v").alias("e")).collect()]
    assert exts == ["gz", None, None]


def test_url_decode(spark):
    got = [r.k for r in _one_column(spark, ["raw/a+b%2Bc.eml", "raw/%E2%82%AC.eml", "raw/bad%zz+x"]).select(
        url_decode("v").alias("k")).collect()]
    assert got == ["raw/a b+c.eml", "raw/€.eml", "raw/bad%zz x"]
