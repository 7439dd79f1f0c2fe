"""Surrogate keys: MD5 of the key text, floats printed like integers."""

from __future__ import annotations

from pyspark.sql import functions as F

from cabstar.functions.columns import cents, epoch_day, float_key_text, surrogate_key, time_code, time_code_text


def test_fixed_hashes(spark):
    df = spark.createDataFrame([(56.0, ""), (0.0, "x"), (12.5, None)], "a float, s string")
    out = df.select(surrogate_key(float_key_text("a")).alias("k"), float_key_text("a").alias("t"),
                    surrogate_key(F.col("s")).alias("ks")).collect()
    assert out[0].k == "9f61408e3afb633e50cdf1b20de6f466" and out[0].t == "56"
    assert out[1].k == "cfcd208495d565ef66e7dff9f98764da" and out[1].t == "0"
    assert out[0].ks == "d41d8cd98f00b204e9800998ecf8427e"
    assert out[2].t == "12.5"
    assert out[2].ks is not None


def test_cents_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(42.76,), (0.125,), (-0.125,)], "v double")
    assert [r.c for r in df.select(cents("v").alias("c")).collect()] == [4276, 13, -13]


def test_time_code_round_trip_and_order(spark):
    texts = ["2024-03-01T00:00:00.000", "2024-05-31T23:45:00.000", "2024-03-01T10:15:00.000"]
    df = spark.createDataFrame([(t,) for t in texts + ["", "03/01/2024"]], "t string")
    rows = df.select("t", time_code("t").alias("c")).collect()
    codes = {r.t: r.c for r in rows}
    assert codes[""] is None and codes["03/01/2024"] is None
    assert sorted(texts) == sorted(texts, key=lambda t: codes[t])
    back = df.where(F.col("t").isin(texts)).select(time_code_text(time_code("t")).alias("b"), "t")
    assert all(r.b == r.t for r in back.collect())


def test_epoch_day_is_utc(spark):
    df = spark.createDataFrame([(1713139199.9,), (1713139200.0,)], "x double")
    days = [str(r.d) for r in df.select(epoch_day("x").alias("d")).collect()]
    assert days == ["2024-04-14", "2024-04-15"]
