"""Versioned tables: appends, replacements, marks and evolving schemas."""

from __future__ import annotations

from cabstar.sources import tables


def test_append_evolving_adds_columns_and_keeps_types(spark, tmp_path):
    t = str(tmp_path / "t")
    tables.append_evolving(spark.createDataFrame([("a", 1.5)], "k string, x float"), t)
    tables.append_evolving(spark.createDataFrame([("b", 2.5, 7.0)], "k string, x double, fee float"), t)
    tables.append_evolving(spark.createDataFrame([("c",)], "k string"), t)
    df = tables.read_table(spark, t, merge_schema=True)
    assert [(f.name, f.dataType.typeName()) for f in df.schema.fields] == \
        [("k", "string"), ("x", "float"), ("fee", "float")]
    assert sorted(tuple(r) for r in df.collect()) == [("a", 1.5, None), ("b", 2.5, 7.0), ("c", None, None)]


def test_replace_keeps_readers_on_the_committed_version(spark, tmp_path):
    t = str(tmp_path / "t")
    tables.replace_table(spark.createDataFrame([(1,)], "v int"), t)
    old = tables.read_table(spark, t)
    tables.replace_table(old.selectExpr("v + 1 AS v"), t)
    assert [r.v for r in tables.read_table(spark, t).collect()] == [2]
    assert tables.current_path(spark, t).endswith("_v000002")


def test_marks_never_move_backwards_on_append(spark, tmp_path):
    t = str(tmp_path / "t")
    tables.append_table(spark.createDataFrame([("2024-03-02",)], "ts string"), t, mark_col="ts")
    tables.append_table(spark.createDataFrame([("2024-03-01",)], "ts string"), t, mark_col="ts")
    assert tables.read_mark(spark, t) == "2024-03-02"
    tables.replace_table(spark.createDataFrame([], "ts string"), t, mark_col="ts")
    assert tables.read_mark(spark, t) is None
