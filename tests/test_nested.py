"""Unpacking structs: clashing names, left-out fields, NULL structs and columns that are none."""

from __future__ import annotations

from scorebook.functions.nested import unpack_struct

def test_fields_get_free_names_in_order(spark):
    df = spark.createDataFrame(
        [("k", ("u", 1.5, True), 9), ("n", None, 8)], "id string, size struct<size: string, id: double, ok: boolean>, id_1 int")
    out = unpack_struct(df, "size", names={"ok": "id"})
    assert out.columns == ["id", "id_1", "size_1", "id_2", "id_3"]
    assert sorted(map(tuple, out.collect())) == [("k", 9, "u", 1.5, True), ("n", 8, None, None, None)]


def test_left_out_fields_go_by_their_own_name(spark):
    df = spark.createDataFrame([((3, 4, 5),)], "p struct<x: int, y: int, z: int>")
    assert unpack_struct(df, "p", without={"x"}, names={"x": "never", "y": "x"}).columns == ["x", "z"]


def test_other_columns_change_nothing(spark):
    df = spark.createDataFrame([([1],)], "list array<int>")
    assert unpack_struct(df, "list").columns == unpack_struct(df, "absent").columns == ["list"]
