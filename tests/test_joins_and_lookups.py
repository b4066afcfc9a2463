"""Equi joins between results and lookup reads, on rows built here."""

from __future__ import annotations

import pytest

from wattlake.operators.joins import join_equi


def test_equi_join_names_and_null_keys(spark):
    left = spark.createDataFrame([("U1", None, 1.0), ("U2", "GEN", 2.0), ("U3", "GEN", 3.0)],
                                 "duid string, direction string, value double")
    right = spark.createDataFrame([("U1", None, 10.0), ("U2", "GEN", 20.0), ("U9", "GEN", 90.0)],
                                  "duid string, direction string, value double")
    inner = join_equi(left, right, ["duid", "direction"], ["duid", "direction"])
    assert inner.columns == ["duid", "direction", "value_x", "value_y"]
    assert sorted(tuple(r) for r in inner.collect()) == [("U1", None, 1.0, 10.0),
                                                         ("U2", "GEN", 2.0, 20.0)]
    right_rows = join_equi(left, right, ["duid", "direction"], ["duid", "direction"], "right")
    assert sorted(tuple(r) for r in right_rows.collect()) == [
        ("U1", None, 1.0, 10.0), ("U2", "GEN", 2.0, 20.0), ("U9", "GEN", None, 90.0)]
    left_rows = join_equi(left, right, ["duid", "direction"], ["duid", "direction"], "left")
    assert left_rows.count() == 3


def test_equi_join_with_differently_named_keys_keeps_both(spark):
    left = spark.createDataFrame([("U1", 1.0)], "duid string, value double")
    right = spark.createDataFrame([("U1", "R1")], "unit string, regionid string")
    out = join_equi(left, right, ["duid"], ["unit"], "left")
    assert out.columns == ["duid", "value", "unit", "regionid"]
    with pytest.raises(ValueError):
        join_equi(left, right, ["duid"], ["unit"], "full")
