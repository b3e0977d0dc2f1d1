"""Exact quantiles from counted values, on small hand-made groups."""

import pytest

from rivulet.plans.raw_chemistry import value_quantiles


def test_quantiles_with_ties_signs_and_a_null_group(spark):
    rows = [("a", "x", -8.0, 1), ("a", "x", -0.5, 1), ("a", "x", 0.0, 2), ("a", "x", 3.0, 1), ("a", "x", None, 5),
            ("a", None, 7.0, 1), ("b", None, 2.0, 1), ("b", None, 4.0, 1), ("c", "x", None, 2)]
    counts = spark.createDataFrame(rows, "solute string, units string, v double, count long")
    found = {(r["solute"], r["units"]): (r["q1"], r["median"], r["q3"])
             for r in value_quantiles(counts, ["solute", "units"], {"q1": 0.25, "median": 0.5, "q3": 0.75}).collect()}
    assert found == {("a", "x"): pytest.approx((-0.5, 0.0, 0.0)), ("a", None): pytest.approx((7.0, 7.0, 7.0)),
                     ("b", None): pytest.approx((2.5, 3.0, 3.5))}
