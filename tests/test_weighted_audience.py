"""Projected audiences from weights that are worked out by hand; all rows are made up for the test."""

import pytest

from panelforge.plans.models import rake, weighted_site_audience


def test_weights_of_each_month(spark, scratch):
    tables = {
        # In month 1 three young persons and an old one stand for two each; in month 2 there is only person 1.
        "person_demos": (
            "month_id string, person_id long, age string, region string",
            [("1", 1, "young", "N"), (" 1 ", 2, "young", "N"), ("1", 3, "young", "N"), ("1", 4, "old", "N"), ("1", 4, "old", "S"),
             ("1", 5, None, "N"), ("1", None, "old", "N"), ("x", 6, "old", "N"), ("2", 1, "old", "S")]),
        "day_calendar": ("time_id int, month_num int", [(10, 1), (10, 1), (11, 1), (20, 2), (20, 3), (30, None)]),
        "desktop_visits": (
            "time_id int, pattern_id int, person_id long",
            [(10, 7, 1), (11, 7, 1), (10, 7, 4), (10, 7, 5), (10, 7, None), (10, None, 2), (20, 7, 1), (20, 7, 2), (30, 7, 1), (99, 7, 1)]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    got = {(r.month_num, r.pattern_id): (r.panel_persons, r.projected_persons) for r in weighted_site_audience(spark, scratch).collect()}
    assert set(got) == {(1, 7), (1, None), (2, 7)}
    assert got[1, 7] == (2, pytest.approx(2 / 3 + 2))
    assert got[1, None] == (1, pytest.approx(2 / 3))
    assert got[2, 7] == (1, pytest.approx(1))


def test_totals_that_only_vanishing_weights_would_meet(spark):
    cells = spark.createDataFrame([(1, "young", "N", 1), (1, "young", "S", 1), (1, "old", "N", 1)],
                                  "month_num int, age string, region string, n long")
    weights = {(r.age, r.region): r.weight for r in rake(cells, patience=100).collect()}
    assert set(weights) == {("young", "N"), ("young", "S"), ("old", "N")} and all(w > 0 for w in weights.values())
    assert weights["young", "N"] < 0.2 and weights["young", "S"] + weights["young", "N"] == pytest.approx(1.5)
