"""Pairs of domains with common machines: odd rows, and what the pairing tasks hold."""

import re

from panelforge.plans import audience


def tables(spark, root, visits) -> str:
    spark.createDataFrame([(1, 289), (1, 289), (2, 290), (3, None)], "time_id int, month_num int").write.parquet(f"{root}/day_calendar.parquet")
    spark.createDataFrame(visits, "time_id int, machine_id bigint, domain_name string").write.parquet(f"{root}/desktop_visits.parquet")
    return root


VISITS = [(day, machine, domain) for day in (1, 2, 3, 4, None) for machine in (1, 2, None)
          for domain in ("b.net", "B.net", "a.net", "", None)] + [(1, 3, "a.net"), (1, 3, "rare.net"), (1, 4, "a.net"), (2, 3, "b.net")]


def test_pairs_of_odd_rows(spark, scratch):
    got = audience.co_visitation_site_pairs(spark, tables(spark, scratch, VISITS)).collect()
    assert sorted(map(tuple, got)) == [
        (289, "", "a.net", 2, 0.5), (289, "", "b.net", 2, 1.0), (289, "a.net", "b.net", 2, 0.5),
        (290, "", "a.net", 2, 1.0), (290, "", "b.net", 2, 2 / 3), (290, "a.net", "b.net", 2, 2 / 3)]


def test_no_visits_no_pairs(spark, scratch):
    assert audience.co_visitation_site_pairs(spark, tables(spark, scratch, [])).collect() == []


def test_pairs_are_counted_by_numbers_in_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(audience, "PAIRS_PER_TASK", 0.25)
    plan = audience.co_visitation_site_pairs(spark, tables(spark, scratch, VISITS))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"HashAggregate\(keys=\[site#\d+L, site#\d+L\]", plan)
    # Machines 1 and 2 make three pairs in each of two months, machine 3 none: its other domain is too rare.
    assert re.search(r"hashpartitioning\(month_num#\d+, machine_id#\d+L, 48\), REPARTITION_BY_NUM", plan)
