"""Days that the calendar lists more than once, with rows counted by hand and made up for the test."""

import datetime as dt

from panelforge.plans import audience


def test_day_with_two_months_counts_once(spark, scratch):
    day = dt.date(2024, 1, 1)
    tables = {
        "day_calendar": ("time_id int, week_num int, month_num int, calendar_day date", [
            (10, 1, 2, day), (10, 1, 1, dt.date(2024, 1, 2)), (10, 1, None, None), (11, 2, 1, day), (None, 1, 1, day)]),
        "desktop_visits": ("time_id int, pattern_id int, machine_id long, person_id long", [
            (10, 7, 1, 1), (10, 7, 2, None), (11, 7, 1, 1), (12, 7, 1, 1), (None, 7, 1, 1)]),
        "site_hierarchy": ("month_id int, pattern_id int, web_id int, level_id int, category string", [(1, 7, 1, 1, "News")]),
    }
    for name, (schema, rows) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    rows = lambda job: sorted(map(tuple, job(spark, scratch).collect()))
    assert rows(audience.monthly_site_audience) == [(1, 7, 3, 2, 1)]
    assert rows(audience.daily_reach_by_category) == [(day, "News", 2, 3)]
    assert rows(audience.weekly_reach_frequency) == [(1, "News", 2, 2, 1.0), (2, "News", 1, 1, 1.0)]
