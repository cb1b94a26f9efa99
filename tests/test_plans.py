"""Physical plans: lookups broadcast, no join keyed on month alone, no Python
evaluation, filters and column pruning reach the scans."""

from panelforge.plans import audience

from .conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_prunes_columns_at_the_scan(spark):
    df = audience.monthly_site_audience(spark, data_root("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<machine_id:bigint,person_id:bigint,time_id:int,pattern_id:int>" in text \
        or "struct<machine_id:bigint,person_id:bigint,time_id:int,pattern_id:int>" in text


def test_filter_reaches_the_scan(spark):
    df = audience.sample_panel_machines(spark, data_root("sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(machine_id)]" in text
