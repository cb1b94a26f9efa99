"""Media plans against a plain greedy search."""

import random

import pytest

from panelforge.plans.reach import plan_reach, unduplicated_reach_plan
from panelforge.sources.tables import read_table

from .conftest import data_root


def plain_plan(pairs, picks):
    """Each pick found by counting every domain anew."""
    plan = []
    for month in {m for m, _, _ in pairs}:
        machines = {}
        for m, domain, machine in pairs:
            if m == month:
                machines.setdefault(domain, set()).add(machine)
        for step in range(1, picks + 1):
            best = min(machines, key=lambda d: (-len(machines[d]), d.encode()))
            new = set(machines[best])
            if not new:
                break
            plan.append((month, step, best, len(new)))
            for own in machines.values():
                own -= new
    return sorted(plan)


@pytest.mark.parametrize("watched", [1, 3, 1000])
def test_random_months_with_ties(spark, watched):
    pick = random.Random(watched)
    pairs = {(month, f"d{int(pick.paretovariate(0.5)) % 40}{pick.choice('aé')}", pick.randrange(60)) for month in (1, 2, 3) for _ in range(50 * month)}
    rows = spark.createDataFrame(sorted(pairs), "month_num int, domain string, machine_id long")
    assert sorted(plan_reach(rows, 6, watched)) == plain_plan(pairs, 6)
    assert plan_reach(rows.limit(0), 6, watched) == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plan_over_the_panel(spark, scale):
    root = data_root(scale)
    months = {}
    for r in read_table(spark, root, "day_calendar").where("time_id is not null and month_num is not null").collect():
        months[r.time_id] = min(months.get(r.time_id, r.month_num), r.month_num)
    visits = read_table(spark, root, "desktop_visits").select("time_id", "domain_name", "machine_id").distinct().collect()
    pairs = {(months[t], d.lower(), m) for t, d, m in visits if t in months and d is not None and m is not None}
    got = unduplicated_reach_plan(spark, root).collect()
    assert sorted((r.month_num, r.step, r.domain, r.added_machines) for r in got) == plain_plan(pairs, 10)
    for r in got:
        assert r.reached_machines == sum(x.added_machines for x in got if x.month_num == r.month_num and x.step <= r.step)
        assert r.reach == pytest.approx(r.reached_machines / len({m for month, _, m in pairs if month == r.month_num}))
