"""Graph and model jobs against brute-force versions on the same inputs."""

from panelforge.operators.graph import connected_components, pagerank
from panelforge.plans import graph, models

from .compare import duck
from .conftest import data_root


def test_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 8), (8, 1)]
    got = {r["vertex"]: r["component"] for r in
           connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 7: 1, 8: 1, 4: 4, 5: 4, 6: 6}


def test_households_on_table_data(spark):
    root = data_root("sf0.01")
    pairs = duck(root).execute("""SELECT DISTINCT person_id, machine_id FROM (
        SELECT person_id, machine_id FROM desktop_visits UNION ALL SELECT person_id, machine_id FROM person_demos)
        WHERE machine_id IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_person = {}
    for p, m in pairs:
        find(m)
        if p is not None:
            if p in by_person:
                a, b = find(by_person[p]), find(m)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                by_person[p] = m
    comp = {}
    for m in list(parent):
        comp.setdefault(find(m), []).append(m)
    want = {m: (min(ms), len(ms)) for ms in comp.values() for m in ms}
    got = {r["machine_id"]: (r["household_id"], r["machines"]) for r in graph.household_components(spark, root).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "c", 3.0)]
    nodes = ["a", "b", "c", "d", "e"]
    got = {r["node"]: r["rank"] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight double"),
                                                   spark.createDataFrame([(n,) for n in nodes], "node string")).collect()}
    n = len(nodes)
    out = {}
    for s, d, w in edges:
        out[s] = out.get(s, 0.0) + w
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(rank[v] for v in nodes if v not in out)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for s, d, w in edges:
            new[d] += 0.85 * rank[s] * w / out[s]
        rank = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in nodes:
        assert abs(got[v] - rank[v]) < 1e-9


def test_raking_matches_margins(spark):
    out = models.panel_weight_raking(spark, data_root("sf0.01")).collect()
    p = len(out)
    ages = {r["age"] for r in out}
    regions = {r["region"] for r in out}
    for a in ages:
        assert abs(sum(r["weight"] for r in out if r["age"] == a) - p / len(ages)) < 1e-6
    for g in regions:
        assert abs(sum(r["weight"] for r in out if r["region"] == g) - p / len(regions)) < 1e-6
    assert len({r["person_id"] for r in out}) == p


def test_forecast_covers_next_week_per_category(spark):
    out = models.daily_visit_forecast(spark, data_root("sf0.01")).collect()
    per_cat = {}
    for r in out:
        per_cat.setdefault(r["top_category"], set()).add(r["forecast_day"])
        assert r["visits_forecast"] >= 0
    assert all(len(days) == 7 for days in per_cat.values())


def test_clusters_assign_every_machine_month_once(spark):
    out = models.site_audience_clusters(spark, data_root("sf0.01"))
    assert out.count() == out.select("machine_id", "month_num").distinct().count()
