"""Approximate reports stay within their error bounds of the exact answers."""

import pytest

from panelforge.plans import sketches

from .compare import duck
from .conftest import data_root

MONTHS = "WITH months AS (SELECT DISTINCT time_id, month_num FROM day_calendar WHERE time_id IS NOT NULL)"
TOP = """, top AS (SELECT pattern_id, category AS top_category FROM (
    SELECT pattern_id, category, row_number() OVER (PARTITION BY pattern_id
      ORDER BY level_id ASC NULLS FIRST, month_id DESC NULLS LAST, web_id ASC NULLS FIRST, category ASC NULLS LAST) rn
    FROM site_hierarchy) WHERE rn = 1),
cmap AS (SELECT DISTINCT h.month_id, h.pattern_id, t.top_category FROM site_hierarchy h
         LEFT JOIN top t ON h.pattern_id = t.pattern_id WHERE h.month_id IS NOT NULL AND h.pattern_id IS NOT NULL)"""


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_distinct_machines_by_site(spark, root):
    exact = {(m, p): n for m, p, n in duck(root).execute(MONTHS + """
        SELECT m.month_num, v.pattern_id, count(DISTINCT v.machine_id) FROM desktop_visits v
        JOIN months m USING (time_id) GROUP BY 1, 2""").fetchall()}
    got = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_machines_by_site(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n, k
        else:
            assert abs(got[k] - n) <= 0.05 * n, k


def test_monthly_reach_from_daily_sketches(spark, root):
    exact = {(m, c): n for m, c, n in duck(root).execute(MONTHS + TOP + """
        SELECT m.month_num, c.top_category, count(DISTINCT v.machine_id) FROM desktop_visits v
        JOIN months m USING (time_id) LEFT JOIN cmap c ON c.month_id = m.month_num AND c.pattern_id = v.pattern_id
        GROUP BY 1, 2""").fetchall()}
    got = {(r[0], r[1]): r[2] for r in sketches.approx_monthly_reach_by_category(spark, root).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 0), k


def test_duration_quantiles_rank_error(spark, root):
    con = duck(root)
    groups = {}
    for m, c, d in con.execute(MONTHS + TOP + """
        SELECT m.month_num, c.top_category, CAST(s.duration AS DOUBLE) FROM (SELECT DISTINCT * FROM desktop_day_sessions) s
        JOIN months m USING (time_id) LEFT JOIN cmap c ON c.month_id = m.month_num AND c.pattern_id = s.pattern_id
        WHERE s.duration IS NOT NULL""").fetchall():
        groups.setdefault((m, c), []).append(d)
    out = sketches.approx_session_duration_quantiles(spark, root).collect()
    assert len(out) == len(groups)
    for r in out:
        vals = sorted(groups[(r["month_num"], r["top_category"])])
        n = len(vals)
        assert r["sessions"] == n and r["p50"] <= r["p90"] <= r["p99"]
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r, q)


def test_heavy_hitters(spark, root):
    rows = duck(root).execute(MONTHS + """
        SELECT m.month_num, lower(v.domain_name), count(*), sum(count(*)) OVER (PARTITION BY m.month_num)
        FROM desktop_visits v JOIN months m USING (time_id) GROUP BY 1, 2""").fetchall()
    got = {(r[0], r[1]): r[2] for r in sketches.approx_heavy_hitter_domains(spark, root).collect()}
    for m, d, n, total in rows:
        if d is None:
            continue
        if n >= 0.01 * total:
            assert abs(got[(m, d)] - n) <= 0.001 * total
        if n < 0.005 * total:
            assert (m, d) not in got


def test_minhash_pairs(spark, root):
    con = duck(root)
    rows = con.execute(MONTHS + """, dm AS (SELECT DISTINCT m.month_num, lower(v.domain_name) d, v.machine_id
        FROM desktop_visits v JOIN months m USING (time_id) WHERE v.domain_name IS NOT NULL AND v.machine_id IS NOT NULL),
        n AS (SELECT month_num, d, count(*) n FROM dm GROUP BY 1, 2)
        SELECT a.month_num, a.d, b.d, count(*) * 1.0 / (na.n + nb.n - count(*)), na.n, nb.n
        FROM dm a JOIN dm b ON a.month_num = b.month_num AND a.machine_id = b.machine_id AND a.d < b.d
        JOIN n na ON na.month_num = a.month_num AND na.d = a.d JOIN n nb ON nb.month_num = a.month_num AND nb.d = b.d
        GROUP BY a.month_num, a.d, b.d, na.n, nb.n""").fetchall()
    exact = {(m, a, b): (s, na, nb) for m, a, b, s, na, nb in rows}
    got = {(r[0], r[1], r[2]): r[3] for r in sketches.site_similarity_minhash(spark, root).collect()}
    for k, (s, na, nb) in exact.items():
        if s >= 0.6 and na >= 20 and nb >= 20:
            assert k in got
    for k, est in got.items():
        s = exact[k][0]
        assert s >= 0.4 and abs(est - s) <= 0.1
