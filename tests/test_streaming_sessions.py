"""Streaming aggregates equal batch counts across a restart; sessions match a brute force."""

import os
import shutil

from pyspark.sql import functions as F

from panelforge.plans import audience, models
from panelforge.sources.tables import read_table
from panelforge.streaming import aggregates

from .compare import duck
from .conftest import data_root


def _split_into_files(spark, df, folder, files=6):
    df.repartition(files, "time_id").write.parquet(folder + "_all")
    parts = sorted(p for p in os.listdir(folder + "_all") if p.endswith(".parquet"))
    os.makedirs(folder)
    return [os.path.join(folder + "_all", p) for p in parts]


def test_visit_counts_by_day_survive_restart(spark, scratch):
    root = data_root("sf0.01")
    visits = read_table(spark, root, "desktop_visits")
    src = os.path.join(scratch, "src")
    parts = _split_into_files(spark, visits, src)
    state = os.path.join(scratch, "state")
    for p in parts[:3]:
        shutil.move(p, src)
    aggregates.visit_counts_by_day(spark, src, visits.schema, state, max_files_per_trigger=1)
    for p in parts[3:]:
        shutil.move(p, src)
    got = {r["time_id"]: (r["visits"], r["machines"]) for r in
           aggregates.visit_counts_by_day(spark, src, visits.schema, state, max_files_per_trigger=2).collect()}
    again = {r["time_id"]: (r["visits"], r["machines"]) for r in
             aggregates.visit_counts_by_day(spark, src, visits.schema, state).collect()}
    want = {t: (v, m) for t, v, m in duck(root).execute(
        "SELECT time_id, count(*), count(DISTINCT machine_id) FROM desktop_visits GROUP BY 1").fetchall()}
    assert got == want and again == want


def test_hourly_pattern_counts_equal_batch(spark, scratch):
    root = data_root("sf0.01")
    visits = read_table(spark, root, "desktop_visits")
    src = os.path.join(scratch, "src")
    for p in _split_into_files(spark, visits, src, files=3):
        shutil.move(p, src)
    got = {(r["window_start"].isoformat(), r["pattern_id"]): r["visits"] for r in
           aggregates.hourly_pattern_counts(spark, src, visits.schema, os.path.join(scratch, "st")).collect()}
    con = duck(root)
    want = {(w.isoformat(), p): n for w, p, n in con.execute("""
        SELECT TIMESTAMP '2000-01-01 00:00:00' + to_seconds((ss2k // 3600) * 3600) AS w, pattern_id, count(*)
        FROM desktop_visits WHERE ss2k IS NOT NULL GROUP BY 1, 2""").fetchall()}
    assert got == want


def test_running_counts_stay_out_of_executor_memory_in_any_session(spark, scratch):
    plain = spark.newSession()
    plain.conf.unset(aggregates.STATE_STORE)
    src, state = os.path.join(scratch, "src"), os.path.join(scratch, "state")
    visits = plain.range(100).selectExpr("CAST(id % 2 AS int) AS time_id", "id % 10 AS machine_id")
    visits.write.parquet(src)
    got = {tuple(r) for r in aggregates.visit_counts_by_day(plain, src, visits.schema, state).collect()}
    assert got == {(0, 50, 5), (1, 50, 5)}
    files = [f for _, _, names in os.walk(os.path.join(state, "checkpoint", "state")) for f in names]
    assert any(f.endswith(".zip") for f in files) and not any(f.endswith(".delta") for f in files)
    assert plain.conf.get(aggregates.STATE_STORE, None) is None


def test_sessions_match_brute_force(spark):
    root = data_root("odd")
    rows = duck(root).execute("""SELECT machine_id, ss2k, lower(domain_name) FROM desktop_visits
        WHERE machine_id IS NOT NULL AND ss2k IS NOT NULL ORDER BY machine_id, ss2k""").fetchall()
    want, cur = [], None
    for m, t, d in rows:
        if cur and cur[0] == m and t - cur[2] <= 1800:
            cur[2] = t
            cur[3] += 1
            cur[4].add(d)
        else:
            if cur:
                want.append(cur)
            cur = [m, t, t, 1, {d}]
    if cur:
        want.append(cur)
    want = sorted((m, s, e, n, len(ds - {None})) for m, s, e, n, ds in want)
    got = sorted(tuple(r) for r in audience.sessionize_desktop_visits(spark, root).select(
        "machine_id", "session_start", "session_end", "visits", "domains").collect())
    assert got == want


def test_gender_classifier_meets_quality_bar(spark):
    root = data_root("sf0.01")
    pred = models.gender_from_browsing_classifier(spark, root)
    lab = models.gender_labels(read_table(spark, root, "person_demos")).where(F.col("month_num") == 291)
    rows = pred.join(lab, "person_id").collect()
    pos = [r["p_female"] for r in rows if r["label"] == 1.0]
    neg = [r["p_female"] for r in rows if r["label"] == 0.0]
    if min(len(pos), len(neg)) < 20:
        return
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    acc = sum((r["predicted"] == "Female") == (r["label"] == 1.0) for r in rows) / len(rows)
    assert auc >= 0.8 and acc >= 0.75
    assert all(0.0 <= r["p_female"] <= 1.0 for r in pred.collect())


def test_machine_sample_is_reproducible_and_whole(spark):
    root = data_root("sf0.1")
    a = audience.sample_panel_machines(spark, root)
    b = audience.sample_panel_machines(spark, root)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    visits = read_table(spark, root, "desktop_visits")
    kept = a.select("machine_id").distinct()
    total = visits.where(F.col("machine_id").isNotNull()).select("machine_id").distinct().count()
    share = kept.count() / total
    assert total >= 1000 and 0.07 <= share <= 0.13
    # every visit of a kept machine is in the sample
    assert visits.join(kept, "machine_id").count() == a.count()
