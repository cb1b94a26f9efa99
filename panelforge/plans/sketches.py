"""Approximate audience reports: sketches, quantiles, heavy hitters, similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import lower_domain
from ..operators.sketches import (hll_estimate, hll_sketch, lsh_band_keys, merge_sketches,
                                  minhash_signature)
from ..session import materialize, new_work_dir
from ..sources.tables import Tables
from .audience import monthly_domain_machines
from .common import with_month, with_top_category


def approx_distinct_machines_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Estimated unique machines per month and URL pattern, from HLL sketches."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "pattern_id", "machine_id"), t.day_calendar)
    return v.groupBy("month_num", "pattern_id").agg(
        hll_estimate(hll_sketch("machine_id")).alias("machines_estimate"))


def daily_reach_sketches(spark: SparkSession, root: str) -> DataFrame:
    """Per (calendar_day, month_num, top_category): a distinct-machine sketch."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "pattern_id", "machine_id"),
                   t.day_calendar, with_day=True)
    v = with_top_category(v, t.site_hierarchy)
    return v.groupBy("calendar_day", "month_num", "top_category").agg(
        hll_sketch("machine_id").alias("machines_sketch"))


def approx_monthly_reach_by_category(spark: SparkSession, root: str,
                                     sketch_table: str | None = None) -> DataFrame:
    """Monthly unique machines per top category, merged from stored daily sketches.

    The daily sketches are written as a table (``sketch_table``, by default a
    fresh folder under the working root) and the monthly figures are computed
    from that table alone.
    """
    path = sketch_table or f"{new_work_dir(spark, 'daily_reach_sketches')}/sketches"
    daily_reach_sketches(spark, root).write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return stored.groupBy("month_num", "top_category").agg(
        hll_estimate(merge_sketches("machines_sketch")).alias("machines_estimate"))


def approx_session_duration_quantiles(spark: SparkSession, root: str,
                                      accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile session duration per month and category."""
    t = Tables(spark, root)
    s = with_month(t.desktop_day_sessions.distinct(), t.day_calendar)
    s = with_top_category(s, t.site_hierarchy).where(F.col("duration").isNotNull())
    q = F.percentile_approx(F.col("duration").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = s.groupBy("month_num", "top_category").agg(F.count(F.lit(1)).alias("sessions"), q.alias("q"))
    return g.select("month_num", "top_category", "sessions",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def approx_heavy_hitter_domains(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Domains with at least ``share`` of a month's desktop visits, in one pass.

    Counting is one map-side-combined aggregation keyed on (month, domain), so
    a very hot domain is pre-counted in every task before the shuffle.  The
    counts are exact, which meets any error bound an estimate would; the
    month totals come from the stored per-domain counts, visits without a
    domain included.
    """
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "domain_name"), t.day_calendar)
    counts = materialize(v.groupBy("month_num", lower_domain("domain_name").alias("domain"))
                         .agg(F.count(F.lit(1)).alias("visits_estimate")))
    total = counts.groupBy("month_num").agg(F.sum("visits_estimate").alias("total"))
    return counts.where(F.col("domain").isNotNull()).join(total, "month_num").where(
        F.col("visits_estimate") >= share * F.col("total")).select("month_num", "domain", "visits_estimate")


def site_similarity_minhash(spark: SparkSession, root: str, threshold: float = 0.5,
                            slots: int = 64, rows_per_band: int = 2) -> DataFrame:
    """Pairs of domains with similar monthly audiences (Jaccard of machine sets).

    Each (month, domain) gets a MinHash signature; banded LSH (``slots /
    rows_per_band`` bands) proposes candidate pairs, which with 2-row bands
    include nearly every pair with similarity of 0.5 or more.  Candidates are
    then scored exactly from the (month, domain, machine) rows and kept from
    ``threshold`` on, so the reported similarity is the true Jaccard value.
    """
    dm = materialize(monthly_domain_machines(spark, root))
    sig = dm.groupBy("month_num", "domain").agg(*minhash_signature("machine_id", slots))
    bands = sig.select("month_num", "domain", F.explode(lsh_band_keys(slots, rows_per_band)).alias("b")) \
        .select("month_num", "domain", "b.band", "b.bucket")
    a, b = bands.alias("a"), bands.alias("b")
    cand = (a.join(b, (F.col("a.month_num") == F.col("b.month_num")) & (F.col("a.band") == F.col("b.band"))
                   & (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.domain") < F.col("b.domain")))
            .select(F.col("a.month_num").alias("month_num"), F.col("a.domain").alias("domain_a"),
                    F.col("b.domain").alias("domain_b")).distinct())
    ma = dm.select("month_num", F.col("domain").alias("domain_a"), "machine_id")
    mb = dm.select("month_num", F.col("domain").alias("domain_b"), "machine_id")
    inter = (cand.join(ma, ["month_num", "domain_a"]).join(mb, ["month_num", "domain_b", "machine_id"])
             .groupBy("month_num", "domain_a", "domain_b").agg(F.count(F.lit(1)).alias("both")))
    size = dm.groupBy("month_num", "domain").agg(F.count(F.lit(1)).alias("n"))
    sa = size.select("month_num", F.col("domain").alias("domain_a"), F.col("n").alias("na"))
    sb = size.select("month_num", F.col("domain").alias("domain_b"), F.col("n").alias("nb"))
    out = inter.join(sa, ["month_num", "domain_a"]).join(sb, ["month_num", "domain_b"])
    sim = F.col("both") / (F.col("na") + F.col("nb") - F.col("both"))
    return out.select("month_num", "domain_a", "domain_b", sim.alias("similarity_estimate")) \
        .where(F.col("similarity_estimate") >= threshold)
