"""Audience reports over desktop and mobile visits and sessions.

Every report reads whole tables and is a chain of joins and aggregations:
facts get their month from the calendar (a broadcast of one row per day),
their category from the hierarchy, and are then grouped.  Distinct counts
are planned by Spark as a two-level aggregation keyed on (group, value), so
a hot group's values are spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import lower_domain, safe_ratio
from ..operators.ranking import top_k_per_group
from ..session import materialize
from ..sources.tables import Tables
from .common import day_attributes, month_text_to_int, with_month, with_top_category

# A task that pairs domains holds a count of each pair: so many take about 200 MB.
PAIRS_PER_TASK = 2_000_000


def monthly_site_audience(spark: SparkSession, root: str) -> DataFrame:
    """Visits, unique machines and unique persons per month and URL pattern."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "pattern_id", "machine_id", "person_id"),
                   t.day_calendar)
    return v.groupBy("month_num", "pattern_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct("machine_id").alias("machines"),
        F.countDistinct("person_id").alias("persons"))


def daily_reach_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Unique desktop machines and visits per calendar day and top category."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "pattern_id", "machine_id"),
                   t.day_calendar, with_day=True)
    v = with_top_category(v, t.site_hierarchy)
    return v.groupBy("calendar_day", "top_category").agg(
        F.countDistinct("machine_id").alias("machines"),
        F.count(F.lit(1)).alias("visits"))


def person_month_demographics(person_demos: DataFrame) -> DataFrame:
    """Distinct (person_id, month, gender, age) with the month read from its text."""
    return (person_demos.select("person_id", month_text_to_int("month_id").alias("month"),
                                "gender", "age")
            .where(F.col("person_id").isNotNull() & F.col("month").isNotNull()).distinct())


def site_audience_composition(spark: SparkSession, root: str) -> DataFrame:
    """Unique persons per month, URL pattern, gender and age band."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "pattern_id", "person_id")
                   .where(F.col("person_id").isNotNull()), t.day_calendar)
    pv = v.select("month_num", "pattern_id", "person_id").distinct()
    demo = person_month_demographics(t.person_demos)
    joined = pv.join(demo, (pv["person_id"] == demo["person_id"]) & (pv["month_num"] == demo["month"]),
                     "left")
    return joined.groupBy(pv["month_num"], pv["pattern_id"], demo["gender"], demo["age"]).agg(
        F.countDistinct(pv["person_id"]).alias("persons"))


def mobile_platform_share(spark: SparkSession, root: str) -> DataFrame:
    """Mobile visits and devices per month and platform, with the visit share."""
    t = Tables(spark, root)
    v = with_month(t.mobile_visits.select("time_id", "platform", "machine_id"), t.day_calendar)
    g = v.groupBy("month_num", "platform").agg(F.count(F.lit(1)).alias("visits"),
                                               F.countDistinct("machine_id").alias("devices"))
    month = Window.partitionBy("month_num")
    return g.withColumn("visit_share", F.col("visits") / F.sum("visits").over(month))


def browser_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mobile visits and devices per month and browser name."""
    t = Tables(spark, root)
    v = with_month(t.mobile_visits.select("time_id", "browser_type", "machine_id"), t.day_calendar)
    names = t.browser_lookup.select("browser_type", "browser_name").where(
        F.col("browser_type").isNotNull()).distinct()
    joined = v.join(names, "browser_type", "left")
    return joined.groupBy("month_num", "browser_name").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("machine_id").alias("devices"))


def os_share_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Desktop machines per month and OS version, with the share of the month's machines."""
    t = Tables(spark, root)
    os_rows = t.machine_os.select("month_id", "os_version_name", "machine_id").distinct()
    g = os_rows.groupBy("month_id", "os_version_name").agg(
        F.countDistinct("machine_id").alias("machines"))
    total = os_rows.groupBy("month_id").agg(F.countDistinct("machine_id").alias("__total"))
    out = g.join(total, g["month_id"].eqNullSafe(total["month_id"]), "left")
    return out.select(g["month_id"], "os_version_name", "machines",
                      safe_ratio(F.col("machines"), F.col("__total")).alias("share"))


def session_engagement_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Desktop sessions, pages and minutes per month and top category."""
    t = Tables(spark, root)
    s = with_month(t.desktop_day_sessions.distinct(), t.day_calendar)
    s = with_top_category(s, t.site_hierarchy)
    g = s.groupBy("month_num", "top_category").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pages").cast("decimal(20,0)").alias("pages"),
        F.sum("duration").alias("__seconds"))
    return g.select("month_num", "top_category", "sessions", "pages",
                    (F.col("__seconds").cast("double") / 60.0).alias("duration_minutes"),
                    (F.col("pages").cast("double") / F.col("sessions")).alias("pages_per_session"))


def mobile_engagement_by_access(spark: SparkSession, root: str) -> DataFrame:
    """Mobile sessions, devices, pages and duration per month, platform and access method."""
    t = Tables(spark, root)
    s = t.mobile_day_sessions.distinct()
    return s.groupBy("month_id", "platform", "access_method_name").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("device_id").alias("devices"),
        F.sum("pages").cast("decimal(20,0)").alias("pages"),
        F.sum("duration").cast("decimal(20,0)").alias("duration"))


def top_domains_by_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most visited desktop domains (lower-cased) of each month."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "domain_name"), t.day_calendar)
    counts = (v.select("month_num", lower_domain("domain_name").alias("domain"))
              .where(F.col("domain").isNotNull())
              .groupBy("month_num", "domain").agg(F.count(F.lit(1)).alias("visits")))
    top = top_k_per_group(counts, ["month_num"], [F.desc("visits"), F.asc("domain")], k, "domain")
    return top.select("month_num", F.col("rank").cast("int").alias("rank"), "domain", "visits")


def hour_of_day(ss2k: str = "ss2k") -> F.Column:
    """UTC hour of day (0..23) of a seconds-since-2000 value."""
    return (F.pmod(F.col(ss2k), F.lit(86400)) / 3600).cast("int")


def hourly_traffic_profile(spark: SparkSession, root: str) -> DataFrame:
    """Visits per UTC hour of day for desktop, iOS and Android, with each hour's share."""
    t = Tables(spark, root)
    d = t.desktop_visits.select(F.lit("Desktop").alias("platform"), "ss2k")
    m = t.mobile_visits.select("platform", "ss2k")
    v = d.unionByName(m).where(F.col("ss2k").isNotNull())
    g = v.groupBy("platform", hour_of_day().alias("hour")).agg(F.count(F.lit(1)).alias("visits"))
    plat = Window.partitionBy("platform")
    return g.withColumn("share", F.col("visits") / F.sum("visits").over(plat))


def daily_active_panel(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active desktop machines and mobile devices per day."""
    t = Tables(spark, root)
    d = (t.desktop_visits.where(F.col("time_id").isNotNull()).groupBy("time_id")
         .agg(F.countDistinct("machine_id").alias("desktop_machines")))
    m = (t.mobile_visits.where(F.col("time_id").isNotNull()).groupBy("time_id")
         .agg(F.countDistinct("machine_id").alias("mobile_devices")))
    out = d.join(m, "time_id", "full")
    return out.select("time_id", F.coalesce("desktop_machines", F.lit(0)).alias("desktop_machines"),
                      F.coalesce("mobile_devices", F.lit(0)).alias("mobile_devices"))


def machine_months(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (machine_id, month_num) with a desktop visit."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "machine_id")
                   .where(F.col("machine_id").isNotNull()), t.day_calendar)
    return v.select("machine_id", "month_num").distinct()


def _with_first_month(mm: DataFrame) -> DataFrame:
    first = mm.groupBy("machine_id").agg(F.min("month_num").alias("first_month"))
    return mm.join(first, "machine_id")


def new_vs_returning_machines(spark: SparkSession, root: str) -> DataFrame:
    """Per month: active machines, machines new that month, and returning ones."""
    mm = _with_first_month(machine_months(spark, root))
    g = mm.groupBy("month_num").agg(
        F.count(F.lit(1)).alias("active"),
        F.sum(F.when(F.col("first_month") == F.col("month_num"), 1).otherwise(0)).cast("bigint").alias("new"))
    return g.select("month_num", "active", "new", (F.col("active") - F.col("new")).alias("returning"))


def monthly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Machines of each first-month cohort active in each later month."""
    mm = _with_first_month(machine_months(spark, root))
    g = mm.groupBy(F.col("first_month").alias("cohort_month"), "month_num").agg(
        F.count(F.lit(1)).alias("machines"))
    size = Window.partitionBy("cohort_month")
    cohort = F.max(F.when(F.col("month_num") == F.col("cohort_month"), F.col("machines"))).over(size)
    return g.withColumn("retention", F.col("machines") / cohort)


def machine_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per desktop machine and month: active days, visits, domains, first and last visit."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "machine_id", "domain_name", "ss2k")
                   .where(F.col("machine_id").isNotNull()), t.day_calendar)
    return v.groupBy("machine_id", "month_num").agg(
        F.countDistinct("time_id").alias("active_days"),
        F.count(F.lit(1)).alias("visits"),
        F.countDistinct(lower_domain("domain_name")).alias("domains"),
        F.min("ss2k").alias("first_ss2k"), F.max("ss2k").alias("last_ss2k"))


def demographic_index_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Over- or under-representation (100 = parity) of each age band per category."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "pattern_id", "person_id")
                   .where(F.col("person_id").isNotNull()), t.day_calendar)
    v = with_top_category(v, t.site_hierarchy)
    pc = v.select("person_id", "month_num", "top_category").distinct()
    band = (t.person_demos.select("person_id", month_text_to_int("month_id").alias("month"), "age")
            .where(F.col("person_id").isNotNull() & F.col("month").isNotNull())
            .groupBy("person_id", "month").agg(F.min("age").alias("age"))
            .where(F.col("age").isNotNull()))
    pcb = pc.join(band, (pc["person_id"] == band["person_id"]) & (pc["month_num"] == band["month"])) \
        .select(pc["person_id"], "month_num", "top_category", "age")
    cell = pcb.groupBy("month_num", "top_category", "age").agg(F.count(F.lit(1)).alias("persons"))
    cat_tot = pcb.groupBy("month_num", "top_category").agg(F.count(F.lit(1)).alias("__cat"))
    active = pcb.select("person_id", "month_num", "age").distinct()
    band_tot = active.groupBy("month_num", "age").agg(F.count(F.lit(1)).alias("__band"))
    all_tot = active.groupBy("month_num").agg(F.count(F.lit(1)).alias("__all"))
    cat_tot = cat_tot.withColumnRenamed("month_num", "__m").withColumnRenamed("top_category", "__c")
    out = (cell.join(cat_tot, (cell["month_num"] == cat_tot["__m"])
                     & cell["top_category"].eqNullSafe(cat_tot["__c"]))
           .join(band_tot, ["month_num", "age"]).join(all_tot, "month_num"))
    index = 100.0 * (F.col("persons") / F.col("__cat")) / (F.col("__band") / F.col("__all"))
    return out.select("month_num", "top_category", "age", "persons", index.alias("index"))


def _referrals(t: Tables) -> DataFrame:
    cols = ["time_id", "machine_id", "domain_name", "url_refer_domain"]
    return t.desktop_visits.select(*cols).unionByName(t.mobile_visits.select(*cols))


def referral_flows(spark: SparkSession, root: str) -> DataFrame:
    """Visits and machines per month from each referring domain to each visited domain."""
    t = Tables(spark, root)
    v = with_month(_referrals(t), t.day_calendar)
    v = v.select("month_num", "machine_id", lower_domain("url_refer_domain").alias("from_domain"),
                 lower_domain("domain_name").alias("to_domain")) \
        .where(F.col("from_domain").isNotNull() & F.col("to_domain").isNotNull())
    return v.groupBy("month_num", "from_domain", "to_domain").agg(
        F.count(F.lit(1)).alias("visits"), F.countDistinct("machine_id").alias("machines"))


def monthly_domain_machines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (month_num, domain, machine_id) of desktop visits, domain lower-cased."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "machine_id", "domain_name"), t.day_calendar)
    return (v.select("month_num", lower_domain("domain_name").alias("domain"), "machine_id")
            .where(F.col("domain").isNotNull() & F.col("machine_id").isNotNull()).distinct())


def co_visitation_site_pairs(spark: SparkSession, root: str, min_machines: int = 2) -> DataFrame:
    """Pairs of domains visited by the same machines in a month, with Jaccard overlap.

    Pairs are formed by a self-join on (month, machine) of the distinct
    (month, domain, machine) rows.  Before the join, domains with fewer than
    ``min_machines`` machines (they cannot reach the threshold in any pair)
    and machines left with a single domain (they form no pair) are removed,
    which cuts the quadratic part to the rows that can matter.  Pairs are
    counted by two numbers that stand for the domains of a month, and names
    come back only for the pairs that are returned: tasks hold and shuffle
    far more pairs than that.  Pair counts are aggregated partially before
    the shuffle.
    """
    dm = materialize(monthly_domain_machines(spark, root))
    # Stored before they are joined: the numbers have to stay, and Spark splits a hot key only if neither side is an aggregate on it.
    size = materialize(dm.groupBy("month_num", "domain").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_machines)
                       .withColumn("site", F.monotonically_increasing_id()), "domain-sizes")
    wide = dm.join(size, ["month_num", "domain"]).select("month_num", "machine_id", "site")
    span = materialize(wide.groupBy("month_num", "machine_id").agg(F.count(F.lit(1)).alias("k")), "machine-sizes")
    # Few rows make many pairs, so the pairs decide over how many tasks the machines are dealt.
    made = span.agg(F.sum(F.col("k") * (F.col("k") - 1) / 2)).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(made / PAIRS_PER_TASK))
    wide = wide.join(span.where(F.col("k") >= 2), ["month_num", "machine_id"], "left_semi").repartition(tasks, "month_num", "machine_id")
    a, b = wide.alias("a"), wide.alias("b")
    pairs = a.join(b, (F.col("a.month_num") == F.col("b.month_num"))
                   & (F.col("a.machine_id") == F.col("b.machine_id"))
                   & (F.col("a.site") < F.col("b.site")))
    g = (pairs.groupBy(F.col("a.site").alias("site_a"), F.col("b.site").alias("site_b"))
         .agg(F.count(F.lit(1)).alias("machines")).where(F.col("machines") >= min_machines))
    sa = size.select("month_num", F.col("site").alias("site_a"), F.col("domain").alias("a"), F.col("n").alias("na"))
    sb = size.select(F.col("site").alias("site_b"), F.col("domain").alias("b"), F.col("n").alias("nb"))
    out = g.join(sa, "site_a").join(sb, "site_b")
    jac = F.col("machines") / (F.col("na") + F.col("nb") - F.col("machines"))
    return out.select("month_num", F.least("a", "b").alias("domain_a"), F.greatest("a", "b").alias("domain_b"),
                      "machines", jac.alias("jaccard"))


def category_time_share_by_person(spark: SparkSession, root: str) -> DataFrame:
    """Each person's share of monthly desktop session time per top category."""
    t = Tables(spark, root)
    s = with_month(t.desktop_day_sessions.distinct(), t.day_calendar)
    s = with_top_category(s, t.site_hierarchy)
    s = s.where(F.col("person_id").isNotNull() & F.col("duration").isNotNull())
    g = s.groupBy("person_id", "month_num", "top_category").agg(
        F.sum("duration").cast("decimal(20,0)").alias("seconds"))
    pm = Window.partitionBy("person_id", "month_num")
    total = F.sum("seconds").over(pm)
    return g.withColumn("share", F.when(total != 0, F.col("seconds").cast("double") / total.cast("double")))


def reconcile_sessions_with_visits(spark: SparkSession, root: str) -> DataFrame:
    """Vendor session page counts against counted visits per machine and day."""
    t = Tables(spark, root)
    s = (t.desktop_day_sessions.distinct()
         .where(F.col("machine_id").isNotNull() & F.col("time_id").isNotNull())
         .groupBy("machine_id", "time_id").agg(F.sum("pages").cast("decimal(20,0)").alias("session_pages")))
    v = (t.desktop_visits.where(F.col("machine_id").isNotNull() & F.col("time_id").isNotNull())
         .groupBy("machine_id", "time_id").agg(F.count(F.lit(1)).alias("visits")))
    out = s.join(v, ["machine_id", "time_id"], "full")
    visits = F.coalesce(F.col("visits"), F.lit(0))
    diff = (visits.cast("decimal(20,0)") - F.col("session_pages")).cast("decimal(21,0)")
    return out.select("machine_id", "time_id", "session_pages", visits.alias("visits"),
                      diff.alias("difference"))


def http_error_rate_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """Share of desktop and mobile visits answered with an error code, per month and domain."""
    t = Tables(spark, root)
    cols = ["time_id", "domain_name", "http_rc"]
    v = with_month(t.desktop_visits.select(*cols).unionByName(t.mobile_visits.select(*cols))
                   .where(F.col("http_rc").isNotNull()), t.day_calendar)
    g = v.groupBy("month_num", lower_domain("domain_name").alias("domain")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count(F.when(F.col("http_rc") >= 400, 1)).alias("errors"))
    return g.withColumn("error_rate", F.col("errors") / F.col("visits"))


def keyword_terms_top(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent keyword terms per month, by visits containing them."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "keywords")
                   .where(F.col("keywords").isNotNull()), t.day_calendar)
    terms = F.array_distinct(F.filter(F.split(F.lower("keywords"), r"\s+"), lambda s: s != ""))
    exploded = v.select("month_num", F.explode(terms).alias("term"))
    counts = exploded.groupBy("month_num", "term").agg(F.count(F.lit(1)).alias("visits"))
    top = top_k_per_group(counts, ["month_num"], [F.desc("visits"), F.asc("term")], k, "term")
    return top.select("month_num", F.col("rank").cast("int").alias("rank"), "term", "visits")


def sample_panel_machines(spark: SparkSession, root: str, fraction: float = 0.1,
                          seed: int = 42) -> DataFrame:
    """All visits of a reproducible, seeded sample of desktop machines.

    A machine is kept when a seeded 64-bit hash of its id falls in the first
    ``fraction`` of the hash range, so the decision depends only on the id
    and the seed, never on its traffic or on the input's order.
    """
    t = Tables(spark, root)
    scale = 1_000_000
    keep = F.pmod(F.xxhash64(F.lit(seed), F.col("machine_id")), F.lit(scale)) < int(fraction * scale)
    return t.desktop_visits.where(F.col("machine_id").isNotNull() & keep)


def sessionize_desktop_visits(spark: SparkSession, root: str, gap_seconds: int = 1800) -> DataFrame:
    """Cut each machine's visits into sessions split by more than ``gap_seconds`` idle.

    Visits are first cut into per-machine hourly blocks, so that a machine with
    a very large share of the traffic is ordered by many tasks.  One pass over
    the visits splits each block at its idle gaps and stores a row for each
    part and domain.  Whether a block carries on the session before it then
    follows from the first and last visit of each block alone.
    """
    t = Tables(spark, root)
    v = t.desktop_visits.where(F.col("machine_id").isNotNull() & F.col("ss2k").isNotNull()).select(
        "machine_id", "ss2k", F.floor(F.col("ss2k") / 3600).alias("block"), lower_domain("domain_name").alias("domain"))
    in_block = Window.partitionBy("machine_id", "block").orderBy("ss2k")
    idle = F.col("ss2k") - F.lag("ss2k").over(in_block) > gap_seconds
    v = v.withColumn("gap", F.when(idle, 1).otherwise(0)).withColumn("part", F.sum("gap").over(in_block))
    parts = materialize(v.groupBy("machine_id", "block", "part", "domain").agg(
        F.min("ss2k").alias("first"), F.max("ss2k").alias("last"), F.count(F.lit(1)).alias("visits")), "sessions")

    by_machine = Window.partitionBy("machine_id").orderBy("block")
    blocks = parts.groupBy("machine_id", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.max("part").alias("gaps"))
    carries_on = F.col("first") - F.lag("last").over(by_machine) <= gap_seconds
    blocks = blocks.withColumn("opens", F.when(carries_on, 0).otherwise(1)).select(
        "machine_id", "block", (F.sum(F.col("opens") + F.col("gaps")).over(by_machine) - F.col("gaps")).alias("before"))
    return parts.join(blocks, ["machine_id", "block"]).groupBy(
        "machine_id", (F.col("before") + F.col("part")).alias("session_no")).agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("visits").alias("visits"), F.countDistinct("domain").alias("domains")).drop("session_no")


def weekly_reach_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Reach (unique machines), visits and average frequency per week and top category."""
    t = Tables(spark, root)
    weeks = day_attributes(t.day_calendar, "week_num", "month_num")
    v = t.desktop_visits.select("time_id", "pattern_id", "machine_id").join(weeks, "time_id")
    v = with_top_category(v, t.site_hierarchy)
    g = v.groupBy("week_num", "top_category").agg(
        F.countDistinct("machine_id").alias("machines"), F.count(F.lit(1)).alias("visits"))
    return g.withColumn("frequency", safe_ratio(F.col("visits"), F.col("machines")))


def category_audience_duplication(spark: SparkSession, root: str) -> DataFrame:
    """For each month and ordered pair of top categories, the machines reached by both
    and the share of the first category's audience that the second also reached.

    Categories are a small fixed set, so the per-machine pairing is bounded by
    the square of the number of categories.
    """
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "pattern_id", "machine_id")
                   .where(F.col("machine_id").isNotNull()), t.day_calendar)
    v = with_top_category(v, t.site_hierarchy).where(F.col("top_category").isNotNull())
    cm = v.select("month_num", "top_category", "machine_id").distinct()
    a = cm.select("month_num", "machine_id", F.col("top_category").alias("category_a"))
    b = cm.select("month_num", "machine_id", F.col("top_category").alias("category_b"))
    both = (a.join(b, ["month_num", "machine_id"]).where(F.col("category_a") != F.col("category_b"))
            .groupBy("month_num", "category_a", "category_b").agg(F.count(F.lit(1)).alias("machines_both")))
    size = cm.groupBy("month_num", F.col("top_category").alias("category_a")).agg(
        F.count(F.lit(1)).alias("machines_a"))
    out = both.join(size, ["month_num", "category_a"])
    return out.select("month_num", "category_a", "category_b", "machines_a", "machines_both",
                      (F.col("machines_both") / F.col("machines_a")).alias("share_of_a"))
