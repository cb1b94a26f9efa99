"""Reach across devices and sites: the monthly gold summary, persons reached on
desktop and mobile, and media plans without double counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import lower_domain
from ..operators.ranking import top_k_per_group
from ..session import materialize, new_work_dir
from ..sinks.live import LiveTable
from ..sinks.tables import ensure_namespace
from ..sources.tables import Tables
from .common import with_month, with_top_category

GOLD_NAMESPACE = "panel_gold"
AUDIENCE_COMMENT = "Monthly devices, visits, sessions, pages and minutes by platform and top category, with totals at every level."
# What each level groups by, besides the month.
LEVELS = {"month": (), "platform": ("platform",), "category": ("top_category",), "detail": ("platform", "top_category")}


def audience_summary(desktop_visits: DataFrame, mobile_visits: DataFrame, desktop_sessions: DataFrame,
                     mobile_sessions: DataFrame, calendar: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Devices, visits, sessions, pages and minutes per month at each of :data:`LEVELS`.

    Visits count as delivered, exact repeats of sessions once.  Rows without a month
    are left out.  ``devices`` are distinct machines with visits; desktop and mobile
    ids are kept apart.  Columns that a level doesn't group by are NULL.
    """
    def categorised(facts: DataFrame, kind: str) -> DataFrame:
        facts = with_top_category(facts.where("month_num is not null"), hierarchy)
        return facts.withColumn("kind", F.lit(kind))

    keys = ["month_num", "platform", "top_category", "kind"]
    desktop = F.lit("Desktop").alias("platform")
    visits = categorised(with_month(desktop_visits.select("time_id", "pattern_id", "machine_id", desktop), calendar), "desktop").unionByName(
        categorised(with_month(mobile_visits.select("time_id", "pattern_id", "machine_id", "platform"), calendar), "mobile"))
    # One row per machine and group: what is left to count at every level is far smaller than the visits.
    visits = visits.groupBy(*keys, "machine_id").agg(F.count(F.lit(1)).alias("visits"))

    sessions = categorised(with_month(desktop_sessions.distinct().select("time_id", "pattern_id", desktop, "pages", "duration"), calendar), "desktop").unionByName(
        categorised(mobile_sessions.distinct().select("time_id", "pattern_id", "platform", "pages", "duration", F.col("month_id").alias("month_num")), "mobile"))
    sessions = sessions.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"), F.sum("pages").alias("pages"), F.sum("duration").alias("duration"))

    rows = visits.unionByName(sessions, allowMissingColumns=True)
    device = F.when(F.col("machine_id").isNotNull(), F.struct("kind", "machine_id"))
    rows = rows.select(*keys[:3], device.alias("device"), "visits", "sessions", "pages", "duration")
    # grouping_id has a bit for each of platform and top_category that a row doesn't group by.
    level = F.element_at(F.array(*map(F.lit, ("detail", "platform", "category", "month"))), (F.grouping_id() + 1).cast("int"))
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    grouped = rows.groupingSets([["month_num", *own] for own in LEVELS.values()], *keys[:3]).agg(
        level.alias("level"), F.countDistinct("device").alias("devices"), total("visits", "bigint"), total("sessions", "bigint"),
        total("pages", "decimal(20,0)"), (F.coalesce(F.sum("duration"), F.lit(0)).cast("double") / 60).alias("minutes"))
    return grouped.select("month_num", "level", "platform", "top_category", "devices", "visits", "sessions", "pages", "minutes")


def gold_audience_summary(spark: SparkSession, root: str, namespace: str = GOLD_NAMESPACE, location: str | None = None) -> DataFrame:
    """Rebuild the gold table ``audience_summary`` and return it; queries by name switch to it in one step."""
    t = Tables(spark, root)
    rows = audience_summary(t.desktop_visits, t.mobile_visits, t.desktop_day_sessions, t.mobile_day_sessions, t.day_calendar, t.site_hierarchy)
    ensure_namespace(spark, namespace)
    table = LiveTable(spark, location or new_work_dir(spark, namespace), rows.schema)
    table.replace(rows)
    table.publish(f"`{namespace}`.`audience_summary`", AUDIENCE_COMMENT, {"quality": "gold"})
    return table.read()


def cross_device_reach(spark: SparkSession, root: str) -> DataFrame:
    """Persons reached on desktop, on mobile and on both, per month and per month and top category.

    A mobile visit reaches all persons who use the device that month.  A person
    counts once, on however many devices.
    """
    t = Tables(spark, root)
    desktop = with_month(t.desktop_visits.select("time_id", "pattern_id", "person_id").where("person_id is not null"), t.day_calendar)
    mobile = with_month(t.mobile_visits.select("time_id", "pattern_id", "machine_id").where("machine_id is not null"), t.day_calendar)
    users = t.device_persons.where("person_id is not null").select(
        F.col("month_id").alias("month_num"), F.col("device_id").alias("machine_id"), "person_id").distinct()
    # Visits shrink to one row per device and pattern before they meet their persons.
    mobile = mobile.select("month_num", "pattern_id", "machine_id").distinct().join(users, ["month_num", "machine_id"])
    side = lambda df, on_desktop: df.where("month_num is not null").select(
        "month_num", "pattern_id", "person_id", F.lit(on_desktop).alias("desktop"), F.lit(not on_desktop).alias("mobile"))
    either = lambda df, *keys: df.groupBy(*keys, "person_id").agg(F.max("desktop").alias("desktop"), F.max("mobile").alias("mobile"))
    reached = with_top_category(either(side(desktop, True).unionByName(side(mobile, False)), "month_num", "pattern_id"), t.site_hierarchy)
    reached = materialize(either(reached, "month_num", "top_category"), "persons-reached")

    def counts(df: DataFrame, scope: str, category, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.count_if("desktop").alias("desktop_persons"), F.count_if("mobile").alias("mobile_persons"),
            F.count_if(F.col("desktop") & F.col("mobile")).alias("both_persons"), F.count(F.lit(1)).alias("total_persons")).select(
            "month_num", F.lit(scope).alias("scope"), category.alias("top_category"),
            "desktop_persons", "mobile_persons", "both_persons", "total_persons")

    return counts(either(reached, "month_num"), "all", F.lit(None).cast("string"), "month_num").unionByName(
        counts(reached, "category", F.col("top_category"), "month_num", "top_category"))


def plan_reach(pairs: DataFrame, picks: int, watched: int = 1000) -> list[tuple]:
    """Greedy media plans: (``month_num``, step, domain, machines added) for distinct (``month_num``, ``domain``, ``machine_id``) rows.

    Each step takes the domain with the most machines not reached before, of equal
    ones the first.  No domain can add more machines than it has.  So only the
    ``watched`` largest domains of a month are recounted, and more of them once a
    pick doesn't beat the largest one left out.
    """
    spark = pairs.sparkSession
    sizes = materialize(pairs.groupBy("month_num", "domain").agg(F.count(F.lit(1)).alias("size")), "domain-sizes")
    plan: dict[int, list[tuple[str, int]]] = {}
    ended: set[int] = set()
    known = None
    while True:
        if known is None:
            ranked = top_k_per_group(sizes, ["month_num"], [F.desc("size"), F.col("domain")], watched + 1, tiebreak="domain")
            ranked = materialize(ranked, "largest-domains")
            left_out = dict(ranked.where(F.col("rank") > watched).select("month_num", "size").collect())
            known = materialize(pairs.join(ranked.where(F.col("rank") <= watched).select("month_num", "domain"), ["month_num", "domain"]), "watched")
            plan.update({r[0]: plan.get(r[0], []) for r in ranked.select("month_num").distinct().collect()})
        chosen = spark.createDataFrame([(m, d) for m, own in plan.items() for d, _ in own], "month_num int, domain string")
        reached = known.join(chosen, ["month_num", "domain"]).select("month_num", "machine_id").distinct()
        added = known.join(reached, ["month_num", "machine_id"], "left_anti").groupBy("month_num", "domain").agg(F.count(F.lit(1)).alias("n"))
        best = {m: b for m, b in added.groupBy("month_num").agg(F.min(F.struct((-F.col("n")).alias("n"), "domain"))).collect()}
        for month, own in plan.items():
            if month in ended:
                continue
            gain, domain = (-best[month][0], best[month][1]) if month in best else (0, None)
            if gain <= left_out.get(month, 0) and month in left_out:
                known = None  # a domain that isn't watched may add as many
                continue
            if gain:
                own.append((domain, gain))
            if not gain or len(own) == picks:
                ended.add(month)
        if ended >= set(plan):
            return [(m, i, d, n) for m, own in plan.items() for i, (d, n) in enumerate(own, 1)]
        if known is None:
            watched *= 8


def unduplicated_reach_plan(spark: SparkSession, root: str, picks: int = 10) -> DataFrame:
    """The domains that, picked one after another, add the most desktop machines not yet reached in a month."""
    t = Tables(spark, root)
    visits = with_month(t.desktop_visits.select("time_id", "machine_id", lower_domain("domain_name").alias("domain"))
                        .where("machine_id is not null and domain is not null"), t.day_calendar)
    pairs = materialize(visits.where("month_num is not null").select("month_num", "domain", "machine_id").distinct(), "machines-by-domain")
    plan, reached = [], {}
    for month, step, domain, added in plan_reach(pairs, picks):
        reached[month] = reached.get(month, 0) + added
        plan.append((month, step, domain, added, reached[month]))
    machines = pairs.groupBy("month_num").agg(F.countDistinct("machine_id").alias("machines"))
    return spark.createDataFrame(plan, "month_num int, step int, domain string, added_machines bigint, reached_machines bigint").join(
        machines, "month_num").select("month_num", "step", "domain", "added_machines", "reached_machines",
                                      (F.col("reached_machines") / F.col("machines")).alias("reach"))
