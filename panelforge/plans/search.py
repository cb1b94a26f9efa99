"""Search reports over the bronze search, click and web-entity tables.

The three search feeds share ``search_id`` and are only ever aggregated or
joined on it; a resent file's records repeat, so searches count as distinct
ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import lower_domain
from ..operators.ranking import top_k_per_group


def normalize_phrase(col: str) -> F.Column:
    """Trimmed, lower-cased, inner white-space runs collapsed to one space."""
    return F.lower(F.trim(F.regexp_replace(F.col(col), r"\s+", " ")))


def top_search_phrases_by_week(searches: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent normalised phrases per week, by distinct searches."""
    s = (searches.select("week_id", "search_id", normalize_phrase("search_phrase").alias("phrase"))
         .where(F.col("phrase").isNotNull() & (F.col("phrase") != "")))
    counts = s.groupBy("week_id", "phrase").agg(F.countDistinct("search_id").alias("searches"))
    top = top_k_per_group(counts, ["week_id"], [F.desc("searches"), F.asc("phrase")], k, "phrase")
    return top.select("week_id", F.col("rank").cast("int").alias("rank"), "phrase", "searches")


def _search_keys(searches: DataFrame) -> DataFrame:
    """One row per non-NULL search id with its week and engine (the least of its rows)."""
    return (searches.where(F.col("search_id").isNotNull())
            .groupBy("search_id").agg(F.min("week_id").alias("week_id"),
                                      F.min(lower_domain("domain_name")).alias("engine")))


def search_click_through_rate(searches: DataFrame, clicks: DataFrame) -> DataFrame:
    """Share of searches with at least one result click, per week and engine."""
    keys = _search_keys(searches)
    clicked = clicks.where(F.col("search_id").isNotNull()).select("search_id").distinct() \
        .withColumn("__clicked", F.lit(1))
    j = keys.join(clicked, "search_id", "left")
    g = j.groupBy("week_id", "engine").agg(F.count(F.lit(1)).alias("searches"),
                                           F.count("__clicked").alias("clicked"))
    return g.withColumn("ctr", F.col("clicked") / F.col("searches"))


def click_position_profile(clicks: DataFrame) -> DataFrame:
    """Distinct clicks and searches per week, click type and result page."""
    return clicks.groupBy("week_id", "click_type", "page_num").agg(
        F.countDistinct("click_id").alias("clicks"), F.countDistinct("search_id").alias("searches"))


def search_entity_share(entities: DataFrame) -> DataFrame:
    """Share of each week's searches resolving to each web entity name."""
    e = entities.select("week_id", "search_id",
                        F.when(F.col("web_name") != "", F.col("web_name")).alias("web_name"))
    g = e.groupBy("week_id", "web_name").agg(F.countDistinct("search_id").alias("searches"))
    tot = e.groupBy("week_id").agg(F.countDistinct("search_id").alias("__week"))
    out = g.join(tot, g["week_id"].eqNullSafe(tot["week_id"]), "left")
    return out.select(g["week_id"], "web_name", "searches",
                      F.when(F.col("__week") != 0, F.col("searches") / F.col("__week")).alias("share"))


def search_volume_by_engine_day(searches: DataFrame) -> DataFrame:
    """Distinct searches and machines per day, engine, secure and toolbar flag."""
    return searches.groupBy("event_time", lower_domain("domain_name").alias("engine"),
                            "secure_flag", "toolbar_flag").agg(
        F.countDistinct("search_id").alias("searches"), F.countDistinct("machine_id").alias("machines"))


def visits_after_clicks(clicks: DataFrame, visits: DataFrame, window_seconds: int) -> DataFrame:
    """``clicks`` with ``v_ss2k``, the time of each visit of the same machine to the clicked domain soon after.

    ``clicks`` has ``machine_id``, ``dest_domain`` and ``click_ss2k``; one that no
    visit follows within ``window_seconds`` has a NULL ``v_ss2k``.  Visits are first
    reduced to the (machine, domain) pairs that have clicks (a semi-join against
    the much smaller click keys), so the bulk of the visit table is never
    shuffled.  The range condition is bucketed: both sides are keyed on (machine,
    domain, time bucket of the window's length) and a click probes its own bucket
    and the next one, so the join stays an equi-join and a busy machine is spread
    over its buckets.
    """
    probes = clicks.select("*", F.explode(F.array(
        F.floor(F.col("click_ss2k") / window_seconds),
        F.floor(F.col("click_ss2k") / window_seconds) + 1)).alias("bucket"),
        lower_domain("dest_domain").alias("domain"))
    click_keys = probes.select(F.col("machine_id").alias("v_machine"), F.col("domain").alias("v_domain")).distinct()
    v = (visits.where(F.col("machine_id").isNotNull() & F.col("ss2k").isNotNull()
                      & F.col("domain_name").isNotNull())
         .select(F.col("machine_id").alias("v_machine"), lower_domain("domain_name").alias("v_domain"),
                 F.col("ss2k").alias("v_ss2k"))
         .join(click_keys, ["v_machine", "v_domain"], "left_semi")
         .withColumn("v_bucket", F.floor(F.col("v_ss2k") / window_seconds)).distinct())
    j = probes.join(v, (probes["machine_id"] == v["v_machine"]) & (probes["domain"] == v["v_domain"])
                    & (probes["bucket"] == v["v_bucket"]) & (v["v_ss2k"] >= probes["click_ss2k"])
                    & (v["v_ss2k"] <= probes["click_ss2k"] + window_seconds), "left")
    return j.select(*clicks.columns, "v_ss2k")


def search_to_visit_attribution(clicks: DataFrame, visits: DataFrame, window_seconds: int = 1800) -> DataFrame:
    """Whether each result click was followed by a visit to the clicked domain.

    A click is attributed when a desktop visit of the same machine to the
    same domain (ignoring case) happens within ``window_seconds`` after it.
    """
    c = (clicks.where(F.col("click_id").isNotNull() & F.col("machine_id").isNotNull()
                      & F.col("dest_domain").isNotNull() & F.col("ss2k").isNotNull())
         .groupBy("click_id").agg(F.min_by(F.struct("machine_id", "dest_domain"), "ss2k").alias("k"),
                                  F.min("ss2k").alias("click_ss2k"))
         .select("click_id", "k.machine_id", "k.dest_domain", "click_ss2k"))
    g = visits_after_clicks(c, visits, window_seconds).groupBy("click_id", "machine_id", "dest_domain", "click_ss2k").agg(
        F.min("v_ss2k").alias("first_visit_ss2k"))
    return g.select("click_id", "machine_id", "dest_domain",
                    F.col("first_visit_ss2k").isNotNull().alias("attributed"),
                    "first_visit_ss2k",
                    (F.col("first_visit_ss2k") - F.col("click_ss2k")).alias("delay_seconds"))


def search_visit_funnel(searches: DataFrame, clicks: DataFrame, visits: DataFrame,
                        window_seconds: int = 1800) -> DataFrame:
    """From searches to clicks to visits of the clicked domain, per week and search engine.

    Output: ``searches``, ``clicked_searches`` (with a click), ``clicks`` and
    ``visited_clicks`` (followed by a visit within ``window_seconds``), all distinct
    ids.  Clicks of unknown searches are left out.
    """
    rows = clicks.where("search_id is not null").select(
        "search_id", "click_id", "machine_id", "dest_domain", F.col("ss2k").alias("click_ss2k")).distinct()
    followed = visits_after_clicks(rows.where("click_id is not null"), visits, window_seconds).groupBy(
        "search_id", "click_id").agg((F.count("v_ss2k") > 0).alias("visited"))
    clicked = rows.select("search_id").distinct().withColumn("clicked", F.lit(True))
    j = _search_keys(searches).join(clicked, "search_id", "left").join(followed, "search_id", "left")
    return j.groupBy("week_id", "engine").agg(
        F.countDistinct("search_id").alias("searches"),
        F.countDistinct(F.when(F.col("clicked"), F.col("search_id"))).alias("clicked_searches"),
        F.countDistinct("click_id").alias("clicks"),
        F.countDistinct(F.when(F.col("visited"), F.col("click_id"))).alias("visited_clicks"))
