"""Modelling jobs: panel weighting, a gender classifier, audience segments and
a short-term visit forecast.

Feature building, fitting and scoring are DataFrame jobs; models come from Spark ML.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, Normalizer, OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import lower_domain
from ..session import materialize
from ..sources.tables import Tables
from .common import month_text_to_int, with_month, with_top_category


def rake(cells: DataFrame, tol: float = 1e-9, rounds: int = 5, patience: int = 1000) -> DataFrame:
    """Add the ``weight`` of a person in each cell (``month_num``, ``age``, ``region``, ``n`` persons).

    Iterative proportional fitting, of all months at once: a weight is a factor
    of the age band times one of the region, which are set in turns so that every
    age band, and then every region, gets an equal share of the month's
    population.  The factors are stored every ``rounds`` rounds.  A month is done
    when all its totals are within ``tol`` of their targets or come no closer for
    rounding.  Where no weights meet them all, or only weights of nothing would,
    the error falls ever more slowly; a month is also done when it would take more
    than ``patience`` further rounds at the present pace.
    """
    shares = cells.groupBy("month_num").agg(
        (F.sum("n") / F.countDistinct("age")).alias("age_share"),
        (F.sum("n") / F.countDistinct("region")).alias("region_share"))
    cells = materialize(cells.join(shares, "month_num"), "cells")

    def factors(side: str, other: str, given: DataFrame) -> DataFrame:
        return cells.join(given, ["month_num", other]).groupBy("month_num", side).agg(
            (F.max(f"{side}_share") / F.sum(F.col("n") * F.col(f"{other}_factor"))).alias(f"{side}_factor"))

    regions = cells.select("month_num", "region").distinct().withColumn("region_factor", F.lit(1.0))
    errors, done = {}, set()
    while True:
        for _ in range(rounds):
            regions = factors("region", "age", factors("age", "region", regions))
        regions = materialize(regions, "raking")
        fitted = (cells.join(factors("age", "region", regions), ["month_num", "age"]).join(regions, ["month_num", "region"])
                  .withColumn("weight", F.col("age_factor") * F.col("region_factor")))
        off = fitted.groupBy("month_num", "region").agg(
            F.abs(F.sum(F.col("n") * F.col("weight")) - F.max("region_share")).alias("off"))
        now = dict(off.groupBy("month_num").agg(F.max("off")).collect())
        done |= {m for m, error in now.items() if error <= tol or m in errors and (
            error >= errors[m] or rounds * math.log(error / tol) > patience * math.log(errors[m] / error))}
        if done >= set(now):
            return fitted.select("month_num", "age", "region", "n", "weight")
        errors = now


def person_weights(person_demos: DataFrame) -> DataFrame:
    """Raked weight of each person and month: ``month_num``, ``person_id``, ``age``, ``region``, ``weight``.

    Of several rows, the least age band and region count; persons lacking either
    have no weight.
    """
    persons = (person_demos.select(month_text_to_int("month_id").alias("month_num"), "person_id", "age", "region")
               .where("month_num is not null and person_id is not null")
               .groupBy("month_num", "person_id").agg(F.min("age").alias("age"), F.min("region").alias("region"))
               .where("age is not null and region is not null"))
    cells = persons.groupBy("month_num", "age", "region").agg(F.count("*").alias("n"))
    return persons.join(rake(cells), ["month_num", "age", "region"]).select(
        "month_num", "person_id", "age", "region", "weight")


def panel_weight_raking(spark: SparkSession, root: str, month: int = 291) -> DataFrame:
    """Person weights whose weighted totals match equal age-band and region targets."""
    demos = Tables(spark, root).person_demos.where(month_text_to_int("month_id") == month)
    return person_weights(demos).select("person_id", "age", "region", "weight")


def weighted_site_audience(spark: SparkSession, root: str) -> DataFrame:
    """Projected persons per month and URL pattern, by raked panel weights.

    Each person counts once for a pattern and month, with that month's weight;
    persons without a weight are left out.  Output: ``month_num``,
    ``pattern_id``, ``panel_persons``, ``projected_persons``.
    """
    t = Tables(spark, root)
    months = t.day_calendar.groupBy("time_id").agg(F.min("month_num").alias("month_num"))
    reached = (t.desktop_visits.select("time_id", "pattern_id", "person_id").where("person_id is not null")
               .join(months, "time_id").select("month_num", "pattern_id", "person_id").distinct())
    return reached.join(person_weights(t.person_demos), ["month_num", "person_id"]).groupBy("month_num", "pattern_id").agg(
        F.count("*").alias("panel_persons"), F.sum("weight").alias("projected_persons"))


def person_month_sites(visits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per (person, month): visit count and the set of distinct domains visited.

    Visits are reduced to distinct (person, month, domain) rows first, so the
    set a person-month carries is bounded by the domains it visited (its
    feature vector), never by its number of visits.
    """
    v = with_month(visits.select("time_id", "person_id", "domain_name")
                   .where(F.col("person_id").isNotNull()), calendar)
    pd = (v.select("person_id", "month_num", lower_domain("domain_name").alias("domain"))
          .groupBy("person_id", "month_num", "domain").agg(F.count(F.lit(1)).alias("n")))
    return pd.groupBy("person_id", "month_num").agg(
        F.sum("n").alias("visits"),
        F.collect_list("domain").alias("domains"))


def gender_labels(person_demos: DataFrame) -> DataFrame:
    """(person_id, month, label) where the month's rows carry exactly one of Male/Female."""
    d = person_demos.select("person_id", month_text_to_int("month_id").alias("month_num"), "gender") \
        .where(F.col("person_id").isNotNull() & F.col("month_num").isNotNull())
    g = d.where(F.col("gender").isin("Male", "Female")).groupBy("person_id", "month_num").agg(
        F.min("gender").alias("gender"), F.max("gender").alias("last"))
    return g.where(F.col("gender") == F.col("last")).select(
        "person_id", "month_num", (F.col("gender") == "Female").cast("double").alias("label"))


def gender_from_browsing_classifier(spark: SparkSession, root: str, train_months=(289, 290),
                                    score_month: int = 291, min_visits: int = 20) -> DataFrame:
    """Predicted gender of persons active in ``score_month`` from the sites they visit.

    A logistic regression on IDF-weighted domain presence is trained on
    labelled person-months of ``train_months`` and scores every person with
    at least ``min_visits`` visits in ``score_month``.
    """
    t = Tables(spark, root)
    sites = materialize(person_month_sites(t.desktop_visits, t.day_calendar), "sites")
    train = sites.where(F.col("month_num").isin(*train_months)).join(
        gender_labels(t.person_demos), ["person_id", "month_num"])
    score = sites.where((F.col("month_num") == score_month) & (F.col("visits") >= min_visits))
    hashed = HashingTF(inputCol="domains", outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="tfidf").fit(hashed.transform(train))
    norm = Normalizer(inputCol="tfidf", outputCol="features")

    def features(df: DataFrame) -> DataFrame:
        return norm.transform(idf.transform(hashed.transform(df)))

    model = LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01,
                               maxIter=200).fit(features(train))
    pred = model.transform(features(score))
    p_female = vector_to_array("probability")[1]
    return pred.select("person_id", p_female.alias("p_female")).select(
        "person_id", "p_female", F.when(F.col("p_female") >= 0.5, "Female").otherwise("Male").alias("predicted"))


def machine_category_mix(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Per (machine, month): ``visits`` and ``features``, the share of each top category; and the categories' names."""
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "machine_id", "pattern_id")
                   .where(F.col("machine_id").isNotNull()), t.day_calendar)
    counts = materialize(
        with_top_category(v, t.site_hierarchy).withColumn("category", F.coalesce("top_category", F.lit("(unmapped)")))
        .groupBy("machine_id", "month_num", "category").agg(F.count("*").alias("n")), "category-mix")
    names = StringIndexer(inputCol="category", outputCol="number", stringOrderType="alphabetAsc").fit(counts)
    numbered = names.transform(counts)
    single = OneHotEncoder(inputCol="number", outputCol="single", dropLast=False).fit(numbered).transform(numbered)
    # The mean of unit vectors, weighted by visits, holds each category's share.
    mix = single.groupBy("machine_id", "month_num").agg(
        F.sum("n").alias("visits"), Summarizer.mean(F.col("single"), F.col("n").cast("double")).alias("features"))
    return mix, names.labels


def site_audience_clusters(spark: SparkSession, root: str, k: int = 6, seed: int = 1) -> DataFrame:
    """Audience segments: k-means clusters of machines by monthly category mix.

    Output: machine_id, month_num, segment, visits and the segment's dominant
    category (largest centre share).
    """
    mix, names = machine_category_mix(spark, root)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(mix)
    dominant = spark.createDataFrame([(i, names[int(c.argmax())]) for i, c in enumerate(model.clusterCenters())],
                                     "segment int, dominant_category string")
    return model.transform(mix).join(dominant, "segment").select(
        "machine_id", "month_num", "segment", "dominant_category", "visits")


def daily_visit_forecast(spark: SparkSession, root: str, horizon: int = 7) -> DataFrame:
    """Next-``horizon``-day desktop visit forecast per top category.

    Per category a least-squares trend over the observed days (from sums,
    one aggregation) plus a day-of-week effect (mean residual per weekday).
    Days without visits count as zero between a category's first and last
    observed day.
    """
    t = Tables(spark, root)
    v = with_month(t.desktop_visits.select("time_id", "pattern_id"), t.day_calendar, with_day=True)
    # In a struct, so that visits without a category form a group that joins like any other.
    v = with_top_category(v, t.site_hierarchy).withColumn("top_category", F.struct("top_category"))
    daily = v.groupBy("top_category", "calendar_day").agg(F.count(F.lit(1)).alias("visits"))
    span = daily.groupBy("top_category").agg(F.min("calendar_day").alias("d0"), F.max("calendar_day").alias("d1"))
    last_day = daily.agg(F.max("calendar_day").alias("last")).first()["last"]
    grid = span.select("top_category", "d0", F.explode(F.sequence("d0", "d1")).alias("calendar_day"))
    series = grid.join(daily, ["top_category", "calendar_day"], "left").select(
        "top_category", "calendar_day", F.coalesce("visits", F.lit(0)).cast("double").alias("y"),
        F.datediff("calendar_day", "d0").cast("double").alias("x"))
    fit = series.groupBy("top_category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"))
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(0.0)
    fit = fit.select("top_category", slope.alias("slope"),
                     ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"))
    resid = series.join(fit, "top_category").select(
        "top_category", F.dayofweek("calendar_day").alias("dow"),
        (F.col("y") - F.col("intercept") - F.col("slope") * F.col("x")).alias("r"))
    dow = resid.groupBy("top_category", "dow").agg(F.avg("r").alias("effect"))
    future = span.join(fit, "top_category").select(
        "top_category", "d0", "slope", "intercept",
        F.explode(F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), horizon)))
        .alias("forecast_day"))
    out = future.withColumn("dow", F.dayofweek("forecast_day")).join(dow, ["top_category", "dow"], "left")
    x = F.datediff("forecast_day", "d0").cast("double")
    pred = F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x + F.coalesce("effect", F.lit(0.0)))
    return out.select("top_category.top_category", "forecast_day", pred.alias("visits_forecast"))
