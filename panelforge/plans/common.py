"""Lookups shared by the reports: a fact's month and its top category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.hierarchy import _asc_nulls_first, _desc_nulls_last, _pick


def day_months(calendar: DataFrame, with_day: bool = False) -> DataFrame:
    """One row per day of the calendar: ``time_id``, ``month_num`` and, if asked for, ``calendar_day``.

    Of a day delivered several times, the least month and the least date count,
    each by itself; NULL only if no row has one.
    """
    return day_attributes(calendar, "month_num", *(["calendar_day"] if with_day else []))


def day_attributes(calendar: DataFrame, *columns: str) -> DataFrame:
    """One row per non-NULL ``time_id`` with the least non-NULL value of each of ``columns``."""
    return (calendar.where(F.col("time_id").isNotNull()).groupBy("time_id")
            .agg(*[F.min(c).alias(c) for c in columns]))


def with_month(facts: DataFrame, calendar: DataFrame, with_day: bool = False) -> DataFrame:
    """Facts whose day is in the calendar, with its ``month_num``; others dropped."""
    return facts.join(day_months(calendar, with_day), "time_id", "inner")


def top_category_lookup(hierarchy: DataFrame) -> DataFrame:
    """(month_id, pattern_id, top_category) for every month and pattern of the map.

    Equals the category map's top_category without building its level pivot:
    the pattern's pick over all months, attached to each month it appears in.
    """
    h = hierarchy.select("month_id", "pattern_id", "web_id", "level_id", "category")
    order = (_asc_nulls_first(F.col("level_id")) + _desc_nulls_last(F.col("month_id"))
             + _asc_nulls_first(F.col("web_id")))
    picks = h.groupBy("pattern_id").agg(_pick(order, "category").alias("top_category"))
    keys = (h.select("month_id", "pattern_id")
            .where(F.col("month_id").isNotNull() & F.col("pattern_id").isNotNull()).distinct())
    return keys.join(picks, "pattern_id", "left").select("month_id", "pattern_id", "top_category")


def with_top_category(facts: DataFrame, hierarchy: DataFrame, month: str = "month_num") -> DataFrame:
    """Facts with ``top_category`` of their month and pattern (NULL if unmapped)."""
    look = top_category_lookup(hierarchy).withColumnRenamed("month_id", "__map_month") \
        .withColumnRenamed("pattern_id", "__map_pattern")
    joined = facts.join(look, (facts[month] == look["__map_month"])
                        & (facts["pattern_id"] == look["__map_pattern"]), "left")
    return joined.drop("__map_month", "__map_pattern")


def month_text_to_int(col: str) -> F.Column:
    """Month numbers delivered as text: trimmed, non-numbers become NULL."""
    return F.trim(F.col(col)).try_cast("int")
