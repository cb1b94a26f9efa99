"""Flattening the monthly site hierarchy into one wide row per month and pattern.

The hierarchy holds one row per (month, URL pattern, level).  For each
pattern, across *all* its months, the top values come from the lowest level
and the bottom values from the deepest level; then every level name becomes a
column holding that month's web name at that level.

Instead of ordered window functions, the picks are ``min`` aggregates over
explicit sort-key structs, so Spark aggregates them partially on the map side
(no per-pattern sort, and a pattern with many rows is not one task's work).
Ties are broken deterministically: by level, then month descending, web id
ascending, then the picked value ascending with NULL last.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import normalized_name

# Picked from the first row in "top" order (lowest level first).
TOP_PICKS = {"top_category": "category", "top_subcategory": "subcategory"}
# Picked from the first row in "bottom" order (deepest level first).
BOTTOM_PICKS = {"bottom_category": "category", "bottom_subcategory": "subcategory"}
# Media flags, as delivered (capitalised) and as output (lower case).
MEDIA_FLAGS = ("Magazine", "Streaming_Video", "Blog", "Streaming_Audio",
               "Cable_Broadcast_TV", "Radio", "Newspaper")


def _asc_nulls_first(c: Column) -> list[Column]:
    return [c.isNotNull(), F.coalesce(c.cast("bigint"), F.lit(0))]


def _asc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), F.coalesce(c.cast("bigint"), F.lit(0))]


def _desc_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), -F.coalesce(c.cast("bigint"), F.lit(0))]


def _value_nulls_last(c: Column) -> list[Column]:
    return [c.isNull(), c]


def _pick(order: list[Column], value: str) -> Column:
    """The value of the first row in ``order``, ties broken by the value itself."""
    keys = order + _value_nulls_last(F.col(value))
    fields = [k.alias(f"k{i}") for i, k in enumerate(keys)] + [F.col(value).alias("v")]
    return F.min(F.struct(*fields))["v"]


def hierarchy_picks(hierarchy: DataFrame, keys: Sequence[str] = ("pattern_id",),
                    level: str = "level_id") -> DataFrame:
    """Top and bottom picks per ``keys`` (default: pattern, across all months).

    Output: ``keys`` + top_category, bottom_category, top_subcategory,
    bottom_subcategory and the seven media flags in lower case.
    """
    lvl = F.col(level)
    tail = _desc_nulls_last(F.col("month_id")) + _asc_nulls_first(F.col("web_id"))
    top = _asc_nulls_first(lvl) + tail
    bottom = _desc_nulls_last(lvl) + tail
    aggs = [
        _pick(top, "category").alias("top_category"),
        _pick(bottom, "category").alias("bottom_category"),
        _pick(top, "subcategory").alias("top_subcategory"),
        _pick(bottom, "subcategory").alias("bottom_subcategory"),
    ] + [_pick(bottom, flag).alias(flag.lower()) for flag in MEDIA_FLAGS]
    return hierarchy.groupBy(*keys).agg(*aggs)


def level_names(hierarchy: DataFrame, name: str = "level_name", level: str = "level_id") -> list[str | None]:
    """Distinct level names, ordered by their shallowest level, NULL name last.

    Each becomes a column of the map, so they are few by nature.
    """
    rows = hierarchy.groupBy(name).agg(F.min(level).alias("lvl")).collect()
    rows.sort(key=lambda r: (r[name] is None, r["lvl"] is None, r["lvl"] or 0, r[name] or ""))
    return [r[name] for r in rows]


def pivot_levels(hierarchy: DataFrame, keys: Sequence[str] = ("month_id", "pattern_id"),
                 name: str = "level_name", value: str = "web_name",
                 levels: Sequence[str | None] | None = None) -> DataFrame:
    """One column per level name: the least non-NULL ``value`` of that level.

    Columns are named by :func:`normalized_name` (a NULL name gives ``null``).
    Passing ``levels`` skips the discovery job.  NULL keys group together.
    """
    if levels is None:
        levels = level_names(hierarchy, name)
    names = [normalized_name(lv) for lv in levels]
    if len(set(names)) != len(names):
        raise ValueError(f"level names collide after normalisation: {names}")
    aggs = [F.min(F.when(F.col(name).eqNullSafe(F.lit(lv)), F.col(value))).alias(n)
            for lv, n in zip(levels, names)]
    return hierarchy.groupBy(*keys).agg(*aggs)


def category_map(hierarchy: DataFrame, pick_keys: Sequence[str] = ("pattern_id",),
                 levels: Sequence[str | None] | None = None) -> DataFrame:
    """The silver category map: one row per distinct (month_id, pattern_id).

    Columns: month_id, pattern_id, the category block (top/bottom category
    and subcategory, seven media flags) and one column per level name.
    ``pick_keys`` are the keys the top/bottom picks are computed over; the
    default (pattern only) shares them across all months of a pattern.
    """
    cols = ["month_id", "pattern_id", "web_id", "web_name", "level_name", "level_id",
            "category", "subcategory", *MEDIA_FLAGS]
    h = hierarchy.select(*cols)
    picks = hierarchy_picks(h, pick_keys)
    wide = pivot_levels(h, levels=levels)
    cond = None
    for k in pick_keys:
        term = wide[k].eqNullSafe(picks[k])
        cond = term if cond is None else cond & term
    joined = wide.join(picks, cond, "left")
    block = [c for c in picks.columns if c not in pick_keys]
    levels_out = [c for c in wide.columns if c not in ("month_id", "pattern_id")]
    return joined.select(wide["month_id"], wide["pattern_id"],
                         *[picks[c] for c in block], *[wide[c] for c in levels_out])


def category_block(category_map_df: DataFrame) -> list[str]:
    """The map's columns other than its keys, in order."""
    return [c for c in category_map_df.columns if c not in ("month_id", "pattern_id")]
