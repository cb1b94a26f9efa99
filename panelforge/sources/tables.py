"""Access to stored panel tables by name.

A *table root* is a folder holding one Parquet table per name
(``<root>/<name>.parquet``).  Reading goes through ``spark.read.parquet`` so
column pruning and filter pushdown reach the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The eleven typed feed tables, as delivered by the panel vendor.
FEED_TABLES = (
    "desktop_visits", "mobile_visits", "desktop_day_sessions", "mobile_day_sessions",
    "day_calendar", "site_hierarchy", "browser_lookup", "machine_os",
    "person_demos", "machine_demos", "mobile_demos",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy, named access to the tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
