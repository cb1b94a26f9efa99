"""Bronze tables under names of their own, for users of SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from ..sinks.live import LiveTable
from ..sinks.tables import ensure_namespace
from ..sources.feeds import FEEDS
from ..sources.scan import RunInfo
from ..streaming.ingest import bronze_table
from .refresh import load_bronze
from .silver import desktop_demographics

QUALITY = {"quality": "bronze"}
# Feeds whose table has another name.
TABLE_NAMES = {"categories": "site_categories"}
DEMOGRAPHICS = "union_demographics"

COMMENTS = {
    "android_traffic": "URL visits of Android devices, as delivered.",
    "ios_traffic": "URL visits of iOS devices, as delivered.",
    "desktop_traffic": "URL visits of desktop machines, as delivered.",
    "desktop_sessions": "Day sessions of desktop machines and persons, as delivered.",
    "mobile_sessions": "Day sessions of mobile devices, as delivered.",
    "search_clicks": "Clicks on search results, as delivered.",
    "searches": "Searches, as delivered.",
    "search_entities": "Web entities of searches, as delivered.",
    "calendar": "Days with their week, month and date.",
    "categories": "Levels of the site hierarchy per month and URL pattern.",
    "machine_os": "Operating systems of desktop machines per month.",
    "browsers": "Names of browser codes.",
    "person_demographics": "Demographics of desktop persons per month.",
    "machine_demographics": "Demographics of desktop machines per month.",
    "mobile_demographics": "Demographics of mobile panelists per month.",
    DEMOGRAPHICS: "Demographics of desktop persons and machines in one table.",
}


def publish_bronze(spark: SparkSession, sources: Mapping[str, str | Sequence[str]], bronze_root: str,
                   namespace: str = "panel_bronze", run: RunInfo | None = None) -> DataFrame:
    """Load each feed's new files and let its table be queried by name.

    Each name shows the rows of finished loads only, and switches to new ones in one
    step.  Person and machine demographics also come as one table.  Returns, for
    each table, what a query by its name sees: ``table_name``, ``row_count``,
    ``quality`` and ``comment``.
    """
    joined = ("person_demographics", "machine_demographics")
    bronze = load_bronze(spark, sources, bronze_root, run, read=joined)
    ensure_namespace(spark, namespace)
    tables = {feed: bronze_table(spark, FEEDS[feed], f"{bronze_root}/{feed}") for feed in sources}
    if set(joined) <= set(sources):
        rows = desktop_demographics(*(bronze[feed] for feed in joined))
        tables[DEMOGRAPHICS] = LiveTable(spark, f"{bronze_root}/{DEMOGRAPHICS}", rows.schema)
        tables[DEMOGRAPHICS].replace(rows)
    found = []
    for feed, table in tables.items():
        name = TABLE_NAMES.get(feed, feed)
        table.publish(f"`{namespace}`.`{name}`", COMMENTS[feed], QUALITY)
        stored = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED `{namespace}`.`{name}`").collect()}
        tag = spark.sql(f"SHOW TBLPROPERTIES `{namespace}`.`{name}` ('quality')").first().value
        found.append((name, spark.table(f"`{namespace}`.`{name}`").count(), tag, stored["Comment"]))
    return spark.createDataFrame(found, "table_name string, row_count bigint, quality string, comment string")
