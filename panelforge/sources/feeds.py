"""Declarative specs of the panel feeds: schema, file selection, dialect and
what each load adds.

Files are gzip, headerless and tab-separated, so columns bind by position to
the declared schema.  One frozen :class:`FeedSpec` per feed replaces a
hand-written reader per feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# Declared input schemas, one per vendor file layout (column order matters).
SCHEMAS = {
    "mobile_traffic": (
        "machine_id BIGINT, url_idc STRING, ss2k BIGINT, time_id INT, domain_name STRING, "
        "url_host STRING, url_dir STRING, url_page STRING, url_refer_domain STRING, "
        "url_refer_host STRING, url_refer_dir STRING, url_refer_page STRING, browser_type STRING, "
        "http_rc INT, pattern_id INT, platform STRING, access_method STRING"),
    "desktop_traffic": (
        "machine_id BIGINT, url_idc STRING, person_id BIGINT, ss2k BIGINT, time_id INT, "
        "domain_name STRING, url_host STRING, url_dir STRING, url_page STRING, "
        "url_refer_domain STRING, url_refer_host STRING, url_refer_dir STRING, "
        "url_refer_page STRING, mimetype STRING, http_rc INT, keywords STRING, html_title STRING, "
        "pattern_id INT"),
    "desktop_sessions": (
        "machine_id BIGINT, person_id BIGINT, session_id BIGINT, time_id INT, first_ss2k INT, "
        "pages DECIMAL(10,0), duration DECIMAL(10,0), pattern_id INT, ref_pattern_id INT, _c10 STRING"),
    "mobile_sessions": (
        "month_id INT, session_id BIGINT, device_id BIGINT, platform STRING, "
        "access_method_name STRING, time_id INT, calendar_day DATE, event_time TIMESTAMP, ss2k INT, "
        "pages DECIMAL(10,0), duration DECIMAL(10,0), pattern_id INT"),
    "search_clicks": (
        "click_id STRING, search_id BIGINT, machine_id BIGINT, sle_id STRING, href_id STRING, "
        "click_type STRING, dest_domain STRING, dest_url_host STRING, dest_url_dir STRING, "
        "dest_url_page STRING, ss2k BIGINT, click_time TIMESTAMP, page_num INT, week_id INT, "
        "search_domain STRING"),
    "searches": (
        "search_id BIGINT, search_phrase STRING, toolbar_flag STRING, auto_flag STRING, "
        "domain_name STRING, ref_domain_name STRING, ref_pattern_id BIGINT, url_host STRING, "
        "url_dir STRING, url_page STRING, event_time DATE, ss2k BIGINT, week_id INT, reply_code INT, "
        "machine_id BIGINT, person_id BIGINT, result_pages INT, affiliate_flag STRING, "
        "widget_flag STRING, google_instant_flag STRING, implicit_flag STRING, secure_flag STRING"),
    "search_entities": "search_id BIGINT, web_name STRING, week_id INT",
    "calendar": "time_id INT, week_num INT, month_num INT, calendar_day DATE",
    "categories": (
        "month_id INT, pattern_id INT, web_id INT, web_name STRING, level_name STRING, "
        "level_id INT, parent_id INT, subcategory STRING, category STRING, Magazine INT, "
        "Streaming_Video INT, Blog INT, Streaming_Audio INT, Cable_Broadcast_TV INT, Radio INT, "
        "Newspaper INT"),
    "machine_os": "month_id INT, machine_id BIGINT, os_version_name STRING",
    "browsers": "browser_type STRING, browser_name STRING, browser_name_detail STRING",
    "person_demographics": (
        "person_id BIGINT, machine_id BIGINT, gender STRING, age STRING, children_present STRING, "
        "hh_income STRING, hh_size STRING, ethnicity_id STRING, race_id STRING, "
        "computer_location STRING, country STRING, region STRING, time_zone_bias INT, "
        "month_id STRING"),
    "machine_demographics": (
        "machine_id BIGINT, country STRING, region STRING, time_zone_bias STRING, "
        "computer_location STRING, age STRING, hh_income STRING, children_present STRING, "
        "hh_size STRING, month_id STRING"),
    "mobile_demographics": (
        "month_id INT, platform STRING, machine_id BIGINT, age INT, gender STRING, "
        "hh_income STRING, hh_size STRING, children_present STRING, region STRING, "
        "ethnicity_id STRING, race_id STRING"),
}

# Literal token the desktop traffic feed uses for NULL: two backslashes and N.
DESKTOP_NULL_TOKEN = "\\\\N"


def schema_of(name: str) -> StructType:
    """The declared schema ``name`` as a StructType."""
    return StructType.fromDDL(SCHEMAS[name])


def schema_from_json_file(spark, path: str) -> StructType:
    """A schema stored as a Spark JSON schema document (any file system Spark reads)."""
    import json
    text = spark.read.text(path, wholetext=True).first()[0]
    return StructType.fromJson(json.loads(text))


@dataclass(frozen=True)
class FeedSpec:
    """How one feed is selected, parsed and stamped on load.

    ``glob`` selects files by name anywhere under the source folder.
    ``line_records`` feeds are parsed strictly line by line (no quoting);
    the others use the CSV reader with quoting and, if ``multiline``,
    records spanning lines.  ``quarantine`` diverts malformed records to a
    side table; without it a bad field just reads as NULL.
    """

    name: str
    schema: str
    glob: str = "*.txt.gz"
    multiline: bool = True
    quarantine: bool = True
    line_records: bool = False
    null_token: str | None = None
    partition_by: tuple[str, ...] = ()
    platform_tag: str | None = None
    last_scraped: bool = False
    original_table: str | None = None
    month_from_text: bool = False
    pad_person_columns: bool = False
    path_parts: bool = False
    per_batch_id: bool = False

    @property
    def struct(self) -> StructType:
        return schema_of(self.schema)


FEEDS = {
    "android_traffic": FeedSpec("android_traffic", "mobile_traffic", glob="*.csv.gz",
                                partition_by=("time_id",), platform_tag="Android"),
    "ios_traffic": FeedSpec("ios_traffic", "mobile_traffic", glob="*.csv.gz",
                            partition_by=("time_id",), platform_tag="iOS"),
    "desktop_traffic": FeedSpec("desktop_traffic", "desktop_traffic", glob="*.csv.gz",
                                multiline=False, line_records=True,
                                null_token=DESKTOP_NULL_TOKEN,
                                partition_by=("year", "month", "time_id"),
                                platform_tag="Desktop", path_parts=True, per_batch_id=True),
    "desktop_sessions": FeedSpec("desktop_sessions", "desktop_sessions", glob="*.txt.gz*",
                                 quarantine=False, partition_by=("time_id",)),
    "mobile_sessions": FeedSpec("mobile_sessions", "mobile_sessions", quarantine=False,
                                partition_by=("time_id",)),
    "search_clicks": FeedSpec("search_clicks", "search_clicks", partition_by=("week_id",)),
    "searches": FeedSpec("searches", "searches", partition_by=("week_id",)),
    "search_entities": FeedSpec("search_entities", "search_entities", partition_by=("week_id",)),
    "calendar": FeedSpec("calendar", "calendar", last_scraped=True),
    "categories": FeedSpec("categories", "categories", partition_by=("month_id",)),
    "machine_os": FeedSpec("machine_os", "machine_os", last_scraped=True),
    "browsers": FeedSpec("browsers", "browsers", last_scraped=True),
    "person_demographics": FeedSpec("person_demographics", "person_demographics",
                                    glob="*person_demos*.txt.gz", partition_by=("month_id",),
                                    last_scraped=True, original_table="person_demos",
                                    month_from_text=True),
    "machine_demographics": FeedSpec("machine_demographics", "machine_demographics",
                                     glob="*machine_demos*.txt.gz", partition_by=("month_id",),
                                     last_scraped=True, original_table="machine_demos",
                                     month_from_text=True, pad_person_columns=True),
    "mobile_demographics": FeedSpec("mobile_demographics", "mobile_demographics",
                                    partition_by=("month_id",), last_scraped=True),
}
