"""Search feeds as loaded from quoted files, and the report from searches to visits; all records are made up for the test."""

import datetime as dt
import gzip
import os

from panelforge.plans.search import search_visit_funnel
from panelforge.sources.feeds import FEEDS
from panelforge.streaming.ingest import ingest, read_bronze


def load(spark, folder, feed, text):
    os.makedirs(f"{folder}/src")
    with gzip.open(f"{folder}/src/a.txt.gz", "wt", newline="") as file:
        file.write(text)
    ingest(spark, FEEDS[feed], f"{folder}/src", f"{folder}/bronze", f"{folder}/ck", quarantine=f"{folder}/bad")
    return read_bronze(spark, FEEDS[feed], f"{folder}/bronze")


def test_quoted_values_keep_tabs_quotes_and_line_feeds(spark, scratch):
    got = load(spark, scratch, "search_entities", '1\t"a\tb"\t5\n2\t"say \\"hi\\""\t5\n3\t"two\nlines"\t6\n4\t plain \t6\n5\t\t6\n')
    assert {r.search_id: (r.web_name, r.week_id) for r in got.collect()} == {
        1: ("a\tb", 5), 2: ('say "hi"', 5), 3: ("two\nlines", 6), 4: (" plain ", 6), 5: (None, 6)}


def test_click_times_are_utc_in_any_session(spark, scratch):
    fields = ["c1", "1", "2", "s", "h", "organic", "Shop.example", "h", "/", "p", "100", "2024-01-02 03:04:05", "1", "9", "find.example"]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = load(spark, scratch, "search_clicks", "\t".join(fields) + "\n").selectExpr("unix_timestamp(click_time) AS t", "dest_domain").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc).timestamp(), "Shop.example")


def test_funnel(spark):
    searches = spark.createDataFrame(
        [(1, 9, "Find.example"), (1, 9, "find.example"), (2, 9, "find.example"), (3, 9, "find.example"), (4, None, None), (None, 9, "x")],
        "search_id long, week_id int, domain_name string")
    clicks = spark.createDataFrame(
        [(1, "a", 5, "Shop.example", 100), (1, "a", 5, "Shop.example", 100), (1, "b", 5, "shop.example", 2000), (2, "c", None, "shop.example", 100),
         (2, None, 5, "shop.example", 100), (4, "d", 6, "shop.example", 7000), (77, "e", 5, "shop.example", 100), (None, "f", 5, "shop.example", 100)],
        "search_id long, click_id string, machine_id long, dest_domain string, ss2k long")
    visits = spark.createDataFrame(
        [(5, "SHOP.example", 1900), (5, "SHOP.example", 1900), (5, "other.example", 2100), (6, "shop.example", 8801), (None, "shop.example", 100)],
        "machine_id long, domain_name string, ss2k long")
    got = {tuple(r) for r in search_visit_funnel(searches, clicks, visits).collect()}
    assert got == {(9, "find.example", 3, 2, 3, 1), (None, None, 1, 1, 1, 0)}
