"""Line parsing, quoted feeds, path parts, manifests and SQL files."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from panelforge.sinks.sql_files import sql_parameters, sql_transform
from panelforge.sources.feeds import DESKTOP_NULL_TOKEN, FeedSpec
from panelforge.sources.manifest import file_manifest
from panelforge.sources.scan import MALFORMED, csv_source, parse_lines, path_parts
from pyspark.sql.types import StructType


def parsed(spark, lines, ddl="a INT, b STRING", token=DESKTOP_NULL_TOKEN):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return [r.asDict() for r in parse_lines(df, StructType.fromDDL(ddl), token).collect()]


def test_null_token_and_plain_backslash_n(spark):
    rows = parsed(spark, ["1\t\\N", "\\N\tb", "3\t\\\\N", "4\t"])
    assert (rows[0]["b"], rows[0][MALFORMED]) == ("\\N", False)   # plain \N is text
    assert rows[1][MALFORMED] is True                              # plain \N in a number
    assert (rows[2]["b"], rows[2][MALFORMED]) == (None, False)     # the token is NULL
    assert (rows[3]["b"], rows[3][MALFORMED]) == (None, False)     # empty is NULL


def test_field_count_and_type_decide_malformed(spark):
    rows = parsed(spark, ["1\ta", "x\tb", "3", "4\td\textra", "5\t", ""])
    assert [r[MALFORMED] for r in rows] == [False, True, True, True, False, True]


def test_path_parts_take_the_last_year_month(spark):
    df = spark.createDataFrame([("/a/2019/01/b/2024/02/8800/f",), ("/a/f",)], "p string")
    got = df.select(*[c.alias(n) for n, c in path_parts(F.col("p")).items()]).collect()
    assert [tuple(r) for r in got] == [("2024", "02"), ("", "")]


def test_quoted_fields_keep_tabs_newlines_and_escaped_quotes(spark, scratch):
    path = os.path.join(scratch, "feed")
    os.makedirs(path)
    # made-up rows for the test: a quoted field with an escaped quote, a tab and a newline
    with gzip.open(os.path.join(path, "x.txt.gz"), "wt") as f:
        f.write('1\t"say \\"hi\\"\tthere\nnext"\t5\n2\tplain\t5\nz\tbad\t5\n')
    df = csv_source(spark.read, FeedSpec("t", "search_entities"), path).persist()
    rows = sorted(df.select("search_id", "web_name", "_corrupt_record").collect(), key=lambda r: str(r[0]))
    good = [r for r in rows if r["_corrupt_record"] is None]
    assert [r["web_name"] for r in good if r["search_id"] == 1] == ['say "hi"\tthere\nnext']
    assert len([r for r in rows if r["_corrupt_record"] is not None]) == 1


def test_file_manifest_filters_and_missing_root(spark, scratch):
    for name, body in [("a.GZ", b"x"), ("b.txt", b"y"), ("_c.gz", b"z"), ("d.gz", b""), ("sub/e.csv.gz", b"w")]:
        p = os.path.join(scratch, name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as f:
            f.write(body)
    got = {r["file_path"]: r["extension"] for r in file_manifest(spark, scratch, [".gz"]).collect()}
    assert got == {"a.GZ": ".gz", "sub/e.csv.gz": ".gz"}
    assert file_manifest(spark, os.path.join(scratch, "missing"), [".gz"]).count() == 0


def test_sql_file_binds_values_and_identifiers(spark, scratch):
    path = os.path.join(scratch, "q.sql")
    with open(path, "w") as f:
        f.write("SELECT count(*) AS n FROM IDENTIFIER(:t) WHERE id >= :lo -- :not_a_param")
    spark.range(10).createOrReplaceTempView("ten")
    assert sql_parameters(open(path).read()) == ["lo", "t"]
    assert sql_transform(spark, path, {"t": "ten", "lo": 7}).first()["n"] == 3
    with pytest.raises(KeyError, match="lo"):
        sql_transform(spark, path, {"t": "ten"})
    with pytest.raises(FileNotFoundError):
        sql_transform(spark, os.path.join(scratch, "none.sql"), {})


def test_corrupt_and_good_files_side_by_side(spark, scratch):
    from panelforge.sources.feeds import FEEDS
    path = os.path.join(scratch, "feed")
    os.makedirs(path)
    with gzip.open(os.path.join(path, "good_20240101.txt.gz"), "wt") as f:
        f.write("1\tname\t1252\n")
    with open(os.path.join(path, "broken_20240102.txt.gz"), "wb") as f:
        f.write(b"this is not gzip data")  # made up for the test: a corrupt upload
    rows = csv_source(spark.read, FEEDS["search_entities"], path).select("search_id", "web_name").collect()
    assert [tuple(r) for r in rows] == [(1, "name")]


def test_schema_from_json_file(spark, scratch):
    from panelforge.sources.feeds import schema_from_json_file, schema_of
    path = os.path.join(scratch, "schema.json")
    with open(path, "w") as f:
        f.write(schema_of("machine_os").json())
    assert schema_from_json_file(spark, path) == schema_of("machine_os")


def test_fields_are_split_once_a_line(spark):
    lines = spark.createDataFrame([("1\t2\ta",)], "value string")
    good = parse_lines(lines, StructType.fromDDL("a INT, b BIGINT, c STRING"), None).where(f"NOT {MALFORMED}")
    assert good._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1
    assert [tuple(r)[:3] for r in good.collect()] == [(1, 2, "a")]
