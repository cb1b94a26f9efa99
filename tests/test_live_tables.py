"""Live tables: one-step commits, erasure, compaction under readers and loads, names for SQL users."""

import glob
import os
from collections import Counter

import pytest
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from panelforge.sinks.live import LiveTable, TableChanged

SCHEMA = StructType().add("id", LongType()).add("name", StringType()).add("day", IntegerType())


@pytest.fixture
def table(spark, scratch):
    return LiveTable(spark, f"{scratch}/table", SCHEMA, ["day"])


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def add(table, *values):
    table.append(table.spark.createDataFrame(values, SCHEMA))


def files(table):
    return Counter(os.path.basename(os.path.dirname(os.path.dirname(os.path.dirname(f))))
                   for f in glob.glob(f"{table.path}/day=*/*/*/*.parquet"))


def test_uncommitted_rows_stay_out_of_view(spark, table):
    assert table.read().count() == 0
    add(table, (1, "a", 1))
    table.write(spark.createDataFrame([(2, "b", 1)], SCHEMA), "load-0", "1")
    assert rows(table.read()) == [(1, "a", 1)]
    table.commit("load-0", "1")
    assert rows(table.read()) == [(1, "a", 1), (2, "b", 1)]


def test_erasure_rewrites_only_files_with_the_keys_and_survives_a_stop(spark, table, monkeypatch):
    add(table, (1, "a", 1), (1, "a", 1), (None, "b", 1), (2, "c", None), (2, "c", 2))
    add(table, (3, "d", 3), (3, "d", 3))
    keys = spark.createDataFrame([(1,), (None,), (9,), (1,)], "id long")

    def stop(*args, **kwargs):
        raise KeyboardInterrupt

    with monkeypatch.context() as halfway, pytest.raises(KeyboardInterrupt):
        halfway.setattr(table, "commit", stop)
        table.erase(keys, "id")
    assert table.read().count() == 7
    assert table.erase(keys, "id") == (2, 5)
    left = [(2, "c", 2), (2, "c", None), (3, "d", 3), (3, "d", 3), (None, "b", 1)]
    assert rows(table.read()) == left and table.erase(keys, "id") == (0, 5)
    assert [a for a, f in table.replaced() if f] and table.remove_replaced() == 1
    assert rows(table.read()) == left
    raw = spark.read.schema(SCHEMA).parquet(f"{table.path}/day=1")
    assert raw.where("id = 1").count() == 0


def test_compaction_under_a_reader_and_a_load(table):
    for i in range(4):
        add(table, (i, "x", 1), (i, "y", 2))
    before = rows(table.read())
    with table.reading() as early:
        table.compact(before_commit=lambda: add(table, (9, "late", 1)))
        assert table.remove_replaced() == 0
        assert rows(early) == before
        assert rows(table.read()) == sorted([*before, (9, "late", 1)], key=repr)
    assert table.remove_replaced() == 8
    assert rows(table.read()) == sorted([*before, (9, "late", 1)], key=repr)
    assert files(table) == {"day=1": 2, "day=2": 1}


def test_rewrites_that_meet_do_not_undo_each_other(spark, table):
    add(table, (1, "a", 1), (2, "b", 1))
    keys, todo = spark.createDataFrame([(1,)], "id long"), [True]
    table.compact(before_commit=lambda: todo and todo.pop() and table.erase(keys, "id"))
    assert rows(table.read()) == [(2, "b", 1)]
    old = table.view()
    table.compact()
    with pytest.raises(TableChanged):
        table.commit("late", "1", replaced_attempts=sorted(old.attempts), since=old)


def test_name_shows_committed_rows_only(spark, table):
    name = "live_names"
    publish = lambda: table.publish(name, "People's rows", {"quality": "bronze"})
    publish()
    assert spark.table(name).count() == 0 and spark.table(name).columns == SCHEMA.names
    add(table, (1, "a", 1), (2, "b", None))
    table.write(spark.createDataFrame([(3, "c", 1)], SCHEMA), "stopped-0", "1")
    publish()
    assert rows(spark.sql(f"SELECT * FROM {name}")) == [(1, "a", 1), (2, "b", None)]
    table.erase(spark.createDataFrame([(1,)], "id long"), "id")
    publish()
    assert rows(spark.table(name)) == [(2, "b", None)]
    stored = dict(map(tuple, spark.sql(f"SHOW TBLPROPERTIES {name}").collect()))
    assert stored["quality"] == "bronze"
    spark.sql(f"DROP VIEW {name}")
