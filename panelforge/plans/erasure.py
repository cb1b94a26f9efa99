"""Erasure of persons who have left the panel from every stored table that carries their id."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sinks.live import LiveTable
from .common import month_text_to_int


def withdrawn_persons(person_demos: DataFrame, month: int) -> DataFrame:
    """Persons with demographics for ``month`` and none for a later one; text that isn't a month counts for none."""
    months = person_demos.select("person_id", month_text_to_int("month_id").alias("month")).where("person_id is not null")
    return (months.groupBy("person_id").agg(F.max("month").alias("last"))
            .where(F.col("last") == month).select("person_id"))


def erase_persons(tables: Mapping[str, LiveTable], persons: DataFrame, column: str = "person_id") -> DataFrame:
    """Remove all rows of ``persons`` from ``tables``; all other rows stay as they are.

    The list is stored before any table changes, so it may come from one of them.
    Each table changes in one step.  A run that was stopped can be repeated: tables
    that it had finished lose nothing more.  The files with the removed rows are
    deleted if this process has written them; those of earlier runs are listed by
    :meth:`LiveTable.replaced`, for whoever looks after the storage to delete.

    Returns ``table_name``, ``removed_rows`` and ``kept_rows``.
    """
    persons = materialize(persons.distinct(), "persons-to-erase")
    done = []
    for name, table in tables.items():
        done.append((name, *table.erase(persons, column)))
        table.remove_replaced()
    return persons.sparkSession.createDataFrame(done, "table_name string, removed_rows bigint, kept_rows bigint")
