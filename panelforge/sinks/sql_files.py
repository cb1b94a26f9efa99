"""Running a parameterised SQL file over stored tables.

Named parameters (``:name``) are bound by Spark as typed literals, and table
names go through ``IDENTIFIER(:name)``, so no value is pasted into the text.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# A named parameter marker, not preceded by another ':' (so '::' casts are skipped).
_MARKER = re.compile(r"(?<![:\w]):([A-Za-z_][A-Za-z0-9_]*)")
_LITERALS = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"|`[^`]*`|--[^\n]*|/\*.*?\*/", re.S)


def sql_parameters(text: str) -> list[str]:
    """Names of the parameter markers used in ``text`` (outside literals and comments)."""
    return sorted(set(_MARKER.findall(_LITERALS.sub(" ", text))))


def read_sql_file(spark: SparkSession, path: str) -> str:
    """The text of a SQL file on any file system Spark can read; missing files raise."""
    rows = spark.read.text(path, wholetext=True).collect()
    if not rows:
        raise FileNotFoundError(path)
    return rows[0][0]


def sql_transform(spark: SparkSession, path: str, params: Mapping[str, object]) -> DataFrame:
    """Run the SQL file at ``path`` with ``params`` bound to its named markers.

    Raises ``FileNotFoundError`` for a missing file and ``KeyError`` naming
    any marker without a value.
    """
    try:
        text = read_sql_file(spark, path)
    except FileNotFoundError:
        raise
    except Exception as exc:
        raise FileNotFoundError(path) from exc
    missing = [p for p in sql_parameters(text) if p not in params]
    if missing:
        raise KeyError(f"SQL parameters without a value: {', '.join(missing)}")
    used = {k: v for k, v in params.items() if k in sql_parameters(text)}
    return spark.sql(text, args=used)
