"""Column naming, audit-column handling and small shared expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Audit columns every bronze feed carries, in their stored order.
AUDIT_COLUMNS = (
    "file_name", "file_path", "file_size", "sourcing_system", "sampling_method",
    "ingest_platform", "ingest_id", "ingestion_timestamp", "scrape_timestamp",
    "sourcing_status", "failure_reason",
)
# Dropped from dimensions before they enrich a fact: the audit columns, the
# lookup stamp and the mobile demographics' platform.
DIMENSION_DROPS = AUDIT_COLUMNS + ("last_scraped", "platform")


def normalized_name(name: str | None) -> str:
    """Lower case with each space as ``_``; a NULL name becomes ``null``."""
    if name is None:
        return "null"
    return name.lower().replace(" ", "_")


def normalize_names(df: DataFrame) -> DataFrame:
    """Rename every column by position to its :func:`normalized_name`.

    Raises when two columns would get the same name.
    """
    names = [normalized_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"column names collide after normalisation: {dup}")
    return df.toDF(*names)


def without_audit(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Drop the audit columns (and ``extra``) where present."""
    drop = [c for c in df.columns if c in DIMENSION_DROPS or c in extra]
    return df.drop(*drop)


def lower_domain(col: str | Column) -> Column:
    """Domains compare case-insensitively: lower-case them."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c)


def days_to_date(time_id: str | Column) -> Column:
    """Day number (days since 2000-01-01) as a date."""
    c = F.col(time_id) if isinstance(time_id, str) else time_id
    return F.date_add(F.lit("2000-01-01").cast("date"), c)


def ss2k_to_timestamp(ss2k: str | Column) -> Column:
    """Seconds since 2000-01-01 00:00 UTC as a timestamp."""
    c = F.col(ss2k) if isinstance(ss2k, str) else ss2k
    return F.timestamp_seconds(c + F.lit(946684800))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
