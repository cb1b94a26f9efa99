"""Scanning delimited feed files into typed rows, with lineage and quarantine.

Two parsers cover the feeds:

- :func:`parse_lines` for feeds with one record per line and no quoting.
  Each line is split on tabs and every field is checked against its declared
  type with built-in expressions, so a record is malformed exactly when it
  has the wrong number of fields or a field that is not valid for its type.
  The raw line is kept for the quarantine.
- :func:`csv_source` for quoted feeds, whose fields may hold tabs, newlines
  and escaped quotes.  Spark's CSV reader in PERMISSIVE mode marks malformed
  records in a corrupt-record column; the parsed batch must be persisted
  before it is split, because column pruning would otherwise hide errors.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..functions.columns import AUDIT_COLUMNS
from .feeds import FeedSpec

CORRUPT = "_corrupt_record"
MALFORMED = "__malformed"
RAW = "__raw"
FIELDS = "__fields"


def reader_options(spec: FeedSpec, skip_bad_files: bool = True) -> dict[str, str]:
    """Options shared by batch and streaming scans of a feed."""
    opts = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": spec.glob,
    }
    if skip_bad_files:
        opts.update({"ignoreCorruptFiles": "true", "ignoreMissingFiles": "true"})
    return opts


def csv_options(spec: FeedSpec) -> dict[str, str]:
    """CSV dialect of a quoted feed: tab-separated, headerless, ``"`` quotes,
    backslash escapes, empty fields as NULL."""
    opts = {
        "sep": "\t", "header": "false", "quote": '"', "escape": "\\",
        "multiLine": str(spec.multiline).lower(), "mode": "PERMISSIVE", "timeZone": "UTC",
        "nullValue": spec.null_token or "",
    }
    if spec.quarantine:
        opts["columnNameOfCorruptRecord"] = CORRUPT
    return opts


def csv_source(reader, spec: FeedSpec, path: str, skip_bad_files: bool = True) -> DataFrame:
    """Scan a quoted feed with ``reader`` (``spark.read`` or ``spark.readStream``).

    With quarantine on, the result has a ``_corrupt_record`` column holding
    the raw text of malformed records.
    """
    schema = spec.struct
    if spec.quarantine:
        schema = StructType(schema.fields).add(CORRUPT, StringType())
    r = reader.format("csv").schema(schema)
    r = r.options(**reader_options(spec, skip_bad_files)).options(**csv_options(spec))
    return r.load(path).select("*", "_metadata")


def text_source(reader, spec: FeedSpec, path: str, skip_bad_files: bool = True) -> DataFrame:
    """Scan a line-record feed as raw lines (split on ``\\n`` only)."""
    r = reader.format("text").options(**reader_options(spec, skip_bad_files)).option("lineSep", "\n")
    return r.load(path).select("*", "_metadata")


def parse_lines(lines: DataFrame, schema: StructType, null_token: str | None,
                sep: str = "\t", value: str = "value") -> DataFrame:
    """Typed columns from tab-separated lines, plus a malformed flag.

    A field is NULL when empty or equal to ``null_token``.  A line is
    malformed when it does not have exactly one field per schema column or
    when a non-NULL field does not cast to its column's type; the raw line
    is kept in ``__raw``.  Other columns of ``lines`` are carried along.
    """
    # As a generated column, a line's fields are split once; Spark would put the split into every expression that uses it.
    lines = lines.select("*", F.explode(F.array(F.split(F.col(value), sep, -1))).alias(FIELDS))
    parts = F.col(FIELDS)
    bad = F.size(parts) != len(schema.fields)
    typed = []
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        is_null = raw.isNull() | (raw == "")
        if null_token is not None:
            is_null = is_null | (raw == null_token)
        if isinstance(f.dataType, StringType):
            typed.append(F.when(~is_null, raw).alias(f.name))
        else:
            cast = raw.try_cast(f.dataType)
            typed.append(F.when(~is_null, cast).alias(f.name))
            bad = bad | (~is_null & cast.isNull())
    keep = [F.col(c) for c in lines.columns if c not in (value, FIELDS)]
    return lines.select(*typed, F.col(value).alias(RAW), bad.alias(MALFORMED), *keep)


@dataclass(frozen=True)
class RunInfo:
    """Parameters of one load run, stamped on every row it loads."""

    sourcing_system: str = "panel_vendor"
    ingest_platform: str = "spark"
    platform_code: str = "CS"
    started_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @property
    def stamp(self) -> str:
        return self.started_at.astimezone(timezone.utc).strftime("%Y%m%d%H%M%S")


def lineage_columns() -> dict[str, Column]:
    """File name, full path, size and modification time of each row's file."""
    return {
        "file_name": F.col("_metadata.file_name"),
        "file_path": F.col("_metadata.file_path"),
        "file_size": F.col("_metadata.file_size").cast("bigint"),
        "scrape_timestamp": F.col("_metadata.file_modification_time"),
    }


def audit_columns(run: RunInfo, per_batch_id: bool = False) -> dict[str, Column]:
    """The audit columns, in stored order (lineage comes from ``_metadata``).

    The ingest id is the platform code followed by the run start as
    ``yyyyMMddHHmmss``; with ``per_batch_id`` it uses the micro-batch's
    clock instead.
    """
    lin = lineage_columns()
    ingest_id = (F.concat(F.lit(run.platform_code), F.date_format(F.current_timestamp(), "yyyyMMddHHmmss"))
                 if per_batch_id else F.lit(run.platform_code + run.stamp))
    values = {
        "file_name": lin["file_name"],
        "file_path": lin["file_path"],
        "file_size": lin["file_size"],
        "sourcing_system": F.lit(run.sourcing_system),
        "sampling_method": F.lit("N/A"),
        "ingest_platform": F.lit(run.ingest_platform),
        "ingest_id": ingest_id,
        "ingestion_timestamp": F.current_timestamp(),
        "scrape_timestamp": lin["scrape_timestamp"],
        "sourcing_status": F.lit("SUCCESS"),
        "failure_reason": F.lit(""),
    }
    return {k: values[k] for k in AUDIT_COLUMNS}


def path_parts(path: Column) -> dict[str, Column]:
    """``year`` and ``month`` strings from the last ``/dddd/dd/`` in a path ('' if absent)."""
    pattern = r".*/(\d{4})/(\d{2})/"
    return {"year": F.regexp_extract(path, pattern, 1), "month": F.regexp_extract(path, pattern, 2)}


def conform_feed(df: DataFrame, spec: FeedSpec, run: RunInfo) -> DataFrame:
    """Feed columns in stored order, plus what the feed adds, then audit columns.

    Order: declared columns (month text read as int where the feed says so),
    person columns padded with NULL, ``original_table``, ``source_platform``,
    ``last_scraped``, the audit columns, and ``year``/``month`` from the path.
    """
    cols: list[Column] = []
    for f in spec.struct.fields:
        c = F.col(f.name)
        if spec.month_from_text and f.name == "month_id":
            c = F.trim(c).try_cast("int")
        cols.append(c.alias(f.name))
    if spec.pad_person_columns:
        cols += [F.lit(None).cast("bigint").alias("person_id"), F.lit(None).cast("string").alias("gender"),
                 F.lit(None).cast("string").alias("ethnicity_id"), F.lit(None).cast("string").alias("race_id")]
    if spec.original_table:
        cols.append(F.lit(spec.original_table).alias("original_table"))
    if spec.platform_tag:
        cols.append(F.lit(spec.platform_tag).alias("source_platform"))
    if spec.last_scraped:
        cols.append(F.lit(run.stamp).alias("last_scraped"))
    cols += [c.alias(n) for n, c in audit_columns(run, spec.per_batch_id).items()]
    if spec.path_parts:
        cols += [c.alias(n) for n, c in path_parts(F.col("_metadata.file_path")).items()]
    return df.select(*cols)


def bronze_columns(spec: FeedSpec) -> list[str]:
    """Column names of the feed's bronze table, in stored order."""
    names = [f.name for f in spec.struct.fields]
    if spec.pad_person_columns:
        names += ["person_id", "gender", "ethnicity_id", "race_id"]
    if spec.original_table:
        names.append("original_table")
    if spec.platform_tag:
        names.append("source_platform")
    if spec.last_scraped:
        names.append("last_scraped")
    names += list(AUDIT_COLUMNS)
    if spec.path_parts:
        names += ["year", "month"]
    return names
