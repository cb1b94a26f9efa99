"""Incremental loading of a feed folder into a bronze table.

A load is a Structured Streaming query over the feed's files with an
``availableNow`` trigger: the checkpoint's file log remembers every file
already loaded, so a rerun takes only new files (a file rewritten at a path
seen before is not loaded again), and a run can be capped to a number of
files or bytes per micro-batch.

Each micro-batch is written by ``foreachBatch``, which is at-least-once: a
batch interrupted after writing part of its output is replayed with the same
files on restart.  The bronze table is therefore a live table
(:mod:`panelforge.sinks.live`): good rows and quarantine are stored under the
batch (its query's lasting id and its number) and an attempt, and come into view
by one commit when both are complete.  Several loads, each with its own
checkpoint, can share a table.

A vendor may deliver a file again under a name of its own.  With ``resend_suffix``
the new delivery replaces the old one in the commit that brings it into view,
whichever of the two was loaded first.

With ``check_files``, new gzip files are first read to their end.  None of the rows
of a damaged file are loaded; the log remembers it, and it is loaded by the first
run that finds it whole.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from ..sinks.live import ATTEMPT_COLUMN, BATCH_COLUMN, TAGS, LiveTable, TableChanged, new_attempt
from ..sources.feeds import FeedSpec
from ..sources.manifest import damaged_files, feed_files
from ..sources.scan import (CORRUPT, MALFORMED, RAW, RunInfo, bronze_columns, conform_feed,
                            csv_source, parse_lines, text_source)

QUARANTINE_SCHEMA = StructType([
    StructField("file_path", StringType()), StructField("line_no", IntegerType()),
    StructField("raw_record", StringType()), StructField(BATCH_COLUMN, StringType()),
    StructField(ATTEMPT_COLUMN, StringType()),
])
# Files older than this relative to the newest seen file would be forgotten
# by the file log; keep it long so a rewritten old file is never reloaded.
DEFAULT_MAX_FILE_AGE = "36500d"
# Bytes of files in a micro-batch unless the caller says otherwise: a first load
# of a long history is cut into batches that the executors' disks can hold.
DEFAULT_BATCH_BYTES = 64 << 30


@dataclass
class BatchStats:
    """What one micro-batch loaded."""

    batch_id: int
    files: int
    rows_loaded: int
    rows_quarantined: int


def bronze_schema(spec: FeedSpec) -> StructType:
    """Schema of the feed's bronze table."""
    declared = {f.name: f.dataType for f in spec.struct.fields}
    types = dict(declared)
    if spec.month_from_text:
        types["month_id"] = IntegerType()
    extra = {"person_id": LongType(), "file_size": LongType()}
    from pyspark.sql.types import TimestampType
    ts = {"ingestion_timestamp", "scrape_timestamp"}
    fields = []
    for name in bronze_columns(spec):
        if name in types:
            t = types[name]
        elif name in extra:
            t = extra[name]
        elif name in ts:
            t = TimestampType()
        else:
            t = StringType()
        fields.append(StructField(name, t))
    return StructType(fields)


def bronze_table(spark: SparkSession, spec: FeedSpec, target: str) -> LiveTable:
    """The feed's bronze table at ``target``."""
    return LiveTable(spark, target, bronze_schema(spec), spec.partition_by)


def with_path_parts(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """An empty path part is stored as a NULL partition; it reads back as ``''``."""
    if not spec.path_parts:
        return df
    return df.withColumns({"year": F.coalesce("year", F.lit("")), "month": F.coalesce("month", F.lit(""))})


def read_bronze(spark: SparkSession, spec: FeedSpec, target: str) -> DataFrame:
    """The committed rows of the bronze table at ``target``.

    Partition values are read with the declared types (so ``month='01'`` stays text).
    """
    return with_path_parts(bronze_table(spark, spec, target).read(), spec)


def read_quarantine(spark: SparkSession, path: str, target: str) -> DataFrame:
    """The quarantine side table of the load into ``target``, batch columns hidden."""
    attempts = LiveTable(spark, target, StructType()).view().committed
    df = spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
    return df.where(F.col(ATTEMPT_COLUMN).isin(*sorted(attempts))).drop(*TAGS)


def damage_log(table: LiveTable) -> DataFrame:
    """Files found damaged, with the times when they were found and, once loaded, repaired (else NULL)."""
    when = F.to_timestamp(F.substring(ATTEMPT_COLUMN, 1, 15), "yyyyMMdd'T'HHmmss")
    of = lambda name, time: table.commits().select(F.explode(name).alias("file_path"), when.alias("at")).groupBy("file_path").agg(F.min("at").alias(time))
    return of("damaged", "found_at").join(of("sources", "repaired_at"), "file_path", "left")


def parse_batch(batch: DataFrame, spec: FeedSpec) -> tuple[DataFrame, DataFrame | None]:
    """Split one scanned batch into good feed rows and quarantined records.

    The good rows are conformed later; the quarantine holds file path, line
    number (line feeds) and the raw record.  ``batch`` must be persisted by
    the caller when both outputs are used.
    """
    if spec.line_records:
        numbered = batch.withColumn("__rid", F.monotonically_increasing_id())
        parsed = parse_lines(numbered, spec.struct, spec.null_token)
        good = parsed.where(~F.col(MALFORMED))
        if not spec.quarantine:
            return good, None
        # Gzip files are read whole by one task in line order, so a line's
        # number is its row id minus the first row id of its file.
        first = (parsed.groupBy(F.col("_metadata.file_path").alias("__fp"))
                 .agg(F.min("__rid").alias("__first")))
        bad = parsed.where(F.col(MALFORMED))
        bad = bad.join(first, bad["_metadata.file_path"] == first["__fp"])
        bad = bad.select(F.col("_metadata.file_path").alias("file_path"),
                         (F.col("__rid") - F.col("__first") + 1).cast("int").alias("line_no"),
                         F.col(RAW).alias("raw_record"))
        return good, bad
    if not spec.quarantine:
        return batch, None
    good = batch.where(F.col(CORRUPT).isNull()).drop(CORRUPT)
    bad = batch.where(F.col(CORRUPT).isNotNull()).select(
        F.col("_metadata.file_path").alias("file_path"), F.lit(None).cast("int").alias("line_no"),
        F.col(CORRUPT).alias("raw_record"))
    return good, bad


def count_records(batch: DataFrame, spec: FeedSpec) -> tuple[dict[str, int], dict[str, int]]:
    """Good and quarantined records of each file of a scanned batch, counted in one pass; files without any are left out."""
    if spec.line_records:
        batch, malformed = parse_lines(batch, spec.struct, spec.null_token), F.col(MALFORMED)
    else:
        malformed = F.col(CORRUPT).isNotNull() if spec.quarantine else F.lit(False)
    rows = batch.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count_if(~malformed), F.count_if(malformed)).collect()
    return {f: n for f, n, _ in rows if n}, {f: n for f, _, n in rows if n and spec.quarantine}


def replaced_deliveries(table: LiveTable, files: Sequence[str], suffix: str, ending: str) -> tuple[set[str], set[str]]:
    """Files that a later delivery replaces: among ``files``, which are new, and among those loaded before.

    ``<name><ending>`` is delivered again as ``<name><suffix><ending>`` in the same folder.
    """
    again = {f: f.removesuffix(ending) + suffix + ending for f in files if f.endswith(ending)}
    first = {f.removesuffix(suffix + ending) + ending for f in files if f.endswith(suffix + ending)}
    wanted = {*again.values(), *first}
    known = {r[0] for r in table.commits().select(F.explode("sources").alias("file")).where(F.col("file").isin(*wanted)).distinct().collect()}
    return {f for f in again if again[f] in known.union(files)}, (first & known).difference(files)


def write_batch(good: DataFrame, bad: DataFrame | None, spec: FeedSpec, table: LiveTable,
                quarantine: str | None, batch: str, run: RunInfo, files: Sequence[str] = (),
                resend_suffix: str | None = None, between_writes=None, waiting: Sequence[str] = ()) -> set[str]:
    """Store one batch attempt's outputs, then bring them into view; returns the files that others replace already.

    The files of an interrupted attempt stay out of view for good.
    """
    number = int(batch.rsplit("-", 1)[1])
    while True:
        attempt, view, replaced, stale = new_attempt(), None, [], set()
        rows, aside = conform_feed(good, spec, run), bad
        if resend_suffix:
            stale, old = replaced_deliveries(table, files, resend_suffix, spec.glob.removeprefix("*"))
            if stale:
                rows = rows.where(~F.col("file_path").isin(*stale))
                aside = aside.where(~F.col("file_path").isin(*stale)) if aside is not None else None
            if old:
                view = table.view()
                keys = table.spark.createDataFrame([(f,) for f in sorted(old)], "file string")
                rest, replaced, _ = table.rest_of_files(view, keys, "file_path")
                rows = rows.unionByName(rest)
        table.write(rows, batch, attempt)
        if between_writes is not None:
            between_writes(number)
        if aside is not None and quarantine:
            (aside.withColumns({BATCH_COLUMN: F.lit(batch), ATTEMPT_COLUMN: F.lit(attempt)})
             .write.mode("append").partitionBy(*TAGS).parquet(quarantine))
        try:
            table.commit(batch, attempt, sources=files, damaged=waiting, replaced_files=replaced, since=view)
        except TableChanged:
            continue
        return stale


def ingest(spark: SparkSession, spec: FeedSpec, source: str, target: str, checkpoint: str,
           run: RunInfo | None = None, quarantine: str | None = None,
           max_files: int | None = None, max_bytes: int | None = None,
           skip_bad_files: bool = True, max_file_age: str = DEFAULT_MAX_FILE_AGE,
           between_writes=None, resend_suffix: str | None = None, check_files: bool = False) -> list[BatchStats]:
    """Load the feed files under ``source`` not loaded before into ``target``.

    Runs until every available file is processed, in micro-batches of at
    most ``max_files`` files or about ``max_bytes`` bytes (not both; without
    either, :data:`DEFAULT_BATCH_BYTES`), and returns one :class:`BatchStats` per micro-batch.  ``between_writes`` (if
    given) is called with the batch id after the table write and before the
    quarantine write; an exception there stops the run mid-batch.  With
    ``resend_suffix``, files delivered again replace their first delivery; with
    ``check_files``, damaged files wait until they are whole.
    """
    if max_files and max_bytes:
        raise ValueError("cap a micro-batch by files or by bytes, not both")
    run = run or RunInfo()
    reader = spark.readStream.option("maxFileAge", max_file_age)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    else:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes or DEFAULT_BATCH_BYTES))
    if spec.line_records:
        stream = text_source(reader, spec, source, skip_bad_files)
    else:
        stream = csv_source(reader, spec, source, skip_bad_files)
    stats: list[BatchStats] = []
    query_id: Future[str] = Future()

    table = bronze_table(spark, spec, target)
    done = table.view().batches

    sound: set[str] = set()
    if check_files:
        open_before = set(damage_log(table).where("repaired_at is null").toPandas()["file_path"])
        loaded_before = {r[0] for r in table.commits().select(F.explode("sources")).distinct().collect()}
        new = feed_files(spark, source, spec.glob) - loaded_before
        damaged = set(damaged_files(spark, sorted(new)))
        sound = new - damaged
        if damaged - open_before:
            table.commit(f"inspection-{uuid.uuid4().hex}", new_attempt(), damaged=sorted(damaged - open_before))

    def process(batch: DataFrame, batch_id: int, number: str | None = None) -> None:
        number = number or f"{query_id.result()}-{batch_id}"
        if number in done:  # committed just before the last run was stopped
            return
        late: list[str] = []
        if check_files:
            # Also files that came after the check: they wait for the next one.
            unsound = sorted({r[0] for r in batch.select("_metadata.file_path").distinct().collect()} - sound)
            batch = batch.where(~F.col("_metadata.file_path").isin(*unsound)) if unsound else batch
            late = [f for f in unsound if f not in damaged | loaded_before]
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = parse_batch(batch, spec)
            loaded, aside = count_records(batch, spec)
            if bad is not None and not aside:
                bad = bad.limit(0)  # so that the lines aren't parsed once more
            files = sorted({*loaded, *aside})
            stale = write_batch(good, bad, spec, table, quarantine, number, run, files, resend_suffix, between_writes, late)
            stats.append(BatchStats(batch_id, len(files), *(sum(n for f, n in x.items() if f not in stale) for x in (loaded, aside))))
        finally:
            batch.unpersist()

    if check_files and (repaired := sorted(open_before & sound)):
        # The stream has seen these files and won't take them again.
        scan = text_source if spec.line_records else csv_source
        process(scan(spark.read, spec, [unquote(f) for f in repaired], skip_bad_files), -1, f"repair-{uuid.uuid4().hex}-0")
        sound.difference_update(repaired)
        loaded_before.update(repaired)
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query_id.set_result(str(query.id))  # kept in the checkpoint, so a restart has the same
    query.awaitTermination()
    return stats


def ingest_log(bronze: DataFrame, platform_col: str = "source_platform") -> DataFrame:
    """Rows per platform and audit values (all but ``ingest_platform``): a load log."""
    keys = [F.col(platform_col).alias("platform"), "file_name", "file_path", "file_size",
            "sourcing_system", "sampling_method", "ingest_id", "ingestion_timestamp",
            "scrape_timestamp", "sourcing_status", "failure_reason"]
    return bronze.groupBy(*keys).agg(F.count(F.lit(1)).alias("ingested_record_count"))
