"""Stored tables whose contents change in one step while others read and load them.

A live table is a folder of Parquet files with a log of commits.  Every write goes
into partitions of its own: the batch that it belongs to and a unique attempt.
Nobody sees its files until one line in the log says so, and the same line can
take older files out of view.  A load thus adds rows, and a rewrite (compaction,
erasure, a file that was delivered again) replaces some, at once or not at all,
wherever a job is stopped.  Readers hold on to the files that were in view when
they began.
"""

from __future__ import annotations

import uuid
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

BATCH_COLUMN = "ingest_batch"
ATTEMPT_COLUMN = "ingest_attempt"
TAGS = (BATCH_COLUMN, ATTEMPT_COLUMN)
COMMITS = "_committed"
# ``sources``: the files that a load took in; ``damaged``: those that it found damaged and left;
# the others: what the commit takes out of view.
COMMIT_SCHEMA = StructType([
    StructField(BATCH_COLUMN, StringType()), StructField(ATTEMPT_COLUMN, StringType()),
    *(StructField(name, ArrayType(StringType())) for name in ("sources", "damaged", "replaced_attempts", "replaced_files"))])

# Attempts that this process has written, and those that its open readers use, by table folder.
_WRITTEN: dict[str, set[str]] = defaultdict(set)
_READ: dict[str, Counter] = defaultdict(Counter)


class TableChanged(RuntimeError):
    """Another rewrite was committed first, so this one's rows are out of date."""


@dataclass(frozen=True)
class View:
    """What a reader may see: attempts, and files of these that were replaced.

    ``committed`` are the latest attempts of all batches, replaced or not;
    ``rewrites`` those that have replaced others.
    """

    attempts: frozenset[str] = frozenset()
    hidden: frozenset[str] = frozenset()
    committed: frozenset[str] = frozenset()
    batches: frozenset[str] = frozenset()
    rewrites: frozenset[str] = frozenset()


def new_attempt() -> str:
    """A unique attempt id that sorts by start time."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _attempt_of(file: str) -> str:
    return file.rsplit("/", 2)[-2].partition("=")[2]


class LiveTable:
    """The table at ``path`` with the columns of ``schema``, stored in partitions of ``partition_by``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()):
        self.spark, self.path, self.schema, self.partition_by = spark, path.rstrip("/"), schema, tuple(partition_by)

    @property
    def stored_schema(self) -> StructType:
        return StructType([*self.schema.fields, *(StructField(name, StringType()) for name in TAGS)])

    def commits(self) -> DataFrame:
        """The log, one row per commit."""
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.path}/{COMMITS}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def view(self) -> View:
        """What is in view now.  Only the log's entries come to the driver, one per batch or rewrite."""
        latest: dict[str, object] = {}
        for row in self.commits().drop("sources", "damaged").collect():
            if row[BATCH_COLUMN] not in latest or row[ATTEMPT_COLUMN] > latest[row[BATCH_COLUMN]][ATTEMPT_COLUMN]:
                latest[row[BATCH_COLUMN]] = row
        rows = latest.values()
        committed = frozenset(r[ATTEMPT_COLUMN] for r in rows)
        live = committed.difference(*(r.replaced_attempts or () for r in rows))
        return View(live, frozenset(f for r in rows for f in r.replaced_files or () if _attempt_of(f) in live),
                    committed, frozenset(latest), frozenset(r[ATTEMPT_COLUMN] for r in rows if r.replaced_attempts or r.replaced_files))

    def _file(self) -> Column:
        """A row's file, relative to the table's folder."""
        return F.substring_index(F.col("_metadata.file_path"), "/", -(len(self.partition_by) + len(TAGS) + 1))

    def _rows(self, view: View) -> DataFrame:
        if not view.attempts:
            return self.spark.createDataFrame([], self.stored_schema).withColumn("__file", F.lit(""))
        rows = self.spark.read.schema(self.stored_schema).parquet(self.path)
        rows = rows.where(F.col(ATTEMPT_COLUMN).isin(*sorted(view.attempts)))
        if view.hidden:
            rows = rows.where(~self._file().isin(*sorted(view.hidden)))
        return rows.withColumn("__file", self._file())

    def read(self, view: View | None = None) -> DataFrame:
        """The rows in view, in the columns of ``schema``."""
        return self._rows(view or self.view()).select(*self.schema.names)

    @contextmanager
    def reading(self) -> Iterator[DataFrame]:
        """The rows in view now; their files stay until the block ends, whatever replaces them."""
        view = self.view()
        _READ[self.path].update(view.attempts)
        try:
            yield self.read(view)
        finally:
            _READ[self.path].subtract(view.attempts)

    def write(self, rows: DataFrame, batch: str, attempt: str, rebalance: bool = True) -> None:
        """Store ``rows`` out of view; with ``rebalance`` in few large files per partition, else from the tasks that have them."""
        _WRITTEN[self.path].add(attempt)
        parts = [*self.partition_by, *TAGS]
        rows = rows.select(*self.schema.names).withColumns({BATCH_COLUMN: F.lit(batch), ATTEMPT_COLUMN: F.lit(attempt)})
        rows = rows.hint("rebalance", *parts) if rebalance else rows
        rows.write.mode("append").partitionBy(*parts).parquet(self.path)

    def commit(self, batch: str, attempt: str, sources: Sequence[str] = (), damaged: Sequence[str] = (),
               replaced_attempts: Sequence[str] = (), replaced_files: Sequence[str] = (), since: View | None = None) -> None:
        """Bring an attempt into view and take what it replaces out of it.

        ``since`` is the view from which a rewrite was made.  If another rewrite has
        been committed after it, :class:`TableChanged` is raised and nothing changes.
        """
        if since is not None and self.view().rewrites != since.rewrites:
            raise TableChanged(self.path)
        entry = (batch, attempt, *map(list, (sources, damaged, replaced_attempts, replaced_files)))
        self.spark.createDataFrame([entry], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/{COMMITS}")

    def append(self, rows: DataFrame, rebalance: bool = True) -> View:
        """Add ``rows`` in one step; returns a view of these rows alone."""
        batch, attempt = f"append-{uuid.uuid4().hex}", new_attempt()
        self.write(rows, batch, attempt, rebalance)
        self.commit(batch, attempt)
        return View(frozenset([attempt]))

    def replace(self, rows: DataFrame) -> None:
        """Show ``rows`` instead of all that was in view, in one step."""
        batch, attempt, view = f"replacement-{uuid.uuid4().hex}", new_attempt(), self.view()
        self.write(rows, batch, attempt)
        self.commit(batch, attempt, replaced_attempts=sorted(view.attempts), since=view)

    def rest_of_files(self, view: View, keys: DataFrame, column: str) -> tuple[DataFrame, list[str], int]:
        """What the files that hold rows with ``column`` among ``keys`` hold besides; these files; and the number of such rows.

        To find the files, only that column is read.  Rows with a NULL there aren't such rows.
        """
        keys = keys.select(F.col(keys.columns[0]).alias("__key")).where("__key is not null").distinct()
        rows = self._rows(view)
        found = rows.join(keys, rows[column] == keys["__key"], "left_semi").groupBy("__file").count().collect()
        files = sorted(r[0] for r in found)
        rows = rows.where(F.col("__file").isin(*files)) if files else rows.limit(0)
        rest = rows.join(keys, rows[column] == keys["__key"], "left_anti").select(*self.schema.names)
        return rest, files, sum(r[1] for r in found)

    def erase(self, keys: DataFrame, column: str) -> tuple[int, int]:
        """Remove the rows whose ``column`` is among ``keys``; returns how many went and how many stay.

        Only files that hold such rows are rewritten.  Rows with a NULL there stay.
        """
        while True:
            view = self.view()
            rest, files, removed = self.rest_of_files(view, keys, column)
            if not files:
                return 0, self.read(view).count()
            batch, attempt = f"erasure-{uuid.uuid4().hex}", new_attempt()
            self.write(rest, batch, attempt)
            try:
                self.commit(batch, attempt, replaced_files=files, since=view)
            except TableChanged:
                continue
            return removed, self.read().count()

    def compact(self, before_commit: Callable[[], None] | None = None) -> None:
        """Rewrite the rows in view into few large files per partition, in place.

        Loads go on meanwhile; their rows stay where they are.  ``before_commit`` is
        called when all files are written.
        """
        while True:
            view = self.view()
            if not view.attempts:
                return
            batch, attempt = f"compaction-{uuid.uuid4().hex}", new_attempt()
            self.write(self.read(view), batch, attempt)
            if before_commit is not None:
                before_commit()
            try:
                return self.commit(batch, attempt, replaced_attempts=sorted(view.attempts), since=view)
            except TableChanged:
                continue

    def remove_replaced(self) -> int:
        """Delete replaced files that this process has written and no open reader of it uses; returns how many paths went.

        Files of other processes stay, as their readers aren't known here; :meth:`replaced` lists them.
        """
        gone = 0
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        base = fs.makeQualified(root).toUri().toString()
        for attempt, file in self.replaced():
            if attempt not in _WRITTEN[self.path] or _READ[self.path][attempt] > 0:
                continue
            if file:
                paths = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI.create(f"{base}/{file}"))]
            else:
                pattern = f"{self.path}/" + "*/" * (len(self.partition_by) + 1) + f"{ATTEMPT_COLUMN}={attempt}"
                paths = [s.getPath() for s in fs.globStatus(jvm.org.apache.hadoop.fs.Path(pattern)) or []]
            gone += sum(bool(fs.delete(path, True)) for path in paths)
        return gone

    def replaced(self) -> list[tuple[str, str | None]]:
        """What has gone out of view: attempts as a whole, and single files of attempts still in view."""
        view = self.view()
        return [(a, None) for a in sorted(view.committed - view.attempts)] + [(_attempt_of(f), f) for f in sorted(view.hidden)]

    def publish(self, name: str, comment: str, properties: dict[str, str], view: View | None = None) -> None:
        """Let SQL users query the rows in view as ``name``, which switches in one step.

        The name is a view on the table's files with the attempts in view spelt out, so
        rows of an unfinished load never show.  Publish again after a load.
        """
        text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        space, dot, own = name.rpartition(".")
        own = own.strip("`")
        files = f"{space}{dot}`{own}_files_{zlib.crc32((self.path + self.schema.json()).encode()):08x}`"
        view = view or self.view()
        if view.attempts:
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.stored_schema.fields)
            parts = ", ".join(f"`{c}`" for c in (*self.partition_by, *TAGS))
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {files} ({columns}) USING parquet PARTITIONED BY ({parts}) LOCATION {text(self.path)}")
            self.spark.catalog.recoverPartitions(files)
            source = f"{files} WHERE {ATTEMPT_COLUMN} IN ({', '.join(map(text, sorted(view.attempts)))})"
            if view.hidden:
                depth = len(self.partition_by) + len(TAGS) + 1
                source += f" AND substring_index(_metadata.file_path, '/', -{depth}) NOT IN ({', '.join(map(text, sorted(view.hidden)))})"
            rows = f"SELECT {', '.join(f'`{c}`' for c in self.schema.names)} FROM {source}"
        else:
            rows = f"SELECT {', '.join(f'CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`' for f in self.schema.fields)} WHERE false"
        stored = ", ".join(f"{text(k)} = {text(v)}" for k, v in properties.items())
        stored = f"TBLPROPERTIES ({stored}) " if stored else ""
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType != "VIEW":
            self.spark.sql(f"DROP TABLE {name}")  # from before names were views; its files stay
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT {text(comment)} {stored}AS {rows}")
        # Entries of earlier versions leave the catalog; files of external tables aren't touched by that.
        place = f" IN {space}" if space else ""
        for row in self.spark.sql(f"SHOW TABLES{place} LIKE '{own}_files_*'").collect():
            if f"`{row.tableName}`" != files.rpartition(".")[2]:
                self.spark.sql(f"DROP TABLE {space}{dot}`{row.tableName}`")
