"""Loading a feed under declared quality rules.

A rule is a condition that each record should meet, and what happens to one that
doesn't: it is loaded with a warning, set aside with the reasons, or the whole run
ends with nothing loaded.  Files are parsed once, into a stored table; the counts
read only its flags.  Nothing comes into view before all rules have been counted,
so a run that stops leaves the bronze table as it was.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from ..session import materialize
from ..sinks.live import ATTEMPT_COLUMN, BATCH_COLUMN, TAGS, LiveTable, new_attempt
from ..sources.feeds import FeedSpec
from ..sources.manifest import feed_files
from ..sources.scan import CORRUPT, MALFORMED, RAW, RunInfo, conform_feed, csv_source, parse_lines, text_source
from .ingest import bronze_table

WARN, DIVERT, STOP = "warn", "divert", "stop"
WELL_FORMED = "well_formed"
BROKEN = "__broken"
REJECTS_SCHEMA = StructType([
    StructField("file_path", StringType()), StructField("record", StringType()), StructField("rules", ArrayType(StringType())),
    *(StructField(name, StringType()) for name in TAGS)])


@dataclass(frozen=True)
class Rule:
    """A SQL ``condition`` on a feed's columns; a record breaks the rule unless it is true (NULL isn't)."""

    name: str
    condition: str
    action: str = WARN

    def __post_init__(self) -> None:
        if self.action not in (WARN, DIVERT, STOP):
            raise ValueError(f"rule {self.name} has the unknown action {self.action}")


@dataclass(frozen=True)
class RuleCount:
    """How many records of a run were checked against a rule, and how many broke it."""

    rule: str
    action: str
    checked: int
    broken: int


def traffic_rules(unknown_machine: str = DIVERT) -> list[Rule]:
    """Rules for URL visits: the machine is known, and the visit's time lies in its day (both count from 2000-01-01 UTC)."""
    return [Rule("machine_known", "machine_id IS NOT NULL", unknown_machine),
            Rule("day_matches", "floor(ss2k / 86400D) = time_id", WARN)]


def check_records(spark: SparkSession, spec: FeedSpec, files: Sequence[str], rules: Sequence[Rule]) -> DataFrame:
    """The records of ``files`` with the names of the rules they break in ``__broken`` and their text in ``__raw``.

    A malformed record is checked for being well formed only.
    """
    paths = [unquote(f) for f in files]
    if spec.line_records:
        rows = parse_lines(text_source(spark.read, spec, paths), spec.struct, spec.null_token)
    else:
        rows = csv_source(spark.read, spec, paths)
        text = F.to_json(F.struct(*spec.struct.names))
        broken = F.col(CORRUPT) if spec.quarantine else F.lit(None).cast("string")
        rows = rows.withColumns({MALFORMED: broken.isNotNull(), RAW: F.coalesce(broken, text)})
    failed = [F.when(F.expr(rule.condition), None).otherwise(F.lit(rule.name)) for rule in rules]
    failed = F.array_compact(F.array(*failed)) if failed else F.array().cast("array<string>")
    return rows.withColumn(BROKEN, F.when(F.col(MALFORMED), F.array(F.lit(WELL_FORMED))).otherwise(failed))


def load_checked(spark: SparkSession, spec: FeedSpec, source: str, target: str, rejects: str, rules: Sequence[Rule],
                 malformed: str = DIVERT, run: RunInfo | None = None) -> list[RuleCount]:
    """Load the files under ``source`` that the bronze table at ``target`` doesn't have yet, if no rule stops it.

    ``malformed`` (``divert`` or ``stop``) is the action of the rule ``well_formed``,
    which every feed has.  Diverted records go to ``rejects`` with every diverting
    rule that they break (see :func:`read_rejects`).  Returns the counts of all
    records of the run for each rule, also if it was stopped; a stopped run's files
    are taken up by the next one.  Only one load of a table may run at a time.
    """
    if malformed == WARN:
        raise ValueError("malformed records can't be loaded")
    names = [WELL_FORMED, *(rule.name for rule in rules)]
    if len(set(names)) < len(names):
        raise ValueError(f"rules need names of their own: {names}")
    actions = dict(zip(names, [malformed, *(rule.action for rule in rules)], strict=True))
    table = bronze_table(spark, spec, target)
    files = sorted(feed_files(spark, source, spec.glob) - {r[0] for r in table.commits().select(F.explode("sources")).distinct().collect()})
    if not files:
        return [RuleCount(name, action, 0, 0) for name, action in actions.items()]

    diverting = F.array(*(F.lit(name) for name, action in actions.items() if action == DIVERT)).cast("array<string>")
    reasons = F.array_intersect(BROKEN, diverting)
    records = check_records(spark, spec, files, rules)
    kept: Column = F.when(F.size(reasons) > 0, F.col(RAW))
    records = materialize(records.withColumn(RAW, kept), "checked")
    total, *broken = records.agg(F.count("*"), *(F.count_if(F.array_contains(BROKEN, name)) for name in names)).first()
    counts = [RuleCount(name, actions[name], total if name == WELL_FORMED else total - broken[0], n)
              for name, n in zip(names, broken, strict=True)]
    if any(count.action == STOP and count.broken for count in counts):
        return counts

    batch, attempt = f"checked-{uuid.uuid4().hex}", new_attempt()
    table.write(conform_feed(records.where(F.size(reasons) == 0), spec, run or RunInfo()), batch, attempt)
    aside = records.where(F.size(reasons) > 0).select(F.col("_metadata.file_path").alias("file_path"), F.col(RAW).alias("record"), reasons.alias("rules"))
    (aside.withColumns({BATCH_COLUMN: F.lit(batch), ATTEMPT_COLUMN: F.lit(attempt)})
     .write.mode("append").partitionBy(*TAGS).parquet(rejects))
    table.commit(batch, attempt, sources=files)
    return counts


def read_rejects(spark: SparkSession, rejects: str, target: str) -> DataFrame:
    """Diverted records of the finished loads into ``target``: ``file_path``, ``record`` and the ``rules`` they break."""
    attempts = LiveTable(spark, target, StructType()).view().committed
    return spark.read.schema(REJECTS_SCHEMA).parquet(rejects).where(F.col(ATTEMPT_COLUMN).isin(*sorted(attempts))).drop(*TAGS)
