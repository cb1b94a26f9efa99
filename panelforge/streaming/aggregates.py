"""Running aggregates maintained from a stream of fact files.

The stream is aggregated by Spark's stateful streaming aggregation (state in
the checkpoint, no watermark, so late rows still count) in ``update`` mode.
Each micro-batch's updated rows, which carry the new running totals of the
keys they touch, are appended by ``foreachBatch`` to an update log
partitioned by batch id.  A replayed batch recomputes the same totals from
the checkpointed state, so appending them again changes no key's latest
value and restarts never double count.  The current result is the latest
row of every key in the log.

Exact distinct counts are kept as running counts per (group, member) pair;
a group's distinct count is then the number of its non-NULL members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelforge.session import SESSION_SETTINGS

BATCH = "update_batch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def run_update_log(stream: DataFrame, keys: Sequence[str | Column], log_path: str,
                   checkpoint: str) -> None:
    """Run ``count(*)`` by ``keys`` over ``stream`` until the available input is
    processed, appending each batch's updated counts to the log at ``log_path``."""
    agg = stream.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch appends the same running totals again; the latest
        # value per key is unchanged, so no earlier output is ever removed.
        batch.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("append") \
            .partitionBy(BATCH).parquet(log_path)

    # Spark's default keeps the counts of all keys in executor memory, which many keys exceed.
    # A query takes its settings when it starts, so the session gets its own back at once.
    conf = stream.sparkSession.conf
    unset = conf.get(STATE_STORE, None) is None
    if unset:
        conf.set(STATE_STORE, SESSION_SETTINGS[STATE_STORE])
    try:
        query = (agg.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    finally:
        if unset:
            conf.unset(STATE_STORE)
    query.awaitTermination()


def latest_counts(spark: SparkSession, log_path: str, keys: Sequence[str]) -> DataFrame:
    """The newest running count of every key in an update log."""
    log = spark.read.parquet(log_path)
    return log.groupBy(*keys).agg(F.max_by("n", BATCH).alias("n"))


def fact_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet fact files under ``source`` as a stream, oldest files first."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source)


def visit_counts_by_day(spark: SparkSession, source: str, schema: StructType, state: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits and distinct machines per day, maintained from a stream of visit files."""
    stream = fact_stream(spark, source, schema, max_files_per_trigger)
    run_update_log(stream, ["time_id", "machine_id"], f"{state}/log", f"{state}/checkpoint")
    pairs = latest_counts(spark, f"{state}/log", ["time_id", "machine_id"])
    return pairs.groupBy("time_id").agg(F.sum("n").alias("visits"), F.count("machine_id").alias("machines"))


def daily_unique_devices(spark: SparkSession, source: str, schema: StructType, state: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct devices and visits per day and platform, from a stream of mobile visits."""
    stream = fact_stream(spark, source, schema, max_files_per_trigger)
    keys = ["time_id", "platform", "machine_id"]
    run_update_log(stream, keys, f"{state}/log", f"{state}/checkpoint")
    pairs = latest_counts(spark, f"{state}/log", keys)
    return pairs.groupBy("time_id", "platform").agg(F.count("machine_id").alias("devices"),
                                                    F.sum("n").alias("visits"))


def hourly_pattern_counts(spark: SparkSession, source: str, schema: StructType, state: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Visits per event-time hour (tumbling, hour-aligned) and URL pattern."""
    stream = fact_stream(spark, source, schema, max_files_per_trigger)
    events = (stream.where(F.col("ss2k").isNotNull())
              .withColumn("event_time", F.timestamp_seconds(F.col("ss2k") + F.lit(946684800))))
    keys = [F.window("event_time", "1 hour").start.alias("window_start"), F.col("pattern_id")]
    run_update_log(events, keys, f"{state}/log", f"{state}/checkpoint")
    counts = latest_counts(spark, f"{state}/log", ["window_start", "pattern_id"])
    return counts.select("window_start", "pattern_id", F.col("n").alias("visits"))
