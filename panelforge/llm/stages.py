"""Stored steps of the larger corpus jobs."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from ..session import materialize


# Rows and bytes that one batch handed to Python holds; a longer text is a batch of its own.
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20


def use_small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in batches bounded by rows and bytes, so that a task's memory doesn't follow their length."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def store(step: DataFrame, label: str) -> DataFrame:
    """Write ``step`` once to the shared working folder and read it back.

    Spark deletes the shuffle files of finished work only once the driver has
    collected the objects that stand for them.  A job of several large steps
    would fill the executors' disks before that, so it is asked for here.
    """
    table = materialize(step, label)
    gc.collect()
    step.sparkSession.sparkContext._jvm.System.gc()
    return table
