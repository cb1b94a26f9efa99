"""Top-k per group without funnelling a large group through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    tiebreak: str, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (a total order), ranked 1..k.

    Two rounds keep wide groups parallel: rows are first ranked within
    (group, hash bucket of ``tiebreak``) and only each bucket's top ``k``
    survive; the final ranking then sees at most ``buckets * k`` rows per
    group.  Because ``order`` is total, the result equals a direct ranking.
    """
    bucket = F.pmod(F.xxhash64(F.col(tiebreak)), F.lit(buckets))
    local = Window.partitionBy(*group, "__bucket").orderBy(*order)
    pre = (df.withColumn("__bucket", bucket)
           .withColumn("__r", F.row_number().over(local))
           .where(F.col("__r") <= k).drop("__r", "__bucket"))
    final = Window.partitionBy(*group).orderBy(*order)
    return (pre.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
