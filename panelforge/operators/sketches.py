"""Mergeable sketches and MinHash signatures built from Spark aggregates.

Distinct counts use Spark's HyperLogLog sketch aggregates
(``hll_sketch_agg`` / ``hll_union_agg``, Apache DataSketches), whose binary
sketches can be stored and merged later.  MinHash signatures are ``min``
aggregates of seeded 64-bit hashes, one per signature slot, so they are
computed in one partially aggregated pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# log2 of the sketch's bucket count: 2^14 buckets, about 0.8% standard error.
HLL_LG_K = 14


def hll_sketch(col: str, lg_k: int = HLL_LG_K) -> Column:
    """A mergeable distinct-count sketch of ``col`` (NULLs ignored)."""
    return F.hll_sketch_agg(F.col(col), lg_k)


def hll_estimate(sketch: Column) -> Column:
    """The rounded distinct-count estimate of a sketch."""
    return F.round(F.hll_sketch_estimate(sketch)).cast("bigint")


def merge_sketches(sketch_col: str) -> Column:
    """Union of stored sketches (all built with the same ``lg_k``)."""
    return F.hll_union_agg(F.col(sketch_col), False)


def minhash_signature(item: str, slots: int, seed: int = 7) -> list[Column]:
    """``slots`` MinHash aggregates of ``item``: min of a seeded hash per slot."""
    return [F.min(F.xxhash64(F.lit(seed * 1_000_003 + i), F.col(item))).alias(f"h{i}")
            for i in range(slots)]


def lsh_band_keys(slots: int, rows_per_band: int) -> Column:
    """Array of (band, hash of the band's slots) structs for banded LSH."""
    bands = []
    for b in range(slots // rows_per_band):
        cols = [F.col(f"h{b * rows_per_band + r}") for r in range(rows_per_band)]
        bands.append(F.struct(F.lit(b).alias("band"), F.xxhash64(*cols).alias("bucket")))
    return F.array(*bands)
