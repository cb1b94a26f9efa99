"""Find benchmark passages in training documents by winnowing.

Of every :data:`GRAM` consecutive words a hash is taken, and of every window of
neighbouring hashes only the least is kept as a fingerprint.  Two texts that
share ``span`` consecutive words keep at least one fingerprint in common within
them, so joining the fingerprints of documents with those of the benchmark
finds every such span.  Each joined pair is then extended word by word, and
only spans of full length count.

The benchmark's fingerprints also set bits in a bitmap of fixed size.  Document
fingerprints whose bit is unset are dropped before the join, so what is
shuffled follows the shared passages, not the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize
from .stages import use_small_batches
from .words import ALPHANUMERIC, gram_hashes, list_array, ranges, run_starts, split_words

SPAN = 10
GRAM = 8
# The bitmap has a fixed size of 2 MB, whatever the size of the benchmark.
BITMAP_BITS = 1 << 24
_BLOCK_BITS = 8 * 4096  # of one group of Spark's bitmap functions

_PRINT = "struct<gram: bigint, length: int, start: int, before: array<bigint>, after: array<bigint>>"


def _winnow(hashes: np.ndarray, starts: np.ndarray, rows: np.ndarray, window: int) -> np.ndarray:
    """Which grams are the least, leftmost on ties, of some ``window`` neighbours of one text.

    ``starts`` are the grams' word positions in ascending order and ``rows``
    their texts; a text with fewer grams than a window keeps all of them.
    """
    kept = np.zeros(len(hashes), bool)
    count = len(hashes) - window + 1
    if count > 0:
        whole = rows[:count] == rows[window - 1:]
        best, at = hashes[:count].copy(), np.arange(count)
        for step in range(1, window):
            less = hashes[step:step + count] < best
            best[less] = hashes[step:step + count][less]
            at[less] = np.flatnonzero(less) + step
        kept[at[whole]] = True
    few = np.bincount(rows, minlength=1) < window if len(rows) else np.zeros(1, bool)
    return kept | few[rows]


def _scanner(span: int, gram: int, short: list[int], bitmap: np.ndarray | None, whole_short: bool):
    """Arrow function from texts to their word count and fingerprints.

    ``short`` lists the lengths below ``span`` of whole benchmark items, whose
    runs are all fingerprints.  With ``whole_short`` a text below ``span``
    words gives one fingerprint of all its words instead.
    """
    margin = span - gram

    def scan(texts: pa.Array) -> pa.Array:
        counts, sizes, columns = [], [], []
        for words in split_words(texts, ALPHANUMERIC, lower=True):
            n_words = np.diff(words.offsets)
            rows = words.rows
            parts = []
            lengths = [gram, *(np.unique(n_words[(n_words > 0) & (n_words < span)]) if whole_short else short)]
            for number, length in enumerate(int(x) for x in lengths):
                at = run_starts(words.offsets, length)
                if whole_short:
                    at = at[n_words[rows[at]] >= span] if number == 0 else at[n_words[rows[at]] == length]
                codes = gram_hashes(words.hashes, length)[at] if len(at) else np.zeros(0, np.uint64)
                if number == 0:
                    keep = _winnow(codes, at, rows[at], margin + 1)
                    at, codes = at[keep], codes[keep]
                if bitmap is not None and len(at):
                    place = codes & np.uint64(BITMAP_BITS - 1)
                    keep = (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    at, codes = at[keep], codes[keep]
                parts.append((at, codes, np.full(len(at), length, np.int32)))
            at, codes, length = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(at, kind="stable")
            at, codes, length = at[order], codes[order], length[order]
            first, last = words.offsets[rows[at]], words.offsets[rows[at] + 1]
            n_before = np.minimum(at - first, margin)
            n_after = np.minimum(last - at - length, margin)
            signed = words.hashes.view(np.int64)
            # Neighbouring words, the nearest first.
            before = signed[np.repeat(at - 1, n_before) - ranges(np.zeros(len(at), np.int64), n_before)]
            after = signed[ranges(at + length, n_after)]
            counts.append(n_words)
            sizes.append(np.bincount(rows[at], minlength=len(n_words)))
            columns.append((codes.view(np.int64), length, (at - first).astype(np.int32), before, n_before, after, n_after))
        codes, length, start, before, n_before, after, n_after = (np.concatenate(x) for x in zip(*columns, strict=True))
        prints = pa.StructArray.from_arrays(
            [pa.array(codes), pa.array(length), pa.array(start), list_array(before, n_before), list_array(after, n_after)],
            ["gram", "length", "start", "before", "after"])
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(counts).astype(np.int64)), list_array(prints, np.concatenate(sizes))],
            ["n_words", "prints"])

    return F.arrow_udf(scan, f"struct<n_words: bigint, prints: array<{_PRINT}>>")


def _bitmap(prints: DataFrame) -> np.ndarray:
    """The bits of all fingerprints; at most 512 rows of 4 KB reach the driver."""
    place = F.col("gram").bitwiseAND(BITMAP_BITS - 1)
    blocks = prints.groupBy(F.floor(place / _BLOCK_BITS).cast("int").alias("block")).agg(
        F.bitmap_construct_agg(place % _BLOCK_BITS).alias("bits")).collect()
    bitmap = np.zeros(BITMAP_BITS // 8, np.uint8)
    for block, bits in blocks:
        bitmap[block * 4096:(block + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return bitmap


def find_leaks(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
               item_text: str = "text", span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Benchmark passages in each distinct document text.

    A passage is ``span`` consecutive words of a benchmark item, or all words of
    a shorter item; case and punctuation do not count.  Returns one row per
    distinct non-null text: ``text_key`` (its MD5 digest), ``n_words``,
    ``n_hit`` (words inside a passage), ``item_ids`` (sorted text array) and
    ``spans`` (word ranges ``start``, ``stop``, in order, which may overlap).

    Null and empty texts and items have no words and so no passages.  Repeated
    documents give one row; repeated items each appear in ``item_ids``, and an
    item whose id is null counts for ``n_hit`` only.
    """
    items = (benchmark.select(F.col(item_text).alias("text"), F.col(item_id).cast("string").alias("item"))
             .where(F.col("text").isNotNull()).groupBy("text").agg(F.collect_set("item").alias("items")))
    items = materialize(items.withColumn("found", _scanner(span, gram, [], None, True)("text"))
                        .select("items", F.explode("found.prints").alias("print")).select("items", "print.*"), "items")
    # Lengths of items shorter than a passage: fewer than ``span`` numbers.
    short = [x[0] for x in items.where(F.col("length") != gram).select("length").distinct().collect()]
    short += [gram] if items.where((F.col("length") == gram) & (F.size("before") + F.size("after") == 0)).take(1) else []
    scanned = materialize(
        documents.where(F.col(text).isNotNull())
        .select(F.md5(text).alias("text_key"), _scanner(span, gram, short, _bitmap(items), False)(text).alias("found"))
        .select("text_key", "found.*"), "scanned")

    # A short item matches as it is; any other needs the rest of a passage around the gram.
    theirs = items.select("gram", "length", "items", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    reach = lambda mine, other: F.coalesce(
        F.nullif(F.array_position(F.zip_with(mine, other, lambda a, b: ~a.eqNullSafe(b)), True), F.lit(0)) - 1,
        F.size(mine).cast("bigint")).cast("int")
    is_short = (F.size("item_before") + F.size("item_after") == 0)
    hits = (scanned.select("text_key", F.explode("prints").alias("print")).select("text_key", "print.*")
            .join(theirs, ["gram", "length"])
            .withColumn("left", F.when(is_short, 0).otherwise(reach("before", "item_before")))
            .withColumn("right", F.when(is_short, 0).otherwise(reach("after", "item_after")))
            .where(is_short | (F.col("left") + F.col("length") + F.col("right") >= span))
            .select("text_key", "items", F.struct(
                (F.col("start") - F.col("left")).alias("start"),
                (F.col("start") + F.col("length") + F.col("right")).alias("stop")).alias("span")))
    found = hits.groupBy("text_key").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
        F.array_sort(F.collect_set("span")).alias("spans"))
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("bigint").alias("hit"), F.lit(0).alias("stop")),
        lambda done, x: F.struct(
            (done["hit"] + F.greatest(F.lit(0), x["stop"] - F.greatest(x["start"], done["stop"]))).alias("hit"),
            F.greatest(x["stop"], done["stop"]).alias("stop")), lambda done: done["hit"])
    found = found.withColumn("n_hit", covered)
    texts = scanned.groupBy("text_key").agg(F.max("n_words").alias("n_words"))
    return texts.join(found, "text_key", "left").select(
        "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("spans", F.array().cast("array<struct<start: int, stop: int>>")).alias("spans"))


def remove_leaked(documents: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without any benchmark passage, with all their columns.

    Takes the options of :func:`find_leaks`.  Documents with a null or empty
    text stay.
    """
    leaks = find_leaks(documents, benchmark, text, **options).where("n_hit > 0").select("text_key")
    return (documents.select(F.struct("*").alias("document")).join(
        leaks, F.md5(F.col("document")[text]) == F.col("text_key"), "left_anti").select("document.*"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in each document of ``documents``.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items_sha256``
    (of the sorted ids of the items found, joined by commas) and ``contaminated``.
    """
    use_small_batches(spark)
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    leaks = find_leaks(documents, spark.read.parquet(f"{root}/benchmark.parquet"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("bigint"))
    return documents.select("doc_id", F.md5("text").alias("text_key")).join(leaks, "text_key", "left").select(
        "doc_id", F.coalesce("n_words", F.lit(0).cast("bigint")).alias("n_words"), n_hit.alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("bigint").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("item_ids", ","), F.lit("")), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))
