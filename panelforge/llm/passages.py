"""Remove long passages that occur more than once in a corpus, by recompression.

Every text is parsed into ever longer symbols: runs of one word are named first,
then, round by round, pairs of neighbouring symbols.  Which neighbours pair up is
decided by their names alone, and a name is a hash of what it stands for, so all
tasks name the corpus alike and equal passages get equal symbols inside.  With
each symbol goes the span of words that decided it.  Any window of words thus has
an anchor that follows from its own words: of the symbols decided within it, one
of the last round that has any, namely that of the least name.

1. Anchors that occur once can't lie in a repeated window.  Anchors that always
   occur with the same words around them settle all of their windows at once.
2. Only windows at the remaining anchors, near the ends of repeats, are compared
   one by one.

Counts are combined before each shuffle and stored before they are joined with
their passages again, so that Spark can spread a passage in a third of all texts
over many tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .stages import store, use_small_batches
from .words import NON_SPACE, gram_hashes, list_array, mix, ranges, run_starts, span_hashes, split_words

WINDOW = 35
ROUNDS = 6
# Longest symbol, as a share of the window.
_LONGEST = 0.4
# Columns that stand for a text: 128 bits of hashes.
_KEY = ["code", "more"]


def _key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("code"), F.xxhash64(F.lit(1), text).alias("more")]


def _levels(hashes: np.ndarray, offsets: np.ndarray, window: int) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Names of the symbols of each round, with the word spans that decided them."""
    count = len(hashes)
    cut = np.zeros(count, bool)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    low = np.arange(count)
    levels = [(hashes, low, low + 1)]
    if not count:
        return levels
    limit = max(2, int(window * _LONGEST))

    # Runs of one word. That a run ends is decided by the words next to it.
    first = np.flatnonzero(cut | np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    sizes = np.diff(np.append(first, count))
    name, cut = mix(hashes[first] + sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), cut[first]
    low, high = first - 1, first + sizes + 1
    low[sizes > limit] -= window  # too long to be decided within a window
    for number in range(ROUNDS):
        levels.append((name, low, high))
        right = (mix(name ^ np.uint64(number + 1)) >> np.uint64(63)).astype(bool)
        joins = ~right[:-1] & right[1:] & ~cut[1:] & (sizes[:-1] + sizes[1:] <= limit)
        a = np.flatnonzero(joins)
        # A symbol that stays alone is decided by the neighbour that it could have joined, too.
        far_low, far_high = low.copy(), high.copy()
        far_low[1:] = np.where(right[1:], np.where(cut[1:], low[1:] - window, low[:-1]), low[1:])
        far_high[:-1] = np.where(right[:-1], high[:-1], np.where(cut[1:], high[:-1] + window, high[1:]))
        far_low[0] -= window * right[0]
        far_high[-1] += window * (not right[-1])
        far_low[a], far_high[a] = low[a], high[a + 1]
        name, sizes = name.copy(), sizes.copy()
        name[a] = mix(name[a] * np.uint64(0xD6E8FEB86659FD93) + name[a + 1])
        sizes[a] += sizes[a + 1]
        kept = np.ones(len(name), bool)
        kept[a + 1] = False
        name, sizes, cut, low, high = name[kept], sizes[kept], cut[kept], far_low[kept], far_high[kept]
    levels.append((name, low, high))
    return levels


def find_anchors(hashes: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Cut the windows of each text into groups of neighbours with one anchor.

    Returns, of each group, the first window's position, the number of windows,
    the anchor's name and a hash of all words in the group's windows.
    """
    at = run_starts(offsets, window)
    anchor = np.full(len(at), -1)
    names, before = [], 0
    todo = np.arange(len(at))
    for name, low, high in reversed(_levels(hashes, offsets, window)):
        inside = high - low <= window
        name, low, high = name[inside], low[inside], high[inside]
        if len(name) and len(todo):
            # Symbols ``place`` to before ``stop`` are decided within the window.
            place, stop = np.searchsorted(low, at[todo]), np.searchsorted(high, at[todo] + window, "right")
            found = stop > place
            place, stop = place[found], stop[found]
            best, least = place.copy(), name[place]
            for step in range(1, int((stop - place).max(initial=0))):
                more = np.flatnonzero(place + step < stop)
                other = name[place[more] + step]
                less = other < least[more]
                best[more[less]] = place[more[less]] + step
                least[more[less]] = other[less]
            anchor[todo[found]] = before + best
            todo = todo[~found]
        names.append(name)
        before += len(name)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(at) != 1)])) if len(at) else at
    sizes = np.diff(np.append(first, len(at)))
    start = at[first]
    return start, sizes, np.concatenate(names)[anchor[first]], span_hashes(hashes, start, start + sizes + window - 1)


def _anchors(window: int):
    """Arrow function from texts to their anchors; groups follow each other without gaps."""
    def scan(texts: pa.Array) -> pa.Array:
        found = []
        for words in split_words(texts, NON_SPACE):
            start, sizes, names, around = find_anchors(words.hashes, words.offsets, window)
            text = np.searchsorted(words.offsets, start, "right") - 1
            found.append((names.view(np.int64), around.view(np.int64), (start - words.offsets[text]).astype(np.int32),
                          sizes.astype(np.int32), np.bincount(text, minlength=len(words.offsets) - 1)))
        *columns, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        return list_array(pa.StructArray.from_arrays(
            [pa.array(x) for x in columns], ["name", "around", "start", "size"]), counts)

    return F.arrow_udf(scan, "array<struct<name: bigint, around: bigint, start: int, size: int>>")


def _flat(lists: pa.Array, field: str) -> np.ndarray:
    return lists.flatten().field(field).to_numpy(zero_copy_only=False).astype(np.int64)


def _sizes(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _windows(window: int):
    """Arrow function from texts and groups of windows to two hashes of each window in the groups."""
    def scan(texts: pa.Array, groups: pa.Array) -> pa.Array:
        found = []
        for words in split_words(texts, NON_SPACE):
            own = groups.slice(words.first_row, len(words.offsets) - 1)
            counts, sizes = _sizes(own), _flat(own, "size")
            text = np.repeat(np.arange(len(counts)), counts)
            at = ranges(_flat(own, "start") + words.offsets[text], sizes)
            text = np.repeat(text, sizes)
            one, two = gram_hashes(words.hashes, window), gram_hashes(mix(words.hashes), window)
            found.append((one[at].view(np.int64), two[at].astype(np.int32), (at - words.offsets[text]).astype(np.int32),
                          np.bincount(text, minlength=len(counts))))
        *columns, counts = (np.concatenate(x) for x in zip(*found, strict=True))
        return list_array(pa.StructArray.from_arrays([pa.array(x) for x in columns], ["one", "two", "start"]), counts)

    return F.arrow_udf(scan, "array<struct<one: bigint, two: int, start: int>>")


def find_repeats(documents: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Windows of ``window`` words that occur more than once in the corpus.

    Words are what white space separates, unchanged.  Returns a row for each
    distinct text that has such windows: ``code`` and ``more`` (two XXH64
    hashes of the text) and ``repeats``, groups of windows given by the first
    one's ``start`` and their number ``size``.  Repeated rows count as occurrences of their own; null and
    short texts have no windows.
    """
    texts = documents.where(F.col(text).isNotNull()).select(*_key(F.col(text)), F.col(text).alias("text"))
    groups = texts.select(*_KEY, F.explode(_anchors(window)("text")).alias("group")).select(*_KEY, "group.*")
    shared = store(groups.groupBy("name").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
                   .where("n > 1").select("name", (F.col("a") == F.col("b")).alias("settled")), "shared")
    place = F.struct("start", "size")
    found = store(
        groups.drop("around").join(shared, "name").groupBy(*_KEY).agg(
            F.collect_set(F.when(F.col("settled"), place)).alias("settled"),
            F.collect_set(F.when(~F.col("settled"), place)).alias("open")), "anchors")

    windows = store(
        texts.join(found.where(F.size("open") > 0).select(*_KEY, "open"), _KEY)
        .select(*_KEY, F.explode(_windows(window)("text", "open")).alias("window")).select(*_KEY, "window.*"), "windows")
    repeated = store(windows.groupBy("one", "two").count().where("count > 1").drop("count"), "repeated")
    singly = windows.join(repeated, ["one", "two"], "left_semi").groupBy(*_KEY).agg(
        F.transform(F.collect_set("start"), lambda x: F.struct(x.alias("start"), F.lit(1).alias("size"))).alias("repeats"))
    return store(found.where(F.size("settled") > 0).select(*_KEY, F.col("settled").alias("repeats")).unionByName(singly)
                 .groupBy(*_KEY).agg(F.flatten(F.collect_list("repeats")).alias("repeats")), "repeats")


def _without(window: int):
    """Arrow function from texts and repeats to the remaining text and word counts."""
    def remove(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        found, parts = [], []
        for words in split_words(texts, NON_SPACE):
            own = repeats.slice(words.first_row, len(words.offsets) - 1)
            counts, n_words = _sizes(own), np.diff(words.offsets)
            start = _flat(own, "start") + np.repeat(words.offsets[:-1], counts)
            stop = start + _flat(own, "size") + window - 1
            size = len(words.hashes)
            gone = np.cumsum(np.bincount(start, minlength=size + 1) - np.bincount(stop, minlength=size + 1))[:size] > 0
            # A word goes with the space behind it; the first one also with the space before it.
            n_gone = np.bincount(words.rows[gone], minlength=len(counts))
            begins = words.starts.copy()
            some = n_words > 0
            begins[words.offsets[:-1][some]] = words.text_starts[:-1][some]
            ends = np.append(begins[1:], len(words.data))
            ends[words.offsets[1:][some] - 1] = words.text_starts[1:][some]
            keep = np.ones(len(words.data), bool)
            keep[ranges(begins[gone], (ends - begins)[gone])] = False
            kept = np.concatenate([[0], np.cumsum(keep)])[words.text_starts]
            parts.append(pa.Array.from_buffers(pa.large_string(), len(counts), [
                None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(words.data[keep]))]).cast(pa.string()))
            found.append((n_words, n_gone))
        n_words, n_gone = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.StructArray.from_arrays(
            [pa.concat_arrays(parts), pa.array(n_words.astype(np.int64)), pa.array(n_gone.astype(np.int64))],
            ["kept", "n_words", "n_removed"])

    return F.arrow_udf(remove, "struct<kept: string, n_words: bigint, n_removed: bigint>")


def remove_repeats(documents: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Take every word of a repeated window out of each document.

    Returns two columns: ``document``, a struct of all columns as they were, and
    ``result`` with ``kept`` (what is left of the text, unchanged where nothing
    was removed), ``n_words`` and ``n_removed``.  Every occurrence goes, the
    first one too.  A null text counts as empty; no row is dropped.
    """
    repeats = find_repeats(documents, text, window)
    rows = documents.select(F.struct("*").alias("document"), *_key(F.col(text)))
    return rows.join(repeats, _KEY, "left").select(
        "document", _without(window)(F.col("document")[text], "repeats").alias("result"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document of ``documents`` that lie in repeated passages of 35 words or more.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``, the
    SHA-256 digest of the words left, joined by one space.
    """
    use_small_batches(spark)
    done = remove_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("result.kept", r"[ \t\n\x0B\f\r]+", " "))
    return done.select("document.doc_id", "result.n_words", "result.n_removed", F.sha2(words, 256).alias("kept_sha256"))
