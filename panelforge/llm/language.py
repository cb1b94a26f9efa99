"""Tell the language of texts with a convolutional network on their bytes.

The network is trained in numpy on a bounded sample of labelled texts.  Whole
texts are then cut into windows of fixed length, and the probabilities of all
windows averaged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .convnet import ConvNet, cut_windows
from .stages import store, use_small_batches
from .words import list_array, text_slices

WINDOW = 240  # bytes
WIDTHS = (2, 4, 6)
FILTERS = 16
EPOCHS = 6
# Labelled texts per language to train on, and windows of all of these together.
SAMPLE = 1500
SAMPLE_WINDOWS = 6000
UNKNOWN = "und"

# Bytes in lower case; 0 is padding.
_SYMBOLS = np.arange(1, 257)
_SYMBOLS[0x41:0x5B] += 32


def softmax(values: np.ndarray) -> np.ndarray:
    odds = np.exp(values - values.max(1, keepdims=True))
    return odds / odds.sum(1, keepdims=True)


def sample_per_label(rows: DataFrame, label: str, size: int) -> DataFrame:
    """At most ``size`` distinct texts of each non-null label, picked by a hash of the text.

    Labels are few by nature.  Only hashes are sorted and shuffled; the texts of
    the bounded sample are then looked up.
    """
    coded = rows.where(F.col(label).isNotNull()).withColumn("code", F.xxhash64("text"))
    codes = store(coded.select(label, "code").distinct(), "codes")
    picked = codes.limit(0)
    for (value,) in codes.select(label).distinct().orderBy(label).collect():
        picked = picked.unionByName(codes.where(F.col(label) == value).orderBy("code").limit(size))
    found = coded.join(store(picked, "sample"), [label, "code"]).dropDuplicates([label, "code"])
    return found.orderBy(label, "code").select(*rows.columns)


def _cut(texts: pa.Array) -> pa.Array:
    """All windows of each text."""
    found, counts = [], []
    for _, data, offsets in text_slices(texts):
        windows, first = cut_windows(data, offsets, WINDOW)
        found += [x.tobytes() for x in windows]
        counts.append(np.diff(np.append(first, len(windows))))
    return list_array(pa.array(found, pa.binary()), np.concatenate(counts))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE,
          windows: int = SAMPLE_WINDOWS) -> tuple[ConvNet | None, list[str]]:
    """Learn the languages in column ``lang``; returns the network and its languages.

    Uses at most ``sample`` texts of each language, and of all windows of these
    at most ``windows``, picked by their hashes wherever in a text they lie.  Rows
    with a null text or language are left out.  Without any others there are no
    languages and no network.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null")
    rows = sample_per_label(rows, "lang", sample).select("lang", F.explode(F.arrow_udf(_cut, "array<binary>")("text")).alias("text"))
    rows = sample_per_label(store(rows, "windows"), "lang", windows).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return None, []
    target = np.searchsorted(languages, rows["lang"].to_pylist())
    own = np.frombuffer(b"".join(rows["text"].to_pylist()), np.uint8).reshape(-1, WINDOW)
    own = np.where(own > 0, _SYMBOLS[own], 0)
    net = ConvNet(256, 8, WIDTHS, FILTERS, len(languages), WINDOW)
    net.fit(own, np.arange(len(own)), lambda chosen, out: softmax(out) - np.eye(len(languages))[target[chosen]], EPOCHS)
    return net, languages


def predictor(net: ConvNet | None, languages: list[str]):
    """Column function from texts to ``lang`` and ``score``, its mean probability.

    Every byte of a text counts.  A text that is null or has no letter gives
    language ``und`` with score 0; so does every text if no language was learnt.
    """
    def predict(texts: pa.Array) -> pa.Array:
        chances = []
        for _, data, offsets in text_slices(texts):
            windows, first = cut_windows(_SYMBOLS[data], offsets, WINDOW)
            each = softmax(net.pool(windows)[0] @ net.weights + net.bias)
            # A last window that is part padding counts by its share.
            share = (windows > 0).mean(1, keepdims=True) + 1e-9
            chances.append(np.add.reduceat(each * share, first, axis=0) / np.add.reduceat(share, first, axis=0)
                           if len(first) else np.zeros((0, len(languages))))
        chances = np.concatenate(chances)
        return pa.StructArray.from_arrays(
            [pa.array(languages).take(pa.array(chances.argmax(1))), pa.array(np.minimum(chances.max(1), 1).astype(np.float64))],
            ["lang", "score"])

    function = F.arrow_udf(predict, "struct<lang: string, score: double>")

    def column(text: Column) -> Column:
        nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        return nothing if net is None else F.when(text.rlike(r"\p{L}"), function(text)).otherwise(nothing)

    return column


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document of ``documents``, learnt from two thirds of them.

    Returns ``doc_id``, ``held_out`` (not learnt from), ``lang_pred`` and
    ``score``.  Documents without an id are neither learnt from nor held out.
    """
    use_small_batches(spark)
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    predict = predictor(*train(documents.where(fold != 1)))
    return documents.select(
        "doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"), predict(F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
