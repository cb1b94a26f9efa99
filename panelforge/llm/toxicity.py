"""Score texts for toxicity with a convolutional network on their words.

Words are hashed to vectors, which start as how much more often a word occurs in
toxic texts, and in those of each language, than chance would have it.  The
network trains them further, in numpy, on a bounded sample of labelled texts, and
learns next to toxicity to tell the language.  All labelled texts it wasn't
trained on then give a threshold for each language, and scores are shifted so
that every language's threshold becomes 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .convnet import BATCH, ConvNet, cut_windows
from .language import sample_per_label, softmax
from .stages import store, use_small_batches
from .words import ALPHANUMERIC, list_array, split_words

WINDOW = 120  # words
WIDTHS = (1, 2, 3)
FILTERS = 8
EPOCHS = 8
# Few texts are gone through more often, up to this many batches.
LEAST_BATCHES = 1000
BUCKETS = 1 << 17
# Labelled texts of either kind to train on.
SAMPLE = 4000
# Of these, every so many is kept for the thresholds, so that there are some if all labelled texts are in the sample.
CALIBRATE = 4
FALSE_ALARM = 3
# With so many texts of either kind, a threshold lies halfway between what they say and what is known without them.
HALFWAY = 20
# Logits are counted in steps of one part in so many, up to a limit on either side.
STEPS = 50
FARTHEST = 100


def _symbols(texts: pa.Array):
    for words in split_words(texts, ALPHANUMERIC, lower=True):
        yield (words.hashes % np.uint64(BUCKETS)).astype(np.int32) + 1, words.offsets


def _numbers(texts: pa.Array) -> pa.Array:
    """The hashed words of each text."""
    symbols, counts = zip(*((x, np.diff(offsets)) for x, offsets in _symbols(texts)), strict=True)
    return list_array(np.concatenate(symbols), np.concatenate(counts))


def best_threshold(logits: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> float:
    """The cut between toxic and other texts with the least errors, in shares of either kind.

    A clean text taken for toxic weighs :data:`FALSE_ALARM` times a missed one.
    Of equally good cuts, the middle of the widest gap.  ``counts`` says how many
    texts each entry stands for.
    """
    logits, place = np.unique(logits, return_inverse=True)
    bad, good = (np.bincount(place, counts * kind, len(logits)) for kind in (toxic, ~toxic))
    missed = np.concatenate([[0], np.cumsum(bad)]) / max(1, bad.sum())
    false = np.concatenate([[0], np.cumsum(good)]) / max(1, good.sum())
    errors = missed + FALSE_ALARM * (1 - false)
    edges = np.concatenate([[logits[0] - 1], logits, [logits[-1] + 1]])
    best = np.flatnonzero(errors <= errors.min() + 1e-12)
    cut = best[np.argmax(edges[best + 1] - edges[best])]
    return float(edges[cut] + edges[cut + 1]) / 2


def word_odds(windows: np.ndarray, first: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Log odds of each word to occur in texts of each kind, drawn towards 0 where it is rare.

    ``kinds`` says for each text which kinds it is of.
    """
    text = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(windows))))
    text, word = np.divmod(np.unique(text[:, None] * (BUCKETS + 1) + windows), BUCKETS + 1)
    texts = np.bincount(word, minlength=BUCKETS + 1)
    odds = np.zeros((BUCKETS + 1, kinds.shape[1]), np.float32)
    for number, kind in enumerate(kinds.T):
        with_word = np.bincount(word[kind[text]], minlength=BUCKETS + 1)
        share = kind.mean()
        odds[:, number] = (np.log((with_word + 1) / (texts * share + 1))
                           - np.log((texts - with_word + 1) / (texts * (1 - share) + 1)))
    odds[0] = 0
    return odds


@dataclass
class ToxicityModel:
    """A trained network, the logit threshold of each language it tells apart, and hashes of the texts it learnt from."""

    net: ConvNet
    thresholds: np.ndarray
    learnt: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def set_thresholds(self, logits: np.ndarray, heard: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> None:
        """Draw thresholds from texts with known toxicity.

        That of all texts is drawn towards the network's own, which is 0, and that of
        each language towards that of all texts; the more texts there are, the less.
        """
        def drawn(own: np.ndarray, known: float) -> float:
            texts = min(counts[own & toxic].sum(), counts[own & ~toxic].sum())
            found = best_threshold(logits[own], toxic[own], counts[own]) if texts else known
            return known + (found - known) * texts / (texts + HALFWAY)

        common = drawn(np.ones(len(logits), bool), 0.0)
        self.thresholds[:] = [drawn(heard == number, common) for number in range(len(self.thresholds))]

    def logits(self, windows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Toxicity logit and language number of each text."""
        out = self.net.outputs(windows, first)
        return out[:, 0], out[:, 1:].argmax(1)

    def scores(self, windows: np.ndarray, first: np.ndarray) -> np.ndarray:
        logits, lang = self.logits(windows, first)
        return 1 / (1 + np.exp(np.clip(self.thresholds[lang] - logits.astype(np.float64), -700, 700)))


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic", lang: str = "lang", sample: int = SAMPLE) -> ToxicityModel:
    """Learn from texts with ``toxic`` 0 or 1; ``lang`` is a second thing to learn, never an input.

    Uses at most ``sample`` texts of either kind, and draws first thresholds from
    a part of them; :func:`calibrate` draws them from all texts.  Rows with a null
    text or label are left out; a null language is one of its own.  With nothing to
    learn from, the model gives every text one score below 0.5.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(toxic).cast("int").alias("toxic"), F.col(lang).alias("lang"))
    rows = sample_per_label(rows.where("text is not null and toxic in (0, 1)"), "toxic", sample)
    rows = rows.select("toxic", "lang", F.xxhash64("text").alias("order"), F.arrow_udf(_numbers, "array<int>")("text").alias("words")).toArrow()
    rows = rows.sort_by([("order", "ascending")]).combine_chunks()
    if not rows.num_rows:
        net = ConvNet(BUCKETS, 2, WIDTHS, FILTERS, 2, WINDOW)
        net.weights[:], net.bias[:] = 0, 0
        return ToxicityModel(net, np.ones(1))
    target = rows["toxic"].to_numpy() == 1
    names, spoken = np.unique([x or "" for x in rows["lang"].to_pylist()], return_inverse=True)
    words = rows["words"].combine_chunks()
    counts = words.value_lengths().to_numpy()
    windows, first = cut_windows(words.flatten().to_numpy(), np.concatenate([[0], np.cumsum(counts)]), WINDOW)
    stop = np.append(first[1:], len(windows))

    def part(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = (stop - first)[chosen]
        return windows[np.concatenate([np.arange(first[i], stop[i]) for i in chosen])], np.cumsum(sizes) - sizes

    held = np.arange(len(target)) % CALIBRATE == CALIBRATE - 1
    learnt = np.flatnonzero(~held)
    truth, speech = target[learnt], np.eye(len(names))[spoken[learnt]]
    def slope(chosen: np.ndarray, out: np.ndarray) -> np.ndarray:
        wrong = 1 / (1 + np.exp(-np.clip(out[:, :1], -50, 50))) - truth[chosen, None]
        return np.concatenate([wrong, 0.3 * (softmax(out[:, 1:]) - speech[chosen])], axis=1)

    seen, begins = part(learnt)
    net = ConvNet(BUCKETS, 1 + len(names), WIDTHS, FILTERS, 1 + len(names), WINDOW)
    net.vectors[:] = word_odds(seen, begins, np.column_stack([truth, speech]) > 0) / 4
    net.fit(seen, begins, slope, max(EPOCHS, LEAST_BATCHES * BATCH // len(learnt)), BATCH, caution=1e-2)
    model = ToxicityModel(net, np.zeros(len(names)), rows["order"].to_numpy()[learnt])
    kept = np.flatnonzero(held)
    if len(kept):
        model.set_thresholds(*model.logits(*part(kept)), target[kept], np.ones(len(kept), np.int64))
    return model


def find_logits(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``doc_id``, ``code`` (hash of the text, null if that is), ``logit`` and ``heard`` (language number) of each document."""
    def read(texts: pa.Array) -> pa.Array:
        logits, heard = [np.zeros(0)], [np.zeros(0, np.int32)]
        for symbols, offsets in _symbols(texts):
            if len(offsets) > 1:
                logit, lang = model.logits(*cut_windows(symbols, offsets, WINDOW))
                logits.append(logit.astype(np.float64))
                heard.append(lang.astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(np.concatenate(x)) for x in (logits, heard)], ["logit", "heard"])

    found = F.arrow_udf(read, "struct<logit: double, heard: int>")(F.col(text))
    return documents.select("doc_id", F.when(F.col(text).isNotNull(), F.xxhash64(text)).alias("code"), found.alias("found")).select(
        "doc_id", "code", "found.*")


def calibrate(model: ToxicityModel, found: DataFrame, labels: DataFrame) -> None:
    """Draw the model's thresholds from all labelled texts that it didn't learn from.

    Takes the result of :func:`find_logits`.  Of equal texts, one counts.  Only
    counts of texts by logit reach the driver.  Without toxic or without clean
    texts, the thresholds stay.
    """
    learnt = found.sparkSession.createDataFrame(pa.table({"code": model.learnt}))
    step = F.round(F.greatest(F.least("logit", F.lit(FARTHEST)), F.lit(-FARTHEST)) * STEPS).cast("int")
    counts = (found.where("code is not null").join(_one_label(labels).where("toxic in (0, 1)"), "doc_id").join(learnt, "code", "left_anti")
              .groupBy("code", "toxic").agg(F.min("logit").alias("logit"), F.min("heard").alias("heard"))
              .groupBy("heard", "toxic", step.alias("step")).count().toArrow())
    step, heard, toxic, count = (counts[x].to_numpy() for x in ("step", "heard", "toxic", "count"))
    if len(np.unique(toxic)) == 2:
        model.set_thresholds(step / STEPS, heard, toxic == 1, count)


def scorer(model: ToxicityModel):
    """Column function from texts to a score from 0 to 1; 0.5 and more means toxic.

    Whole texts are scored.  Null and empty texts have no words and get the
    score of a text in which nothing is found.
    """
    def score(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for symbols, offsets in _symbols(texts):
            if len(offsets) > 1:
                found.append(model.scores(*cut_windows(symbols, offsets, WINDOW)))
        return pa.array(np.concatenate(found))

    return F.arrow_udf(score, "double")


def remove_toxic(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents with a score below 0.5, with all columns."""
    return documents.where(scorer(model)(F.col(text)) < 0.5)


def _one_label(labels: DataFrame) -> DataFrame:
    """One label for each document that has any; toxic if one of them says so."""
    return labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def with_labels(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Text, language and ``toxic`` of at most ``sample`` labelled documents of either kind, to train on.

    Documents and labels are matched by ids and hashes alone, so that no text is
    shuffled but those of the sample.  Of equal texts, one counts.
    """
    labels = _one_label(labels)
    coded = documents.where("text is not null").select("doc_id", "text", "lang", F.xxhash64("text").alias("code"))
    known = store(coded.select("doc_id", "code").join(labels, "doc_id").groupBy("toxic", "code").agg(
        F.min("doc_id").alias("doc_id")), "labelled")
    picked = store(known.where("toxic = 0").orderBy("code").limit(sample).unionByName(
        known.where("toxic = 1").orderBy("code").limit(sample)), "sample")
    return store(coded.join(picked, ["doc_id", "code"]).dropDuplicates(["doc_id", "code"]).drop("code"), "texts")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document of ``documents``, learnt from four fifths of ``labels``.

    Returns ``doc_id``, ``held_out`` (not learnt from), ``score`` and
    ``predicted``.  Documents without an id are neither learnt from nor held out.
    """
    use_small_batches(spark)
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold != 0)
    model = train(with_labels(documents, labels))
    found = store(find_logits(documents, model), "logits")
    calibrate(model, found, labels)
    threshold = F.get(F.array(*map(F.lit, model.thresholds.tolist())), F.col("heard"))
    return found.select(
        "doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), (1 / (1 + F.exp(threshold - F.col("logit")))).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
