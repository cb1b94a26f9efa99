import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm import language, toxicity
from panelforge.llm.convnet import ConvNet, cut_windows

# Syllables and insults of two languages, made up for the test.
SOUNDS = {"aa": ["ka", "lo", "mi", "ten"], "bb": ["schu", "ber", "zög", "pfen"]}
INSULTS = {"aa": ["vilko", "drat"], "bb": ["grumpf", "özzel"]}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    out = []
    for i in range(1200):
        lang, toxic = rng.choice(["aa", "bb"]), int(rng.random() < 0.3)
        words = ["".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(20, 400))]
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS[lang]).upper())
        out.append((i, " ".join(words), lang, toxic))
    return out + [(2000, None, "aa", 0), (2001, "", None, None), (2002, "123 ...", "bb", 1), (None, "ka lo mi", "aa", 0), (3, "ka", None, None)]


@pytest.fixture(scope="module")
def root(spark, rows, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("texts"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    frame.drop("toxic").write.parquet(f"{root}/documents.parquet")
    frame.select("doc_id", "toxic").write.parquet(f"{root}/labels.parquet")
    return root


def test_languages_held_out(spark, rows, root):
    found = language.document_languages(spark, root)
    right = found.join(spark.read.parquet(f"{root}/documents.parquet"), "doc_id").where("held_out and doc_id < 2000 and lang is not null")
    assert right.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    assert found.count() == len(rows)
    assert {r.lang_pred for r in found.where("doc_id between 2000 and 2002").collect()} == {"und"}


def test_toxicity_held_out(spark, rows, root):
    found = toxicity.document_toxicity(spark, root)
    assert found.count() == len(rows) and found.where("score is null or score not between 0 and 1").count() == 0
    known = found.join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("held_out and doc_id < 2000 and toxic is not null")
    shares = {r.toxic: r.share for r in known.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert shares[0] < 0.05 and shares[1] > 0.9


def test_thresholds_come_from_all_labelled_texts(spark, root):
    documents, labels = (spark.read.parquet(f"{root}/{x}.parquet") for x in ("documents", "labels"))
    model = toxicity.train(toxicity.with_labels(documents, labels, sample=60))
    first = model.thresholds.copy()
    toxicity.calibrate(model, toxicity.find_logits(documents, model), labels)
    assert (model.thresholds != first).all() and len(set(model.thresholds)) > 1


def test_thresholds_follow_the_texts_the_more_there_are():
    model = toxicity.ToxicityModel(None, np.zeros(3))
    logits, toxic = np.array([0.0, 4.0, 6.0, 8.0]), np.array([False, True, False, True])
    found = []
    for count in (0, 1, 20, 10**6):  # language 0 parts at 2, language 1 at 7, language 2 has no texts
        model.set_thresholds(logits, np.array([0, 0, 1, 1]), toxic, np.array([count, count, 10**6, 10**6]))
        found.append(model.thresholds.copy())
    gaps = [abs(x[0] - 2) for x in found]
    assert gaps == sorted(gaps, reverse=True) and gaps[0] > 1 and gaps[-1] < 0.01
    assert all(abs(x[1] - 7) < 0.01 for x in found)
    assert found[0][0] == found[0][2]


def test_network_equals_plain_loops():
    """Outputs and one training step, against loops over positions and against differences of the loss."""
    rng = np.random.default_rng(4)
    net = ConvNet(9, 3, (1, 2, 3), 2, 2, 6)
    net.vectors[1:] = rng.normal(size=(9, 3))
    windows, first = cut_windows(rng.integers(1, 10, 20), np.array([0, 9, 9, 20]), 6)

    def by_loops(text):
        best = []
        for width, kernel in zip(net.widths, net.kernels, strict=True):
            for column in range(2):
                best.append(max([0.0] + [float(np.concatenate([net.vectors[s] for s in window[i:i + width]]) @ kernel[:, column])
                                         for window in text for i in range(6 - width + 1)]))
        return np.array(best) @ net.weights + net.bias

    texts = np.split(windows, first[1:])
    assert np.allclose(net.outputs(windows, first), [by_loops(x) for x in texts], atol=1e-4)
    wanted = rng.normal(size=(3, 2))
    loss = lambda: ((np.array([by_loops(x) for x in texts]) - wanted) ** 2).sum() / 2 / 3
    slopes = []
    for table in (net.kernels[1], net.weights, net.vectors):
        for at in ((1, 0), (2, 1)):
            old = table[at]
            table[at] = old + 1e-2
            up = loss()
            table[at] = old - 1e-2
            slopes.append((table, at, (up - loss()) / 2e-2))
            table[at] = old
    before = [table[at] for table, at, _ in slopes]
    # The first step of Adagrad goes against the slope's sign, nearly by the rate.
    net.fit(windows, first, lambda chosen, out: out - wanted[chosen], epochs=1, batch=3, rate=1e-3)
    for (table, at, slope), old in zip(slopes, before, strict=True):
        assert table[at] - old == pytest.approx(-1e-3 * slope / np.sqrt(slope**2 + 1e-6), abs=2e-4)


def test_nothing_to_learn_from(spark, root):
    documents = spark.read.parquet(f"{root}/documents.parquet").withColumn("toxic", F.lit(None).cast("int"))
    scores = {r[0] for r in documents.select(toxicity.scorer(toxicity.train(documents))(F.col("text"))).collect()}
    assert len(scores) == 1 and 0 < scores.pop() < 0.5
    assert language.train(documents.limit(0)) == (None, [])


def test_empty_tables(spark, root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert language.document_languages(spark, str(tmp_path)).count() == 0
    assert toxicity.document_toxicity(spark, str(tmp_path)).count() == 0
    spark.read.parquet(f"{root}/documents.parquet").drop("lang").selectExpr("*", "string(null) AS lang").write.parquet(f"{tmp_path}/some/documents.parquet")
    found = language.document_languages(spark, f"{tmp_path}/some")
    assert {(r.lang_pred, r.score) for r in found.collect()} == {("und", 0.0)}
