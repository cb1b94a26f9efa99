import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from panelforge.llm.passages import document_repeats, find_anchors, remove_repeats


def by_brute_force(texts, window):
    """Words, number removed and words kept of each text, by comparing all windows."""
    split = [re.findall(r"[^\x20\x09-\x0D]+", x or "") for x in texts]
    seen = Counter(tuple(x[i:i + window]) for x in split for i in range(len(x) - window + 1))
    result = []
    for own in split:
        gone = {j for i in range(len(own) - window + 1) if seen[tuple(own[i:i + window])] > 1 for j in range(i, i + window)}
        result.append((len(own), len(gone), [x for i, x in enumerate(own) if i not in gone]))
    return result


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: shared passages, copies, edits, runs and periods, at odd places."""
    rng = random.Random(3)
    words = lambda n, k=300: [f"w{rng.randrange(k)}" for _ in range(n)]
    passages = [words(n) for n in (34, 35, 36, 50, 90, 400)] + [["la"] * 60, ["x", "y"] * 40, words(45, 2)]
    out = [None, "", " \n", "one", " ".join(["la"] * 35), " ".join(["la"] * 36)]
    for _ in range(150):
        parts = words(rng.randrange(40))
        for _ in range(rng.randrange(3)):
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = "edited"
            parts += passage[rng.randrange(3):] + words(rng.randrange(40))
        out.append("".join(x + rng.choice([" ", "\n", "\t ", "\x0b"]) for x in parts))
    return out + [out[20], out[20], " ".join(words(50_000)), " " + out[30]]


def test_equals_brute_force(spark, scratch, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in document_repeats(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, (n_words, n_removed, kept) in enumerate(by_brute_force(texts, 35)):
        assert (rows[i].n_words, rows[i].n_removed) == (n_words, n_removed), i
        assert rows[i].kept_sha256 == hashlib.sha256(" ".join(kept).encode()).hexdigest()


def test_anchors_follow_from_the_window_alone():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 4, 300).astype(np.uint64) + np.uint64(7)
    anchors = []
    for _ in range(30):
        text = np.concatenate([rng.integers(0, 9, rng.integers(0, 50)).astype(np.uint64), passage,
                               rng.integers(0, 9, rng.integers(0, 50)).astype(np.uint64)])
        start, size, name, _ = find_anchors(text, np.array([0, len(text)]), 20)
        assert size.sum() == len(text) - 19
        shift = next(i for i in range(len(text)) if (text[i:i + 300] == passage).all())
        anchors.append(np.repeat(name, size)[shift:shift + 281])
    assert all((x == anchors[0]).all() for x in anchors)


def test_text_without_repeats_and_other_columns_stay(spark):
    text = " \n Just\tthis,  as it is.\n"
    rows = spark.createDataFrame([(text, 1, 2), (None, 3, 4)], "text string, code int, result int")
    got = remove_repeats(rows).select("document.*", "result.kept").collect()
    assert sorted(tuple(x) for x in got if x.text) == [(text, 1, 2, text)]
    assert remove_repeats(rows.limit(0)).count() == 0
