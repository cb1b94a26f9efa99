import hashlib
import random

import pytest
from pyspark.sql import functions as F

from panelforge.llm.syncmers import anchors, document_fingerprints, fingerprint, likeness


def test_neighbours_edits_and_equal_texts(spark, scratch):
    rng = random.Random(1)
    words = lambda n: " ".join(f"wörd{rng.randrange(5000)}" for _ in range(n))
    # Texts made up for the test.
    texts = ["", None, "a", "...", "One two!"] + [words(rng.randrange(5, 300)) for _ in range(200)] + [words(30_000)]
    rows = [(7 * i, x) for i, x in enumerate(texts)] + [(5000, texts[50]), (5001, texts[50])]
    rng.shuffle(rows)
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in document_fingerprints(spark, scratch).collect()}
    assert len(got) == len(rows)
    rows = [(i, x or "") for i, x in sorted(rows)]
    near = []
    for (i, text), (_, other) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next <= 1 and 0 <= got[i].near_edited <= 1
        near += [(got[i].near_edited, got[i].near_next)] if len(text) > 800 and len(other) > 800 and text != other else []
    assert sum(a for a, _ in near) / len(near) == pytest.approx(0.5, abs=0.08)
    assert max(b for _, b in near) < 0.1
    assert got[5000].fingerprint == got[5001].fingerprint == got[350].fingerprint and got[5000].near_next == 1


def test_anchors_do_not_depend_on_their_surroundings(spark):
    inner = " ".join(f"w{i * i % 97}" for i in range(60))
    both = spark.createDataFrame([(inner,), (f"some, words before {inner} and after",)], "text string")
    alone, within = [set(r[0]) for r in both.select(anchors(F.col("text"))).collect()]
    assert alone and alone <= within


def test_small_edits_and_moved_passages_of_long_texts(spark):
    words = [f"w{i * i % 10007}x{i}" for i in range(20_000)]  # made up for the test
    versions = [words, words[:9000] + ["new"] * 100 + words[9100:], words[:5000] + ["new"] + words[5000:], words[10_000:] + words[:10_000], words[::-1]]
    rows = spark.createDataFrame([(i, " ".join(words), " ".join(x)) for i, x in enumerate(versions)], "number int, one string, other string")
    rows = rows.select("number", fingerprint(F.col("one")).alias("one"), fingerprint(F.col("other")).alias("other"))
    same, edited, longer, moved, turned = [r[0] for r in rows.orderBy("number").select(likeness(F.col("one"), F.col("other"))).collect()]
    assert same == 1 and 0.98 < edited < 0.999 and 0.999 < longer < 1 and turned < 0.01
    assert 0.49 < moved < 0.51  # one of the two halves keeps its order


def longest_in_order(one, other):
    """Anchors in common in the same order, by the textbook table of two sequences."""
    best = [0] * (len(other) + 1)
    for x in one:
        before = 0
        for i, y in enumerate(other, 1):
            before, best[i] = best[i], before + 1 if x == y else max(best[i], best[i - 1])
    return best[-1]


def test_likeness_against_a_table_of_both_sequences(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(60):
        words = [f"w{i}" for i in range(rng.randrange(5, 300))]  # made up for the test
        rng.shuffle(words)
        other = list(words)
        for _ in range(rng.randrange(12)):
            a, b = sorted(rng.randrange(len(other) + 1) for _ in range(2))
            part, at = other[a:b], rng.randrange(len(other) - (b - a) + 1)
            rest = other[:a] + other[b:]
            other = rng.choice([other[:a] + ["new"] + other[a:], rest[:at] + part + rest[at:], other[:a] + other[min(a + 2, b):]])
        rows.append((" ".join(words), " ".join(other)))
    found = spark.createDataFrame(rows, "one string, other string").select(
        likeness(fingerprint(F.col("one")), fingerprint(F.col("other"))), anchors(F.col("one")), anchors(F.col("other"))).collect()
    assert sum(0 < r[0] < 1 for r in found) > 30
    for got, one, other in found:
        assert got == pytest.approx(2 * longest_in_order(one, other) / (len(one) + len(other)) if one or other else 1)


def test_edits_all_over_a_text_with_repeated_lines(spark):
    words = [f"w{i}" for i in range(20_000)]  # made up for the test
    for i in range(0, 20_000, 400):
        words[i:i + 12] = "all rights reserved by the owner of this page since last year".split()
    edited = list(words)
    for i in range(10):
        edited.insert(1900 * (i + 1), "new")
    row = spark.createDataFrame([(" ".join(words), " ".join(edited))], "one string, other string")
    assert row.select(likeness(fingerprint(F.col("one")), fingerprint(F.col("other")))).first()[0] > 0.99


def test_empty_and_nameless(spark, scratch):
    for i, rows in enumerate(([], [(None, "a b"), (None, None)], [(1, "abcd")])):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch}/{i}/documents.parquet")
        assert document_fingerprints(spark, f"{scratch}/{i}").count() == len(rows)
