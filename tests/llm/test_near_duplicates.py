import random
import re

import pytest

from panelforge.llm import near_duplicates
from panelforge.llm.near_duplicates import document_groups, keep_one_each

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def by_brute_force(texts):
    """Links and class of each text, comparing all pairs."""
    sets, root, links = [grams(x) for x in texts], list(range(len(texts))), [0] * len(texts)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                links[i] += 1
                links[j] += 1
                x, y = (next(r for r in iter(lambda s=[k]: s.append(root[s[-1]]) or s[-1], None) if root[r] == r) for k in (i, j))
                root[max(x, y)] = min(x, y)
    for i in range(len(texts)):
        root[i] = root[root[i]]
    return links, root


@pytest.fixture(scope="module")
def texts():
    """Texts made up for the test: copies, near copies in small and large groups, odd ones."""
    rng = random.Random(4)
    words = lambda n: [f"w{rng.randrange(2000)}" for _ in range(n)]
    out = [None, None, "", "", "...", "one", "One!", "two three", "Two, three"]
    for size in [2] * 30 + [5] * 10 + [250]:
        base = words(rng.randrange(60, 200))
        for _ in range(size):
            copy = list(base)
            for _ in range(rng.randrange(5)):
                copy[rng.randrange(len(copy))] = rng.choice(["new", "other", "edit"])
            out.append(" ".join(copy))
    return out + out[50:60] + [" ".join(words(50)) for _ in range(50)] + [" ".join(words(40_000))]


def test_equals_brute_force(spark, scratch, texts):
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    rows = {r.doc_id: r for r in document_groups(spark, scratch).collect()}
    links, classes = by_brute_force(texts)
    assert len(rows) == len(texts)
    wrong = [i for i in rows if (rows[i].n_links, rows[i].class_id) != (links[i], classes[i])]
    assert not wrong, [(i, rows[i], links[i], classes[i]) for i in wrong[:5]]


def test_links_of_few_texts_over_several_blocks(spark, scratch, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 500)
    # Pairs of similar texts made up for the test; some fall into one block, others into two.
    texts = [" ".join(f"w{pair}x{i}" for i in range(100)) + end for pair in range(12) for end in ("", " more")]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    got = sorted((r.doc_id, r.class_id, r.n_links) for r in document_groups(spark, scratch).collect())
    assert got == [(i, i - i % 2, 1) for i in range(len(texts))]


def test_one_of_each_group_stays(spark, texts):
    documents = spark.createDataFrame([(i, x, "s", i) for i, x in enumerate(texts)], "doc_id long, text string, code string, group long")
    kept = keep_one_each(documents)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(by_brute_force(texts)[1]))
    assert keep_one_each(documents.limit(0)).count() == 0
