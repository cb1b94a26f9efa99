import hashlib
import random
import re

import pytest

from panelforge.llm.decontamination import benchmark_leaks, find_leaks, remove_leaked

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(text, items):
    """Words hit and items found, by comparing every run of words."""
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(10, len(theirs))
        for i in range(len(theirs) - size + 1 if size else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == theirs[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


@pytest.fixture(scope="module")
def corpus():
    """Texts made up for the test, with benchmark passages planted whole, in part and altered."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)] + ["été", "Über", "X1"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 8, 9, 10, 11, 25, 40])))) for i in range(30)]
    items += [(30, items[0][1].upper()), (31, None), (32, ""), (33, "?! -"), (None, "lone item without id")]
    texts = [None, "", "...", "one", "a lone item without id here"]
    for _ in range(120):
        parts = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 30)))]
        for _ in range(rng.randrange(3)):
            own = words(rng.choice(items)[1])
            start = rng.randrange(len(own) + 1)
            parts += [", ".join(own[start:start + rng.randrange(5, 20)]).title(), " ".join(rng.choices(vocabulary, k=3))]
        texts.append("\n".join(parts))
    texts.append(" ".join(rng.choices(vocabulary, k=60_000)) + " " + items[3][1])
    return texts + texts[5:9], items


def test_equals_brute_force(spark, corpus):
    texts, items = corpus
    documents = spark.createDataFrame([(x,) for x in texts], "text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.text_key: r for r in find_leaks(documents.repartition(3), benchmark).collect()}
    assert len(got) == len(set(texts) - {None})
    for text in set(texts) - {None}:
        row = got[hashlib.md5(text.encode()).hexdigest()]
        assert (row.n_words, row.n_hit, row.item_ids) == by_brute_force(
            text, [(i, t) for i, t in items if i is not None] + [("None", items[-1][1])])[:2] + (row.item_ids,)
        assert row.item_ids == by_brute_force(text, [(i, t) for i, t in items if i is not None])[2]


def test_leaked_documents_go_and_all_columns_stay(spark, corpus):
    texts, items = corpus
    documents = spark.createDataFrame([(i, x, i) for i, x in enumerate(texts)], "text_key long, text string, n_hit long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    kept = remove_leaked(documents, benchmark)
    assert kept.columns == documents.columns
    clean = [i for i, x in enumerate(texts) if not by_brute_force(x, items)[1]]
    assert sorted(r.text_key for r in kept.collect()) == clean


def test_empty_tables(spark):
    documents = spark.createDataFrame([("some text",)], "text string")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in find_leaks(documents, benchmark).collect()] == [0]
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def test_job_reports_every_document(spark, scratch, corpus):
    texts, items = corpus
    spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = {r.doc_id: r for r in benchmark_leaks(spark, scratch).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n_words, n_hit, found = by_brute_force(text, items)
        digest = hashlib.sha256(",".join(x for x in found if x != "None").encode()).hexdigest()
        assert (rows[i].n_words, rows[i].n_hit, rows[i].items_sha256, rows[i].contaminated) == (n_words, n_hit, digest, n_hit > 0)
