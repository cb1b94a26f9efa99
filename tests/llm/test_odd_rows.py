"""Odd rows and clashing column names in the steps from raw documents to token ids, and in licence scans."""

import pytest

import corpus_pipeline
from panelforge.llm.licenses import KNOWN, find_licenses

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, code long, result string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Documents made up for the test: nulls everywhere, empty and repeated ones, equal ids, and a long one."""
    root = str(tmp_path_factory.mktemp("odd"))
    texts = [None, "", " \n", "one", "one", "...", " ".join(f"w{i % 977}x{i % 89}" for i in range(60_000))]
    rows = [(i, x, "aa", "s", len(x or ""), i, "r") for i, x in enumerate(texts)] + [(None,) * 7, (1, "one", None, None, None, None, None)]
    rows += [(100 + i, f"plain words number {i} and some more", "bb", "s", 1, 1, "r") for i in range(30)]
    rows += [(200 + i, f"vile words number {i} and some more", "bb", "s", 1, 1, "r") for i in range(30)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    labels = [(r[0], int(r[0] >= 200)) for r in rows if r[0] is not None] + [(None, 1), (5, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, None), (None, "a b"), (2, "")], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_odd_rows(spark, tables, name, stage):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    kept = stage(spark, documents, tables)
    assert kept.columns == documents.columns and kept.count() <= documents.count()
    assert kept.where("doc_id = 6 and n_chars > 0").count() == 1
    assert stage(spark, documents.limit(0), tables).count() == 0


def test_whole_pipeline(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    ids = [r.doc_id for r in rows]
    assert 6 in ids and not {i for i in ids if i is not None and i >= 200}
    assert set(range(100, 130)) <= set(ids)


def test_licence_column_is_replaced(spark):
    rows = spark.createDataFrame([("old", KNOWN[0][1], 1), (None, None, 2), (None, None, 2)], "license string, text string, digest int")
    known = spark.createDataFrame(KNOWN, "name string, text string")
    found = find_licenses(rows, known)
    assert found.columns == ["text", "digest", "license"]
    assert sorted((r.digest, r.license) for r in found.collect()) == [(1, "MIT"), (2, None), (2, None)]
    assert find_licenses(rows.limit(0), known).count() == find_licenses(rows.limit(0), known.limit(0)).count() == 0
