"""Hard negatives against a comparison of every anchor with every row."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelforge.llm.hard_negatives import _best, mine_hard_negatives, products

SCHEMA = "id long, label int, vector array<float>, anchor_id string"


def plain_negatives(rows, is_anchor, positives, negatives):
    """The same, one pair of rows after the other."""
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v, *_ in dict.fromkeys(
        (i, label, tuple(v), a) for i, label, v, a in rows
        if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v))]
    found = []
    for i, label, v in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other == label) for j, other, w in rows if j != i)
        for p, j, _ in [x for x in scored if x[2]][:positives]:
            fits = [(n, -s) for s, n, same in scored if not same and 30 * -p <= 100 * -s <= 90 * -p]
            found += [(i, j, rank, n, -p, s) for rank, (n, s) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("ties", [False, True])
def test_matches_plain_search(spark, ties):
    pick = random.Random(3)
    component = (lambda: pick.choice([0.0, 0.5, 1.0])) if ties else (lambda: pick.gauss(0.2, 0.4))
    rows = [(i, pick.randrange(4), [component() for _ in range(6)], "x") for i in range(700)]
    rows += [(1000 + i, 1, rows[0][2], "x") for i in range(200)] + rows[:40]
    rows += [(None, 1, [1.0], "x"), (2001, None, [1.0], "x"), (2002, 1, None, "x"), (2003, 1, [math.nan], "x"), (2004, 1, [None, 1.0], "x"),
             (2005, 1, [math.inf], "x"), (2006, 2, [], "x"), (2007, 2, [1.0, 1.0], "x"), (2010, 3, [-1.0] * 6, "x")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mine_hard_negatives(table, F.col("id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain_negatives(rows, lambda i: i % 10 == 0, 5, 10)
    assert sorted(map(tuple, got.collect())) == want and want


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "x"), (2, 1, [1.0], "x")], SCHEMA)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table, F.lit(True)).count() == 0


def test_products_are_exact_at_every_size():
    for size in (2**3, 2**20, 2**31):
        one = np.array([[size, 3.0], [-size, 1.0]])
        assert products(one, one).tolist() == [[size**2 + 9, 3 - size**2], [3 - size**2, size**2 + 1]]
    assert products(np.array([[1e200]]), np.array([[1e200], [-1.0]])).tolist() == [[2**63 - 1, -(2**63)]]


def test_copies_of_anchors_are_never_broadcast(spark):
    anchors = spark.range(1, 2).selectExpr("id", "1L label", "array(1d) vector", "array(9L, 0L) limits")
    blocks = spark.range(1, 4).selectExpr("array(id) ids", "array(1L) labels", "array(array(double(id))) vectors")
    found = _best(anchors, blocks, 1, True, 1)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(1, 0, 3, 3)]
