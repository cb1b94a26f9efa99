"""URL verdicts against a comparison of every URL with every rule."""

import random

import pytest

from panelforge.llm.url_rules import PAGE_VERDICTS_SQL, judge_urls, page_verdicts
from tests.compare import assert_same_bag, duck
from tests.conftest import data_root

RULES = "verdict string, host string, path string"


def plain_verdict(url, rules, default):
    """The longest fitting rule, found by trying all of them."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v != default, h, v, h + p) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[5], best[4] if best else default


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pages_match_sql(spark, scale):
    con = duck(data_root(scale))
    con.execute(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{data_root(scale)}/pages.parquet')")
    assert_same_bag(page_verdicts(spark, data_root(scale)), con, PAGE_VERDICTS_SQL)


def test_random_rules_match_plain_comparison(spark):
    pick = random.Random(5)
    name = lambda: ".".join(pick.choices(["a", "b", "co", "x"], k=pick.randint(1, 4)))
    path = lambda: "".join(pick.choices(["/", "/a", "/b/", "c"], k=pick.randint(0, 4)))
    folder = lambda: pick.choice(["", "/"]) and "/" + path()
    rules = [(pick.choice(["allow", "block"]), name(), folder()) for _ in range(60)]
    urls = [pick.choice(["http://", "HTTPS://", ""]) + name().upper() + folder() + pick.choice(["", "?q=/a", "#/b", "?u=http://a/"]) for _ in range(500)]
    urls += [None, "", "://", "http://", "http:///a/", "x://a..b/", "http://" + "a." * 3000 + "b/" + "a/" * 3000, "a\nb://co/a/"]
    rows = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "n int, url string, rule string")
    got = {r.n: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, spark.createDataFrame(rules, RULES)).collect()}
    assert got == {i: plain_verdict(u, rules, "allow") for i, u in enumerate(urls)}


def test_empty_tables_and_odd_rules(spark):
    rows = spark.createDataFrame([("http://a/b", 1), ("http://a/b", 1), (None, 2)], "url string, verdict int")
    odd = spark.createDataFrame([("block", "a", "/b"), ("allow", "a", "/b"), (None, "a", "/b"), ("block", None, "/"), ("block", "", "")], RULES)
    judged = judge_urls(rows, odd)
    assert judged.columns == ["url", "host", "path", "rule", "verdict"]
    assert sorted((r.url or "", r.verdict) for r in judged.collect()) == [("", "allow"), ("http://a/b", "block"), ("http://a/b", "block")]
    assert judge_urls(rows.limit(0), odd).count() == 0
    assert {r.verdict for r in judge_urls(rows, odd.limit(0), default="ask").collect()} == {"ask"}
