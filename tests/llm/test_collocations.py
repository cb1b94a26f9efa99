"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from panelforge.llm.collocations import PhraseTrie, find_collocations, leading_counts

SCHEMA = "text string, lang string, phrase int"


def plain_collocations(rows, least, longest, top):
    """The same in plain Python, phrase by phrase."""
    f, n = Counter(), Counter()
    for text, lang, _ in rows:
        lower = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = [w for w in re.split("[ \t]", piece) if w]
            n[lang or "und"] += len(words)
            f.update((lang or "und", *words[i:j]) for i in range(len(words)) for j in range(i + 1, min(len(words), i + longest) + 1))
    frequent = {p: a for p, a in f.items() if a >= least and len(p) > 2}
    around = Counter()
    for (lang, *words), a in frequent.items():
        for i in range(len(words)):
            for j in range(i + 2, len(words) + 1):
                if j - i < len(words):
                    around[lang, *words[i:j]] = max(around[lang, *words[i:j]], a)
    found = {}
    for (lang, *words), a in frequent.items():
        if around[lang, *words] < a:
            cuts = [(1000 * a * n[lang] // (f[lang, *words[:k]] * f[lang, *words[k:]]), k, f[lang, *words[:k]], f[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min(cuts)
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, p.decode(), -a, l, r, n[lang], -s) for lang, own in found.items()
                  for rank, (s, a, p, l, r) in enumerate(sorted(own)[:top], 1))


@pytest.mark.parametrize("top", [7, 10_000])
def test_matches_plain_count(spark, top):
    pick = random.Random(11)
    words = ["the", "The", "of", "New", "york", "city", "é", "ça", "x1", "-", "\x00", *(f"rare{i}" for i in range(300))]
    def text():
        parts = pick.choices(words[:11], k=60) + pick.choices(words, k=60) + ["new York City hall "] * 3 + ["one two three four five six"] * 2
        pick.shuffle(parts)
        return "".join(p + pick.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\r\n", "\xa0"]) for p in parts)
    rows = [(text(), pick.choice(["en", "en", "fr", None, "und"]), 1) for _ in range(120)]
    rows += [(None, "en", 1), ("", None, 1), (" \n.", "de", 1), *rows[:9], (" ".join(pick.choices(words, k=80_000)), "fr", None)]
    got = find_collocations(spark.createDataFrame(rows, SCHEMA).repartition(4), least=20, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = plain_collocations(rows, 20, 5, top)
    assert sorted(map(tuple, got.collect())) == want and len(want) > 20


def test_empty_table(spark):
    assert find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert find_collocations(spark.createDataFrame([(None, None, 1), ("a b", None, 2)], SCHEMA)).count() == 0


def test_trie_bursts_and_spills_without_loss():
    pick = np.random.default_rng(2)
    trie, want, got = PhraseTrie(4, burst=3), Counter(), Counter()
    def take(left):
        for paths, counts in trie.spill(left, run=50):
            assert paths.tolist() == sorted(paths.tolist())
            for starts, sums in leading_counts(paths, counts):
                got.update({tuple(p): n for p, n in zip(starts.tolist(), sums.tolist(), strict=True)})
    for _ in range(30):
        paths = pick.integers(0, 4, (100, 4)).astype(np.int32)
        for path, length in zip(paths, pick.integers(1, 5, 100), strict=True):
            path[length:] = -1
            want.update(tuple(path[:k].tolist()) for k in range(1, length + 1))
        trie.add(paths, np.ones(100, np.int64))
        take(left=100)
        assert trie.size <= 100
    take(left=0)
    assert trie.size == 0 and got == want
