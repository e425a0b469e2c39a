"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from fleetlens.llm import spelling


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def slow_forms(counts, ratio=10):
    forms, out = {}, {}
    for w, n in counts.items():
        found = [(-m, v) for v, m in counts.items() if near(w, v)]
        best = min(found, default=None)
        forms[w] = best[1] if best and -best[0] >= ratio * n else None
        out[w] = [forms[w], None, n, len(found), counts[forms[w]] if forms[w] else None]
    for w, row in out.items():
        root = w
        while forms[root]:
            root = forms[root]
        row[1] = root
    return {w: tuple(row) for w, row in out.items()}


@pytest.fixture(scope="module")
def counts():
    rng = random.Random(7)
    found = {"".join(rng.choices("eainotbzéÿ", k=rng.randrange(7, 11))): rng.choice([2, 3, 40, 500]) for _ in range(150)}
    for word in list(found):
        for _ in range(4):
            at = rng.randrange(len(word))
            changed = word[:at] + rng.choice(["", "e", "x", "né"[: rng.randrange(1, 3)]]) + word[at + rng.randrange(2) :]
            found[changed] = rng.choice([2, 3, 40, 500, 5000])
    return found | {"a" * 5000: 2, "a" * 5001: 30, "a" * 2000 + "b" + "a" * 2999: 400, "seventy": 1, "seventi": 9, "sevente": 10, "seventa": 10}


@pytest.mark.parametrize("levels", [None, 1, 4])
def test_near_words_are_all_pairs(spark, counts, levels):
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = [tuple(r) for r in spelling.near_words(words, levels).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b, n) for a in counts for b, n in counts.items() if near(a, b)}


def test_forms_and_roots(spark, counts, monkeypatch):
    monkeypatch.setattr(spelling, "TRIE_WORDS", 5)
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(words).collect()}
    assert got == slow_forms(counts)
    assert got["seventy"][:2] == ("seventa", "seventa") and any(r != f for f, r, *_ in got.values() if f)


def test_words_of_texts(spark):
    texts = ["Seventy sevénty SEVENTY! short", None, "", "seventy×seventy sevÉnty_seventeen", "seventy"]
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string")
    got = {r.word: r.n for r in spelling.word_counts(docs, min_count=1).collect()}
    assert got == {"seventy": 3, "sevénty": 1, "seventy×seventy": 1, "sevÉnty": 1, "seventeen": 1}
    rows = spelling.spelling_variants(docs).collect()
    assert [tuple(r) for r in rows] == [("seventy", None, "seventy", 3, 0, None)]
    assert spelling.spelling_variants(docs.limit(0)).collect() == []
