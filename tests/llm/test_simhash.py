"""SimHash groups against a brute-force comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from fleetlens.llm import simhash as sh


def slow_print(text, size=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, bits=4):
    """Smallest id reachable, by repeated passes over all pairs."""
    best = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, p in prints:
            for j, q in prints:
                if (p ^ q).bit_count() <= bits and best[j] < best[i]:
                    best[i], changed = best[j], True
    return best


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(500)]
    out = [None, "", " \n\t ", "One", "one", "ÄB c d e", "äb c d e"]
    for _ in range(12):
        words = rng.choices(vocabulary, k=400)
        for changed in range(5):
            copy = list(words)
            for k in range(changed):
                copy[rng.randrange(400)] = rng.choice(vocabulary)
            out.append(" ".join(copy))
    return out


def test_groups_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, fingerprint string")
    prints = [(i, slow_print(t)) for i, t in enumerate(texts)]
    want = slow_groups(prints)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in sh.near_duplicates(docs).collect()}
    assert got == {i: (p, want[i]) for i, p in prints}
    assert len(set(want.values())) < len(texts) - 20
    kept = sh.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_large_buckets_are_split_without_loss(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centre = int(rng.integers(0, 1 << 62))
    prints = {centre}
    for _ in range(300):
        p = centre
        for b in rng.choice(63, size=rng.integers(0, 7), replace=False):
            p ^= 1 << int(b)
        prints.add(p)
    rows = [(i, p) for i, p in enumerate(sorted(prints))]
    want = slow_groups(rows)
    monkeypatch.setattr(sh, "PART_ROWS", 16)
    df = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    ids = dict((p, i) for i, p in rows)
    got = {ids[r.fingerprint]: r.component_id for r in sh.near_duplicate_groups(df).collect()}
    assert got == want


def test_repeated_and_null_ids(spark):
    rows = [(1, "a b c d e"), (1, "a b c d e"), (1, "p q r s t"), (None, "u v w x y"), (None, "u v w x y"), (2, "a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted(map(str, sh.drop_near_duplicates(docs).collect()))
    assert kept == sorted(map(str, docs.distinct().where("doc_id is null or doc_id = 1").collect()))
    assert sh.near_duplicates(docs).count() == 6
    assert sh.near_duplicates(docs.limit(0)).count() == 0
    assert sh.drop_near_duplicates(docs.limit(0)).count() == 0
