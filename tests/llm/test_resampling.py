"""Hashed words, weights and the draw against plain Python."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from fleetlens.llm import resampling as rs


def runs(text, most):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, most + 1) for i in range(len(words) - n + 1)]


def slow_ranks(docs, target, percent, most, buckets, min_words, seed):
    def bucket(run):
        return zlib.crc32(run.encode()) % buckets

    s = Counter(bucket(r) for _, t in docs for r in runs(t, most)[1])
    t = Counter(bucket(r) for x in target for r in runs(x, most)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in range(buckets)]
    out, enough = {}, []
    for i, text in docs:
        words, found = runs(text, most)
        weight = sum(gain[bucket(r)] for r in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[i] = [len(found), weight, score, None]
        if len(words) >= min_words:
            enough.append((-score, i))
    for rank, (_, i) in enumerate(sorted(enough)[: percent * len(enough) // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def test_checksums_of_spans():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 400_000, dtype=np.uint8)
    starts = np.concatenate([np.arange(0, 3000), [0, 5, 100_000, 17]])
    ends = starts + np.concatenate([np.arange(3000) % 400 + 1, [400_000, 64, 128, 65]])
    assert rs.crc32_of_spans(data, starts, np.minimum(ends, len(data))).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def test_ranks_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(rs, "TEXTS_TOGETHER", 300)
    rng = random.Random(4)
    vocabulary = ["Wine", "naïve", "x", "42", "l'été", "don't", "tree", "a" * 200, "语言", "über-all", "--", "Z"]
    docs = [(i, rng.choice([" ", "  ", ",\n"]).join(rng.choices(vocabulary, k=rng.randrange(30)))) for i in range(400)]
    docs += [(400, None), (401, ""), (402, "..."), (403, "tree " * 5000), (404, docs[0][1])]
    target = ["tree naïve tree", None, "wine", ""]
    corpus = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id bigint, text string, score string").repartition(3)
    wanted = spark.createDataFrame([(t, 1) for t in target], "text string, doc_id int")
    for most, buckets, percent in ((1, 10_000, 10), (2, 70_000, 33)):
        got = rs.importance_ranks(corpus, wanted, percent, most, buckets, min_words=6, seed=9).collect()
        assert len(got) == len(docs)
        assert {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in got} == slow_ranks(docs, target, percent, most, buckets, 6, 9)
    drawn = rs.draw_like(corpus, wanted, min_words=6)
    assert drawn.columns == corpus.columns and 0 < drawn.count() < 41


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id bigint, text string")
    none = docs.limit(0)
    got = rs.importance_ranks(docs, none, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4] and len({r.weight for r in got}) == 1
    assert rs.importance_ranks(none, docs).collect() == []
