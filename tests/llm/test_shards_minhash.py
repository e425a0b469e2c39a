"""Shards of equal bytes, and fingerprints against exact shares of common shingles."""

import hashlib
import random
import zlib

import pytest
from pyspark.sql import functions as F

from fleetlens.llm import minhash, shards


@pytest.mark.parametrize("sort_rows", [20, 50_000])
def test_shards_are_even_and_slots_gapless(spark, monkeypatch, sort_rows):
    monkeypatch.setattr(shards, "SORT_ROWS", sort_rows)
    rng = random.Random(1)
    rows = [(i, "x" * rng.randrange(1, 300), "s") for i in range(600)] + [(7, "copy" * 20, "s")] * 500 + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    out = shards.shard_by_bytes(docs, size, ["doc_id", "text"])
    got = out.collect()
    assert out.columns == ["doc_id", "text", "key", "shard", "slot"] and len(got) == len(rows)
    weights = [sum(len(r.text or "") + 1 for r in got if r.shard == s) for s in range(8)]
    assert max(weights) - min(weights) <= 2 * 301
    for s in range(8):
        slots = sorted(r.slot for r in got if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shards.shard_by_bytes(docs.limit(0), size, ["doc_id", "text"]).count() == 0
    named = docs.withColumnsRenamed({"key": "start"}).withColumn("shard", F.lit("own"))
    more = shards.shard_by_bytes(named, size, ["doc_id", "text"])
    assert more.columns == ["doc_id", "text", "start", "shard", "shard_", "slot"] and {r["shard"] for r in more.collect()} == {"own"}


def test_documents_are_sharded_with_their_texts(spark, monkeypatch, tmp_path):
    rows = [(1, "é" * 9), (2, None), (3, "plain")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    placed, shard = [], shards.shard_by_bytes
    monkeypatch.setattr(shards, "shard_by_bytes", lambda *a: placed.append(shard(*a)) or placed[-1])
    got = shards.run_byte_shards(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.text) for r in placed[0].select("doc_id", "text").collect()} == set(rows)
    assert {(r.doc_id, r.size, r.text_crc32) for r in got} == {(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows}


def shares(a, b):
    sets = []
    for t in (a, b):
        w = t.split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_fingerprints(spark):
    rng = random.Random(2)
    texts = [None, "", "one", "one", "two words", "é" * 10] + [" ".join(f"w{rng.randrange(5000)}é" for _ in range(rng.choice([7, 60, 400, 3000]))) for _ in range(60)]
    ids = [3 * i for i in range(len(texts))]
    docs = spark.createDataFrame(list(zip(ids, texts, texts)), "doc_id bigint, text string, fingerprint string")
    got = {r.doc_id: r for r in minhash.compare_with_edits(docs.repartition(5)).collect()}
    errors = []
    for k, i in enumerate(ids):
        text, following = texts[k] or "", texts[k - 1] or ""
        third = len(text) // 3
        edited = text[: len(text) - third] + following[:third]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        assert got[i].near_next == (1 if text == following else pytest.approx(0, abs=0.25))
        if len(text) > 300:
            errors.append(got[i].near_edited - shares(text, edited))
    assert got[ids[2]].fingerprint == got[ids[3]].fingerprint != got[ids[4]].fingerprint
    assert abs(sum(errors)) / len(errors) < 0.03 and max(map(abs, errors)) < 0.2
    assert minhash.compare_with_edits(docs.limit(0)).count() == 0


def test_repeated_and_null_ids_have_one_next_row_each(spark):
    docs = spark.createDataFrame([(5, "a"), (5, "b"), (5, "b"), (None, "n"), (1, "z")], "doc_id bigint, text string")
    got = sorted((r.text, r.next_text) for r in minhash.with_next(docs, {}).collect())
    assert got == [("a", "b"), ("b", "b"), ("b", "z"), ("n", "a"), ("z", "n")]
