"""Exact copies against a plain grouping of the texts."""

import hashlib
import random

import pytest

from fleetlens.llm import exact_copies as ec


def normal(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    out = [(i, "The same text" if i % 3 == 0 else f"Text {rng.randrange(250)}" if i % 3 == 1 else f"only {i}") for i in range(900)]
    out += [(900, None), (901, ""), (902, " "), (903, "É"), (904, "é"), (905, "x" * 300_000), (906, "X" * 300_000)]
    return out + [(906, "x" * 300_000), (None, "Nobody's"), (None, "nobody's"), (None, "only 2"), (7, "only 8")]


@pytest.mark.parametrize("counters", [3, 10_000])
def test_one_row_of_each_text_stays(spark, rows, counters):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, digest string, rank int").repartition(5)
    groups = {}
    for i, t in rows:
        groups.setdefault(hashlib.sha256(normal(t).encode()).digest(), []).append(-1 if i is None else i)
    got = [r.asDict() for r in ec.exact_copies(docs, counters).collect()]
    assert len(got) == len(rows)
    for r in got:
        ids = groups[bytes(r["digest"])]
        assert (r["group_size"], -1 if r["keep_id"] is None else r["keep_id"]) == (len(ids), max(ids))
    kept = sorted((bytes(r["digest"]), -1 if r["doc_id"] is None else r["doc_id"]) for r in got if r["kept"])
    assert kept == sorted((d, max(ids)) for d, ids in groups.items())

    left = ec.drop_exact_copies(docs, counters)
    assert left.columns == docs.columns
    assert sorted((hashlib.sha256(normal(r.text).encode()).digest(), -1 if r.doc_id is None else r.doc_id) for r in left.collect()) == kept


def test_every_common_digest_is_found(spark, rows):
    docs = spark.createDataFrame([(bytes([i % 7 if i % 2 else 7 + i % 240]),) for i in range(5000)], "digest binary").repartition(9)
    found = {bytes(r.digest) for r in ec.common_digests(docs, 50).collect()}
    assert {bytes([k]) for k in range(7)} <= found and len(found) <= 50


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert ec.exact_copies(docs).collect() == [] and ec.drop_exact_copies(docs).collect() == []
