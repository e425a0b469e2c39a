"""Encoding against the tokenizer libraries, and packing as an exact partition of all ids."""

import hashlib
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from fleetlens.llm import bpe, packing

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [None, "", " ", "  two  blanks ", " a\n b \n\n c\t", "It's 12345 o'clock!!", "x" * 5000, "ab" * 3000 + "é" * 999, "naïve façade — 漢字 🙂🙂", "<|endoftext|>", "a b  c \x1cd", "\n", " 's"]


def texts():
    rng = random.Random(2)
    alphabet = "aabcdeé' \n\t.1漢  "
    return TEXTS + ["".join(rng.choices(alphabet, k=rng.randrange(200))) for _ in range(300)] + [" ".join(rng.choices(["the", "of", "Naming", "x-y", "(a)"], k=3000))]


def test_rank_queue_encodes_as_the_library():
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    codec = bpe.Codec(ranks)
    for text in texts():
        ids = codec.encode(text or "")
        assert ids == library.encode_ordinary(text or ""), text
        assert codec.decode(ids) == (text or "").encode()
    codec.memory.limit = 3
    assert codec.encode("one two three four five one two") == library.encode_ordinary("one two three four five one two")


def test_digests_and_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)] + [(None, "a b", 1)], "doc_id bigint, text string, n_tokens int")
    got = {r.doc_id: r for r in bpe.round_trip_digests(docs).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, t in enumerate(TEXTS):
        assert got[i].decoded_sha256 == hashlib.sha256((t or "").encode()).hexdigest()
    assert {r.doc_id: r.text for r in bpe.decode(bpe.encode(docs)).collect() if r.doc_id is not None} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert bpe.round_trip_digests(docs.limit(0)).count() == 0


@pytest.mark.parametrize("shard_docs", [50, 2048])
def test_pieces_cover_every_id_once(spark, shard_docs):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    all_texts = texts()
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(all_texts)}
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(all_texts)], "doc_id bigint, text string, start int")
    rows = packing.pack(docs, shard_docs=shard_docs).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        piece = ids[r.doc_id][r.start : r.start + r.length]
        assert r.doc_tokens == len(ids[r.doc_id]) and len(piece) == r.length > 0
        assert np.frombuffer(r.ids, dtype="<u4").tolist() == piece
        by_doc[r.doc_id].append((r.start, r.length))
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts, whole in [*((by_doc[i], len(x)) for i, x in ids.items()), *((p, None) for p in by_sequence.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at
            at += length
        assert at <= 1024 if whole is None else at == whole
    assert len(by_sequence) <= sum(map(len, ids.values())) / 1024 + -(-len(ids) // shard_docs)


def test_index_scores_equal_the_formula():
    rng = np.random.default_rng(0)
    docs = [rng.integers(0, 30, size=n).astype(np.uint16) for n in (5, 9, 1, 40)]
    mean = np.mean([len(d) for d in docs])
    terms = np.unique(docs[1])
    want = []
    for d in docs:
        score = 0
        for t in terms:
            df, tf = sum(t in x for x in docs), (d == t).sum()
            score += np.log(1 + (len(docs) - df + 0.5) / (df + 0.5)) * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(d) / mean))
        want.append(score)
    assert np.allclose(packing.Index(docs).scores(terms), want)


def test_common_terms_are_scored_without_their_lists(monkeypatch):
    rng = np.random.default_rng(1)
    docs = [(rng.pareto(0.7, size=rng.integers(1, 200)) % 3000).astype(np.uint16) for _ in range(300)]
    docs[200] = docs[7]
    index = packing.Index(docs)
    monkeypatch.setattr(packing, "ROW_WEIGHTS", 0)
    by_lists = packing.Index(docs)
    held = np.diff(index.starts)
    assert held.max() > 200 and len(by_lists.rows) == 0
    # Lists that are walked for each seed stay short, however many documents share a term.
    assert held[index.row < 0].max() * 8 < len(docs)
    used = np.zeros(len(docs), dtype=bool)
    for seed in range(0, len(docs), 2):
        index.drop(used)
        got, want = (x.scores(np.unique(docs[seed])) for x in (index, by_lists))
        assert np.array_equal(got[~used], want[~used]) and (got <= want).all()
        assert used[7] or used[200] or got[7] == got[200]
        used[seed] = True
    assert len(index.columns) < len(docs)


def test_encoder_splits_runs_of_blanks_as_the_library():
    ranks = bpe.read_ranks(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoder = packing.Encoder(ranks)
    rng = random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choices("ab's1.漢 \n\t\x0b\x1c\x85\xa0\u2003\u200b\u3000  ", k=rng.randrange(25)))
        assert encoder.ids(text).tolist() == library.encode_ordinary(text), repr(text)


def test_neighbours_match_the_whole_document():
    # The first document fills a window with rivers; only its end speaks of bread.
    texts = [" river" * 64 + " bread" * 3, " bread" * 2 + " stone" * 9, " river" * 11, *[f" window {i}" * 5 for i in range(20)]]
    memory = packing._memory(os.path.join(FOLDER, "byte_bpe_50k.json"))
    windows = packing._fill([np.array([*memory.ids(t), 0], dtype=np.uint16) for t in texts], 64)
    assert [(doc, start) for doc, start, _ in windows[0]][:2] == [(0, 64), (2, 0)]


def test_similar_documents_share_a_shard(spark):
    # Two subjects in turn: shards of twenty documents hold one subject each.
    texts = [" ".join(["river bank water boat", "oven bread flour dough"][i % 2].split() * (3 + i % 5)) for i in range(40)]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), window=1024, shard_docs=20).collect()
    subjects = defaultdict(set)
    for r in rows:
        subjects[r.sequence_id].add(r.doc_id % 2)
    assert len(subjects) == 2 and all(len(s) == 1 for s in subjects.values())


def test_packing_odd_tables(spark):
    docs = spark.createDataFrame([(None, None), (1, "a"), (1, "a")], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.length) for r in packing.pack(docs).collect()) == [(0, 1), (1, 2), (1, 2)]
    assert packing.pack(docs.limit(0)).count() == 0


def test_packed_sequences_show_checksums_of_the_ids(spark, tmp_path):
    spark.createDataFrame([(1, "one two " * 900), (2, None)], "doc_id bigint, text string").write.parquet(str(tmp_path / "documents.parquet"))
    pieces = packing.pack(spark.read.parquet(str(tmp_path / "documents.parquet"))).collect()
    got = packing.run_packed_sequences(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.start, r.ids_crc32) for r in got} == {(r.doc_id, r.start, zlib.crc32(r.ids)) for r in pieces}
