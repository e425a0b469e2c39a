"""Pack documents into fixed-length token sequences with lexically similar neighbours.

Documents are first put in a lexical order: random planes through the space of weighted tokens give each
document a row of signs, and similar documents share most of them. The ordered corpus is cut into shards
of a bounded number of documents and tokens. Each shard builds a BM25 index over its documents; a seed
document then takes the unused documents that match it best until its window is full. The last one is
cut where the window ends and its rest seeds the next window, so that only the last window of a shard
can have room left. Documents longer than a window first fill windows alone; what is left of them is
still matched by their whole text.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.bpe import SPLIT
from fleetlens.llm.common import table
from fleetlens.session import checkpoint_dir

WINDOW = 1024
#: A shard ends once it has either.
SHARD_DOCS, SHARD_TOKENS = 2048, 1 << 24
#: Bytes of packed token ids (two each) in one task.
PARTITION_BYTES = 1 << 23
#: Planes that the lexical order is made of.
PLANES = 24
K1, B = 1.2, 0.75
#: Weights that an index keeps in rows for its most common terms, 8 bytes each.
ROW_WEIGHTS = 1 << 23
PIECES = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
#: White space as Unicode has it; Python's own class also holds four control characters.
_BLANK = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: What precedes the last blank of several before a word.
_RUN = re.compile(f"[{_BLANK}](?=[{_BLANK}][^{_BLANK}])")


class Encoder:
    """Byte-level BPE ids of whole texts.

    The split pattern looks ahead so that the last of several blanks stays with the word after them, which
    makes every match slow. Here a text is cut before such a blank, and a pattern that doesn't look ahead
    then splits it at the same places.
    """

    def __init__(self, ranks: dict[bytes, int]):
        # Never used, but without any special token the library looks for one at every character.
        special = {"<|endoftext|>": max(ranks.values()) + 1}
        self.library = tiktoken.Encoding("packing", pat_str=SPLIT.replace(r"\s+(?!\S)|", ""), mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> np.ndarray:
        """Ids of the text as 16-bit numbers; names of special tokens are ordinary text."""
        cuts = [0, *(m.end() for m in _RUN.finditer(text)), len(text)]
        parts = [self.library.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in pairwise(cuts)]
        return np.concatenate(parts).astype(np.uint16)


_LOADED: dict[str, Encoder] = {}


def _byte_characters() -> dict[str, int]:
    """The character that stands for each byte in the vocabulary: printable ones for themselves, others from 256 up."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _memory(path: str) -> Encoder:
    """An encoder for a byte-level tokenizer file, kept in the memory of each Python worker."""
    if path not in _LOADED:
        to_byte = _byte_characters()
        vocabulary = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
        _LOADED[path] = Encoder({bytes(to_byte[c] for c in token): i for token, i in vocabulary.items() if not token.startswith("<|")})
    return _LOADED[path]


def _planes() -> np.ndarray:
    """A random direction for each token id; rare tokens, which have high ids, weigh more."""
    signs = np.random.default_rng(17).choice(np.array([-1, 1], dtype=np.float32), (1 << 16, PLANES))
    return signs * np.log2(2 + np.arange(1 << 16, dtype=np.float32))[:, None] ** 2


def _signature(planes: np.ndarray, tokens: np.ndarray) -> int:
    total = np.zeros(PLANES, dtype=np.float32)
    for start in range(0, len(tokens), 1 << 16):
        rows = planes.take(tokens[start : start + (1 << 16)], axis=0)
        total += np.ones(len(rows), dtype=np.float32) @ rows
    side = total > 0
    return int(np.packbits(side, bitorder="big").astype(np.int64) @ (256 ** np.arange(PLANES // 8)[::-1]))


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers in order, and where each starts among all of them sorted."""
    ordered = np.sort(numbers, kind="stable" if numbers.itemsize == 2 else None)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[first], first


class Index:
    """BM25 over token ids of one shard of up to 65536 documents."""

    def __init__(self, docs: list[np.ndarray]):
        sizes = np.array([len(d) for d in docs])
        # Token and document in one 32-bit number, which sorts fast.
        keys = (np.concatenate(docs).astype(np.uint32) << 16) | np.repeat(np.arange(len(docs), dtype=np.uint32), sizes)
        keys, first = _distinct(keys)
        counts = np.diff(first, append=sizes.sum())
        terms, self.docs = keys >> 16, (keys & 0xFFFF).astype(np.int64)
        self.starts = np.searchsorted(terms, np.arange(terms[-1] + 2, dtype=np.uint32))
        frequency = np.diff(self.starts)[terms]
        idf = np.log1p((len(docs) - frequency + 0.5) / (frequency + 0.5))
        length = K1 * (1 - B + B * sizes / sizes.mean())
        # Sums of multiples of 2**-32 are exact in any order, so equal documents score the same.
        self.weights = np.round(idf * counts * (K1 + 1) / (counts + length[self.docs]) * 2**32) / 2**32
        self.size = len(docs)
        # Terms that many documents hold have a row with a weight for each document; the others keep their lists.
        held = np.diff(self.starts)
        common = np.argsort(-held, kind="stable")[: ROW_WEIGHTS // self.size]
        common = common[held[common] * 8 >= self.size]
        self.row = np.full(len(held), -1)
        self.row[common] = np.arange(len(common))
        self.rows, self.columns = np.zeros((len(common), self.size)), np.arange(self.size)
        at = self.row[terms]
        self.rows[at[at >= 0], self.docs[at >= 0]] = self.weights[at >= 0]

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Score of every document of the shard for the given distinct terms; too low for those that were dropped."""
        at, wanted = self.row[terms], np.zeros(len(self.rows))
        wanted[at[at >= 0]] = 1
        total = np.zeros(self.size)
        total[self.columns] = wanted @ self.rows
        rare = terms[at < 0].astype(np.int64)
        lists = [slice(a, b) for a, b in zip(self.starts[rare].tolist(), self.starts[rare + 1].tolist())]
        if lists:
            total += np.bincount(np.concatenate([self.docs[x] for x in lists]), np.concatenate([self.weights[x] for x in lists]), minlength=self.size)
        return total

    def drop(self, used: np.ndarray) -> None:
        """Forget the rows' weights of used documents once they are a quarter of what the rows hold."""
        left = ~used[self.columns]
        if 4 * np.count_nonzero(left) <= 3 * len(left):
            self.rows, self.columns = self.rows[:, left], self.columns[left]


def _fill(docs: list[np.ndarray], window: int) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (document, first id, length) for what whole windows leave of each document."""
    index, first, size_of = Index(docs), [len(d) - len(d) % window for d in docs], [len(d) for d in docs]
    used = np.zeros(len(docs), dtype=bool)
    windows, rest, following = [], None, 0
    while True:
        if rest is None:
            while following < len(docs) and used[following]:
                following += 1
            if following == len(docs):
                return windows
            rest = (following, first[following])
        seed, start = rest
        used[seed] = True
        pieces, room, rest = [(seed, start, size_of[seed] - start)], window - size_of[seed] + start, None
        if room:
            index.drop(used)
            scores = index.scores(_distinct(docs[seed])[0])
            scores[used] = -1
            while room:
                other = scores.argmax()
                if scores[other] < 0:
                    break
                used[other], scores[other] = True, -1
                start = first[other]
                length = min(room, size_of[other] - start)
                pieces.append((int(other), start, length))
                room -= length
                if start + length < size_of[other]:
                    rest = (int(other), start + length)
        windows.append(pieces)


def pack(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, shard_docs: int = SHARD_DOCS) -> DataFrame:
    """Return one row for each piece of a document: its token ids and where it lies in its document and in its sequence.

    ``ids`` holds little-endian 32-bit numbers; a sequence is the ids of its pieces in the order of ``offset``.
    ``tokenizer`` is the path of a byte-level BPE tokenizer file on every executor, by default
    byte_bpe_50k.json in TOKENIZER_DIR. Each document ends with id 0. A null text counts as empty
    and is that one id. Repeated rows are packed as often as they occur. A document may be longer than a shard
    and then has one of its own. An empty table gives an empty result. Sequence ids are unique but have gaps.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    checkpoint_dir(docs.sparkSession)

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory, planes = _memory(path), _planes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(memory.ids(text or ""), np.uint16(0))
                rows.append((_signature(planes, ids), None if pd.isna(doc_id) else int(doc_id), ids.tobytes()))
            yield pd.DataFrame(rows, columns=["signature", "doc_id", "tokens"]).astype({"doc_id": "Int64"})

    def pack_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequence = TaskContext.get().partitionId() << 40
        ids, shard, size = [], [], 0
        for batch in batches:
            for doc_id, tokens in zip(batch["doc_id"], batch["tokens"]):
                ids.append(None if pd.isna(doc_id) else int(doc_id))
                shard.append(np.frombuffer(tokens, dtype=np.uint16))
                size += len(shard[-1])
                if len(shard) == shard_docs or size >= SHARD_TOKENS:
                    yield _packed(ids, shard, window, sequence)
                    sequence += 2 * len(shard) + size // window
                    ids, shard, size = [], [], 0
        if shard:
            yield _packed(ids, shard, window, sequence)

    tokens = docs.select("doc_id", "text").mapInPandas(tokenize, "signature bigint, doc_id bigint, tokens binary").checkpoint()
    # Equal documents have equal signatures; a second key lets many of them fill several partitions.
    spread = tokens.withColumn("place", F.monotonically_increasing_id())
    parts = max(1, math.ceil(tokens.agg(F.sum(F.length("tokens"))).first()[0] / PARTITION_BYTES)) if not tokens.isEmpty() else 1
    ordered = spread.repartitionByRange(parts, "signature", "place").sortWithinPartitions("signature", "place")
    return ordered.select("doc_id", "tokens").mapInPandas(pack_shards, PIECES)


def _packed(ids: list[int | None], docs: list[np.ndarray], window: int, sequence: int) -> pd.DataFrame:
    """Pieces of one shard, in sequences numbered from ``sequence``."""
    out = []

    def add(row: int, start: int, length: int, offset: int) -> None:
        piece = docs[row][start : start + length].astype("<u4").tobytes()
        out.append((ids[row], start, length, piece, len(docs[row]), sequence, offset))

    for row, tokens in enumerate(docs):
        for start in range(0, len(tokens) - window + 1, window):
            add(row, start, window, 0)
            sequence += 1
    left = [row for row, tokens in enumerate(docs) if len(tokens) % window]
    for pieces in _fill([docs[row] for row in left], window) if left else []:
        offset = 0
        for at, start, length in pieces:
            add(left[at], start, length, offset)
            offset += length
        sequence += 1
    return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]).astype({"doc_id": "Int64"})


def run_packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, packed into sequences of at most 1024 tokens; ids are shown by their checksum."""
    pieces = pack(table(spark, sf_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
