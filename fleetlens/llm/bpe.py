"""Byte-level BPE encoding and decoding with a rank queue.

The queue holds, for each merge rank, the places in the linked list of parts where that merge can be
made. A two-level bitmap tells the lowest rank with places left by finding the first set bit, so
a piece of n bytes takes about n steps, also when it is very long.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import table
from fleetlens.llm.words import WordMemory

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD_BITS = 256
#: Pieces whose ids a Python worker remembers; about 200 bytes each.
PIECES_KEPT = 1_000_000


class RankQueue:
    """Places by merge rank; the lowest rank comes first, and its leftmost place."""

    def __init__(self) -> None:
        self.places: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}
        self.top = 0

    def push(self, rank: int, place: int) -> None:
        held = self.places.get(rank)
        if held:
            heappush(held, place)
            return
        self.places[rank] = [place]
        word = rank // WORD_BITS
        self.words[word] = self.words.get(word, 0) | 1 << rank % WORD_BITS
        self.top |= 1 << word

    def pop(self) -> tuple[int, int] | None:
        if not self.top:
            return None
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = word * WORD_BITS + (bits & -bits).bit_length() - 1
        held = self.places[rank]
        place = heappop(held)
        if not held:
            bits &= bits - 1
            self.words[word] = bits
            if not bits:
                self.top &= self.top - 1
        return rank, place


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the lowest-ranked pair of neighbours is merged, leftmost first, until none is left."""
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    # The rank of the pair that starts at a place; a queued place with another rank is out of date.
    pair = [ranks.get(piece[i : i + 2], -1) for i in range(size - 1)] + [-1]
    queue = RankQueue()
    push, pop = queue.push, queue.pop
    for place, rank in enumerate(pair):
        if rank >= 0:
            push(rank, place)
    while (lowest := pop()) is not None:
        rank, at = lowest
        if pair[at] != rank:
            continue
        gone = after[at]
        end = after[at] = after[gone]
        pair[gone] = -1
        pair[at] = -1
        if end < size:
            before[end] = at
            pair[at] = new = ranks.get(piece[at : after[end]], -1)
            if new >= 0:
                push(new, at)
        left = before[at]
        if left >= 0:
            pair[left] = new = ranks.get(piece[left:end], -1)
            if new >= 0:
                push(new, left)
    out, at = [], 0
    while at < size:
        out.append(ranks[piece[at : after[at]]])
        at = after[at]
    return out


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a file with one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Codec:
    """Texts to ids and back."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(split)
        self.memory = WordMemory(lambda piece: merge(piece.encode(), self.ranks), limit=PIECES_KEPT)

    def encode(self, text: str) -> list[int]:
        return self.memory.ids_of(self.split.findall(text)).tolist()

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _codec(files: str, name: str) -> Codec:
    """The codec of a rank file, loaded once for each Python worker."""
    if (files, name) not in _LOADED:
        _LOADED[files, name] = Codec(read_ranks(os.path.join(files, name)))
    return _LOADED[files, name]


_LOADED: dict[tuple[str, str], Codec] = {}


def encode(docs: DataFrame, folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Return (doc_id, ids) for each document of (doc_id, text); a null text has no ids.

    ``folder`` holds the vocabulary on every executor; TOKENIZER_DIR names it by default.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        codec = _codec(folder, name)
        return pd.Series([codec.encode(t or "") for t in texts], dtype=object)

    return docs.select("doc_id", ids("text").alias("ids"))


def decode(encoded: DataFrame, folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Return (doc_id, text) for each row of (doc_id, ids); no or null ids give an empty text."""
    folder = folder or os.environ["TOKENIZER_DIR"]

    @F.pandas_udf("string")
    def texts(ids: pd.Series) -> pd.Series:
        codec = _codec(folder, name)
        return pd.Series([codec.decode([] if x is None else list(x)).decode(errors="replace") for x in ids], dtype=object)

    return encoded.select("doc_id", texts("ids").alias("text"))


def round_trip_digests(docs: DataFrame, folder: str | None = None, name: str = "byte_bpe_multi_50k.tiktoken") -> DataFrame:
    """Number of ids, and SHA-256 of the ids and of the decoded bytes, for each document.

    Each text is encoded and decoded in one pass, so no ids are moved between processes. A null
    text counts as empty; repeated rows stay repeated; other columns are ignored.
    """
    folder = folder or os.environ["TOKENIZER_DIR"]

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(folder, name)
        shown = {i: str(i) for i in codec.tokens}
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = codec.encode(text or "")
                joined = ",".join(map(shown.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()))
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").to_numpy(dtype=object, na_value=None))
            yield out

    return docs.select("doc_id", "text").mapInPandas(digests, "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def run_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return round_trip_digests(table(spark, sf_dir, "documents"))
