"""Draw documents that resemble a target collection, by importance weights of hashed words.

Runs of words are hashed into buckets. A bucket that is more common in the target than in the corpus
adds to a document's weight, and Gumbel noise turns the highest weights into a random draw in which
each document's chance follows its weight.

The hash is CRC-32, computed for all words of many texts at once: it is the exclusive or of what each
byte contributes, and a contribution depends on the byte and its distance from the end of the word only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import table
from fleetlens.session import checkpoint_dir

#: Bytes that the contribution table covers; longer spans are folded block by block.
BLOCK = 64
#: Bytes and characters that are hashed together.
TOGETHER = 1 << 17
TEXTS_TOGETHER = 1 << 22
#: Digits and letters stay (A-Z in lower case), bytes of other alphabets too; anything else separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _one_byte_on(register: np.ndarray, last: np.ndarray) -> np.ndarray:
    return (register >> 8) ^ last[register & 255]


def _contributions() -> tuple[np.ndarray, np.ndarray]:
    """What a byte adds at each distance from the end, as [distance * 256 + byte], and what a length adds by itself."""
    last = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        last = (last >> 1) ^ np.where(last & 1, np.uint32(0xEDB88320), np.uint32(0))
    rows, starts = [last], [np.array([0xFFFFFFFF], dtype=np.uint32)]
    for _ in range(BLOCK):
        rows.append(_one_byte_on(rows[-1], last))
        starts.append(_one_byte_on(starts[-1], last))
    return np.concatenate(rows[:BLOCK]), np.concatenate(starts)


_BYTE_AT, _OF_LENGTH = _contributions()


def _xor_of_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Exclusive or of the bytes' contributions, for spans of 1 to BLOCK bytes."""
    sizes = ends - starts
    before = np.cumsum(sizes) - sizes
    out = np.empty(len(starts), dtype=np.uint32)
    cuts = [*np.unique(np.searchsorted(before, np.arange(0, int(sizes.sum()), TOGETHER))), len(starts)]
    for a, b in zip(cuts, cuts[1:]):
        size, first = sizes[a:b], before[a:b] - before[a]
        from_end = np.repeat(first + size - 1, size) - np.arange(size.sum())
        at = np.repeat(ends[a:b] - 1, size) - from_end
        out[a:b] = np.bitwise_xor.reduceat(_BYTE_AT[from_end * 256 + data[at]], first)
    return out


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of each span data[start:end] of a byte array; no span may be empty. Spans may overlap."""
    if not len(starts):
        return np.empty(0, dtype=np.uint32)
    folds = (ends - starts - 1) // BLOCK
    head = np.cumsum(folds + 1) - folds - 1
    number = np.arange(head[-1] + folds[-1] + 1) - np.repeat(head, folds + 1)
    piece_ends = np.repeat(ends - folds * BLOCK, folds + 1) + number * BLOCK
    parts = _xor_of_bytes(data, np.maximum(piece_ends - BLOCK, np.repeat(starts, folds + 1)), piece_ends)
    register = parts[head] ^ _OF_LENGTH[ends - starts - folds * BLOCK]
    long = np.flatnonzero(folds)
    for step in range(1, int(folds.max()) + 1):
        long = long[folds[long] >= step]
        # The register acts like four more bytes on top of the block's first four.
        moved = parts[head[long] + step]
        for k in range(4):
            moved = moved ^ _BYTE_AT[(BLOCK - 1 - k) * 256 + (register[long] >> 8 * k & 255)]
        register[long] = moved
    return register ^ np.uint32(0xFFFFFFFF)


def hashed_runs(texts: list[str | None], max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; then for each run of 1 to ``max_words`` words, its text's number and its bucket."""
    data = np.frombuffer(b"".join((t or "").encode().translate(_WORD_BYTES) + b"\n" for t in texts), dtype=np.uint8)
    keep = data != 32
    keep[1:] |= data[:-1] > 32
    data = data[keep]
    ends = np.flatnonzero(data <= 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = data[ends] == 10
    filled, owner = ends > starts, np.cumsum(last) - last
    starts, ends, owner = starts[filled], ends[filled], owner[filled]
    owners, found = [], []
    for more in range(max_words):
        first = np.flatnonzero(owner[: len(owner) - more] == owner[more:]) if more < len(owner) else np.empty(0, dtype=np.int64)
        owners.append(owner[first])
        found.append(crc32_of_spans(data, starts[first], ends[first + more]) % buckets)
    return np.bincount(owner, minlength=len(texts)), np.concatenate(owners), np.concatenate(found)


def _together(texts: pd.Series) -> Iterator[slice]:
    """Slices of the texts with a bounded number of characters each, or one longer text."""
    group = texts.str.len().fillna(0).cumsum().to_numpy(dtype=np.int64) // TEXTS_TOGETHER
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return (slice(a, b) for a, b in zip(cuts, cuts[1:]))


def bucketed(docs: DataFrame, max_words: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, n_features, found) with the buckets of a text's runs as packed little-endian numbers."""
    kind = np.min_scalar_type(buckets - 1)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in map(batch.__getitem__, _together(batch["text"])):
                words, owner, found = hashed_runs(part["text"].tolist(), max_words, buckets)
                sizes = np.bincount(owner, minlength=len(part))
                packed = np.split(found[np.argsort(owner, kind="stable")].astype(kind), np.cumsum(sizes)[:-1])
                yield pd.DataFrame({"doc_id": part["doc_id"].astype("Int64"), "n_words": words, "n_features": sizes, "found": [x.tobytes() for x in packed]})

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(hashed, "doc_id bigint, n_words bigint, n_features bigint, found binary")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs: one number for each bucket, added up on the cluster."""
    kind = np.min_scalar_type(buckets - 1)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch["found"]), dtype=kind), minlength=buckets)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    out = np.zeros(buckets, dtype=np.int64)
    for r in features.select("found").mapInPandas(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r["bucket"]] = r["n"]
    return out


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 10, max_words: int = 1, buckets: int = 10_000, min_words: int = 20, seed: int = 2024) -> DataFrame:
    """One row (doc_id, n_features, weight, score, rank) for each document of (doc_id, text).

    ``target`` has a column text. Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn: rank 1, 2, 3... for them, null for the others. Equal scores go by doc_id, null ids
    first, and repeated rows get ranks of their own. The draw depends on ``seed`` and the ids only, not on
    how the data are split. Null texts have no words and weight 0. An empty target or corpus is allowed.
    Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    features = bucketed(docs, max_words, buckets).checkpoint()
    ours = bucket_counts(features, buckets).astype(float)
    theirs = bucket_counts(bucketed(target.select(F.lit(None).alias("doc_id"), "text"), max_words, buckets), buckets).astype(float)
    gains = np.floor(1000 * np.log((theirs + 1) * (ours.sum() + buckets) / ((ours + 1) * (theirs.sum() + buckets)))).astype(np.int64)
    kind = np.min_scalar_type(buckets - 1)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = np.array([gains[np.frombuffer(x, dtype=kind)].sum() for x in batch["found"]], dtype=np.int64)
            yield batch[["doc_id", "n_words", "n_features"]].assign(weight=sums // np.maximum(batch["n_features"], 1))

    weighed = features.mapInPandas(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296)))
    scored = weighed.withColumn("score", F.col("weight") + noise).checkpoint()

    enough = scored.where(F.col("n_words") >= min_words)
    drawn = percent * enough.count() // 100
    # Scores are whole numbers in a narrow range, so this table stays small however many documents there are.
    higher = F.coalesce(F.sum("rows").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    scores = enough.groupBy("score").agg(F.count("*").alias("rows")).select("score", higher.alias("higher")).where(F.col("higher") < drawn)
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    first = enough.join(F.broadcast(scores), "score").withColumn("rank", F.when(place <= drawn, place))
    lowest = scores.agg(F.min("score")).scalar()
    others = scored.where((F.col("n_words") < min_words) | F.coalesce(F.col("score") < lowest, F.lit(True))).withColumn("rank", F.lit(None).cast("bigint"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return first.select(*columns).union(others.select(*columns))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, **options: int) -> DataFrame:
    """The drawn documents with all their columns; rows that share a drawn id are all returned."""
    ranks = importance_ranks(docs, target, percent, **options).where("rank is not null").select("doc_id")
    return docs.join(ranks, docs["doc_id"].eqNullSafe(ranks["doc_id"]), "left_semi")


def run_importance_ranks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark texts, and a tenth of the documents drawn by it."""
    return importance_ranks(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))
