"""Near-duplicate documents by 64-bit SimHash fingerprints.

Fingerprints that differ in few bits are found in three steps: fingerprints that agree on some
group of bits meet in one bucket, a table of distances to fixed reference fingerprints discards
most pairs of a bucket (two fingerprints within d bits have distances to any reference within d of
each other), and the exact number of differing bits decides on the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh, table
from fleetlens.llm.components import components
from fleetlens.session import checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints of one bucket that meet in one task; larger buckets are dealt out in pairs of parts.
PART_ROWS = 4096
PIVOTS = 8


def _simhash(text: str | None, size: int) -> int:
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    ends = ends[min(size, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts, ends)], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text as a signed 64-bit number.

    Only A-Z are lower-cased; words end at ASCII white space. Every shingle counts as often as it
    occurs; a text with fewer words than a shingle is one shingle. Null and blank texts give 0.
    """

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _masks(max_bits: int) -> list[int]:
    """Bit groups of which any two fingerprints within ``max_bits`` agree on one entirely.

    The 64 bits are cut into ``max_bits + 2`` blocks. At most ``max_bits`` of them can differ, so two
    blocks always agree; there is one group for each choice of two blocks.
    """
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    blocks = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(blocks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest row reachable over the links (a, b), for each of n rows."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], least)
        np.minimum.at(new, root[b], least)
        new = new[new]
        if (new == root).all() and (new[a] == new[b]).all():
            return root
        root = new


def _bucket_links(rows: pd.DataFrame, max_bits: int) -> pd.DataFrame:
    """Links between the close fingerprints of each bucket: one per fingerprint at most, to the first it can reach."""
    group = np.unique(rows[["mask", "bucket", "low", "high"]].to_numpy(), axis=0, return_inverse=True)[1].ravel() if len(rows) else np.empty(0, int)
    order = np.argsort(group, kind="stable")
    group, prints = group[order], rows["fingerprint"].to_numpy()[order]
    pivots = np.ascontiguousarray(rows["pivots"].to_numpy()[order]).view(np.int8).reshape(-1, PIVOTS)
    left, right, first = [], [], np.arange(len(rows))
    for step in range(1, len(rows)):
        first = first[: np.searchsorted(first, len(rows) - step)]
        first = first[group[first] == group[first + step]]
        if not len(first):
            break
        near = first[np.abs(pivots[first] - pivots[first + step]).max(1) <= max_bits]
        near = near[np.bitwise_count((prints[near] ^ prints[near + step]).view(np.uint64)) <= max_bits]
        left.append(near)
        right.append(near + step)
    if not left:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    root = _forest(np.concatenate(left), np.concatenate(right), len(rows))
    linked = np.flatnonzero(root != np.arange(len(rows)))
    return pd.DataFrame({"a": prints[linked], "b": prints[root[linked]]})


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Two fingerprints within the distance are always connected, directly or over others; not every
    such pair has a row of its own, so a dense group of n fingerprints gives about n rows.
    """
    packed = F.lit(0).cast("bigint")
    for k in range(PIVOTS):
        packed = packed.bitwiseOR(F.shiftleft(F.bit_count(F.col("fingerprint").bitwiseXOR(F.xxhash64(F.lit(k)))).cast("bigint"), 8 * k))
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bucket")) for i, m in enumerate(_masks(max_bits))])
    met = prints.select("fingerprint", packed.alias("pivots"), F.inline(masks))
    large = met.groupBy("mask", "bucket").count().where(F.col("count") > PART_ROWS)
    parts = F.coalesce(F.ceil(F.col("count") / PART_ROWS), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), "parts").cast("int")
    dealt = (
        met.join(large, ["mask", "bucket"], "left")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("mask", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "pivots")
    )
    keys = ["mask", "bucket", "low", "high"]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for rows in batches:
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1)
            held = rows[last]
            yield _bucket_links(rows[~last], max_bits)
        if held is not None:
            yield _bucket_links(held, max_bits)

    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(search, "a bigint, b bigint")


def near_duplicate_groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Map each distinct fingerprint of (doc_id, fingerprint) to its group: (fingerprint, group_print, component_id).

    ``component_id`` is the smallest doc_id reachable over fingerprints within ``max_bits``; null
    ids don't count, and a group with null ids only has a null component_id.
    """
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    roots = components(links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("group_print", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("group_print").agg(F.min("least_id").alias("component_id"))
    return rooted.select("fingerprint", "group_print").join(groups, "group_print").select("fingerprint", "group_print", "component_id")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row (doc_id, fingerprint, component_id) for each document of (doc_id, text).

    Null and blank texts have fingerprint zero and are linked like any other. Repeated rows stay
    repeated. An empty table gives an empty result. Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    groups = near_duplicate_groups(prints, max_bits).select("fingerprint", "component_id")
    text = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return prints.join(groups, "fingerprint").select("doc_id", text.alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest doc_id; all columns stay.

    Of several rows with that doc_id in one group, any one is kept. A group of null ids keeps one row.
    """
    checkpoint_dir(docs.sparkSession)
    mark, group, component = fresh(docs, "fingerprint", "group_print", "component_id")
    prints = docs.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    groups = near_duplicate_groups(prints, max_bits).checkpoint()
    first = prints.join(groups, "fingerprint").where("doc_id <=> component_id").select("doc_id").distinct()
    rows = prints.groupBy("doc_id").agg(F.count("*").alias("rows"))
    first = first.join(rows, first["doc_id"].eqNullSafe(rows["doc_id"])).select(first["doc_id"], (F.col("rows") == 1).alias("once"))

    def rows_of(ids: DataFrame) -> DataFrame:
        return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_semi")

    # Ids that several rows share need a choice by text.
    shared = rows_of(first.where("not once")).withColumn(mark, simhash(F.col("text"), shingle_words)).join(groups.toDF(mark, group, component), mark)
    shared = shared.where(F.col("doc_id").eqNullSafe(F.col(component))).dropDuplicates([group])
    return rows_of(first.where("once")).unionByName(shared.select(*docs.columns))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(table(spark, sf_dir, "documents"))
