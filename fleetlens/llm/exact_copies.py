"""Exact duplicates: texts that are equal once A-Z are lower-cased.

A few texts may make up most of a corpus. Every task keeps a short list of digests that are common
among its rows (Misra-Gries counters); the lists are added up, the digests that stand out are counted
exactly, and these few results are broadcast. Their copies are settled where they are read. Only the
other digests, none of which holds a large share of the rows, are brought together by a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh, table
from fleetlens.session import checkpoint_dir

#: Digests that the counters of one task hold, and about how many are broadcast at most.
COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text with A-Z lower-cased; a null text counts as empty."""
    return F.unhex(F.sha2(F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase), 256))


def _count_common(counters: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, found = 0, pd.Series(dtype="int64")
        for batch in batches:
            rows += len(batch)
            found = found.add(batch["digest"].value_counts(), fill_value=0)
            if len(found) > counters:
                found = found - found.nlargest(counters + 1).iloc[-1]
                found = found[found > 0]
        # Each count is too low by at most rows / (counters + 1), and no more than that is left out here.
        found = found[found > rows / (counters + 1)]
        yield pd.DataFrame({"digest": found.index, "seen": found.to_numpy(dtype="int64")})

    return count


def common_digests(prints: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests of (digest, ...) that may be common: at most ``counters`` rows (digest).

    Every digest that more than 3 / ``counters`` of all rows share is among them.
    """
    share = prints.count() / (counters + 1)
    seen = prints.select("digest").mapInPandas(_count_common(counters), "digest binary, seen bigint")
    return seen.groupBy("digest").agg(F.sum("seen").alias("seen")).where(F.col("seen") > share).select("digest")


def exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row for each document of (doc_id, text): (doc_id, digest, keep_id, group_size, kept).

    Of equal texts the row with the largest doc_id is kept. Null ids come last; of repeated rows with
    the largest id one is kept. A null text counts as empty, and all empty texts are equal. An empty
    table gives an empty result. Texts may have any length. Other columns of ``docs`` are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    prints = docs.select("doc_id", text_digest(F.col("text")).alias("digest"), F.monotonically_increasing_id().alias("place")).checkpoint()
    row = F.struct("doc_id", "place")
    common = prints.join(F.broadcast(common_digests(prints, counters)), "digest")
    settled = common.groupBy("digest").agg(F.max(row).alias("best"), F.count("*").alias("group_size")).checkpoint()
    one_text = Window.partitionBy("digest")
    others = prints.join(F.broadcast(settled.select("digest")), "digest", "left_anti")
    others = others.withColumns({"best": F.max(row).over(one_text), "group_size": F.count("*").over(one_text)})
    marked = prints.join(F.broadcast(settled), "digest").unionByName(others)
    kept = F.col("place") == F.col("best.place")
    return marked.select("doc_id", "digest", F.col("best.doc_id").alias("keep_id"), "group_size", kept.alias("kept"))


def drop_exact_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The documents that ``exact_copies`` keeps, with all their columns.

    Copies of common texts are dropped where they are read, before any text is shuffled.
    """
    checkpoint_dir(docs.sparkSession)
    digest, best, rank = fresh(docs, "digest", "best_id", "rank")
    prints = docs.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    common = prints.join(F.broadcast(common_digests(prints, counters)), "digest")
    settled = common.groupBy("digest").agg(F.max("doc_id").alias(best), F.lit(True).alias(rank)).withColumnRenamed("digest", digest)
    rows = docs.withColumn(digest, text_digest(F.col("text"))).join(F.broadcast(settled), digest, "left")
    rows = rows.where(F.col(rank).isNull() | F.col("doc_id").eqNullSafe(F.col(best)))
    first = F.row_number().over(Window.partitionBy(digest).orderBy(F.desc_nulls_last("doc_id")))
    return rows.withColumn(rank, first).where(F.col(rank) == 1).select(*docs.columns)


def run_exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = exact_copies(table(spark, sf_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
