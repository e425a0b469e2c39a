"""Compact document fingerprints by one-permutation MinHash.

Every shingle is hashed once. The hash's first bits choose a bin, and each bin keeps its smallest
hash. An empty bin takes the value of a filled one, chosen by a fixed random order of all bins that
belongs to the empty bin, so that two documents with the same filled bins choose alike. Of each value
only the lowest bits are stored; the estimate of likeness corrects for values that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import let, table, words

SHINGLE_WORDS = 5
#: 256 bins of 4 bits: one hexadecimal digit a bin.
BIN_BITS = 8
BINS = 1 << BIN_BITS
#: Bins that an empty bin tries in its own random order before it compares all filled ones.
PROBES = 12


def _bin(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text as a string of one hexadecimal digit for each bin.

    A text with fewer words than a shingle is one shingle. Texts without a word have the empty fingerprint.
    """

    def shingles(found: Column) -> Column:
        whole = F.array(F.xxhash64(F.array_join(found, " ")))
        each = F.transform(F.sequence(F.lit(0), F.size(found) - shingle_words), lambda i: F.xxhash64(*[F.get(found, i + k) for k in range(shingle_words)]))
        return F.when(F.size(found) == 0, F.array().cast("array<bigint>")).when(F.size(found) < shingle_words, whole).otherwise(each)

    def smallest(hashes: Column) -> Column:
        return F.filter(hashes, lambda h, i: F.coalesce(_bin(h) != _bin(F.get(hashes, i - 1)), F.lit(True)))

    def filled(kept: Column) -> Column:
        return F.when(F.size(kept) == 0, "").otherwise(let(F.transform(kept, _bin), lambda bins: F.lower(F.array_join(F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint")), digit(kept, bins)), ""))))

    def digit(kept: Column, bins: Column) -> Callable[[Column], Column]:
        value = lambda b: F.get(kept, F.nullif(F.array_position(bins, b), F.lit(0)).cast("int") - 1)

        def of(b: Column) -> Column:
            probes = [value(F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS).cast("bigint"))) for k in range(PROBES)]
            last = F.array_min(F.transform(kept, lambda h: F.struct(F.xxhash64(b, _bin(h)).alias("order"), h.alias("value"))))["value"]
            # Hashed with the bin, so that one lent value doesn't agree by chance in all bins at once.
            found = F.coalesce(value(b), F.xxhash64(b, F.coalesce(*probes, last)))
            return F.hex(found.bitwiseAND(15))

        return of

    hashes = let(words(text), shingles)
    return let(let(F.sort_array(hashes), smallest), filled)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two texts, from their fingerprints; 0 to 1."""
    same = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda s: s)) / BINS
    by_chance = 1 / 16
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(F.greatest(F.lit(0.0), (same - by_chance) / (1 - by_chance)))


def with_next(docs: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Rows (doc_id, text, next_text) and the given columns of each row and, as next_NAME, of the next one.

    The next row has the next smaller doc_id; after the last comes the first. Rows with one id are
    ordered by text, null ids come last. Rows are dealt out by ranges of the id, as many as there are
    shuffle partitions; the first row of each range is also given to the range before.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)))
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c > F.col("doc_id"))) if cuts else F.lit(0)
    part = F.when(F.col("doc_id").isNull(), len(cuts) + 1).otherwise(above)
    heads = docs.groupBy(part.alias("part")).agg(F.max("doc_id").alias("head")).orderBy("part").collect()
    if not heads:
        return docs.select("doc_id", "text", F.col("text").alias("next_text"), *[c.alias(n) for n, c in columns.items()], *[c.alias(f"next_{n}") for n, c in columns.items()])
    given = F.array(*[F.struct(F.lit(h["head"]).cast("bigint").alias("head"), F.lit(heads[i - 1]["part"]).alias("part")) for i, h in enumerate(heads)])
    to = spark.range(1).select(F.inline(given))
    repeated = docs.select("doc_id", "text").join(F.broadcast(to), F.col("doc_id").eqNullSafe(F.col("head")))
    rows = docs.select("doc_id", "text", part.alias("part"), F.lit(False).alias("guest")).union(repeated.select("doc_id", "text", "part", F.lit(True)))
    rows = rows.withColumns(columns)
    order = "over (partition by part order by guest, doc_id desc nulls last, text)"
    following = {f"next_{n}": F.expr(f"lead({n}) {order}") for n in ("text", *columns)}
    return rows.withColumns(following).where("not guest").drop("part", "guest")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy whose last third comes from the next document, and compare them.

    A null text counts as empty. Other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(docs, {"fingerprint": fingerprint(F.col("text"))})
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - third), F.substring("next_text", F.lit(1), third))
    paired = paired.select("doc_id", size.cast("bigint").alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")
    paired = paired.withColumn("edited_fingerprint", fingerprint(F.col("edited")))
    return paired.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def run_document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return compare_with_edits(table(spark, sf_dir, "documents"))
