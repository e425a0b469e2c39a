"""Cut a corpus into shards of nearly equal bytes by histogram sort.

Rows are ordered by a hash of their content. Bytes are counted by ranges of that key; the range
that a shard's end falls into is counted again in finer ranges, until the end is within the
tolerance. Only then do rows move, once, straight to their place.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.common import fresh, table

#: Bits of the key that one count tells apart. The key has 63 bits from content and 63 from the row's place.
DIGIT = 9
KEY_BITS = 126
SORT_ROWS = 50_000


def _digit(key: Column, place: Column, level: int) -> Column:
    half, shift = divmod(level * DIGIT, 63)
    return F.shiftrightunsigned(place if half else key, 63 - DIGIT - shift).bitwiseAND((1 << DIGIT) - 1)


def _prefix_is(key: Column, place: Column, digits: tuple[int, ...]) -> Column:
    same = F.lit(True)
    for level, digit in enumerate(digits):
        same = same & (_digit(key, place, level) == digit)
    return same


def splitters(rows: DataFrame, shards: int, tolerance: float = 0.001) -> list[tuple[int, int]]:
    """First keys (key, place) of all shards but the first, for rows (key, place, size).

    Each shard's end is off by at most ``tolerance`` of a shard's bytes, or else by one row.
    """
    key, place = F.col("key"), F.col("place")
    total = rows.agg(F.sum("size")).first()[0] or 0
    # For each open end: the digits fixed so far and the bytes below them.
    ends = {i: ((), 0) for i in range(1, shards)}
    done: dict[int, tuple[int, ...]] = {}
    for level in range(KEY_BITS // DIGIT):
        prefixes = sorted({digits for digits, _ in ends.values()})
        if not prefixes or not total:
            break
        which = F.coalesce(*[F.when(_prefix_is(key, place, p), i) for i, p in enumerate(prefixes)])
        counted = rows.groupBy(which.alias("which"), _digit(key, place, level).alias("digit")).agg(F.sum("size").alias("bytes")).where("which is not null").collect()
        sizes = {p: [0] * (1 << DIGIT) for p in prefixes}
        for r in counted:
            sizes[prefixes[r["which"]]][r["digit"]] = r["bytes"]
        for i, (digits, below) in list(ends.items()):
            want = total * i / shards
            sums = [below, *accumulate(sizes[digits], initial=below)][1:]
            at = min(bisect_right(sums, want) - 1, (1 << DIGIT) - 1)
            near = min((at, at + 1), key=lambda k: abs(sums[k] - want))
            if abs(sums[near] - want) <= tolerance * total / shards and near < 1 << DIGIT:
                done[i] = (*digits, near)
                del ends[i]
            else:
                ends[i] = ((*digits, at), sums[at])
    done |= {i: digits for i, (digits, _) in ends.items()}
    out = []
    for i in range(1, shards):
        digits = (*done.get(i, ()), *[0] * (KEY_BITS // DIGIT))[: KEY_BITS // DIGIT]
        whole = sum(d << KEY_BITS - DIGIT * (level + 1) for level, d in enumerate(digits))
        out.append((whole >> 63, whole & (1 << 63) - 1))
    return out


def shard_by_bytes(docs: DataFrame, size: Column, content: list[str], shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """All rows and columns of ``docs`` with ``shard`` and ``slot``, a gapless number within the shard.

    If ``docs`` has columns of these names, the new ones get an underscore more. Texts may have any length; a row
    bigger than a shard's part fills more than one would. An empty table gives an empty result.

    ``size`` is what a row weighs and ``content`` names the columns that tell rows apart. Equal rows
    are told apart by their place in the input, so many copies of one row can fill several shards.
    ``docs`` should be read from files, so that a repeated task sees its rows in the same order.
    """
    key, place, weight, part, lane, to, slot, start = fresh(docs, "key", "place", "size", "part", "lane", "shard", "slot", "start")
    keyed = docs.withColumns({key: F.shiftrightunsigned(F.xxhash64(*content), 1), place: F.monotonically_increasing_id(), weight: size})
    small = keyed.select(F.col(key).alias("key"), F.col(place).alias("place"), F.col(weight).alias("size"))
    shard = F.lit(0)
    for first, then in splitters(small, shards, tolerance):
        shard = shard + F.when((F.col(key) > first) | ((F.col(key) == first) & (F.col(place) >= then)), 1).otherwise(0)

    # Rows are numbered in ranges of the key; a range with very many equal rows is also cut by input partition.
    rows = small.count()
    bits = max(0, (rows // SORT_ROWS).bit_length())
    ranges = F.shiftright(F.col(key), 63 - bits) if bits else F.lit(0).cast("bigint")
    crowded = [r[0] for r in small.groupBy((F.shiftright("key", 63 - bits) if bits else F.lit(0).cast("bigint")).alias("part")).count().where(F.col("count") > max(2 * SORT_ROWS, rows / 64)).collect()]
    by_input = F.when(ranges.isin(crowded), F.shiftright(F.col(place), 33)).otherwise(0) if crowded else F.lit(0).cast("bigint")
    placed = keyed.withColumns({to: shard, part: ranges, lane: by_input})
    groups = [to, part, lane]
    counts = placed.groupBy(*groups).agg(F.count("*").alias("rows"))
    before = F.expr(f"coalesce(sum(rows) over (partition by `{to}` order by `{part}`, `{lane}` rows between unbounded preceding and 1 preceding), 0)")
    starts = counts.select(*groups, before.alias(start))
    number = F.expr(f"row_number() over (partition by `{to}`, `{part}`, `{lane}` order by `{key}`, `{place}`) - 1")
    numbered = placed.withColumn(slot, number.cast("bigint")).join(starts, groups)
    return numbered.withColumn(slot, F.col(slot) + F.col(start)).select(*docs.columns, to, slot)


def run_byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight shards of all documents with nearly equal bytes: a text's UTF-8 bytes and one more."""
    text = F.coalesce("text", F.lit(""))
    size = (F.octet_length(text) + 1).cast("bigint")
    placed = shard_by_bytes(table(spark, sf_dir, "documents").select("doc_id", "text"), size, ["doc_id", "text"])
    checksum = F.crc32(F.encode(text, "UTF-8")).alias("text_crc32")
    return placed.select("doc_id", size.alias("size"), checksum, F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
