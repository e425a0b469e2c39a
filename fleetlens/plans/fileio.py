"""File I/O reports over polls of the cumulative per-file I/O counters.

The counters (reads, writes, bytes and the milliseconds requests stalled on each
file) grow from the last restart. ``io_stall_deltas`` subtracts consecutive polls of
each file; ``io_latency`` divides the stall by the operations at the latest poll and
names a latency band. Both read the optional ``file_io`` export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import int_div
from fleetlens.functions.timeexpr import diff_micros
from fleetlens.operators.polls import any_fell, distinct_rows, latest_poll, pair_with_previous

FILE_KEY = ["server_id", "database_id", "file_id"]
STALL_COUNTERS = ("io_stall_read_ms", "io_stall_write_ms", "io_stall_ms")

# Latency bands in whole milliseconds per operation: under 5 excellent, 5 to 10 good,
# over 20 a problem; the range in between is named "watch".
BAND_EXCELLENT_BELOW = 5
BAND_GOOD_UP_TO = 10
BAND_PROBLEM_ABOVE = 20


def one_poll_per_time(file_io: DataFrame) -> DataFrame:
    """One row per file and poll time: of rows exported for the same time, the smallest counters."""
    rec = F.struct(*[F.col(c) for c in file_io.columns])
    order = F.struct(*[F.col(c) for c in STALL_COUNTERS], rec)
    return file_io.groupBy(*FILE_KEY, "collected_at").agg(F.min_by(rec, order).alias("_r")).select("_r.*")


def io_stall_deltas(file_io: DataFrame) -> DataFrame:
    """Read, write and total stall seconds added between consecutive polls of each file.

    A counter that fell means the server restarted between the polls: the pair is kept
    with ``was_reset`` and null deltas. ``interval_s`` is the whole seconds between polls.
    Rows exported twice for the same file and time count once (the smallest counters).
    """
    polls = one_poll_per_time(file_io)
    return deltas_of_pairs(pair_with_previous(
        polls, keys=FILE_KEY, ts="collected_at", carry=list(STALL_COUNTERS), tiebreak=list(STALL_COUNTERS),
    ))


def deltas_of_pairs(pairs: DataFrame) -> DataFrame:
    """``io_stall_deltas`` of file rows that carry the previous poll as ``prev_`` columns."""
    ok = ~F.col("was_reset")

    def seconds(c: str) -> Column:
        return F.when(ok, (F.col(c) - F.col(f"prev_{c}")).cast("decimal(38,0)") / F.lit(1000).cast("decimal(38,0)"))

    fell = F.coalesce(any_fell([(c, f"prev_{c}") for c in STALL_COUNTERS]), F.lit(False))
    return pairs.withColumn("was_reset", fell).select(
        "server_id",
        "database_id",
        "database_name",
        "file_id",
        "prev_collected_at",
        "collected_at",
        seconds("io_stall_read_ms").cast("decimal(38,3)").alias("read_stall_s"),
        seconds("io_stall_write_ms").cast("decimal(38,3)").alias("write_stall_s"),
        seconds("io_stall_ms").cast("decimal(38,3)").alias("total_stall_s"),
        F.floor(diff_micros("prev_collected_at", "collected_at") / 1e6).cast("bigint").alias("interval_s"),
        "was_reset",
    )


def latency_band(ms: Column) -> Column:
    """Name the band of a whole-millisecond latency; null when there were no operations."""
    return (
        F.when(ms.isNull(), F.lit(None).cast("string"))
        .when(ms < BAND_EXCELLENT_BELOW, "excellent")
        .when(ms <= BAND_GOOD_UP_TO, "good")
        .when(ms > BAND_PROBLEM_ABOVE, "problem")
        .otherwise("watch")
    )


def io_latency(file_io: DataFrame, db_file_sizes: DataFrame) -> DataFrame:
    """Per file at each server's latest poll: counters, stall per read and per write, bands.

    The stall per operation is whole milliseconds (integer division); it is null when
    the file had no reads (or writes). Files are named from the latest file poll of the
    same server; a file missing there is left out, as the counters cannot be placed.
    """
    io = distinct_rows(latest_poll(file_io))
    files = distinct_rows(latest_poll(db_file_sizes)).select(
        "server_id", "database_id", "file_id", "logical_name", "physical_path"
    ).dropDuplicates(FILE_KEY)
    read_ms = int_div("io_stall_read_ms", "num_reads")
    write_ms = int_div("io_stall_write_ms", "num_writes")
    return io.join(files, FILE_KEY, "inner").select(
        "server_id",
        "collected_at",
        "database_id",
        "database_name",
        "file_id",
        "logical_name",
        "physical_path",
        "num_reads",
        "num_writes",
        "io_stall_read_ms",
        "io_stall_write_ms",
        read_ms.alias("read_latency_ms"),
        write_ms.alias("write_latency_ms"),
        latency_band(read_ms).alias("read_band"),
        latency_band(write_ms).alias("write_band"),
    )
