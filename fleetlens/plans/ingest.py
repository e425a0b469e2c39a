"""Loading exported telemetry into clean history tables, idempotently.

* Request snapshots: validate, set bad rows aside with a reason, drop exact repeats,
  and append to a history table partitioned by collection date, once each.
* Wait counters: validate, keep one row per (server, poll, wait type), and merge on
  that key into a history table.
* Server inventory: keep one current row per server in a dimension table, merged
  from the daily polls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.polls import distinct_rows
from fleetlens.plans.fleet import effective_max_workers, latest_inventory
from fleetlens.sinks.tables import (
    touched_partitions,
    append_new_rows, merge_partitions, output_folder, replace_small_table, table_exists,
)
from fleetlens.sources.tables import SCHEMAS, table_path

# Collection window of the snapshots a load accepts, both days included.
SNAPSHOT_WINDOW = ("2024-03-01", "2024-03-29")

WAIT_KEY = ["server_id", "collected_at", "wait_type"]
WAIT_COUNTERS = ["wait_ms", "waiting_tasks", "signal_wait_ms", "max_wait_ms"]


def first_failure(rules: Sequence[tuple[Column, str]]) -> Column:
    """The reason of the first rule a row breaks, or null when it breaks none."""
    out = F.lit(None).cast("string")
    for cond, reason in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def request_snapshot_problems(window: tuple[str, str] = SNAPSHOT_WINDOW) -> Column:
    lo = F.lit(window[0]).cast("timestamp_ntz")
    hi = F.date_add(F.lit(window[1]).cast("date"), 1).cast("timestamp_ntz")
    rules = [(F.col(c).isNull(), f"null {c}") for c in ("server_id", "collected_at", "session_id", "status")]
    rules.append(((F.col("collected_at") < lo) | (F.col("collected_at") >= hi), "collected_at out of range"))
    rules += [(F.col(c) < 0, f"negative {c}") for c in ("elapsed_ms", "cpu_ms", "reads", "writes", "wait_ms")]
    return first_failure(rules)


def split_request_snapshots(raw: DataFrame, window: tuple[str, str] = SNAPSHOT_WINDOW) -> tuple[DataFrame, DataFrame]:
    """(good distinct rows with ``collected_date``, bad distinct rows with ``reason``)."""
    checked = raw.withColumn("reason", request_snapshot_problems(window))
    snapshot = ["server_id", "collected_at"]
    # One pass counts both kinds, and where no row is bad the files aren't read again to find none.
    total, failing = checked.agg(F.count("*"), F.count("reason")).first()
    good = distinct_rows(checked.filter(F.col("reason").isNull()).drop("reason"), snapshot, total - failing).withColumn(
        "collected_date", F.to_date("collected_at")
    )
    bad = distinct_rows(checked.filter(F.col("reason").isNotNull()) if failing else checked.limit(0), [*snapshot, "session_id"], failing)
    return good, bad


def ingest_request_snapshots(
    spark: SparkSession, source: str, history: str, quarantine: str
) -> DataFrame:
    """Load request snapshot files into ``history`` (partitioned by date) and bad rows into ``quarantine``.

    Files are read with the declared schema. Reruns over the same files, or a rerun
    after a stop, add nothing twice. Returns the history table.
    """
    raw = spark.read.schema(SCHEMAS["request_samples"]).parquet(source)
    good, bad = split_request_snapshots(raw)
    append_new_rows(good, history, partition_by=["collected_date"])
    append_new_rows(bad, quarantine)
    return spark.read.schema(good.schema).parquet(history).select(*raw.columns, "collected_date")


def resolve_wait_polls(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per key, the losing rows of keys that had several): the largest counters win."""
    ranked = rows.withColumn("_rec", F.struct(*[F.col(c) for c in rows.columns]))
    order = F.struct(*[F.col(c) for c in WAIT_COUNTERS], F.col("_rec"))
    winners = ranked.groupBy(*WAIT_KEY).agg(F.max_by("_rec", order).alias("_w")).select("_w.*")
    losers = rows.join(
        winners.select(*[F.col(c).alias(f"_w_{c}") for c in rows.columns]),
        [rows[c].eqNullSafe(F.col(f"_w_{c}")) for c in WAIT_KEY],
        "inner",
    ).filter(
        ~F.expr(" AND ".join(f"({c} <=> _w_{c})" for c in rows.columns))
    ).select(*rows.columns)
    return winners, losers


def split_wait_counters(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, one per key, with ``collected_date``; quarantined rows with ``reason``)."""
    rules = [(F.col(c).isNull(), f"null {c}") for c in WAIT_KEY]
    rules += [(F.col(c) < 0, f"negative {c}") for c in WAIT_COUNTERS]
    checked = distinct_rows(raw).withColumn("reason", first_failure(rules))
    valid = checked.filter(F.col("reason").isNull()).drop("reason")
    winners, losers = resolve_wait_polls(valid)
    quarantined = checked.filter(F.col("reason").isNotNull()).unionByName(
        losers.withColumn("reason", F.lit("conflicting copy of key"))
    )
    return winners.withColumn("collected_date", F.to_date("collected_at")), quarantined


def ingest_wait_counters(spark: SparkSession, source: str, history: str, quarantine: str) -> DataFrame:
    """Merge wait-counter polls into ``history`` keyed by (server, poll time, wait type).

    Repeated polls collapse to one row per key; a rerun or restart writes no key twice.
    Returns the history table.
    """
    raw = spark.read.schema(SCHEMAS["wait_counters"]).parquet(source)
    batch, quarantined = split_wait_counters(raw)

    def resolve(rows: DataFrame) -> DataFrame:
        return resolve_wait_polls(rows.drop("collected_date"))[0].withColumn(
            "collected_date", F.to_date("collected_at")
        )

    if table_exists(spark, history):
        # Rows that lose against stored ones, and stored rows that lose against new ones.
        stored = touched_partitions(spark.read.schema(batch.schema).parquet(history), batch, ["collected_date"])
        losers = resolve_wait_polls(stored.unionByName(batch).select(*raw.columns).distinct())[1]
        quarantined = quarantined.unionByName(losers.withColumn("reason", F.lit("conflicting copy of key"))).distinct()
    append_new_rows(quarantined, quarantine)
    merge_partitions(batch, history, "collected_date", resolve)
    return spark.read.schema(batch.schema).parquet(history).select(*raw.columns)


INVENTORY_COLUMNS = [
    "server_id", "server_name", "product_version", "cpu_count", "physical_memory_mb", "started_at",
    "last_collected_at", "effective_max_workers", "restarts",
]


def server_inventory(fleet_servers: DataFrame) -> DataFrame:
    """One current row per server from its daily inventory polls."""
    latest = latest_inventory(fleet_servers)
    restarts = fleet_servers.groupBy("server_id").agg(
        F.array_sort(F.collect_set("started_at")).alias("start_times")
    ).withColumn("restarts", (F.size("start_times") - 1).cast("bigint"))
    return latest.join(restarts, "server_id").select(
        "server_id",
        F.lower(F.rtrim("server_name")).alias("server_name"),
        "product_version", "cpu_count", "physical_memory_mb", "started_at",
        F.col("collected_at").alias("last_collected_at"),
        effective_max_workers(F.col("max_workers"), F.col("cpu_count")).alias("effective_max_workers"),
        "restarts", "start_times",
    )


def upsert_server_inventory(spark: SparkSession, fleet_servers: DataFrame, dimension: str) -> DataFrame:
    """Merge the current server rows into the dimension at ``dimension``.

    New servers are inserted, known servers take the newer row, and servers absent
    from this batch stay. Returns the dimension table.
    """
    current = server_inventory(fleet_servers)
    if table_exists(spark, dimension):
        old = spark.read.schema(current.schema).parquet(dimension)
        both = old.unionByName(current)
        rec = F.struct(*[F.col(c) for c in INVENTORY_COLUMNS])
        # Start times of all loads are kept, so that a restart counts once whichever load saw it.
        starts = F.array_sort(F.array_distinct(F.flatten(F.collect_list("start_times"))))
        merged = both.groupBy("server_id").agg(
            F.max_by(rec, F.struct("last_collected_at", rec)).alias("_r"), starts.alias("start_times")
        ).select("_r.*", "start_times").withColumn("restarts", (F.size("start_times") - 1).cast("bigint"))
    else:
        merged = current
    replace_small_table(merged, dimension)
    return spark.read.schema(current.schema).parquet(dimension).select(*INVENTORY_COLUMNS)


def run_ingest_request_snapshots(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "request_snapshots")
    return ingest_request_snapshots(
        spark, table_path(root, "request_samples"), f"{out}/history", f"{out}/quarantine"
    )


def run_ingest_wait_counters(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "wait_counters")
    return ingest_wait_counters(spark, table_path(root, "wait_counters"), f"{out}/history", f"{out}/quarantine")


def run_upsert_server_inventory(spark: SparkSession, root: str) -> DataFrame:
    out = output_folder(spark, "server_inventory")
    fleet = spark.read.schema(SCHEMAS["fleet_servers"]).parquet(table_path(root, "fleet_servers"))
    return upsert_server_inventory(spark, fleet, f"{out}/servers")


# DuckDB statement of ingest_request_snapshots' history table.
INGEST_REQUEST_SNAPSHOTS_SQL = """
SELECT DISTINCT *, CAST(collected_at AS DATE) AS collected_date FROM request_samples
WHERE server_id IS NOT NULL AND collected_at IS NOT NULL AND session_id IS NOT NULL AND status IS NOT NULL
  AND collected_at >= TIMESTAMP '2024-03-01' AND collected_at < TIMESTAMP '2024-03-30'
  AND NOT coalesce(elapsed_ms < 0 OR cpu_ms < 0 OR reads < 0 OR writes < 0 OR wait_ms < 0, false)
"""

# DuckDB statement of ingest_wait_counters' history table.
INGEST_WAIT_COUNTERS_SQL = """
SELECT server_id, collected_at, wait_type,
  arg_max(waiting_tasks, (wait_ms, waiting_tasks, signal_wait_ms, max_wait_ms)) AS waiting_tasks,
  max(wait_ms) AS wait_ms,
  arg_max(signal_wait_ms, (wait_ms, waiting_tasks, signal_wait_ms, max_wait_ms)) AS signal_wait_ms,
  arg_max(max_wait_ms, (wait_ms, waiting_tasks, signal_wait_ms, max_wait_ms)) AS max_wait_ms
FROM wait_counters
WHERE server_id IS NOT NULL AND collected_at IS NOT NULL AND wait_type IS NOT NULL
  AND NOT coalesce(wait_ms < 0 OR waiting_tasks < 0 OR signal_wait_ms < 0 OR max_wait_ms < 0, false)
GROUP BY ALL
"""

# DuckDB statement of upsert_server_inventory's dimension after one load.
UPSERT_SERVER_INVENTORY_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY server_id ORDER BY collected_at DESC, ms_ticks DESC,
    server_name DESC, product_version DESC, started_at DESC) AS rn FROM fleet_servers) WHERE rn = 1
), r AS (SELECT server_id, count(DISTINCT started_at) - 1 AS restarts FROM fleet_servers GROUP BY ALL)
SELECT l.server_id, lower(rtrim(server_name)) AS server_name, product_version, cpu_count, physical_memory_mb,
  started_at, collected_at AS last_collected_at,
  CASE WHEN max_workers > 0 THEN max_workers ELSE 512 + (cpu_count - 4) * 16 END AS effective_max_workers, restarts
FROM l JOIN r USING (server_id)
"""
