"""Server counters: buffer-pool memory and worker-thread saturation.

``memory_counters`` reads polls of the performance counters (one value per object,
counter and instance); ``worker_saturation`` reads polls of the schedulers. Both
report each server's latest poll and read optional exports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.numeric import int_div
from fleetlens.operators.polls import distinct_rows, latest_poll

# Counters reported by default, as (object name ending, counter name). A named instance
# prefixes the object with its own service name, hence the match on the ending.
MEMORY_COUNTERS = (
    (":Buffer Manager", "Page life expectancy"),
    (":Buffer Node", "Page life expectancy"),
    (":Buffer Manager", "Stolen pages"),
    (":Memory Manager", "Stolen Server Memory (KB)"),
)
PAGE_LIFE = "Page life expectancy"
# Stolen memory is published in 8 KB pages by older servers and in KB by newer ones.
STOLEN_PAGES = "Stolen pages"
STOLEN_KB = "Stolen Server Memory (KB)"


def memory_counters(
    perf_counters: DataFrame, counters: Sequence[tuple[str, str]] = MEMORY_COUNTERS
) -> DataFrame:
    """Page life expectancy per buffer manager and per NUMA node, and stolen memory in MB.

    ``counters`` lists the (object ending, counter) pairs to report. Stolen pages become
    MB by ``div 128`` and stolen KB by ``div 1024``; other counters keep their value
    (page life expectancy in seconds). One row per counter instance at each server's
    latest poll.
    """
    latest = distinct_rows(latest_poll(perf_counters))
    obj = F.rtrim("object_name")
    name = F.rtrim("counter_name")
    wanted = F.lit(False)
    for ending, counter in counters:
        wanted = wanted | (obj.endswith(ending) & (name == counter))
    value = (
        F.when(name == STOLEN_PAGES, int_div("cntr_value", F.lit(128)))
        .when(name == STOLEN_KB, int_div("cntr_value", F.lit(1024)))
        .otherwise(F.col("cntr_value"))
    )
    return latest.filter(wanted).select(
        "server_id",
        "collected_at",
        obj.alias("object_name"),
        name.alias("counter_name"),
        F.rtrim("instance_name").alias("instance_name"),
        value.alias("value"),
        F.when(name.isin(STOLEN_PAGES, STOLEN_KB), "MB").when(name == PAGE_LIFE, "seconds").alias("unit"),
    )
