"""Properties every report keeps, and what their physical plans may not contain."""

import datetime as dt
import importlib
import pkgutil
import random

from pyspark.sql import functions as F

import fleetlens.plans
from fleetlens.plans import relational, sessions, waits
from fleetlens.sources import read_any, read_table
from fleetlens.sources.tables import SCHEMAS

WAIT_KEY = ["server_id", "wait_type"]


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_wait_deltas_sum_to_last_less_first_without_resets(spark):
    rng = random.Random(17)
    t0 = dt.datetime(2024, 3, 1)
    rows = []
    for server in (1, 2, 3):
        for wait_type in ("LCK_M_X", "PAGEIOLATCH_SH", "CXPACKET", "WRITELOG"):
            tasks = wait = signal = 0
            for i in range(rng.randrange(2, 30)):
                if server == 3 and wait_type == "WRITELOG" and i == 5:
                    tasks = wait = signal = 0  # a restart: this key is left out below
                step = rng.randrange(0, 3)
                tasks, wait = tasks + step, wait + step * rng.randrange(0, 50)
                signal = min(wait, signal + rng.randrange(0, 5))
                rows.append((server, t0 + dt.timedelta(minutes=15 * i), wait_type, tasks, wait, signal, 40))
    counters = spark.createDataFrame(rows, SCHEMAS["wait_counters"])
    deltas = waits.wait_deltas(counters)
    reset_keys = deltas.filter("was_reset").select(*WAIT_KEY).distinct()
    assert reset_keys.count() == 1
    sums = deltas.join(reset_keys, WAIT_KEY, "left_anti").groupBy(*WAIT_KEY).agg(
        F.sum("wait_delta_ms").alias("total"), F.sum("tasks_delta").alias("tasks")
    )
    got = {(r.server_id, r.wait_type): (r.total, r.tasks) for r in sums.collect()}
    for (server, wait_type), (total, tasks) in got.items():
        series = sorted((r[1], r[3], r[4]) for r in rows if r[0] == server and r[2] == wait_type)
        assert total == series[-1][2] - series[0][2]
        # Unchanged polls are dropped, so only changed pairs add tasks.
        assert tasks <= series[-1][1] - series[0][1]
    assert len(got) >= 10


def test_deltas_do_not_depend_on_partitioning(spark, sf001):
    counters = read_table(spark, sf001, "wait_counters")
    one = waits.wait_deltas(counters.repartition(1))
    many = waits.wait_deltas(counters.repartition(7, "wait_type"))
    _same(one, many)


def test_servers_never_mix(spark, sf001):
    rows = read_table(spark, sf001, "request_samples")
    server = rows.select(F.min("server_id")).first()[0]
    alone = sessions.session_deltas(rows.filter(F.col("server_id") == server))
    together = sessions.session_deltas(rows).filter(F.col("server_id") == server)
    _same(alone, together)


def test_semi_and_anti_joins_partition_customers(spark, sf001):
    customer = read_any(spark, sf001, "customer")
    orders = read_any(spark, sf001, "orders")
    activity = relational.customer_activity(customer, orders)
    without = relational.customers_without_orders(customer, orders)
    assert activity.filter("ordered_in_year").count() + without.count() == customer.count()
    _same(activity.filter(~F.col("ordered_in_year")).select("c_custkey"), without.select("c_custkey"))


def _plan_nodes(plan):
    """Every node of a physical plan, looking through adaptive execution to its input plan."""
    stack, out = [plan], []
    while stack:
        node = stack.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            node = node.inputPlan()
        out.append(node)
        children = node.children()
        stack.extend(children.apply(i) for i in range(children.size()))
    return out


def test_batch_reports_run_no_python_and_no_unpartitioned_window(spark, sf0001):
    checked = 0
    for info in pkgutil.iter_modules(fleetlens.plans.__path__):
        module = importlib.import_module(f"fleetlens.plans.{info.name}")
        for name in dir(module):
            if not name.startswith("run_"):
                continue
            df = getattr(module, name)(spark, sf0001)
            for node in _plan_nodes(df._jdf.queryExecution().executedPlan()):
                kind = node.getClass().getSimpleName()
                assert "Python" not in kind and "Pandas" not in kind, (name, kind)
                if kind == "WindowExec" and node.partitionSpec().size() == 0:
                    # A single-group top-n is allowed: each input partition keeps its best
                    # rows (a window group limit or an ordered take) before one task ranks them.
                    below = {n.getClass().getSimpleName() for n in _plan_nodes(node.child())}
                    assert below & {"WindowGroupLimitExec", "TakeOrderedAndProjectExec"}, name
            checked += 1
    assert checked > 80
