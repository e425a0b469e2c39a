"""Relational reports over the order tables (customers, orders, line items, parts, suppliers, nations).

They answer the everyday questions of a reporting team with plain joins, grouping,
windows and set operations, and double as worked examples of each join and
aggregate form: outer joins that keep parents without children, anti and semi
joins, exists flags, multi-way joins, per-parent top-n, set operations and scalar
subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.timeexpr import ntz
from fleetlens.operators.topk import top_n_per_group
from fleetlens.sources import read_any


def customer_order_totals(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Every customer with its number of orders and their total price, zero when it has none."""
    per_customer = orders.groupBy(F.col("o_custkey").alias("c_custkey")).agg(
        F.count("o_orderkey").alias("orders"), F.sum("o_totalprice").alias("total_price")
    )
    return customer.join(per_customer, "c_custkey", "left").select(
        "c_custkey", "c_name", F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("total_price", F.lit(0.0)).alias("total_price"),
    )


def customer_activity(customer: DataFrame, orders: DataFrame, year: int = 1998) -> DataFrame:
    """Each customer with a flag for having ordered in ``year``, and the count of such orders.

    The year is a range on the order date, so the filter reaches the Parquet scan.
    """
    in_year = orders.filter(
        (F.col("o_orderdate") >= ntz(f"{year}-01-01 00:00:00")) & (F.col("o_orderdate") < ntz(f"{year + 1}-01-01 00:00:00"))
    )
    counts = in_year.groupBy(F.col("o_custkey").alias("c_custkey")).agg(F.count("*").alias("orders_in_year"))
    return customer.join(counts, "c_custkey", "left").select(
        "c_custkey", "c_name", "c_mktsegment",
        counts["orders_in_year"].isNotNull().alias("ordered_in_year"),
        F.coalesce("orders_in_year", F.lit(0)).alias("orders_in_year"),
    )


def customers_without_orders(customer: DataFrame, orders: DataFrame, year: int = 1998) -> DataFrame:
    """Customers who placed no order in ``year`` (an anti join)."""
    in_year = orders.filter(
        (F.col("o_orderdate") >= ntz(f"{year}-01-01 00:00:00")) & (F.col("o_orderdate") < ntz(f"{year + 1}-01-01 00:00:00"))
    )
    return customer.join(in_year, customer["c_custkey"] == in_year["o_custkey"], "left_anti").select(
        "c_custkey", "c_name", "c_nationkey"
    )


def orders_by_month(orders: DataFrame, min_orders: int = 1) -> DataFrame:
    """Orders and revenue per year and month, keeping months with at least ``min_orders`` orders."""
    return (
        orders.groupBy(F.year("o_orderdate").alias("year"), F.month("o_orderdate").alias("month"))
        .agg(F.count("*").alias("orders"), F.sum("o_totalprice").alias("revenue"),
             F.count("o_orderpriority").alias("with_priority"))
        .filter(F.col("orders") >= min_orders)
    )


def region_nation_summary(region: DataFrame, nation: DataFrame, customer: DataFrame, supplier: DataFrame) -> DataFrame:
    """Per region and nation: customers, suppliers and average account balances (a four-table join)."""
    cust = customer.groupBy(F.col("c_nationkey").alias("n_nationkey")).agg(
        F.count("*").alias("customers"), F.avg("c_acctbal").alias("avg_customer_balance")
    )
    supp = supplier.groupBy(F.col("s_nationkey").alias("n_nationkey")).agg(
        F.count("*").alias("suppliers"), F.avg("s_acctbal").alias("avg_supplier_balance")
    )
    return (
        nation.join(region, nation["n_regionkey"] == region["r_regionkey"])
        .join(cust, "n_nationkey", "left")
        .join(supp, "n_nationkey", "left")
        .select(
            "r_name", "n_name", F.coalesce("customers", F.lit(0)).alias("customers"),
            F.coalesce("suppliers", F.lit(0)).alias("suppliers"), "avg_customer_balance", "avg_supplier_balance",
        )
    )


def latest_orders_per_customer(orders: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's ``n`` most recent orders (customers without orders give no row)."""
    order = [F.col("o_orderdate").desc(), F.col("o_orderkey").desc()]
    return top_n_per_group(orders.where("o_custkey is not null"), ["o_custkey"], order, n).select(
        "o_custkey", "rank", "o_orderkey", "o_orderdate", "o_totalprice"
    )


def brands_by_year(part: DataFrame, lineitem: DataFrame, year_a: int = 1996, year_b: int = 1997) -> DataFrame:
    """Part brands shipped in one year, the other, both or only the first (union, intersection, difference)."""
    def brands(year: int) -> DataFrame:
        shipped = lineitem.filter(
            (F.col("l_shipdate") >= ntz(f"{year}-01-01 00:00:00")) & (F.col("l_shipdate") < ntz(f"{year + 1}-01-01 00:00:00"))
        ).select(F.col("l_partkey").alias("p_partkey")).distinct()
        return part.join(shipped, "p_partkey", "left_semi").select("p_brand").distinct()

    a, b = brands(year_a), brands(year_b)
    either = a.union(b).distinct().withColumn("set", F.lit("either"))
    both = a.intersect(b).withColumn("set", F.lit("both"))
    only_a = a.subtract(b).withColumn("set", F.lit("only_first"))
    return either.unionByName(both).unionByName(only_a).select("set", "p_brand")


def customers_above_average(customer: DataFrame) -> DataFrame:
    """Customers whose balance is above the average balance of all customers (a scalar subquery)."""
    avg = customer.agg(F.avg("c_acctbal"))
    return customer.filter(F.col("c_acctbal") > avg.scalar()).select("c_custkey", "c_name", "c_acctbal")


def top_customers_by_nation(customer: DataFrame, nation: DataFrame, n: int = 5) -> DataFrame:
    """Per nation, its ``n`` highest-balance customer names joined into one text, highest first.

    The list is capped at ``n`` by design (a top-n report), so each group holds at most n names.
    """
    top = top_n_per_group(customer, ["c_nationkey"], [F.col("c_acctbal").desc(), F.col("c_custkey")], n)
    listed = top.groupBy("c_nationkey").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("rank", "c_name"))), lambda x: x["c_name"]),
                     ", ").alias("top_customers")
    )
    return nation.join(listed, nation["n_nationkey"] == listed["c_nationkey"]).select(
        "n_nationkey", "n_name", "top_customers"
    )


def part_order_coverage(part: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Parts and the line items that ship them, kept from both sides (a full outer join).

    One row per part with its line-item count, plus one row per unknown part key found
    only in line items; ``status`` says which side is missing.
    """
    shipped = lineitem.groupBy(F.col("l_partkey").alias("p_partkey")).agg(F.count("*").alias("lines"))
    joined = part.select("p_partkey", "p_name", F.lit(True).alias("known")).join(shipped, "p_partkey", "full")
    return joined.select(
        "p_partkey", "p_name", F.coalesce("lines", F.lit(0)).alias("lines"),
        F.when(F.col("known").isNull(), "unknown part").when(F.col("lines").isNull(), "never shipped")
        .otherwise("shipped").alias("status"),
    )


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_any(spark, root, name)


def run_customer_order_totals(spark: SparkSession, root: str) -> DataFrame:
    return customer_order_totals(_t(spark, root, "customer"), _t(spark, root, "orders"))


def run_customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return customer_activity(_t(spark, root, "customer"), _t(spark, root, "orders"))


def run_customers_without_orders(spark: SparkSession, root: str) -> DataFrame:
    return customers_without_orders(_t(spark, root, "customer"), _t(spark, root, "orders"))


def run_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    return orders_by_month(_t(spark, root, "orders"))


def run_region_nation_summary(spark: SparkSession, root: str) -> DataFrame:
    return region_nation_summary(_t(spark, root, "region"), _t(spark, root, "nation"), _t(spark, root, "customer"),
                                 _t(spark, root, "supplier"))


def run_latest_orders_per_customer(spark: SparkSession, root: str) -> DataFrame:
    return latest_orders_per_customer(_t(spark, root, "orders"))


def run_brands_by_year(spark: SparkSession, root: str) -> DataFrame:
    return brands_by_year(_t(spark, root, "part"), _t(spark, root, "lineitem"))


def run_customers_above_average(spark: SparkSession, root: str) -> DataFrame:
    return customers_above_average(_t(spark, root, "customer"))


def run_top_customers_by_nation(spark: SparkSession, root: str) -> DataFrame:
    return top_customers_by_nation(_t(spark, root, "customer"), _t(spark, root, "nation"))


def run_part_order_coverage(spark: SparkSession, root: str) -> DataFrame:
    return part_order_coverage(_t(spark, root, "part"), _t(spark, root, "lineitem"))


# DuckDB statement of customer_order_totals.
CUSTOMER_ORDER_TOTALS_SQL = """
SELECT c.c_custkey, c.c_name, count(o.o_orderkey) AS orders, coalesce(sum(o.o_totalprice), 0.0) AS total_price
FROM customer c LEFT JOIN orders o ON o.o_custkey = c.c_custkey GROUP BY c.c_custkey, c.c_name
"""

# DuckDB statement of customer_activity for 1998.
CUSTOMER_ACTIVITY_SQL = """
WITH y AS (SELECT o_custkey, count(*) AS n FROM orders
           WHERE o_orderdate >= TIMESTAMP '1998-01-01' AND o_orderdate < TIMESTAMP '1999-01-01' GROUP BY ALL)
SELECT c_custkey, c_name, c_mktsegment, y.n IS NOT NULL AS ordered_in_year, coalesce(y.n, 0) AS orders_in_year
FROM customer c LEFT JOIN y ON y.o_custkey = c.c_custkey
"""

# DuckDB statement of customers_without_orders for 1998.
CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c_custkey, c_name, c_nationkey FROM customer c WHERE NOT EXISTS (
  SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey
    AND o_orderdate >= TIMESTAMP '1998-01-01' AND o_orderdate < TIMESTAMP '1999-01-01')
"""

# DuckDB statement of orders_by_month.
ORDERS_BY_MONTH_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year, CAST(month(o_orderdate) AS INTEGER) AS month, count(*) AS orders,
  sum(o_totalprice) AS revenue, count(o_orderpriority) AS with_priority
FROM orders GROUP BY ALL HAVING count(*) >= 1
"""

# DuckDB statement of region_nation_summary.
REGION_NATION_SUMMARY_SQL = """
WITH c AS (SELECT c_nationkey, count(*) AS customers, avg(c_acctbal) AS ac FROM customer GROUP BY ALL),
s AS (SELECT s_nationkey, count(*) AS suppliers, avg(s_acctbal) AS asb FROM supplier GROUP BY ALL)
SELECT r_name, n_name, coalesce(customers, 0) AS customers, coalesce(suppliers, 0) AS suppliers,
  ac AS avg_customer_balance, asb AS avg_supplier_balance
FROM nation JOIN region ON n_regionkey = r_regionkey
LEFT JOIN c ON c.c_nationkey = n_nationkey LEFT JOIN s ON s.s_nationkey = n_nationkey
"""

# DuckDB statement of latest_orders_per_customer with n 3.
LATEST_ORDERS_PER_CUSTOMER_SQL = """
SELECT * FROM (
  SELECT o_custkey, CAST(row_number() OVER (PARTITION BY o_custkey ORDER BY o_orderdate DESC, o_orderkey DESC) AS INTEGER) AS rank,
    o_orderkey, o_orderdate, o_totalprice FROM orders WHERE o_custkey IS NOT NULL) WHERE rank <= 3
"""

# DuckDB statement of brands_by_year for 1996 and 1997.
BRANDS_BY_YEAR_SQL = """
WITH a AS (SELECT DISTINCT p_brand FROM part WHERE p_partkey IN (SELECT l_partkey FROM lineitem
           WHERE l_shipdate >= TIMESTAMP '1996-01-01' AND l_shipdate < TIMESTAMP '1997-01-01')),
b AS (SELECT DISTINCT p_brand FROM part WHERE p_partkey IN (SELECT l_partkey FROM lineitem
           WHERE l_shipdate >= TIMESTAMP '1997-01-01' AND l_shipdate < TIMESTAMP '1998-01-01'))
SELECT 'either' AS set, p_brand FROM (SELECT * FROM a UNION SELECT * FROM b)
UNION ALL SELECT 'both', p_brand FROM (SELECT * FROM a INTERSECT SELECT * FROM b)
UNION ALL SELECT 'only_first', p_brand FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
"""

# DuckDB statement of customers_above_average.
CUSTOMERS_ABOVE_AVERAGE_SQL = """
SELECT c_custkey, c_name, c_acctbal FROM customer WHERE c_acctbal > (SELECT avg(c_acctbal) FROM customer)
"""

# DuckDB statement of top_customers_by_nation with n 5.
TOP_CUSTOMERS_BY_NATION_SQL = """
WITH t AS (SELECT c_nationkey, c_name, row_number() OVER (PARTITION BY c_nationkey ORDER BY c_acctbal DESC, c_custkey) AS r
           FROM customer)
SELECT n_nationkey, n_name, string_agg(c_name, ', ' ORDER BY r) AS top_customers
FROM nation JOIN t ON t.c_nationkey = n_nationkey WHERE r <= 5 GROUP BY n_nationkey, n_name
"""

# DuckDB statement of part_order_coverage.
PART_ORDER_COVERAGE_SQL = """
WITH s AS (SELECT l_partkey, count(*) AS lines FROM lineitem GROUP BY ALL)
SELECT coalesce(p_partkey, l_partkey) AS p_partkey, p_name, coalesce(lines, 0) AS lines,
  CASE WHEN known IS NULL THEN 'unknown part' WHEN lines IS NULL THEN 'never shipped' ELSE 'shipped' END AS status
FROM (SELECT *, true AS known FROM part) FULL JOIN s ON s.l_partkey = p_partkey
"""
