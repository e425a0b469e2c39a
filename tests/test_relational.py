import pytest

from fleetlens.plans import relational
from tests.oracle import assert_matches

NAMES = ["customer_order_totals", "customer_activity", "customers_without_orders", "orders_by_month",
         "region_nation_summary", "latest_orders_per_customer", "brands_by_year", "customers_above_average",
         "top_customers_by_nation", "part_order_coverage"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_relational_matches_sql(spark, request, folder, name):
    root = request.getfixturevalue(folder)
    run = getattr(relational, f"run_{name}")
    assert_matches(run(spark, root), root, getattr(relational, f"{name.upper()}_SQL"))


def test_anti_and_semi_partition_customers(spark, sf001):
    cust = relational.read_any(spark, sf001, "customer")
    orders = relational.read_any(spark, sf001, "orders")
    without = relational.customers_without_orders(cust, orders).count()
    act = relational.customer_activity(cust, orders)
    assert act.filter("ordered_in_year").count() + without == cust.count()
