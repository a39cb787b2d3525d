"""Tests for analytics with no SQL equivalent.

Graph algorithms are checked against brute-force references, and sketches against their error bounds.
"""

from collections import Counter
from datetime import date
from decimal import Decimal

from tests.support.plain_graphs import components, tree_metrics
from tests.support.plain_reading import (
    entity,
    field,
    objects,
    order_copies,
    read_dataset_polls,
    text,
)
from tests.support.results import assert_rows_equal, group_rows, collect_rows, stored
from tillhouse import Warehouse
from tillhouse.analytics import queries
from tillhouse.analytics.revenue import compare_with_targets
from tillhouse.analytics.sketches import estimate_active_customers
from tillhouse.sources.tables import DELIVERIES, ORDER_ITEMS, ORDERS, PRODUCTS


def test_category_tree_rollup_matches_reference(spark, tables):
    categories = {
        entity(entry["id"], "category"): entry
        for poll in read_dataset_polls(tables, "nomenclature")
        for entry in objects(field(poll["body"], "productCategories"))
        if text(entry.get("id"))
    }
    category_by_product = {
        product["product_id"]: product["category_id"]
        for product in stored(tables, PRODUCTS)
    }
    revenue = Counter()
    for item in stored(tables, ORDER_ITEMS):
        revenue[category_by_product.get(item["product_id"])] += item["net_revenue"]
    parents = {
        category_id: entity(entry.get("parentId"), "category")
        for category_id, entry in categories.items()
    }
    expected = [
        {
            "category_id": metrics["node"],
            "category_name": text(categories[metrics["node"]].get("name")),
            "root_id": metrics["root"],
            "depth": metrics["depth"],
            "subtree_categories": metrics["subtree_nodes"],
            "own_revenue": revenue[metrics["node"]],
            "subtree_revenue": metrics["subtree_amount"],
        }
        for metrics in tree_metrics(parents, revenue)
    ]
    assert_rows_equal(queries.category_tree_rollup(spark, tables), expected)


def test_linked_identities_match_connected_components(spark, tables):
    edges = [
        (
            order["customer_id"],
            tuple(
                (id_type, order[id_type])
                for id_type in ("phone_hash", "account")
                if order[id_type]
            ),
        )
        for order in order_copies(tables)
        if order["customer_id"]
    ]
    groups = components(nodes for _, nodes in edges)
    primary_nodes = {customer: nodes[0] for customer, nodes in edges}
    expected = []
    for customer, primary_node in primary_nodes.items():
        members = [
            candidate
            for candidate, node in primary_nodes.items()
            if node in groups[primary_node]
        ]
        id_type_counts = Counter(id_type for id_type, _ in groups[primary_node])
        expected.append(
            {
                "customer_id": customer,
                "group_id": min(members),
                "group_customers": len(members),
                "group_phones": id_type_counts["phone_hash"],
                "group_accounts": id_type_counts["account"],
            }
        )
    assert_rows_equal(queries.link_customer_identities(spark, tables), expected)


def test_approx_percentiles_are_within_rank_error_bounds(spark, tables):
    samples = {}
    for delivery in stored(tables, DELIVERIES):
        month = delivery["business_date"].replace(day=1)
        keys = [
            ("total", None, None),
            ("month", month, None),
            ("branch_month", month, delivery["organization_id"]),
        ]
        for key in keys if delivery["delivery_minutes"] is not None else []:
            samples.setdefault(key, []).append(float(delivery["delivery_minutes"]))
    rows = collect_rows(queries.approx_delivery_percentiles(spark, tables))
    estimates = group_rows(rows, "level", "month_start", "organization_id")
    assert estimates.keys() == samples.keys()
    for key, (row,) in estimates.items():
        values = samples[key]
        assert row["deliveries"] == len(values)
        assert (
            min(values)
            <= row["p50_minutes"]
            <= row["p90_minutes"]
            <= row["p95_minutes"]
            <= max(values)
        )
        for percentile in (50, 90, 95):
            estimate, tolerance = row[f"p{percentile}_minutes"], 0.01 + 1 / len(values)
            assert (
                sum(value < estimate for value in values) / len(values)
                <= percentile / 100 + tolerance
            )
            assert (
                sum(value <= estimate for value in values) / len(values)
                >= percentile / 100 - tolerance
            )


def test_approx_active_customers_are_within_error_bounds(spark, tables):
    orders = [order for order in stored(tables, ORDERS) if order["customer_id"]]
    orders_by_scope = {
        ("branch", *key): group
        for key, group in group_rows(orders, "organization_id").items()
    }
    orders_by_scope["chain", None] = orders
    rows = collect_rows(queries.approx_active_customers(spark, tables))
    assert len(rows) == sum(
        len(group_rows(group, "business_date")) for group in orders_by_scope.values()
    )
    for row in rows:
        group = orders_by_scope[row["level"], row["organization_id"]]
        order_ages = [
            ((row["business_date"] - order["business_date"]).days, order["customer_id"])
            for order in group
        ]
        assert row["orders_count"] == sum(age == 0 for age, _ in order_ages)
        for days in (1, 7, 30):
            exact_count = len(
                {customer for age, customer in order_ages if 0 <= age < days}
            )
            assert abs(row[f"customers_{days}d"] - exact_count) <= max(
                2, 0.05 * exact_count
            )


def test_approx_active_customers_stay_accurate_at_high_cardinality(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), period="month")
    # Each day has 20,000 customers, half of whom also ordered the previous day.
    orders_df = spark.range(10 * 20_000).selectExpr(
        "DATE '2025-06-01' + int(id DIV 20000) AS business_date",
        "string(id % 3) AS organization_id",
        "string(id - id DIV 20000 * 10000) AS customer_id",
    )
    warehouse.replace(ORDERS, orders_df)
    for row in estimate_active_customers(warehouse).filter("level = 'chain'").collect():
        for days in (1, 7, 30):
            exact_count = 10_000 * (min(days, row.business_date.day) + 1)
            assert abs(row[f"customers_{days}d"] - exact_count) <= 0.05 * exact_count


def test_target_comparison_keeps_unmatched_sales_and_targets(spark):
    month_start = date(2025, 5, 1)
    sales = {"met": 100, "missed": 99, "zero target": 1, None: 5}
    targets = {"met": 100, "missed": 100, "zero target": 0, "idle": 10}
    result_df = compare_with_targets(
        spark.createDataFrame(
            [
                (branch, date(2025, 5, 20), Decimal(amount))
                for branch, amount in sales.items()
            ],
            "organization_id string, business_date date, net_revenue decimal(14,2)",
        ),
        spark.createDataFrame(
            [
                (branch, month_start, Decimal(amount))
                for branch, amount in targets.items()
            ],
            "organization_id string, month_start date, target_revenue decimal(18,2)",
        ),
    )
    assert {
        row.organization_id: (row.gap, row.attainment, row.outcome)
        for row in result_df.collect()
    } == {
        "met": (0, 1, "met"),
        "missed": (-1, Decimal("0.99"), "missed"),
        "zero target": (1, None, "met"),
        "idle": (-10, 0, "no_sales"),
        None: (5, None, "no_target"),
    }
