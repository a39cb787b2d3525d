"""Tests for query plan properties that matter at scale: scan pruning, join elimination and skew handling."""

import re
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql.functions import reverse, spark_partition_id

from tests.support.metrics import measured
from tillhouse import ALL_DATES, DateWindow, Warehouse
from tillhouse.datasets import analysis
from tillhouse.datasets.customer_products import CUSTOMER_SEGMENTS
from tillhouse.datasets.lookups import with_line_names
from tillhouse.datasets.views import VIEWS
from tillhouse.marts.customers import CUSTOMER_ORDERS
from tillhouse.marts.sales import PRODUCT_SALES
from tillhouse.operators.relations import skewed_join
from tillhouse.reporting.builder import run_report
from tillhouse.session import overridden
from tillhouse.sources.tables import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

JUNE = DateWindow(date(2025, 6, 1), date(2025, 6, 30))


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Return a skewed warehouse where one customer has half of the orders, all with the same timestamp."""
    warehouse = Warehouse(
        spark, str(tmp_path_factory.mktemp("lopsided")), period="month"
    )
    orders_df = spark.range(24_000).selectExpr(
        "md5(string(id)) AS order_id",
        "IF(id % 2 = 0, 'placeholder', string(id)) AS customer_id",
        "DATE '2025-06-01' - int(id % 2 * id % 300) AS business_date",
        "timestamp_seconds(id % 2 * id) AS updated_at",
    )
    warehouse.append(ORDERS, orders_df)
    warehouse.append(ORDERS, orders_df.withColumn("order_id", reverse("order_id")))
    warehouse.append(CUSTOMERS, orders_df.select("customer_id").distinct())
    lines_df = orders_df.selectExpr(
        "order_id",
        "business_date",
        "left(order_id, 1) AS product_id",
        "false AS is_modifier",
    )
    warehouse.append(ORDER_ITEMS, lines_df)
    return warehouse


@contextmanager
def as_if_large(spark):
    """Temporarily configure Spark to plan queries on small tables as it would on large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def scanned_tables(plan):
    return re.findall(r"Location: .*/(\w+)\.parquet", plan)


def test_date_filter_is_pushed_down_and_unused_columns_are_pruned(warehouse, plan_of):
    plan = plan_of(PRODUCT_SALES.build(warehouse, JUNE))
    assert (
        "GreaterThanOrEqual(business_date,2025-06-01), LessThanOrEqual(business_date,2025-06-30)"
        in plan
    )
    assert "size_name" not in plan


def test_product_sales_counts_distinct_orders_with_single_shuffle(warehouse, plan_of):
    assert (
        plan_of(PRODUCT_SALES.build(warehouse, ALL_DATES)).count(
            "hashpartitioning(business_date"
        )
        == 1
    )


def test_report_scans_only_required_tables_and_uses_top_k_sort(warehouse, plan_of):
    since_june = {"field": "business_date", "op": "gte", "value": "2025-06-01"}
    plan = plan_of(
        run_report(
            warehouse,
            {"subject": "orders", "dimensions": ["status"], "filters": [since_june]},
        )
    )
    assert scanned_tables(plan) == ["fact_orders"]
    assert "GreaterThanOrEqual(business_date,2025-06-01)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "fact_order_items" not in scanned_tables(
        plan_of(run_report(warehouse, {"subject": "sales"}))
    )


def test_views_do_not_require_cross_joins_or_broadcasts(warehouse, plan_of):
    with as_if_large(warehouse.spark):
        for view in set(VIEWS.values()):
            assert not re.search("Cartesian|Broadcast", plan_of(view(warehouse)))


@pytest.mark.parametrize(
    "build",
    [
        lambda warehouse: CUSTOMER_ORDERS.build(warehouse, ALL_DATES),
        CUSTOMER_SEGMENTS.rows,
    ],
)
def test_hot_customer_key_does_not_skew_partitions(lopsided, build):
    with as_if_large(lopsided.spark):
        result_df = build(lopsided).withColumn("task", spark_partition_id())
        partition_sizes = [
            row["count"] for row in result_df.groupBy("task").count().collect()
        ]
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_join_to_large_customer_table_splits_skewed_partition(lopsided, plan_of):
    with as_if_large(lopsided.spark):
        orders_df = analysis.ORDERS.rows(lopsided, ["order_id", "phone_hash"])
        assert len(orders_df.collect()) == 48_000
        assert "skew=true" in plan_of(orders_df)


def test_join_to_large_product_table_splits_skewed_partition(spark, warehouse, plan_of):
    warehouse.append(
        PRODUCTS, spark.range(5_000).selectExpr("string(id) AS product_id")
    )
    name_exprs = ("md5(string(id)) AS product_name", "'' AS category_name")
    lines_df = spark.range(24_000).selectExpr(
        "string(id % 2 * id) AS product_id", *name_exprs
    )
    with as_if_large(spark):
        enriched_df = with_line_names(lines_df, warehouse)
        assert len(enriched_df.collect()) == 24_000
        assert "skew=true" in plan_of(enriched_df)


def test_skewed_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(0, 24_000, numPartitions=48).selectExpr(
        "id % 2 * id AS hub"
    )
    with as_if_large(spark), overridden(
        spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}
    ):
        joined_df = skewed_join(skewed_df, spark.range(24_000).toDF("hub"), ["hub"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 0.25 * sum(
        partition_sizes
    )


def test_single_day_report_reads_one_partition(lopsided):
    request = {
        "subject": "orders",
        "filters": [{"field": "business_date", "op": "eq", "value": "2025-03-02"}],
    }
    march_row_count = lopsided.read(
        ORDERS, DateWindow(date(2025, 3, 1), date(2025, 3, 31))
    ).count()
    with overridden(
        lopsided.spark, {"spark.sql.parquet.filterPushdown": "false"}
    ), measured(lopsided.spark) as metrics:
        assert len(run_report(lopsided, request).collect()) == 1
    assert metrics["inputRecords"] == march_row_count


def test_date_window_filters_order_children_before_aggregation(warehouse):
    plan = (
        analysis.ORDERS.rows(warehouse, ["payment_sum"], JUNE)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")
