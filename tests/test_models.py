"""Tests for model accuracy on holdout data, absence of data leakage, and recovery of injected effects."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, when

from tests.support.results import (
    assert_rows_equal,
    group_rows,
    collect_rows,
    stored,
    total,
)
from tillhouse import DateWindow, Warehouse
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.models import queries, recommendations
from tillhouse.models.anomalies import score_branch_anomalies
from tillhouse.models.forecast import backtest, forecast_revenue
from tillhouse.models.late_delivery_cost import estimate_losses
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_chance import score_holdout
from tillhouse.sources.tables import DELIVERIES, ORDER_ITEMS, ORDERS


@pytest.fixture(scope="module")
def large(data_dir):
    return str(data_dir / "sf0.1")


def last_day(data_path):
    return max(order["business_date"] for order in stored(data_path, ORDERS))


def test_forecast_rows(spark, tables):
    first_test_day = last_day(tables) - timedelta(days=14)
    daily_orders = group_rows(
        stored(tables, ORDERS), "organization_id", "business_date"
    )
    expected = [
        {
            "organization_id": branch,
            "business_date": first_test_day + timedelta(offset),
            "actual_revenue": total(
                daily_orders.get((branch, first_test_day + timedelta(offset)), []),
                "net_revenue",
            ),
            "baseline_revenue": total(
                daily_orders.get(
                    (branch, first_test_day + timedelta(offset % 7 - 7)), []
                ),
                "net_revenue",
            ),
        }
        for branch in {
            branch for branch, day in daily_orders if branch and day < first_test_day
        }
        for offset in range(14)
    ]
    forecast_df = queries.forecast_branch_revenue(spark, tables)
    assert_rows_equal(forecast_df.drop("forecast_revenue"), expected)
    assert all(
        0 <= row["forecast_revenue"] < float("inf") for row in collect_rows(forecast_df)
    )


def test_forecast_outperforms_baseline_for_most_branches(spark, large):
    def sum_squared_errors(rows, column):
        return sum(
            (float(row[column]) - float(row["actual_revenue"])) ** 2 for row in rows
        )

    branches = group_rows(
        collect_rows(queries.forecast_branch_revenue(spark, large)), "organization_id"
    ).values()
    active_branches = [rows for rows in branches if total(rows, "actual_revenue")]
    wins = sum(
        sum_squared_errors(rows, "forecast_revenue")
        < sum_squared_errors(rows, "baseline_revenue")
        for rows in active_branches
    )
    assert wins >= 0.7 * len(active_branches)


def test_forecast_extrapolates_trend_and_weekly_seasonality_for_old_and_new_branches(
    spark,
):
    daily_df = spark.range(2 * 214).selectExpr(
        "string(id % 2) AS organization_id",
        "DATE '2024-12-01' + int(id DIV 2) AS business_date",
        "100 AS orders",
        "CAST(pow(1.005, id DIV 2) * IF(weekday(business_date) < 5, 1000, 1500) AS decimal(18,2)) AS revenue",
    )
    daily_df = daily_df.filter(
        "organization_id = '0' OR business_date >= DATE '2025-05-20'"
    )
    joined_rows = (
        forecast_revenue(daily_df, date(2025, 6, 18))
        .join(daily_df, ["organization_id", "business_date"])
        .collect()
    )
    assert len(joined_rows) == 2 * 14
    assert all(
        row.forecast_revenue == pytest.approx(float(row.revenue), rel=0.01)
        for row in joined_rows
    )


def test_forecast_does_not_leak_holdout_data(warehouse):
    original_rows = collect_rows(backtest(warehouse).drop("actual_revenue"))
    is_holdout = col("business_date") >= get_latest_order_date(warehouse) - timedelta(
        days=14
    )
    inflated_revenue = when(is_holdout, 5_000).otherwise(col("net_revenue"))
    warehouse.replace(
        ORDERS, warehouse.read(ORDERS).withColumn("net_revenue", inflated_revenue)
    )
    assert_rows_equal(original_rows, backtest(warehouse))


def test_recommendations_outperform_popularity_baseline(spark, large):
    holdout_start = last_day(large) - timedelta(days=27)
    orders = {
        order["order_id"]: order
        for order in stored(large, ORDERS)
        if order["customer_id"]
    }
    training, holdout = {}, {}
    for line in stored(large, ORDER_ITEMS):
        order = orders.get(line["order_id"])
        if (
            order
            and line["product_id"]
            and not (line["is_deleted"] or line["is_modifier"])
        ):
            split = training if order["business_date"] < holdout_start else holdout
            split.setdefault(order["customer_id"], set()).add(line["product_id"])
    buyer_counts = Counter(
        product for purchased in training.values() for product in purchased
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recs_by_customer = group_rows(
        collect_rows(queries.recommend_menu_items(spark, large).orderBy("position")),
        "customer_id",
    )
    assert recs_by_customer.keys() == {(customer,) for customer in training}
    hits = baseline_hits = 0
    for (customer,), rows in recs_by_customer.items():
        products = {row["product_id"] for row in rows}
        scores = [row["score"] for row in rows]
        assert [row["position"] for row in rows] == [1, 2, 3, 4, 5]
        assert len((products & buyer_counts.keys()) - training[customer]) == 5
        assert scores == sorted(scores, reverse=True)
        holdout_products = holdout.get(customer, set())
        hits += len(products & holdout_products)
        unpurchased = [
            product for product in popular_products if product not in training[customer]
        ]
        baseline_hits += len(holdout_products.intersection(unpurchased[:5]))
    assert hits >= 1.25 * baseline_hits


def test_recommendations_are_independent_of_batch_size_and_handle_few_candidates(
    spark, monkeypatch
):
    baskets = {
        "everything": "abcdefg",
        "nearly": "abcde",
        "one": "a",
        "two": "bc",
        "three": "cfg",
    }
    rows = [
        (customer, product)
        for customer, products in baskets.items()
        for product in products
    ]
    purchases_df = spark.createDataFrame(rows, "customer_id string, product_id string")
    single_batch_rows = collect_rows(recommend_products(purchases_df))
    assert Counter(row["customer_id"] for row in single_batch_rows) == {
        "nearly": 2,
        "one": 5,
        "two": 5,
        "three": 4,
    }
    scores = {
        row["product_id"]: row["score"]
        for row in single_batch_rows
        if row["customer_id"] == "one"
    }
    assert scores == pytest.approx(
        {
            "d": 2 / 6**0.5,
            "e": 2 / 6**0.5,
            "b": 2 / 3,
            "c": 2 / 12**0.5,
            "f": 1 / 6**0.5,
        }
    )
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_RUN", 2)
    assert_rows_equal(recommend_products(purchases_df), single_batch_rows)


def test_repeat_purchase_examples_and_labels(spark, tables):
    delivery_order_ids = {
        delivery["order_id"] for delivery in stored(tables, DELIVERIES)
    }
    as_of_date = last_day(tables)
    expected = [
        {
            **order,
            "came_back": any(
                0 < (other["business_date"] - order["business_date"]).days <= 30
                for other in customer_orders
            ),
        }
        for (customer,), customer_orders in group_rows(
            stored(tables, ORDERS), "customer_id"
        ).items()
        for order in customer_orders
        if customer
        and order["order_id"] in delivery_order_ids
        and 30 <= (as_of_date - order["business_date"]).days <= 59
    ]
    scored_df = queries.predict_repeat_after_delivery(spark, tables)
    assert_rows_equal(scored_df.drop("repeat_probability"), expected)
    assert all(0 <= row["repeat_probability"] <= 1 for row in collect_rows(scored_df))


def test_repeat_probabilities_meet_auc_and_calibration_thresholds(spark, large):
    scored = queries.predict_repeat_after_delivery(spark, large).toArrow()
    labels = scored["came_back"].to_numpy()
    probabilities = scored["repeat_probability"].to_numpy()
    roc_auc = (
        np.sign(np.subtract.outer(probabilities[labels], probabilities[~labels])).mean()
        + 1
    ) / 2
    assert roc_auc >= 0.64
    assert abs(probabilities.mean() - labels.mean()) <= 0.1


def test_repeat_probability_does_not_leak_future_orders(spark, data_dir):
    warehouse = Warehouse.temporary(spark, str(data_dir / "sf0.01"))
    is_within_cutoff = col("business_date") <= get_latest_order_date(
        warehouse
    ) - timedelta(days=45)
    original_rows = collect_rows(
        score_holdout(warehouse).filter(is_within_cutoff).drop("came_back")
    )
    warehouse.replace(
        ORDERS,
        warehouse.read(ORDERS).withColumn(
            "customer_id", when(is_within_cutoff, col("customer_id"))
        ),
    )
    assert_rows_equal(original_rows, score_holdout(warehouse))


def test_injected_anomalies_are_flagged_with_few_false_positives(spark, large):
    warehouse = Warehouse.temporary(spark, large)
    orders_df = warehouse.read(ORDERS)
    deliveries_df = warehouse.read(DELIVERIES)
    busiest_days_df = (
        deliveries_df.groupBy("organization_id", "business_date")
        .count()
        .orderBy(desc("count"), "business_date")
    )
    (branch, day, _), *_ = busiest_days_df.take(1)
    is_injected = (col("organization_id") == branch) & (col("business_date") == day)
    revenue = when(is_injected, col("net_revenue") * 6).otherwise(col("net_revenue"))
    warehouse.replace(ORDERS, orders_df.withColumn("net_revenue", revenue))
    warehouse.replace(
        DELIVERIES,
        deliveries_df.withColumn(
            "is_late", when(is_injected, True).otherwise(col("is_late"))
        ),
    )
    rows = collect_rows(score_branch_anomalies(warehouse))
    anomalies = group_rows(
        (row for row in rows if row["is_anomaly"]), "organization_id", "business_date"
    )
    assert {"net_revenue", "avg_check", "late_rate"} <= {
        row["metric"] for row in anomalies[branch, day]
    }
    assert total(rows, "is_anomaly") < 0.01 * len(rows)


def test_anomaly_scores_cover_completed_trading_days_and_ignore_future_data(
    warehouse, awkward
):
    rows = collect_rows(score_branch_anomalies(warehouse))
    as_of_date = last_day(awkward)
    expected_keys = {
        key
        for key in group_rows(
            stored(awkward, ORDERS), "business_date", "organization_id"
        )
        if key[0] < as_of_date
    }
    assert expected_keys <= group_rows(rows, "business_date", "organization_id").keys()
    assert all(
        (row["score"] is None) == (row["not_scored"] is not None) for row in rows
    )
    warehouse.replace(
        ORDERS, warehouse.read(ORDERS, DateWindow(end=as_of_date - timedelta(days=7)))
    )
    cutoff_date = get_latest_order_date(warehouse)
    assert_rows_equal(
        score_branch_anomalies(warehouse),
        [row for row in rows if row["business_date"] < cutoff_date],
    )


def test_day_without_orders_is_anomalous_for_busy_branch(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), period="month")
    orders_df = spark.range(40 * 50).selectExpr(
        "DATE '2025-05-01' + int(id DIV 50) AS business_date",
        "'busy' AS organization_id",
        "CAST(100 + id % 7 * 50 AS decimal(14,2)) AS net_revenue",
        "timestamp_seconds(id) AS updated_at",
    )
    warehouse.replace(ORDERS, orders_df.filter("business_date <> DATE '2025-06-01'"))
    anomalies = (
        score_branch_anomalies(warehouse).filter("is_anomaly AND score < 0").collect()
    )
    assert {(str(row.business_date), row.metric) for row in anomalies} == {
        ("2025-06-01", "orders"),
        ("2025-06-01", "net_revenue"),
    }


def test_anomaly_baseline_accounts_for_steady_growth(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), period="month")
    order_numbers_df = spark.range(140).selectExpr(
        "id AS day", "explode(sequence(1, int(200 * pow(1.007, id)))) AS number"
    )
    orders_df = order_numbers_df.selectExpr(
        "DATE '2025-01-06' + int(day) AS business_date",
        "'growing' AS organization_id",
        "CAST(100 + number % 7 * 50 AS decimal(14,2)) AS net_revenue",
    )
    warehouse.replace(ORDERS, orders_df)
    rows = (
        score_branch_anomalies(warehouse)
        .filter("metric = 'orders' AND business_date >= DATE '2025-04-01'")
        .collect()
    )
    assert len(rows) > 50
    assert all(row.expected == pytest.approx(row.observed, rel=0.03) for row in rows)


@pytest.mark.parametrize(
    ("late_return_rate", "expected_loss"), [(0.3, 200 * 100), (0.5, 0)]
)
def test_late_delivery_loss_estimate_controls_for_confounder(
    spark, late_return_rate, expected_loss
):
    # Frequent customers always reorder and have no late deliveries; new customers reorder at 50%, or late_return_rate if late.
    orders_df = spark.range(3_000).selectExpr(
        "DATE '2025-05-01' AS business_date",
        "'only' AS organization_id",
        "id < 1000 AS is_late",
        "IF(id < 2000, 1, 50) AS recent_orders",
        f"id >= 2000 OR id % 1000 < 1000 * IF(id < 1000, {late_return_rate}, 0.5) AS came_back",
        "IF(came_back, 100 * recent_orders, 0) AS revenue_after",
    )
    (branch,) = estimate_losses(orders_df, DateWindow()).collect()
    assert float(branch.lost_revenue_estimate) == pytest.approx(expected_loss, rel=0.03)
    assert (
        branch.lost_revenue_low
        < branch.lost_revenue_estimate
        < branch.lost_revenue_high
    )
