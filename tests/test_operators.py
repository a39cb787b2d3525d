"""Tests comparing the generic operators with brute-force reference implementations."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support.plain_graphs import components, tree_metrics
from tests.support.results import assert_rows_equal, group_rows, collect_rows
from tillhouse.operators import ordering
from tillhouse.operators.graphs import connected_components, roll_up_tree
from tillhouse.operators.ordering import with_position, with_running_totals
from tillhouse.operators.percentiles import aggregate_with_percentiles
from tillhouse.operators.relations import skewed_join


@pytest.mark.parametrize("rows_per_window", [1, 30, 1_000])
def test_running_totals_match_window_functions(spark, monkeypatch, rows_per_window):
    monkeypatch.setattr(ordering, "ROWS_PER_WINDOW", rows_per_window)
    df = spark.range(600).selectExpr(
        "id",
        "CASE WHEN id < 300 THEN 0 WHEN id < 400 THEN NULL ELSE id % 50 END AS owner",
        "CAST(pow(-1.5, id % 40) AS decimal(18,2)) AS amount",
    )
    actual_df = with_running_totals(
        df,
        group_by=["owner"],
        order_by=["amount", "id"],
        sums={"spent": "amount"},
        minima={"earliest": "id"},
        maxima={"latest": "id"},
    )
    preceding_window = "OVER (PARTITION BY owner ORDER BY amount, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected_df = df.selectExpr(
        "*",
        f"coalesce(sum(amount) {preceding_window}, 0) AS spent_before",
        f"min(id) {preceding_window} AS earliest_before",
        f"max(id) {preceding_window} AS latest_before",
        "sum(amount) OVER (PARTITION BY owner) AS spent_overall",
        "min(id) OVER (PARTITION BY owner) AS earliest_overall",
        "max(id) OVER (PARTITION BY owner) AS latest_overall",
    )
    assert_rows_equal(actual_df, expected_df)


def test_row_numbers_have_no_gaps(spark):
    assert_rows_equal(
        with_position(spark.range(500), [desc("id")]),
        [{"id": n, "position": 500 - n} for n in range(500)],
    )


def test_percentiles_interpolate_like_numpy(spark):
    rng = random.Random(3)
    groups = {
        size: [Decimal(rng.randrange(-5, 40)) / 4 for _ in range(size)]
        for size in (0, 1, 2, 3, 11, 21, 500)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in (*values, None)
    ]
    percentiles = {"lowest": 0, "median": 50, "p95": 95, "highest": 100}
    df = spark.createDataFrame(rows, "size int, value decimal(14,2)")
    for row in aggregate_with_percentiles(
        df, ["size"], "value", percentiles, {"rows": "count(*)"}
    ).collect():
        values = [float(value) for value in groups[row.size]]
        assert row.rows == row.size + 1
        for name, percentile in percentiles.items():
            assert (
                float(row[name]) == pytest.approx(np.percentile(values, percentile))
                if values
                else row[name] is None
            )


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(f"chain {n:03d}", f"chain {n + 1:03d}") for n in range(300)]
    edges += [("hub", f"spoke {n}") for n in range(300)]
    edges += [
        (str(rng.randrange(400)), str(rng.randrange(400))) for _ in range(150)
    ] * 2
    labels = collect_rows(
        connected_components(
            spark.createDataFrame([*edges, ("half", None)], "a string, b string")
        )
    )
    actual_components = {
        frozenset(row["node"] for row in rows)
        for rows in group_rows(labels, "component").values()
    }
    assert actual_components == {
        frozenset(group) for group in components(edges).values() if len(group) > 1
    }
    assert len(labels) == sum(map(len, actual_components))


def test_connected_components_with_no_edges(spark):
    assert connected_components(
        spark.createDataFrame([], "a string, b string")
    ).isEmpty()


@pytest.mark.parametrize(
    "parents",
    [
        {n: n - 1 for n in range(128)},
        {n: (n + 1) % 64 for n in range(64)},
        {0: 0, 1: 0, 2: 3, 3: 4, 4: 2, 5: 4, 6: 5, 7: None, 8: 7, 9: 7, 10: 99},
        {n: random.Random(n).randrange(110) for n in range(100)},
        {},
    ],
    ids=["chain", "ring", "mixed", "random", "empty"],
)
def test_tree_roll_up(spark, parents):
    amounts = {node: Decimal(node * node) / 4 for node in parents}
    rows = [(node, parent, amounts[node]) for node, parent in parents.items()]
    nodes_df = spark.createDataFrame(rows, "node int, parent int, amount decimal(18,2)")
    assert_rows_equal(roll_up_tree(nodes_df), tree_metrics(parents, amounts))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_matches_standard_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    assert_rows_equal(
        skewed_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )
