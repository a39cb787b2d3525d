"""Logistic regression model for the probability of a repeat purchase soon after a delivery."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.date_ranges import DateWindow
from tillhouse.functions.sql import named
from tillhouse.marts.clock import get_latest_order_date
from tillhouse.models.delivered_orders import REPEAT_WINDOW_DAYS, delivered_orders
from tillhouse.sources.scratch import materialize, staged
from tillhouse.sources.warehouse import Warehouse

# Log-transform the long-tailed counts and durations; ``asinh`` is log-like but also accepts negative values.
FEATURES = {
    "is_late": "CAST(is_late AS double)",
    "delivery_hours": "asinh(coalesce(minutes, 0) / 60D)",
    "is_untimed": "CAST(minutes IS NULL AS double)",
    "delay_hours": "asinh(coalesce(delay, 0) / 60D)",
    "is_cancelled": "CAST(is_cancelled AS double)",
    "is_newcomer": "CAST(days_since_previous IS NULL AS double)",
    "orders_so_far": "ln(orders_so_far)",
    "recent_orders": "ln(recent_orders)",
    "days_known": "log1p(days_known)",
    "days_since_previous": "log1p(coalesce(days_since_previous, 0))",
}
# Round weights for reproducibility: floating-point sums across partitions vary slightly between runs.
WEIGHT_DECIMAL_PLACES = 5


@dataclass(frozen=True)
class RepeatPurchaseModel:
    """An intercept and per-feature weights that predict the log-odds of a repeat purchase."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> RepeatPurchaseModel:
        """Fit on delivered orders with known outcomes. Falls back to the base rate if either class is missing."""
        features = array_to_vector(
            expr(f"array({', '.join(FEATURES.values())})")
        ).alias("features")
        with staged(
            examples.select(features, *named(label="CAST(came_back AS double)"))
        ) as training_data:
            positives, negatives = training_data.selectExpr(
                "count_if(label = 1)", "count_if(label = 0)"
            ).first()
            if not (positives and negatives):
                return cls(math.log((positives + 1) / (negatives + 1)), {})
            regression = GeneralizedLinearRegression(
                family="binomial", regParam=10 / (positives + negatives)
            )
            model = regression.fit(training_data)
        weights = {
            name: round(float(weight), WEIGHT_DECIMAL_PLACES)
            for name, weight in zip(FEATURES, model.coefficients)
        }
        return cls(round(model.intercept, WEIGHT_DECIMAL_PLACES), weights)

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the predicted ``repeat_probability`` column."""
        terms = [
            f"{self.intercept}D",
            *(
                f"{weight}D * ({FEATURES[name]})"
                for name, weight in self.weights.items()
            ),
        ]
        return examples.select(
            "*", *named(repeat_probability=f"1 / (1 + exp(-({' + '.join(terms)})))")
        )


def score_holdout(warehouse: Warehouse) -> DataFrame:
    """Score the latest orders with known outcomes, using a model trained only on earlier data.

    To prevent leakage, training ends early enough that all its outcomes precede the first scored order.
    """
    holdout_end = get_latest_order_date(warehouse) - timedelta(days=REPEAT_WINDOW_DAYS)
    training_window = DateWindow(
        end=holdout_end - timedelta(days=2 * REPEAT_WINDOW_DAYS)
    )
    examples = materialize(delivered_orders(warehouse))
    model = RepeatPurchaseModel.fit(
        examples.filter(training_window.covers("business_date"))
    )
    scored = model.score(
        examples.filter(
            DateWindow.ending(holdout_end, REPEAT_WINDOW_DAYS).covers("business_date")
        )
    )
    return scored.select(
        "order_id", "customer_id", "business_date", "came_back", "repeat_probability"
    )
