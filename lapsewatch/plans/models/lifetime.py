"""Customer lifetime value: each customer's probability of being active and expected revenue.

Purchases follow the Pareto/NBD model (Schmittlein, Morrison and Colombo, 1987) with a single shared
attrition rate: each customer buys at an individual rate until an unobserved, permanent churn event.
Spend per purchase day follows the gamma-gamma model (Fader, Hardie and Lee, 2005). Spark aggregates
customers into weighted log-scale bins, the six parameters are fitted to those bins, and
each customer is then scored from their exact history using column expressions.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide, share
from lapsewatch.operators.lineage import materialize
from lapsewatch.plans.retention.rhythm import aggregate_customer_days
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.tables import create_small_dataframe

# Bins per natural-log unit in each dimension. Ten years of days span 33 bins, regardless of the customer count.
_CELLS_PER_LOG = 4

# Weak regularization toward each parameter's initial value. It only matters where the data is uninformative.
_PRIOR_STRENGTH = 0.05

# Gauss-Legendre quadrature nodes and weights, rescaled to the interval [0, 1].
_QUADRATURE = [
    (float(node + 1) / 2, float(weight) / 2)
    for node, weight in zip(*np.polynomial.legendre.leggauss(6))
]

# Leading and trailing days below this fraction of typical activity are assumed to contain only mistyped dates.
_MIN_ACTIVITY_RATIO = 0.1

_DAYS_PER_YEAR = 365
_log_gamma = np.vectorize(math.lgamma, otypes=[float])


@dataclass(frozen=True)
class PurchaseModel:
    """Purchase model with gamma(``shape``, ``days``) daily rates and a mean customer lifetime of ``lifetime`` days."""

    shape: float
    days: float
    lifetime: float

    @classmethod
    def fit(cls, customers: DataFrame) -> "PurchaseModel":
        """Maximize the likelihood of each customer's ``repeats``, ``active_time`` and ``silent_time``."""
        repeats, active_time, inactive_time, weights = _collect_weighted_bins(
            customers, ["repeats", "active_time", "silent_time"]
        )
        unique_repeats, inverse_indices = np.unique(repeats, return_inverse=True)

        def log_likelihood(shape: float, days: float, lifetime: float) -> float:
            log_coefficient = (
                _log_gamma(shape + unique_repeats)[inverse_indices]
                - math.lgamma(shape)
                + shape * math.log(days)
            )
            purchase_log_likelihood = (
                log_coefficient
                - (shape + repeats) * np.log(days + active_time)
                - active_time / lifetime
            )
            p_active, p_churned = cls(shape, days, lifetime)._explanations_of_silence(
                repeats, active_time, inactive_time
            )
            return weights @ (purchase_log_likelihood + np.log(p_active + p_churned))

        return cls(*_maximize(log_likelihood, start=[1, 60, 700]))

    def active_probability(self) -> Column:
        """Return the probability that the customer is still active, given their purchase frequency and recency."""
        p_active, p_churned = self._explanations_of_silence(
            F.col("repeats"), F.col("active_time"), F.col("silent_time")
        )
        return share(p_active, p_active + p_churned)

    def purchases_if_active(self, horizon: float) -> Column:
        """Return the expected number of purchase days within the horizon for a customer active at its start."""
        rate = (self.shape + F.col("repeats")) / (
            self.days + F.col("active_time") + F.col("silent_time")
        )
        return rate * self.lifetime * -math.expm1(-horizon / self.lifetime)

    def _explanations_of_silence(self, repeats, active_time, inactive_time) -> tuple:
        """Return P(still active with no purchase) and P(churned before the next purchase), as arrays or columns."""
        posterior_shape = self.shape + repeats
        posterior_days = self.days + active_time
        p_no_purchase = (
            posterior_days / (posterior_days + inactive_time)
        ) ** posterior_shape
        # Integrate over the no-purchase probability rather than over time to keep the integrand flat.
        integral = 0
        for node, weight in _QUADRATURE:
            days_at_node = posterior_days * (
                p_no_purchase + (1 - p_no_purchase) * node
            ) ** (-1 / posterior_shape)
            integral += (
                weight
                * days_at_node
                * math.e ** ((posterior_days - days_at_node) / self.lifetime)
            )
        return p_no_purchase * math.e ** (-inactive_time / self.lifetime), integral * (
            1 - p_no_purchase
        ) / (posterior_shape * self.lifetime)


@dataclass(frozen=True)
class SpendModel:
    """Gamma-gamma model that shrinks a customer's mean spend toward ``typical``, weighted as ``prior_days`` purchase days."""

    typical: float
    prior_days: float
    regularity: float

    @classmethod
    def fit(cls, customers: DataFrame) -> "SpendModel":
        """Maximize the likelihood of each customer's ``past_revenue``, given their ``purchase_days``."""
        baskets = customers.withColumn(
            "basket", safe_divide("past_revenue", "purchase_days")
        )
        purchase_days, mean_spend, weights = _collect_weighted_bins(
            baskets, ["purchase_days", "basket"]
        )

        def log_likelihood(prior_mean: float, prior_days: float, shape: float) -> float:
            customer_shape = shape * purchase_days
            prior_shape = shape * prior_days + 1
            odds = purchase_days * mean_spend / (prior_days * prior_mean)
            log_beta = (
                _log_gamma(customer_shape)
                + math.lgamma(prior_shape)
                - _log_gamma(customer_shape + prior_shape)
            )
            return weights @ (
                customer_shape * np.log(odds)
                - (customer_shape + prior_shape) * np.log1p(odds)
                - log_beta
            )

        return cls(*_maximize(log_likelihood, start=[100, 1, 2]))

    def expected_basket(self) -> Column:
        """Return the customer's expected spend per future purchase day."""
        return (F.col("past_revenue") + self.prior_days * self.typical) / (
            F.col("purchase_days") + self.prior_days
        )


def lifetime_value(
    lines: DataFrame,
    output: OutputFolder,
    horizon_days: int = _DAYS_PER_YEAR,
    seasonal: bool = True,
) -> DataFrame:
    """Fit both models, write their parameters to ``lifetime_model``, and estimate customer value over the horizon.

    ``revenue_at_risk`` is the expected revenue conditional on the customer still being
    active, minus the unconditional expected revenue.

    If ``seasonal``, days are weighted by activity: a day with twice the average buyer count counts as two,
    and the forecast reuses last year's weights. Without this adjustment, a peak season inflates purchase
    rates. Disable it for a fast-growing business, where growth would be mistaken for seasonality.

    Time is measured only within the active trading period. Purchases with outlier dates
    outside that period are clamped to its first or last day.
    """
    customer_days = materialize(
        aggregate_customer_days(lines).select("customer_id", "day", "revenue")
    )
    day_weights = _compute_day_weights(customer_days, seasonal)
    customers = materialize(_build_purchase_histories(customer_days, day_weights))
    purchase_model = PurchaseModel.fit(customers)
    spend_model = SpendModel.fit(customers)
    params = asdict(purchase_model) | asdict(spend_model)
    output.replace(
        "lifetime_model",
        create_small_dataframe(
            output.spark, [params.values()], dict.fromkeys(params, "double")
        ),
    )

    last_year_weights = day_weights.reindex(
        day_weights.index[-1] + np.arange(1 - _DAYS_PER_YEAR, 1),
        fill_value=day_weights.mean(),
    )
    scored = customers.withColumns(
        {
            "active_probability": purchase_model.active_probability(),
            "purchases_if_active": purchase_model.purchases_if_active(
                np.resize(last_year_weights, horizon_days).sum()
            ),
            "expected_basket": spend_model.expected_basket(),
        }
    )
    return scored.selectExpr(
        "customer_id",
        "purchase_days",
        "silent_days",
        "past_revenue",
        "active_probability",
        "active_probability * purchases_if_active AS expected_purchases",
        "expected_basket",
        "active_probability * purchases_if_active * expected_basket AS expected_revenue",
        "(1 - active_probability) * purchases_if_active * expected_basket AS revenue_at_risk",
    )


def aggregate_lifetime_value_by_segment(
    lifetime_values: DataFrame, segments: DataFrame
) -> DataFrame:
    """Aggregate ``lifetime_value`` results by segment to show expected and at-risk revenue rather than past revenue."""
    return (
        lifetime_values.join(segments.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.sum("active_probability").alias("expected_active_customers"),
            F.sum("expected_revenue").alias("expected_revenue"),
            F.sum("revenue_at_risk").alias("revenue_at_risk"),
        )
    )


def _compute_day_weights(customer_days: DataFrame, seasonal: bool) -> pd.Series:
    """Return a weight for each calendar day in the active trading period, where 1 is an average trading day."""
    daily_buyers = _find_active_period(
        pd.Series(
            dict(customer_days.groupBy("day").count().collect()) or {0: 1}
        ).sort_index()
    )
    calendar = range(daily_buyers.index[0], daily_buyers.index[-1] + 1)
    return (
        (daily_buyers / daily_buyers.mean()).reindex(calendar, fill_value=0)
        if seasonal
        else pd.Series(1.0, calendar)
    )


def _find_active_period(daily_buyers: pd.Series) -> pd.Series:
    """Trim to the date range that maximizes total buyers in excess of a minimum daily threshold (maximum subarray)."""
    days = daily_buyers.index.to_numpy()
    cumulative_buyers = daily_buyers.cumsum().to_numpy()
    p25_day, p75_day = days[
        np.searchsorted(
            cumulative_buyers, cumulative_buyers[-1] * np.array([0.25, 0.75])
        )
    ]
    daily_threshold = (
        _MIN_ACTIVITY_RATIO * cumulative_buyers[-1] / 2 / (p75_day - p25_day + 1)
    )
    prefix_excess = cumulative_buyers - daily_buyers.to_numpy() - daily_threshold * days
    end_index = np.argmax(
        cumulative_buyers
        - daily_threshold * days
        - np.minimum.accumulate(prefix_excess)
    )
    return daily_buyers.iloc[np.argmin(prefix_excess[: end_index + 1]) : end_index + 1]


def _build_purchase_histories(
    customer_days: DataFrame, day_weights: pd.Series
) -> DataFrame:
    # The lookup has at most one row per calendar day, so it is safe to broadcast.
    time_lookup = create_small_dataframe(
        customer_days.sparkSession,
        day_weights.cumsum()[day_weights > 0].items(),
        {"day": "int", "time": "double"},
    )
    end_day = int(day_weights.index[-1])
    end_time = float(day_weights.cumsum().iloc[-1])
    return (
        customer_days.withColumn(
            "day",
            F.least(
                F.greatest("day", F.lit(int(day_weights.index[0]))), F.lit(end_day)
            ),
        )
        .join(F.broadcast(time_lookup), "day")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            (F.count("*") - 1).alias("repeats"),
            F.sum("revenue").alias("past_revenue"),
            (end_day - F.max("day")).alias("silent_days"),
            (F.max("time") - F.min("time")).alias("active_time"),
            (end_time - F.max("time")).alias("silent_time"),
        )
    )


def _collect_weighted_bins(customers: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Bin customers on a log scale and return each column's per-bin means, then the counts. Empty bins are omitted."""
    bins = customers.groupBy(
        *(F.floor(_CELLS_PER_LOG * F.log1p(name)) for name in columns)
    )
    bin_stats = bins.agg(F.array(*map(F.avg, columns), F.count("*")).alias("figures"))
    return np.reshape(
        sorted(row.figures for row in bin_stats.collect()), (-1, len(columns) + 1)
    ).T


def _maximize(
    log_likelihood: Callable[..., float],
    start: Sequence[float],
    max_iterations: int = 100,
) -> list[float]:
    """Maximize the penalized log-likelihood over positive parameters using Newton's method in log space with step halving."""

    def objective(log_params: np.ndarray) -> float:
        return log_likelihood(*np.exp(log_params)) - _PRIOR_STRENGTH * np.sum(
            (log_params - np.log(start)) ** 2
        )

    def estimate_gradient(
        function: Callable, log_params: np.ndarray, epsilon: float = 1e-3
    ) -> np.ndarray:
        differences = [
            function(log_params + step) - function(log_params - step)
            for step in epsilon * np.eye(len(log_params))
        ]
        return np.array(differences) / (2 * epsilon)

    log_params = np.log(start)
    for _ in range(max_iterations):
        eigenvalues, eigenvectors = np.linalg.eigh(
            estimate_gradient(lambda x: estimate_gradient(objective, x), log_params)
        )
        step = eigenvectors @ (
            eigenvectors.T
            @ estimate_gradient(objective, log_params)
            / np.maximum(np.abs(eigenvalues), _PRIOR_STRENGTH)
        )
        step /= max(1.0, np.abs(step).max())
        while np.abs(step).max() > 1e-4 and not objective(
            log_params + step
        ) > objective(log_params):
            step /= 2
        if np.abs(step).max() <= 1e-4:
            break
        log_params += step
    return np.exp(log_params).tolist()
