"""A Markov chain over the segments, estimated from the monthly history.

Transitions are aggregated in Spark, so the driver only handles a matrix of at most 12 x 12.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.plans.history.movement import compute_monthly_transitions
from lapsewatch.sources.tables import create_small_dataframe


@dataclass(frozen=True)
class SegmentChain:
    """Markov chain with each segment's current customer count, mean monthly revenue and transition probabilities."""

    segments: list[str]
    customers: np.ndarray
    monthly_revenue: np.ndarray
    rates: np.ndarray

    @classmethod
    def estimate(cls, history: DataFrame) -> "SegmentChain":
        """Estimate the chain from all months. Segments with no observed outgoing transitions are absorbing states."""
        transition_rows = (
            compute_monthly_transitions(history)
            .groupBy("from_segment", "to_segment")
            .agg(F.count("*"), F.sum("gain"))
            .collect()
        )
        segments = sorted({row.from_segment for row in transition_rows})
        customer_counts = np.zeros(len(segments))
        transition_counts, revenue_gains = np.zeros((2, len(segments), len(segments)))
        for from_segment, to_segment, count, gain in transition_rows:
            if to_segment is None:
                customer_counts[segments.index(from_segment)] = count
            else:
                cell = segments.index(from_segment), segments.index(to_segment)
                transition_counts[cell], revenue_gains[cell] = count, gain
        transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
        row_totals = transition_counts.sum(axis=1)
        return cls(
            segments,
            customer_counts,
            revenue_gains.sum(axis=1) / row_totals,
            transition_counts / row_totals[:, None],
        )


def forecast_segment_sizes(history: DataFrame, months: int = 12) -> DataFrame:
    """Return current segment sizes and a forecast for each of the next ``months``, assuming no new customers."""
    chain = SegmentChain.estimate(history)
    rows, expected_sizes = [], chain.customers
    for months_ahead in range(months + 1):
        rows += [
            (months_ahead, segment, size)
            for segment, size in zip(chain.segments, expected_sizes)
        ]
        expected_sizes = expected_sizes @ chain.rates
    schema = {
        "months_ahead": "int",
        "segment": "string",
        "expected_customers": "double",
    }
    return create_small_dataframe(history.sparkSession, rows, schema)


def compute_discounted_value(
    history: DataFrame, months: int = 36, discount_factor: float = 0.99
) -> DataFrame:
    """Compute expected revenue per customer over ``months`` by current segment, discounted monthly."""
    chain = SegmentChain.estimate(history)
    lifetime_values = np.zeros(len(chain.segments))
    for _ in range(months):
        lifetime_values = (
            chain.monthly_revenue + discount_factor * chain.rates @ lifetime_values
        )
    schema = {
        "segment": "string",
        "monthly_revenue": "double",
        "lifetime_value": "double",
    }
    return create_small_dataframe(
        history.sparkSession,
        zip(chain.segments, chain.monthly_revenue, lifetime_values),
        schema,
    )
