"""Tests that compare query output with hand-calculated results on three small datasets."""

from datetime import date, datetime

import pytest

from lapsewatch.catalog import discover_queries
from tests.builders import make_line, score, write_data_folder
from tests.comparison import collect_sorted_rows


def at(month: int, day: int) -> datetime:
    return datetime(2024, month, day, 10)


# Month-end RFM scores for January, February and April: 551, 151, 131 for customer 1; 115, 533, 553 for
# customer 2; and none, 515, 315 for customer 3. March has no transactions.
LOYALTY_LINES = [
    make_line(1, at(1, 1), "10", invoice="1"),
    make_line(1, at(1, 3), "20", invoice="2"),
    make_line(1, at(1, 7), "30", invoice="3"),
    make_line(2, at(1, 3), "100", invoice="4"),
    make_line(2, at(2, 2), "50", invoice="5"),
    make_line(2, at(4, 1), "5", invoice="6"),
    make_line(3, at(2, 2), "1000", invoice="7"),
]
# January 2 is exactly 90 days before the latest purchase.
CUTOFF_LINES = [
    make_line(1, at(1, 1)),
    make_line(2, at(1, 2), "20"),
    make_line(2, at(4, 1), "7"),
    make_line(3, at(3, 1)),
]
RETURN_LINES = [
    *[make_line(1, at(1, 1), "600", invoice="1")] * 2,
    make_line(1, at(1, 2), "600", -1, invoice="C2"),
    make_line(1, at(1, 3), "600", -3, invoice="C3"),
    make_line(2, at(1, 3), "5", -1, invoice="C4"),
    make_line(None, at(1, 3), "7", invoice="5"),
    make_line(3, at(1, 4), "2", invoice="5"),
    make_line(3, None, "4", invoice="C6"),
]

BEST = "Champions"
LOYAL = "Loyal Customers"
NEW = "Recent Customers"
SLEEPY = "About to Sleep"
RISK = "At Risk"
FORECAST = [
    {RISK: 1, BEST: 1, SLEEPY: 1},
    {RISK: 2, LOYAL: 1},
    {RISK: 2, BEST: 1},
    *[{RISK: 3}] * 10,
]

EXAMPLES = {
    "cohort_retention": (
        LOYALTY_LINES,
        ("2024-01", 0, 2, 2, 1, 160),
        ("2024-01", 1, 2, 1, 0.5, 50),
        ("2024-01", 3, 2, 1, 0.5, 5),
        ("2024-02", 0, 1, 1, 1, 1000),
    ),
    "monthly_customer_flow": (
        LOYALTY_LINES,
        ("2024-01", 2, 2, 0, 0, 0, 0),
        ("2024-02", 2, 1, 1, 0, 1, 60),
        ("2024-03", 0, 0, 0, 0, 2, 1050),
        ("2024-04", 1, 0, 0, 1, 0, 0),
    ),
    "overdue_customers": (
        LOYALTY_LINES,
        (1, 3, 3, 4, 85, True),
        (2, 3, 44.5, 59, 0, False),
    ),
    "rolling_active_customers": (
        LOYALTY_LINES,
        (date(2024, 1, 1), 1, 1, 1, 0, 10),
        (date(2024, 1, 3), 2, 2, 2, 0, 130),
        (date(2024, 1, 7), 1, 2, 2, 0, 160),
        (date(2024, 2, 2), 2, 3, 3, 0, 1210),
        (date(2024, 4, 1), 1, 3, 3, 0, 1205),
    ),
    "second_purchase_survival": (
        LOYALTY_LINES,
        (2, 3, 1, 0, 2 / 3),
        (30, 2, 1, 0, 1 / 3),
        (59, 1, 0, 1, 1 / 3),
    ),
    "monthly_score_backfill": (
        LOYALTY_LINES,
        ("2024-01", 1, 1, 3, 60, "551", BEST),
        ("2024-01", 2, 5, 1, 100, "115", SLEEPY),
        ("2024-02", 1, 27, 3, 60, "151", RISK),
        ("2024-02", 2, 1, 2, 150, "533", LOYAL),
        ("2024-02", 3, 1, 1, 1000, "515", NEW),
        ("2024-04", 1, 86, 3, 60, "131", RISK),
        ("2024-04", 2, 1, 3, 155, "553", BEST),
        ("2024-04", 3, 60, 1, 1000, "315", SLEEPY),
    ),
    "segment_spells": (
        LOYALTY_LINES,
        (1, "2024-01", "2024-01", 1, BEST, None, False),
        (1, "2024-02", "2024-04", 2, RISK, BEST, True),
        (2, "2024-01", "2024-01", 1, SLEEPY, None, False),
        (2, "2024-02", "2024-02", 1, LOYAL, SLEEPY, False),
        (2, "2024-04", "2024-04", 1, BEST, LOYAL, True),
        (3, "2024-02", "2024-02", 1, NEW, None, False),
        (3, "2024-04", "2024-04", 1, SLEEPY, NEW, True),
    ),
    "segment_transition_rates": (
        LOYALTY_LINES,
        *[
            (*transition, 1, 1, 1)
            for transition in (
                (SLEEPY, LOYAL),
                (RISK, RISK),
                (BEST, RISK),
                (LOYAL, BEST),
                (NEW, SLEEPY),
            )
        ],
    ),
    "segment_forecast": (
        LOYALTY_LINES,
        *[
            (months_ahead, segment, customer_counts.get(segment, 0))
            for months_ahead, customer_counts in enumerate(FORECAST)
            for segment in (SLEEPY, RISK, BEST, LOYAL, NEW)
        ],
    ),
    "segment_lifetime_value": (
        LOYALTY_LINES,
        (SLEEPY, 50, 54.95),
        (RISK, 0, 0),
        (BEST, 0, 0),
        (LOYAL, 5, 5),
        (NEW, 0, 54.4005),
    ),
    "segment_migration": (
        LOYALTY_LINES,
        (BEST, RISK, 1, 100, 60),
        ("Lost", "Unscored", 1, 100, 0),
        ("Unscored", SLEEPY, 1, 0, 1000),
        ("Unscored", BEST, 1, 0, 155),
    ),
    "revenue_concentration": (
        LOYALTY_LINES,
        (1, 60, 3, 1215, 1, "C"),
        (2, 155, 2, 1155, 1155 / 1215, "B"),
        (3, 1000, 1, 1000, 1000 / 1215, "A"),
    ),
    "segment_backtest": (CUTOFF_LINES, (BEST, 1, 0, 0, 0, 7), ("Lost", 1, 1, 1, 2, 0)),
    "net_customer_value": (
        RETURN_LINES,
        (1, 1200, 2400, -1200, 2, "Mid Value", "Low Value"),
        (2, 0, 5, -5, None, "Low Value", "Low Value"),
        (3, 2, 0, 2, 0, "Low Value", "Low Value"),
    ),
    "cancellation_matching": (
        RETURN_LINES,
        ("C2", 1, "A1", at(1, 2), -1, at(1, 1), "1", 2, "matched"),
        ("C3", 1, "A1", at(1, 3), -3, at(1, 1), "1", 2, "excess"),
        ("C4", 2, "A1", at(1, 3), -1, None, None, None, "unmatched"),
    ),
    "revenue_reconciliation": (
        RETURN_LINES,
        ("2024-01", -1196, -2405, 1209, 7, 0, 1202),
        ("undated", 4, 0, 4, 0, 4, 0),
    ),
    "repeated_line_audit": (RETURN_LINES, (1, 1, 600, 1200, True)),
    "invoice_headers": (
        RETURN_LINES,
        ("1", 2, at(1, 1), at(1, 1), 1, 1, 1200, False, False),
        ("5", 2, at(1, 3), at(1, 4), 1, 1, 9, False, True),
        ("C2", 1, at(1, 2), at(1, 2), 1, 1, -600, True, False),
        ("C3", 1, at(1, 3), at(1, 3), 1, 1, -1800, True, False),
        ("C4", 1, at(1, 3), at(1, 3), 1, 1, -5, True, False),
        ("C6", 1, None, None, 1, 1, 4, True, False),
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, name):
    lines, *expected = EXAMPLES[name]
    data_dir = write_data_folder(
        tmp_path, invoice_lines=lines, stored_scores=[score(1, "555"), score(9, "111")]
    )
    expected_approx = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in expected
    ]
    assert (
        collect_sorted_rows(discover_queries()[name](spark, data_dir))
        == expected_approx
    )
