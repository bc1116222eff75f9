"""Test rounding, formatting, elapsed time and labelling rules against hand-calculated values."""

import itertools
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import safe_divide, divide_and_round, share
from lapsewatch.functions.money import (
    format_currency,
    format_currency_thousands,
    round_to_pennies,
)
from lapsewatch.functions.periods import (
    moment,
    format_month,
    month_number,
    seconds_between,
    full_periods_between,
)
from lapsewatch.functions.segment_rules import (
    ACTION_RULES,
    SEGMENT_RULES,
    RuleSet,
    build_label_columns,
    prioritize_rule,
    quadrant,
    revenue_tier,
)
from lapsewatch.schemas import SCORES_SCHEMA
from tests.builders import frame, score


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def money_literal(amount: str):
    return F.lit(Decimal(amount)).cast("decimal(38,4)")


@pytest.fixture(scope="module")
def every_combination(spark):
    combinations = map("".join, itertools.product("12345", repeat=3))
    return frame(
        spark,
        [score(index, digits) for index, digits in enumerate(combinations)],
        SCORES_SCHEMA,
    )


@pytest.mark.parametrize(
    ("dividend", "count", "half_even", "expected"),
    [
        ("0.25", 2, False, "0.13"),
        ("-0.25", 2, False, "-0.13"),
        ("0.25", 2, True, "0.12"),
        ("0.27", 2, True, "0.14"),
        # Just below the midpoint: rounding to six decimal places first would incorrectly round it up.
        ("4999999.99", 10**9, False, "0.00"),
    ],
)
def test_quotients_are_rounded_once(spark, dividend, count, half_even, expected):
    assert evaluate_expression(
        spark, divide_and_round(money_literal(dividend), F.lit(count), 2, half_even)
    ) == Decimal(expected)


def test_division_handles_zero_and_null(spark):
    one, zero = F.lit(1), F.lit(0)
    assert evaluate_expression(spark, divide_and_round(one, zero, 2)) is None
    assert evaluate_expression(spark, safe_divide(one, zero)) is None
    assert evaluate_expression(
        spark, F.array(share(one, zero), share(F.lit(None), one), share(one, F.lit(4)))
    ) == [0, 0, 0.25]


def test_currency_rounding_and_formatting(spark):
    assert evaluate_expression(
        spark, round_to_pennies(money_literal("0.125"))
    ) == Decimal("0.12")
    assert (
        evaluate_expression(spark, format_currency(money_literal("-1234567.5")))
        == "£-1,234,567.50"
    )
    assert (
        evaluate_expression(spark, format_currency(money_literal("13248.50"), places=0))
        == "£13,249"
    )
    assert (
        evaluate_expression(spark, format_currency(money_literal("-0.40"), places=0))
        == "£0"
    )
    thousands = F.array(
        *(
            format_currency_thousands(money_literal(amount))
            for amount in ("499", "2500", "2500.0001", "1823500")
        )
    )
    assert evaluate_expression(spark, thousands) == ["£0K", "£2K", "£3K", "£1824K"]


def test_days_are_elapsed_time_not_calendar_days(spark):
    start = moment(datetime(2011, 12, 8, 18))
    end = moment(datetime(2011, 12, 10, 12, 50))
    assert evaluate_expression(spark, full_periods_between(start, end)) == 1


def test_daylight_saving_does_not_shift_timestamps(spark):
    before_dst = moment(datetime(2023, 3, 12, 1))
    in_dst_gap = moment(datetime(2023, 3, 12, 2, 30))
    assert evaluate_expression(spark, seconds_between(before_dst, in_dst_gap)) == 5400
    assert (
        evaluate_expression(
            spark, format_month(month_number(moment(datetime(2023, 12, 31, 23, 59))))
        )
        == "2023-12"
    )


def test_label_counts_across_all_score_combinations(every_combination):
    labelled = every_combination.withColumns(build_label_columns()).collect()
    assert Counter((row.segment_priority, row.segment) for row in labelled) == {
        (1, "Champions"): 10,
        (2, "Loyal Customers"): 20,
        (3, "Potential Loyalists"): 9,
        (4, "Recent Customers"): 10,
        (5, "Promising"): 10,
        (6, "Need Attention"): 6,
        (7, "About to Sleep"): 24,
        (8, "At Risk"): 24,
        (10, "Hibernating"): 4,
        (11, "Lost"): 4,
        (12, "Others"): 4,
    }
    assert Counter(row.recommended_action for row in labelled) == {
        "Immediate Re-engagement Campaign": 30,
        "Reward & Upsell": 10,
        "Loyalty Program": 20,
        "Email Re-activation": 21,
        "Standard Newsletter": 44,
    }


def test_shadowed_rules_match_when_prioritized(every_combination):
    rules = prioritize_rule(SEGMENT_RULES, "Cannot Lose Them"), prioritize_rule(
        ACTION_RULES, "VIP Win-Back Offer"
    )
    labelled = every_combination.withColumns(build_label_columns(RuleSet(*rules)))
    assert (
        labelled.filter(
            "segment = 'Cannot Lose Them' AND recommended_action = 'VIP Win-Back Offer'"
        ).count()
        == 8
    )


def test_tiers_use_rounded_revenue(spark):
    tiers = F.array(
        *(
            revenue_tier(money_literal(amount))
            for amount in ("999.9949", "999.995", "4999.99", "5000")
        )
    )
    assert evaluate_expression(spark, tiers) == [
        "Low Value",
        "Mid Value",
        "Mid Value",
        "High Value",
    ]


def test_quadrant_boundaries(spark):
    points = [
        score(1, recency=days, monetary=amount)
        for amount in ("1000", "999.99")
        for days in (90, 91)
    ]
    labels = [
        row[0]
        for row in frame(spark, points, SCORES_SCHEMA).select(quadrant()).collect()
    ]
    assert labels == ["Champions", "Cannot Lose Them", "Lost / Hibernating", "At Risk"]
