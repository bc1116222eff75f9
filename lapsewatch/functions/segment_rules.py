"""Business rules that map scores to segments, recommended actions and revenue tiers.

Conditions are SQL strings, so the catalog view and the DataFrame jobs share one definition.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import ColumnOrName
from lapsewatch.functions.money import round_to_pennies
from lapsewatch.schemas import sql_text


class Rule(NamedTuple):
    """A label and its SQL condition. Rules are evaluated in order and the first match wins."""

    label: str
    condition: str


# Default segment rules in priority order. "Cannot Lose Them" is shadowed by the broader rule before it.
SEGMENT_RULES = (
    Rule("Champions", "r_score = 5 AND f_score >= 4"),
    Rule("Loyal Customers", "r_score >= 4 AND f_score >= 3"),
    Rule("Potential Loyalists", "r_score >= 3 AND f_score >= 3 AND m_score >= 3"),
    Rule("Recent Customers", "r_score = 5 AND f_score <= 2"),
    Rule("Promising", "r_score >= 4 AND f_score <= 2"),
    Rule("Need Attention", "r_score = 3 AND f_score >= 3"),
    Rule("About to Sleep", "r_score <= 3 AND f_score <= 3 AND m_score >= 3"),
    Rule("At Risk", "r_score <= 2 AND f_score >= 3"),
    Rule("Cannot Lose Them", "r_score <= 2 AND f_score >= 4 AND m_score >= 4"),
    Rule("Hibernating", "r_score = 2 AND f_score <= 2"),
    Rule("Lost", "r_score = 1 AND f_score <= 2"),
)
FALLBACK_SEGMENT = "Others"

# Default campaign rules. They have their own priority order, so the segment does not determine the action.
ACTION_RULES = (
    Rule("Immediate Re-engagement Campaign", "r_score <= 2 AND f_score >= 3"),
    Rule("VIP Win-Back Offer", "r_score <= 2 AND f_score >= 4 AND m_score >= 4"),
    Rule("Reward & Upsell", "r_score = 5 AND f_score >= 4"),
    Rule("Loyalty Program", "r_score >= 4 AND f_score >= 3"),
    Rule("Email Re-activation", "r_score <= 3 AND f_score <= 3 AND m_score >= 3"),
)
FALLBACK_ACTION = "Standard Newsletter"

# Minimum revenue, in pounds, for each tier above the lowest.
TIER_THRESHOLDS = {"High Value": 5000, "Mid Value": 1000}
FALLBACK_TIER = "Low Value"

SEGMENTS = (*(rule.label for rule in SEGMENT_RULES), FALLBACK_SEGMENT)
TIERS = (*TIER_THRESHOLDS, FALLBACK_TIER)
TOP_TIER = TIERS[0]

# Marketing contacts the urgent segments; revenue metrics use the broader at-risk set.
URGENT_SEGMENTS = ("At Risk", "Cannot Lose Them")
AT_RISK_SEGMENTS = (*URGENT_SEGMENTS, "Hibernating")

# Days of inactivity after which a customer is considered lapsed.
LAPSE_DAYS = 90

LABEL_SCHEMA = {
    "segment": "string",
    "segment_priority": "int",
    "recommended_action": "string",
    "revenue_tier": "string",
}


@dataclass(frozen=True)
class RuleSet:
    """Segment rules, action rules and tier thresholds for labelling customers. Defaults to the built-in rules."""

    segments: Sequence[Rule] = SEGMENT_RULES
    actions: Sequence[Rule] = ACTION_RULES
    tier_floors: Mapping[str, int | Decimal] = field(
        default_factory=TIER_THRESHOLDS.copy
    )

    def definitions(self, quote: Callable[[str], str] = sql_text) -> dict[str, str]:
        """Return each label column's SQL expression over the score table, using ``quote`` for string literals."""

        def build_label_sql(rules: Iterable[Rule], fallback: str) -> str:
            return _build_case_sql(
                [(quote(label), condition) for label, condition in rules],
                quote(fallback),
            )

        priorities = [
            (priority, rule.condition)
            for priority, rule in enumerate(self.segments, start=1)
        ]
        tiers = sorted(self.tier_floors, key=self.tier_floors.get, reverse=True)
        tier_rules = [
            Rule(tier, f"monetary >= {Decimal(self.tier_floors[tier]):f}")
            for tier in tiers
        ]
        return {
            "segment": build_label_sql(self.segments, FALLBACK_SEGMENT),
            "segment_priority": _build_case_sql(priorities, len(self.segments) + 1),
            "recommended_action": build_label_sql(self.actions, FALLBACK_ACTION),
            "revenue_tier": build_label_sql(tier_rules, FALLBACK_TIER),
        }


DEFAULT_RULES = RuleSet()


def build_label_columns(rules: RuleSet = DEFAULT_RULES) -> dict[str, Column]:
    """Build the four label columns to pass to ``scores.withColumns``."""
    return {name: F.expr(sql) for name, sql in rules.definitions().items()}


def prioritize_rule(rules: Sequence[Rule], label: str) -> list[Rule]:
    """Return the rules with the one for ``label`` first, so that no broader rule can shadow it."""
    return sorted(rules, key=lambda rule: rule.label != label)


def qualifies_for(action: str) -> Column:
    """Match customers whose scores satisfy the action's condition, ignoring rule precedence."""
    return F.expr(dict(ACTION_RULES)[action])


def revenue_tier(revenue: ColumnOrName) -> Column:
    """Round revenue to pennies and return its tier."""
    tier_cases = [
        F.when(round_to_pennies(revenue) >= threshold, tier)
        for tier, threshold in TIER_THRESHOLDS.items()
    ]
    return F.coalesce(*tier_cases, F.lit(FALLBACK_TIER))


def is_urgent() -> Column:
    """Match customers who belong on the marketing contact list."""
    return F.col("segment").isin(*URGENT_SEGMENTS)


def is_at_risk() -> Column:
    """Match customers whose revenue counts as at risk."""
    return F.col("segment").isin(*AT_RISK_SEGMENTS)


def quadrant(
    recency_threshold: int = LAPSE_DAYS, monetary_threshold: int = 1000
) -> Column:
    """Return the customer's scatter plot quadrant label, given thresholds in days and pounds.

    Labels reuse segment names but are independent of the scores.
    """
    is_recent = F.col("recency") <= recency_threshold
    high_spend_label = F.when(is_recent, "Champions").otherwise("Cannot Lose Them")
    low_spend_label = F.when(is_recent, "Lost / Hibernating").otherwise("At Risk")
    return F.when(F.col("monetary") >= monetary_threshold, high_spend_label).otherwise(
        low_spend_label
    )


def _build_case_sql(cases: Sequence[tuple[str | int, str]], fallback: str | int) -> str:
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for result, condition in cases
    )
    return f"CASE {when_clauses} ELSE {fallback} END" if cases else str(fallback)
