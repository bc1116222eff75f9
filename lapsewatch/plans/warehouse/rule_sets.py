"""Publish draft segment rules as one view per rule set, over the same score table."""

import hashlib
import re
from dataclasses import replace
from itertools import groupby

from pyspark.sql import DataFrame, Row

from lapsewatch.functions.segment_rules import DEFAULT_RULES, Rule, RuleSet
from lapsewatch.sources.warehouse import Warehouse

# Sanity limit: rules are written by hand and compiled to SQL, so a larger table indicates bad input.
MAX_RULES = 10_000


def publish_rule_sets(
    warehouse: Warehouse, drafts: DataFrame, base_rules: RuleSet = DEFAULT_RULES
) -> dict[str, str]:
    """Create or replace a view for each draft rule set, and return the view names keyed by rule set.

    Actions and tiers come from ``base_rules``. Scores, and views of rule sets not in ``drafts``, are unchanged.
    """
    rules = drafts.orderBy("rule_set", "rule_order", "rule_id").take(MAX_RULES + 1)
    if len(rules) > MAX_RULES:
        raise ValueError(
            f"More than {MAX_RULES} draft rules cannot be published at once."
        )
    view_names = {}
    for rule_set, rule_rows in groupby(rules, key=lambda rule: rule.rule_set):
        view_names[rule_set] = make_view_name(rule_set)
        segments = [
            Rule(rule.segment_name, _rule_to_sql_predicate(rule)) for rule in rule_rows
        ]
        warehouse.publish_view(
            replace(base_rules, segments=segments), view_names[rule_set]
        )
    return view_names


def make_view_name(rule_set: str) -> str:
    """Build a readable view name, made unique by a hash because the catalog ignores case and restricts characters."""
    slug = re.sub(r"[^a-z0-9]+", "_", rule_set.lower())[:40]
    return f"segments_{slug}_{hashlib.sha256(rule_set.encode()).hexdigest()[:16]}"


def _rule_to_sql_predicate(rule: Row) -> str:
    bounds = [
        (score, op, rule[f"{score}_{suffix}"])
        for score in "rfm"
        for op, suffix in ((">=", "min"), ("<=", "max"))
    ]
    comparisons = [
        f"{score}_score {op} {bound}"
        for score, op, bound in bounds
        if bound is not None
    ]
    return " AND ".join(comparisons) or "1 = 1"
