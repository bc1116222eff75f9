"""Retention analysis: cohorts, monthly customer flows, purchase cadence and time to second purchase.

Invoice lines are first aggregated to one row per customer and month or day. This bounds each
customer's window partition by the number of calendar months or days, regardless of their line count.
"""
