"""Structured Streaming jobs over the invoice feed and the CSV exports.

No job uses an event-time watermark. Lines may arrive months late and must still be counted, so
results are updated in place and do not depend on arrival order or micro-batch boundaries.
"""
