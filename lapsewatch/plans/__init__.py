"""Batch analyses and jobs, with one subpackage per domain.

Each subpackage contains DataFrame transformations, a ``queries`` module that applies them to the
input tables in a data directory, and the reference SQL for each result under ``sql``.
"""
