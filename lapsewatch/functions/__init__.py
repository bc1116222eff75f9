"""Shared column expressions for business rules and exact arithmetic."""
