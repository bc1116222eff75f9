"""Recency, frequency and monetary value of each customer, and their quintile scores."""
