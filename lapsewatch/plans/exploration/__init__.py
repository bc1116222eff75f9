"""Exploratory analysis of raw invoice lines: column profiles, sales trends and low-cost sketches."""
