"""Customer value analysis: revenue concentration, outliers, returns and cancellations."""
