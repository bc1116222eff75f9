"""Customer retention analytics on Spark: churn risk and revenue at risk."""

__version__ = "0.1.0"
