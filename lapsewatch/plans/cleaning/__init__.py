"""Invoice line cleaning, and data quality audits of the rows it drops or retains."""
