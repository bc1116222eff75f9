"""End-to-end exploratory analysis job for a set of CSV exports."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.lineage import materialize
from lapsewatch.plans.exploration.profile import describe_columns, profile_columns
from lapsewatch.plans.exploration.trends import (
    get_top_countries,
    build_order_histogram,
    compute_revenue_trend,
)
from lapsewatch.plans.ingest.load import load_invoice_files
from lapsewatch.schemas import AMOUNT_TYPE
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.invoice_csv import DATE_FORMAT

# Maps each summary section to the source columns for its "item" and "figure" values.
_SUMMARY_COLUMNS = {
    "shape": ("dimension", "size"),
    "nulls": ("column_name", "null_count"),
    "month": ("year_month", "revenue"),
    "country": ("country", "revenue"),
    "histogram": ("bin_no", "customers"),
}


def build_exploration_report(
    input_path: str, output: OutputFolder, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Load the CSV files, write one dataset per report section, and return a summary of their metrics."""
    lines = load_invoice_files(input_path, output, date_format).lines
    profile = materialize(profile_columns(lines))
    shape = profile.selectExpr("max(row_count) AS rows", "count(*) AS columns")
    sections = output.replace_all(
        {
            "shape": shape.unpivot([], None, "dimension", "size"),
            "types": profile.select("column_name", "column_no", "data_type"),
            "nulls": profile.select("column_name", "null_count", "null_share"),
            "statistics": describe_columns(lines),
            "month": compute_revenue_trend(lines),
            "country": get_top_countries(lines),
            "histogram": build_order_histogram(lines),
        }
    )
    summaries = [
        sections[name].select(
            F.lit(name).alias("section"),
            F.col(item_column).cast("string").alias("item"),
            F.col(metric_column).cast(AMOUNT_TYPE).alias("figure"),
        )
        for name, (item_column, metric_column) in _SUMMARY_COLUMNS.items()
    ]
    return reduce(DataFrame.union, summaries)
