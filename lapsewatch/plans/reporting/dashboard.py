"""Datasets for the dashboard's five visuals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StringType

from lapsewatch.functions.arithmetic import divide_and_round
from lapsewatch.functions.money import format_currency
from lapsewatch.functions.segment_rules import is_urgent, quadrant
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.running import with_row_number
from lapsewatch.plans.reporting.slicers import (
    ALL_CUSTOMERS,
    SlicerSelection,
    compute_measures,
    compute_segment_breakdown,
)
from lapsewatch.schemas import METRICS, MONEY_TYPE, SCORE_DIGITS
from lapsewatch.sources.datasets import OutputFolder

# Expected data type of each field used by the visuals.
FIELD_TYPES = {
    **dict.fromkeys(
        ("customer_id", "recency", "frequency", *SCORE_DIGITS, "rfm_score"),
        IntegralType,
    ),
    "monetary": DecimalType,
    **dict.fromkeys(("segment", "revenue_tier", "recommended_action"), StringType),
}


def validate_fields(segments: DataFrame) -> None:
    """Raise ``TypeError`` if a required dashboard field is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in segments.schema}
    invalid_fields = [
        name
        for name, expected_type in FIELD_TYPES.items()
        if not isinstance(actual_types.get(name), expected_type)
    ]
    if invalid_fields:
        raise TypeError(
            f"These dashboard fields are missing or have the wrong type: {', '.join(invalid_fields)}"
        )


def cards(segments: DataFrame, selection: SlicerSelection = ALL_CUSTOMERS) -> DataFrame:
    """Return the KPI card measures as numeric values and formatted text."""
    measures = compute_measures(
        segments, selection.as_table(segments.sparkSession)
    ).drop("slicer_id", "revenue_share")
    avg_revenue = divide_and_round("total_revenue", "total_customers", 2).cast(
        MONEY_TYPE
    )
    decimal_places = {
        "total_revenue": 0,
        "avg_customer_revenue": 2,
        "at_risk_revenue": 2,
    }
    text_columns = {
        f"{name}_text": format_currency(name, decimals)
        for name, decimals in decimal_places.items()
    }
    return measures.withColumn("avg_customer_revenue", avg_revenue).withColumns(
        text_columns
    )


def build_scatter_points(
    segments: DataFrame, selection: SlicerSelection = ALL_CUSTOMERS
) -> DataFrame:
    """Return one scatter point per selected customer: recency against revenue, sized by frequency."""
    return selection.visible(segments).select(
        "customer_id",
        "recency",
        "monetary",
        "frequency",
        "segment",
        quadrant().alias("quadrant"),
    )


def action_list(
    segments: DataFrame, selection: SlicerSelection = ALL_CUSTOMERS
) -> DataFrame:
    """Return all urgent customers in the selection, ranked and sorted by descending revenue."""
    detail_columns = [*METRICS, "rfm_score", "recommended_action"]
    urgent_customers = (
        selection.visible(segments)
        .filter(is_urgent())
        .select("customer_id", *detail_columns)
    )
    ranked = with_row_number(urgent_customers, [F.desc("monetary"), "customer_id"])
    return ranked.select("customer_id", "place", *detail_columns).sortWithinPartitions(
        "place"
    )


def refresh_dashboard(
    segments: DataFrame,
    output: OutputFolder,
    selection: SlicerSelection = ALL_CUSTOMERS,
) -> DataFrame:
    """Validate the input schema, overwrite each visual's dataset, and return the KPI cards."""
    validate_fields(segments)
    breakdown = materialize(
        compute_segment_breakdown(segments, selection.as_table(segments.sparkSession))
    )
    datasets = {
        "cards": cards(segments, selection),
        "customers_by_segment": breakdown.select(
            "segment", "customers", "customer_share"
        ),
        "recency_value_points": build_scatter_points(segments, selection),
        "revenue_by_segment": breakdown.orderBy("place").select(
            "segment", "revenue", "revenue_share"
        ),
        "action_list": action_list(segments, selection),
    }
    return output.replace_all(datasets)["cards"]
