"""Column profiling for any DataFrame: shape, null counts and summary statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, TimestampNTZType

from lapsewatch.functions.arithmetic import safe_divide, share
from lapsewatch.operators.distributions import QUARTILES, summary_statistics


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and null count, computed in a single pass."""
    profile_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(name)).alias("null_count"),
        )
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    ]
    profile = df.agg(F.array(*profile_structs).alias("columns")).select(
        F.inline("columns")
    )
    return profile.withColumn("null_share", share("null_count", "row_count"))


def describe_columns(df: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, min, max and exact quartiles of each numeric and timestamp column.

    Timestamps are reported as epoch seconds, with a null standard deviation.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    timestamp_columns = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, TimestampNTZType)
    ]
    return summary_statistics(df, numeric_columns + timestamp_columns).select(
        "column_name",
        "value_count",
        safe_divide("value_sum", "value_count").alias("mean_value"),
        F.when(F.col("column_name").isin(numeric_columns), F.col("std_value")).alias(
            "std_value"
        ),
        *(
            F.col(name).cast("double")
            for name in ("min_value", *QUARTILES, "max_value")
        ),
    )
