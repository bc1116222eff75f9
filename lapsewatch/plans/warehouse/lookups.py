"""Point and range lookups on the score table.

Parquet has no indexes, but readers skip files and row groups using min/max statistics. The table
is therefore stored once per lookup column, sorted by that column.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.periods import moment
from lapsewatch.operators.lookups import broadcast_if_small
from lapsewatch.operators.ranges import find_covering_ranges
from lapsewatch.schemas import METRICS, SCORES_SCHEMA, to_ddl
from lapsewatch.sources.datasets import OutputFolder

LOOKUP_COLUMNS = {
    "customer": "customer_id",
    "score": "rfm_score",
    "recency": "recency",
    "revenue": "monetary",
}

# The ranges that account managers query: top scores, recently lapsed, and the lower end of the top tier.
STANDARD_RANGES = {"score": (13, 15), "recency": (91, 120), "revenue": (5000, 10000)}


class ScoreLookups:
    """Sorted copies of the score table, stored in one output folder."""

    def __init__(self, folder: OutputFolder):
        self.folder = folder

    def store(self, scores: DataFrame) -> None:
        """Write one copy per lookup column. The secondary sort on customer id spreads skewed values across files."""
        self.folder.replace_all(
            {
                f"by_{name}": scores.orderBy(name, "customer_id")
                for name in LOOKUP_COLUMNS.values()
            }
        )

    def between(self, column: str, lower, upper) -> DataFrame:
        """Return the rows whose ``column`` lies within the inclusive bounds."""
        return self.folder.read(f"by_{column}", to_ddl(SCORES_SCHEMA)).filter(
            F.col(column).between(lower, upper)
        )

    def for_customers(self, customers: DataFrame) -> DataFrame:
        """Return the rows for the given ``customer_id`` values. The scan skips the id ranges between them."""
        customer_ids = broadcast_if_small(
            customers.select("customer_id").dropna().distinct()
        )
        in_range = find_covering_ranges(customer_ids, "customer_id").contain(
            "customer_id"
        )
        return (
            self.folder.read("by_customer_id", to_ddl(SCORES_SCHEMA))
            .filter(in_range)
            .join(customer_ids, "customer_id", "left_semi")
        )

    def answer(
        self, customers: DataFrame, ranges: Mapping[str, tuple] = STANDARD_RANGES
    ) -> DataFrame:
        """Return the union of the customer lookup and the range lookups, tagging each row with its ``lookup_name``."""
        results = self.for_customers(customers).withColumn(
            "lookup_name", F.lit("customer")
        )
        for name, bounds in ranges.items():
            results = results.union(
                self.between(LOOKUP_COLUMNS[name], *bounds).withColumn(
                    "lookup_name", F.lit(name)
                )
            )
        return results.select(
            "lookup_name", "customer_id", *METRICS, "rfm_score", "rfm_segment"
        )


def filter_latest_posting_day(feed: DataFrame) -> DataFrame:
    """Return the rows posted on the feed's latest calendar day."""
    max_posted_at = feed.agg(F.max("posted_at")).first()[0]
    return feed.filter(
        F.col("posted_at") >= F.to_date(moment(max_posted_at)).cast("timestamp_ntz")
    )
