"""Enforce data retention by erasing dormant customers from every store while preserving sales totals."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.arithmetic import total
from lapsewatch.functions.money import line_amount
from lapsewatch.functions.periods import moment
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.lookups import SkewAwareLookup, broadcast_if_small
from lapsewatch.schemas import AMOUNT_TYPE, to_ddl
from lapsewatch.sources.datasets import OutputFolder
from lapsewatch.sources.tables import INPUT_SCHEMAS

LINE_STORES = ("invoice_lines", "invoice_feed")
STORES = (*LINE_STORES, "stored_scores", "audit_scores")

_STAGING_SUFFIX = "_spare"


class CustomerStores:
    """The four datasets that contain customer ids.

    Unlike the library's other tables they keep no version history. An erasure writes a staging copy of each
    store and then overwrites the store from it, so one of the two is complete if a run fails at any point.
    Only the ids of retained customers are ever persisted.
    """

    def __init__(self, folder: OutputFolder):
        self.folder = folder

    def start_from(self, tables: Mapping[str, DataFrame]) -> None:
        """Initialize any missing stores from ``tables``."""
        if missing_tables := {
            name: tables[name] for name in STORES if not self._copies(name)
        }:
            self.folder.replace_all(missing_tables)

    def read(self, name: str) -> DataFrame:
        """Read a store, falling back to its staging copy if the primary is incomplete."""
        return self._read(self._copies(name)[0])

    def erase_dormant(self, cutoff: datetime) -> DataFrame:
        """Erase customers with no line, clean or not, dated at or after ``cutoff``, and return per-store statistics.

        Their lines are kept with a null customer id; their score and audit rows are deleted. ``erased_rows`` and
        ``erased_customers`` count what this run changed, and the other columns describe the stores afterwards.
        """
        for name in STORES:
            if not self.folder.is_complete(name):
                self.folder.replace(name, self.read(name))
        lines = reduce(
            DataFrame.union,
            (
                self.read(name).select("customer_id", "invoice_date")
                for name in LINE_STORES
            ),
        )
        active_customers = (
            lines.filter(F.col("invoice_date") >= moment(cutoff))
            .select("customer_id")
            .dropna()
            .distinct()
        )
        active_lookup = SkewAwareLookup(
            active_customers.withColumn("current", F.lit(True)), "customer_id"
        )
        active_ids = broadcast_if_small(active_lookup.table)

        candidates = {
            name: self._read(name).filter(_is_erasure_candidate(name, cutoff))
            for name in STORES
        }
        stats_before = self._figures(candidates, active_ids)
        erased_counts = materialize(
            stats_before.select("store_name", "erased_rows", "erased_customers")
        )
        cleaned = {
            name + _STAGING_SUFFIX: self._without_dormant(name, active_lookup, cutoff)
            for name in STORES
        }
        staged = self.folder.replace_all(cleaned)
        self.folder.replace_all(
            {name: staged[name + _STAGING_SUFFIX] for name in STORES}
        )

        stats_after = materialize(
            self._figures(
                {dataset: self._read(dataset) for dataset in (*STORES, *staged)},
                active_ids,
            )
        )
        if failed_stores := [
            row.store_name for row in stats_after.filter("erased_rows > 0").collect()
        ]:
            raise RuntimeError(
                f"Erased customers remain in {', '.join(failed_stores)}."
            )
        return erased_counts.join(
            stats_after.drop("erased_rows", "erased_customers"), "store_name"
        )

    def _copies(self, name: str) -> list[str]:
        return [
            dataset
            for dataset in (name, name + _STAGING_SUFFIX)
            if self.folder.is_complete(dataset)
        ]

    def _read(self, dataset: str) -> DataFrame:
        return self.folder.read(
            dataset, to_ddl(INPUT_SCHEMAS[dataset.removesuffix(_STAGING_SUFFIX)])
        )

    def _without_dormant(
        self, name: str, active_lookup: SkewAwareLookup, cutoff: datetime
    ) -> DataFrame:
        """Return the store after erasure. Recent and anonymous rows bypass the join, which may need a shuffle."""
        stored = self._read(name)
        is_candidate = _is_erasure_candidate(name, cutoff)
        joined = active_lookup.join(stored.filter(is_candidate), "left")
        if name in LINE_STORES:
            joined = joined.withColumn(
                "customer_id", F.when(F.col("current"), F.col("customer_id"))
            )
        return stored.filter(~is_candidate).union(
            joined.filter("current OR customer_id IS NULL").select(*stored.columns)
        )

    def _figures(
        self, datasets: Mapping[str, DataFrame], active_ids: DataFrame
    ) -> DataFrame:
        """Return one row per dataset, including empty ones, with its pending erasure counts and current totals.

        Rows are pre-aggregated by customer to avoid hot keys in the join.
        """

        def select_amounts(dataset: str) -> DataFrame:
            amount = (
                line_amount()
                if dataset.startswith(LINE_STORES)
                else F.col("monetary").cast(AMOUNT_TYPE)
            )
            return datasets[dataset].select(
                F.lit(dataset).alias("store_name"),
                "customer_id",
                amount.alias("amount"),
            )

        customers = reduce(DataFrame.union, map(select_amounts, datasets)).groupBy(
            "store_name", "customer_id"
        )
        customers = customers.agg(
            F.count("*").alias("rows"), F.sum("amount").alias("amount")
        )
        customers = customers.join(active_ids, "customer_id", "left")
        store_names = self.folder.spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(datasets))).alias("store_name")
        )
        has_customer_id = F.col("customer_id").isNotNull()
        is_dormant = has_customer_id & F.col("current").isNull()
        return (
            customers.unionByName(store_names, allowMissingColumns=True)
            .groupBy("store_name")
            .agg(
                total("rows", is_dormant).alias("erased_rows"),
                F.count_if(is_dormant).alias("erased_customers"),
                total("rows").alias("row_count"),
                F.count_if(has_customer_id).alias("customers"),
                total("amount").alias("amount"),
                total("amount", has_customer_id).alias("identified_amount"),
            )
        )


def _is_erasure_candidate(store: str, cutoff: datetime) -> Column:
    """Return whether a row has a customer id but does not itself prove the customer is active. Never null."""
    has_customer_id = F.col("customer_id").isNotNull()
    date = F.col("invoice_date")
    return (
        has_customer_id & (date.isNull() | (date < moment(cutoff)))
        if store in LINE_STORES
        else has_customer_id
    )
