"""Recommend products based on taste groups (co-clusters of customers and products).

Groups are found by label propagation: each product, then each customer, is assigned to the group
where its pair weight most exceeds the weight expected from the group's size. Every step is a join
and an aggregation over customer-product pairs, so the cost is linear in the number of those pairs.
No product-product or customer-customer pairs are generated.

Both updates increase the same objective, bipartite modularity (Barber, 2007), and ties go to the
lower group ID. The labels therefore converge, and iteration continues until they do.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators.lineage import materialize, materialize_and_sum
from lapsewatch.operators.lookups import SkewAwareLookup
from lapsewatch.operators.running import (
    top_per_group,
    with_row_number,
    with_running_totals,
)
from lapsewatch.plans.cleaning.lines import get_dated_purchases
from lapsewatch.sources.bucketed_table import BucketedTable
from lapsewatch.sources.folders import new_run_folder

# A customer with n products has each pair weighted by n to this power, so wholesalers do not merge all groups into one.
_BREADTH_EXPONENT = -0.25

# Group ID of the overall best-seller list, the fallback when a group has too few candidates.
_GLOBAL_GROUP = 0

_PURCHASED_SCHEMA = dict.fromkeys(
    ("customer_id", "product", "lines", "buyers", "breadth", "weight"), "bigint"
)


def recommend(lines: DataFrame, targets: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` unpurchased products by affinity for each target ``customer_id``.

    Affinity is the product's share of demand in the customer's taste group. Products that the
    group has never bought rank last, by overall popularity, with an affinity of at most 0.
    """
    pairs = (
        get_dated_purchases(lines)
        .filter(F.col("stock_code").isNotNull())
        .groupBy("customer_id", "stock_code")
        .count()
    )
    pairs = materialize(pairs.withColumnRenamed("count", "lines"))
    popularity = pairs.groupBy("stock_code").agg(F.count("*").alias("buyers"))
    # Index products by descending popularity; integer IDs are cheaper to shuffle than stock codes.
    product_lookup = SkewAwareLookup(
        with_row_number(popularity, [F.desc("buyers"), "stock_code"], "product"),
        "stock_code",
    )
    bought = _bucket_by_customer(product_lookup.join(pairs))

    customer_groups, demand = _taste_groups(bought)
    ranked_lists = SkewAwareLookup(
        _build_ranked_lists(demand, product_lookup.table), "taste", "rank"
    )
    target_customers = customer_groups.join(targets, "customer_id", "right").fillna(
        {"breadth": 0, "taste": _GLOBAL_GROUP}
    )
    candidates = _get_unpurchased_candidates(
        target_customers, ranked_lists, bought, count
    )
    top_candidates = top_per_group(
        candidates, ["customer_id"], [F.desc("affinity"), "product"], count
    )
    stock_code_lookup = SkewAwareLookup(
        product_lookup.table.select("product", "stock_code"), "product"
    )
    return stock_code_lookup.join(top_candidates).select(
        "customer_id", "place", "stock_code", "affinity"
    )


def with_later_purchases(
    recommendations: DataFrame, later_lines: DataFrame
) -> DataFrame:
    """Flag recommendations that the customer later purchased, to evaluate the model on holdout data."""
    join_keys = ["customer_id", "stock_code"]
    later_purchases = (
        get_dated_purchases(later_lines)
        .select(*join_keys, F.lit(True).alias("bought_later"))
        .distinct()
    )
    return (
        recommendations.join(later_purchases, join_keys, "left")
        .fillna({"bought_later": False})
        .select(*recommendations.columns, "bought_later")
    )


def _bucket_by_customer(pairs: DataFrame) -> DataFrame:
    """Weight the pairs and bucket by customer to avoid later shuffles. A customer has at most one row per product."""
    spark = pairs.sparkSession
    pairs = pairs.withColumn(
        "breadth", F.count("*").over(Window.partitionBy("customer_id"))
    )
    # Integer weights make the sums independent of row order.
    weighted = pairs.withColumn(
        "weight", F.ceil(1000 * F.pow("breadth", _BREADTH_EXPONENT))
    )
    return BucketedTable(
        spark, new_run_folder(spark, "bought"), _PURCHASED_SCHEMA, ["customer_id"]
    ).write_once(weighted)


def _taste_groups(bought: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each customer's converged ``taste`` group and ``breadth``, and each group's ``demand`` per product."""
    # Initialize each product as its own group, giving popular products more weight.
    initial_vote_columns = {
        "taste": F.col("product"),
        "weight": F.col("lines") * F.log1p("buyers"),
        "share": F.lit(0),
    }
    votes = bought.withColumns(initial_vote_columns)
    seen_checksums = set()
    while True:
        group_weights = votes.groupBy("customer_id", "breadth", "taste", "share").agg(
            F.sum("weight").alias("weight")
        )
        customer_groups = _assign_best_groups(
            group_weights, "customer_id", F.max("breadth").alias("breadth")
        ).drop("weight")
        demand = (
            bought.join(customer_groups, "customer_id")
            .groupBy("taste", "product")
            .agg(F.sum("weight").alias("weight"))
        )
        demand, total_weight = materialize_and_sum(demand, F.col("weight"))
        product_groups = _assign_best_groups(
            _with_shares(demand, total_weight), "product"
        )
        product_groups, checksum = materialize_and_sum(
            product_groups, F.xxhash64("product", "taste").cast("decimal(28)")
        )
        if checksum in seen_checksums:
            return customer_groups, demand.withColumnRenamed("weight", "demand")
        seen_checksums.add(checksum)
        votes = SkewAwareLookup(
            _with_shares(product_groups, total_weight).drop("weight"), "product"
        ).join(bought)


def _with_shares(rows: DataFrame, total_weight: int) -> DataFrame:
    """Add a ``share`` column with each group's fraction of the total weight."""
    return SkewAwareLookup(
        rows.groupBy("taste").agg(
            (F.sum("weight") / max(total_weight, 1)).alias("share")
        ),
        "taste",
    ).join(rows)


def _assign_best_groups(
    group_weights: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return each key's total ``weight`` and the group most above its expected weight. Requires one row per key and group."""
    excess_weight = F.col("weight") - F.sum("weight").over(
        Window.partitionBy(key)
    ) * F.col("share")
    best_group = F.max_by("taste", F.struct("excess", -F.col("taste"))).alias("taste")
    return (
        group_weights.withColumn("excess", excess_weight)
        .groupBy(key)
        .agg(best_group, F.sum("weight").alias("weight"), *aggregates)
    )


def _build_ranked_lists(demand: DataFrame, products: DataFrame) -> DataFrame:
    running_total_columns = {"rank": F.lit(1), "covered": "demand"}
    ranked = with_running_totals(
        demand, running_total_columns, [-F.col("demand"), "product"], ["taste"]
    )
    group_rankings = ranked.select(
        "taste",
        "rank",
        "product",
        (F.col("demand") / F.col("covered_overall")).alias("affinity"),
    )
    return group_rankings.union(
        products.select(
            F.lit(_GLOBAL_GROUP), "product", "product", 1 / F.col("product") - 1
        )
    )


def _get_unpurchased_candidates(
    customers: DataFrame, ranked_lists: SkewAwareLookup, bought: DataFrame, count: int
) -> DataFrame:
    """Return unpurchased products in each list's top ``breadth + count``, which covers its best ``count`` unpurchased ones."""
    candidate_keys = customers.withColumn(
        "taste", F.explode(F.array("taste", F.lit(_GLOBAL_GROUP)))
    )
    candidate_keys = candidate_keys.withColumn(
        "rank", F.explode(F.sequence(F.lit(1), F.col("breadth") + count))
    )
    join_keys = ["customer_id", "product"]
    candidates = (
        ranked_lists.join(candidate_keys)
        .groupBy(*join_keys)
        .agg(F.max("affinity").alias("affinity"))
    )
    return candidates.join(bought, join_keys, "left_anti")
