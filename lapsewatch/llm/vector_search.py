"""Exact top-k search by inner product, with a ball tree per shard.

Candidates are hash-partitioned into shards of bounded size, and each shard's tree is built once. Queries
are searched in bounded blocks over several rounds, each covering more shards. After every round, a query's
kth score is passed to its next shards, which use it as a pruning threshold and return only better results.
Each query therefore produces a small multiple of k rows per round, regardless of the number of shards.
"""

import io
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.ball_tree import NO_SCORE, BallTree, TopKResults
from lapsewatch.operators.lineage import materialize
from lapsewatch.operators.running import top_per_group

# Average number of vector components per candidate shard or query block.
SHARD_VALUES = 1024 * 1024

_WAVE_GROWTH = 8
_RESULT_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantise(embedding: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if the vector or any component is null or not finite."""
    scaled = F.transform(embedding, lambda component: component.cast("double") * scale)
    is_finite = F.forall(scaled, lambda component: F.abs(component) < math.inf)
    return F.when(is_finite, F.transform(scaled, lambda component: F.floor(component)))


def top_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Candidates with
    the query's own id are skipped, and ties go to the smaller id. Rows with a null id or vector are dropped.
    Neither queries nor candidates are deduplicated. Shorter vectors are zero-padded, and scores are
    clamped to the range of a long. The result is empty if either input is empty.
    """
    queries = _with_row_ids(queries)
    candidates = _with_row_ids(candidates)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(_count_padded_values(candidates) / shard_values),
        min(parallelism, _WAVE_GROWTH),
    )
    query_values = _count_padded_values(queries)
    sharded = candidates.withColumn(
        "shard", F.pmod(F.xxhash64("row"), F.lit(num_shards))
    )
    trees = materialize(
        sharded.groupBy("shard").applyInArrow(
            _build_shard_index, "shard long, tree binary"
        )
    )

    queries = queries.withColumnRenamed("row", "query")
    top_k = queries.limit(0).selectExpr(
        "query", "vec_id AS query_id", "vec_id", "0L AS score", "0 AS place"
    )
    start_step = 0
    while start_step < num_shards:
        end_step = min(max(start_step * _WAVE_GROWTH, 1), num_shards)
        num_blocks = math.ceil(
            max(query_values, 1) * (end_step - start_step) / num_shards / shard_values
        )
        thresholds = top_k.filter(F.col("place") == k).selectExpr(
            "query", "score AS kth_score", "vec_id AS kth_id"
        )
        # Hash each query to its starting shard so that every round spreads the load across all shards.
        shard_queries = queries.join(thresholds, "query", "left").withColumn(
            "step", _explode_range(start_step, end_step)
        )
        shard_queries = shard_queries.withColumns(
            {
                "shard": F.pmod(
                    F.pmod(F.xxhash64("query"), F.lit(num_shards)) + F.col("step"),
                    F.lit(num_shards),
                ),
                "block": F.pmod(F.hash("query"), F.lit(num_blocks)),
            }
        )
        grouped_trees = trees.withColumn(
            "block", _explode_range(0, num_blocks)
        ).groupBy("shard", "block")
        matches = grouped_trees.cogroup(
            shard_queries.groupBy("shard", "block")
        ).applyInArrow(partial(_search_shard, k), _RESULT_SCHEMA)
        merged = top_k.drop("place").unionByName(matches)
        top_k = materialize(
            top_per_group(merged, ["query"], [F.desc("score"), "vec_id"], k)
        )
        start_step = end_step
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _with_row_ids(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    return materialize(valid_df.withColumn("row", F.monotonically_increasing_id()))


def _count_padded_values(vectors: DataFrame) -> int:
    return vectors.agg(
        F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()[0]


def _explode_range(start: int, end: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end - 1)))


def _to_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as rows, zero-padded to the longest, or padded or truncated to ``width`` if given."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )
    return matrix[:, :width]


def _build_shard_index(shard: pa.Table) -> pa.Table:
    buffer = io.BytesIO()
    np.savez(
        buffer,
        **BallTree.build(
            _to_matrix(shard["vector"]), shard["vec_id"].to_numpy()
        )._asdict()
    )
    return pa.table({"shard": shard["shard"][:1], "tree": [buffer.getvalue()]})


def _search_shard(k: int, hosts: pa.Table, visits: pa.Table) -> pa.Table:
    if not len(hosts) or not len(visits):
        return pa.schema(
            {name: pa.int64() for name in ("query", "query_id", "vec_id", "score")}
        ).empty_table()
    tree = BallTree(**np.load(io.BytesIO(hosts["tree"][0].as_py())))
    # Seed all k slots with the current kth score so that only better candidates are accepted.
    kth_scores = visits["kth_score"].fill_null(NO_SCORE).to_numpy()[:, None]
    kth_ids = visits["kth_id"].fill_null(NO_SCORE).to_numpy()[:, None]
    top_k = TopKResults(np.repeat(kth_scores, k, axis=1), np.repeat(kth_ids, k, axis=1))
    tree.search(
        _to_matrix(visits["vector"], tree.points.shape[1]),
        visits["vec_id"].to_numpy(),
        top_k,
    )

    is_new = (top_k.scores != kth_scores) | (top_k.ids != kth_ids)
    matched_queries = visits.select(["query", "vec_id"]).take(np.nonzero(is_new)[0])
    columns = {"query": matched_queries["query"], "query_id": matched_queries["vec_id"]}
    return pa.table(
        {**columns, "vec_id": top_k.ids[is_new], "score": top_k.scores[is_new]}
    )
