"""Materialize intermediate results to avoid recomputation."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lapsewatch.sources.folders import get_shared_folder

Materializer = Callable[[DataFrame], DataFrame]


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that the result survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and perform the cleanup that long-running jobs need.

    Upstream shuffle files are released immediately rather than at the next garbage collection.
    """
    source_df = rows.select("*")
    checkpointed_df = checkpointed(source_df)
    source_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return _reset_oversized_estimate(checkpointed_df)


def materialize_and_sum(
    rows: DataFrame, weight: Column, materializer: Materializer = materialize
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and sum ``weight`` with an observation, avoiding a second pass."""
    observation = Observation()
    materialized_df = materializer(
        rows.observe(observation, F.sum(weight).alias("weight"))
    )
    return materialized_df, observation.get["weight"] or 0


def _reset_oversized_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Reset the plan's size estimate if it exceeds the range of a long.

    A checkpoint inherits its plan's estimate and joins multiply estimates, so in a loop the number of digits
    grows exponentially until big-integer multiplication dominates query planning.
    """
    plan = checkpointed_df._jdf.queryExecution().analyzed()
    spark = checkpointed_df.sparkSession
    if int(plan.stats().sizeInBytes()) < 2**63:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )
