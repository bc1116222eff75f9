"""Fault injection helpers for failing a job mid-run."""

from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INJECTED_FAILURE_MESSAGE = "stopped on purpose"


@contextmanager
def stopped_at(target, method: str, call: int = 1):
    """Patch ``target.method`` to raise instead of running on call number ``call``, and assert that this fails the block."""
    side_effects = [mock.DEFAULT] * (call - 1) + [
        RuntimeError(INJECTED_FAILURE_MESSAGE)
    ]
    with mock.patch.object(
        target, method, wraps=getattr(target, method), side_effect=side_effects
    ):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield


def inject_failure(df: DataFrame, column: str, value) -> DataFrame:
    """Return the same rows, but fail any task that encounters ``value`` in ``column``."""
    return df.withColumn(
        column,
        F.when(
            F.col(column) == value, F.raise_error(INJECTED_FAILURE_MESSAGE)
        ).otherwise(F.col(column)),
    )
