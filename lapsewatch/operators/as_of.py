"""An as-of join that avoids a per-key Cartesian product."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.running import with_running_maxima


def join_latest_event(
    probes: DataFrame,
    events: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    probe_id_col: str,
) -> DataFrame:
    """Add ``event`` to each probe: the latest event with the same join keys at or before the probe's time, or null.

    Both sides are unioned into one timeline and the latest event is forward-filled, so the cost is
    that of a sort regardless of key skew. Null keys and times never match. ``events`` must be unique
    on the join keys and time, and ``probe_id_col`` must be unique. ``event`` is a struct of the
    event's time and its other non-key columns.
    """
    payload_cols = [
        name for name in events.columns if name not in (*join_keys, time_col)
    ]
    event_structs = events.dropna(subset=[*join_keys, time_col]).select(
        *join_keys, time_col, F.struct(time_col, *payload_cols).alias("_event")
    )
    timeline = probes.unionByName(event_structs, allowMissingColumns=True)
    # Events have a null probe id and nulls sort first, so an event precedes probes with the same timestamp.
    filled_df = with_running_maxima(
        timeline, {"event": "_event"}, [time_col, probe_id_col], join_keys
    )
    return filled_df.filter(F.col("_event").isNull()).select(*probes.columns, "event")
