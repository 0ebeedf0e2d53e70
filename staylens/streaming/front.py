"""Event-time progress tracking for jobs that persist pending rows between batches in a state table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_SESSIONS = 3
_LEADING_SESSION_FRACTION = 0.1


def event_time_frontier(batch_df: DataFrame, state_df: DataFrame) -> Column:
    """Return the latest event time reached by 10% of the batch's sessions and three sessions overall; null if unknown.

    Spark's watermark follows the maximum timestamp, so clock skew on one client can make all other events late. No
    single session can advance this frontier, and in a large batch neither can a small fraction of sessions.
    """

    def get_session_max_times(df: DataFrame) -> DataFrame:
        return df.groupBy("session_id").agg(
            F.unix_micros(F.max("timestamp")).alias("reached")
        )

    percentile_micros = (
        get_session_max_times(batch_df)
        .agg(F.percentile_approx("reached", 1 - _LEADING_SESSION_FRACTION))
        .first()[0]
    )
    all_sessions = get_session_max_times(batch_df.unionByName(state_df))
    latest_sessions = all_sessions.orderBy(F.desc("reached")).take(_MIN_SESSIONS)
    frontier_micros = (
        None
        if percentile_micros is None or len(latest_sessions) < _MIN_SESSIONS
        else min(percentile_micros, latest_sessions[-1].reached)
    )
    return F.timestamp_micros(F.lit(frontier_micros).cast("long"))
