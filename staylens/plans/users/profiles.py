"""User profiles, updated incrementally by merging only new raw store batches on each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.numbers import sum_or_zero
from staylens.plans.sessions.timeline import event_sort_key
from staylens.schema import BOOKING, SEARCH, struct_of
from staylens.sources import tables
from staylens.stores.batch_log import BatchLog
from staylens.stores.run_ledger import BatchLedger, catch_up_in_runs
from staylens.stores.upsert_table import UpsertTable
from staylens.workspace import new_work_folder

_COUNT_COLUMNS = ("events", "sessions", "searches", "bookings")
_USER_SESSIONS_SCHEMA = struct_of(user_id=StringType(), session_id=StringType())
_PROFILES_SCHEMA = struct_of(
    user_id=StringType(),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
    sales=DoubleType(),
    first_seen=TimestampType(),
    last_seen=TimestampType(),
    last_search=struct_of(
        timestamp=TimestampType(), record_id=LongType(), location=StringType()
    ),
)


class UserProfiles:
    """An incrementally updated user profile table stored at ``path``.

    Each run writes its input batch IDs, then their sessions, and finally the profiles. Each write is idempotent per
    run number, so an interrupted run is resumed with the same batches and without double counting.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchLedger(spark, f"{path}/batches")
        self._sessions = BatchLog(
            spark, f"{path}/sessions", _USER_SESSIONS_SCHEMA, id_column="run"
        )
        self._profiles = UpsertTable(
            spark, f"{path}/profiles", _PROFILES_SCHEMA, _merge_profiles
        )

    def update(self, events: DataFrame, last_batch: int | None = None) -> None:
        """Merge unprocessed raw store batches, up to ``last_batch`` if given.

        ``events`` must be the entire raw store, since it is first used to complete any interrupted run.
        """
        for run_id, new_events in self._batches.runs(
            events, self._profiles.next_batch_id(), last_batch
        ):
            self._merge_run(new_events.where(all_not_null("user_id")), run_id)

    def merged_batches(self) -> DataFrame:
        """Return each merged ``batch_id`` with the ``run`` that merged it."""
        return self._batches.taken_by(self._profiles.next_batch_id())

    def read(self) -> DataFrame:
        """Return the current profiles."""
        return (
            self._profiles.read()
            .withColumn("last_city", F.col("last_search.location"))
            .drop("last_search")
        )

    def _merge_run(self, events: DataFrame, run_id: int) -> None:
        sessions = (
            events.where(all_not_null("session_id"))
            .select(*_USER_SESSIONS_SCHEMA.names)
            .distinct()
        )
        self._sessions.write_batch(sessions, run_id)

        session_updates = self._first_seen_in(run_id).select(
            "user_id", F.lit(1).alias("sessions")
        )
        event_updates = events.select(
            "user_id",
            F.lit(1).alias("events"),
            is_event_type(SEARCH).cast("int").alias("searches"),
            is_event_type(BOOKING).cast("int").alias("bookings"),
            F.when(is_event_type(BOOKING), F.col("total_price")).alias("sales"),
            F.col("timestamp").alias("first_seen"),
            F.col("timestamp").alias("last_seen"),
            F.when(
                is_event_type(SEARCH) & all_not_null("location", "timestamp"),
                event_sort_key("location"),
            ).alias("last_search"),
        )
        self._profiles.write_batch(
            event_updates.unionByName(session_updates, allowMissingColumns=True), run_id
        )

    def _first_seen_in(self, run_id: int) -> DataFrame:
        sessions = self._sessions.read_batch(run_id)
        # Semi-join the history to this run's sessions first, so Spark can avoid shuffling it when the run is small.
        existing_sessions = self._sessions.read_batches(range(run_id)).join(
            sessions, _USER_SESSIONS_SCHEMA.names, "left_semi"
        )
        return sessions.join(
            existing_sessions, _USER_SESSIONS_SCHEMA.names, "left_anti"
        )


def _merge_profiles(parts: DataFrame) -> DataFrame:
    return parts.groupBy("user_id").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS),
        sum_or_zero("sales").alias("sales"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.max("last_search").alias("last_search"),
    )


def user_profiles_incremental(
    spark: SparkSession, data_dir: str, runs: int = 3, folder: str | None = None
) -> DataFrame:
    """Build one profile per user by processing the raw store in several incremental runs."""
    profiles = UserProfiles(spark, folder or new_work_folder(spark, "user-profiles"))
    catch_up_in_runs(profiles.update, tables.raw_events(spark, data_dir), runs)
    return profiles.read()
