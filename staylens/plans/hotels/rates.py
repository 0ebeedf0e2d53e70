"""SCD Type 2 history of each hotel room's nightly rate, corrected for late-arriving events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.numbers import plain_number
from staylens.operators.running import (
    running_count,
    preceding_last,
    with_running_aggregates,
)
from staylens.operators.skew import CrowdedKeys, salted_join
from staylens.schema import CART_ADD, struct_of
from staylens.sources import tables
from staylens.stores.batch_log import BatchLog
from staylens.stores.run_ledger import BatchLedger, catch_up_in_runs
from staylens.stores.upsert_table import UpsertTable
from staylens.workspace import materialize, new_work_folder

_ROOM_KEY = ["hotel_id", "room_type"]
_RATE_FIELD_TYPES = {**dict.fromkeys(_ROOM_KEY, StringType()), "price": DoubleType()}
_OBSERVATIONS_SCHEMA = struct_of(
    **_RATE_FIELD_TYPES, timestamp=TimestampType(), record_id=LongType()
)
_VERSIONS_SCHEMA = struct_of(
    **_RATE_FIELD_TYPES,
    valid_from=TimestampType(),
    valid_to=TimestampType(),
    observations=LongType(),
    run=LongType(),
)


class RateHistory:
    """SCD Type 2 table at ``path``, with one version per sequence of consecutive equal prices.

    A late-arriving price can split any version, so the observations are stored too. Each run recomputes the versions
    of rooms with new observations and replaces those rooms' stored versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._batches = BatchLedger(spark, f"{path}/batches")
        self._observations = BatchLog(
            spark, f"{path}/observations", _OBSERVATIONS_SCHEMA, id_column="run"
        )
        self._versions = UpsertTable(
            spark, f"{path}/versions", _VERSIONS_SCHEMA, _filter_latest_run
        )

    def update(self, events: DataFrame, last_batch: int | None = None) -> None:
        """Merge unprocessed batches from ``events``, the full raw store, up to ``last_batch`` if given."""
        for run_id, new_events in self._batches.runs(
            events, self._versions.next_batch_id(), last_batch
        ):
            cart_adds = new_events.where(
                is_event_type(CART_ADD) & all_not_null(*_ROOM_KEY, "timestamp")
            )
            new_observations = cart_adds.withColumn(
                "price", plain_number(F.col("price"))
            ).where(F.col("price") > 0)
            self._observations.write_batch(new_observations, run_id)
            affected_rooms = (
                self._observations.read_batch(run_id).select(*_ROOM_KEY).distinct()
            )
            versions = build_rate_versions(
                salted_join(self._observations.read(), affected_rooms, _ROOM_KEY)
            )
            self._versions.write_batch(
                materialize(versions.withColumn("run", F.lit(run_id))), run_id
            )

    def read(self) -> DataFrame:
        """Return all versions. Each room's current version has a null ``valid_to``."""
        return self._versions.read().drop("run")


def build_rate_versions(observations: DataFrame) -> DataFrame:
    """Build rate versions from price observations, keeping only the highest record id per room and timestamp."""
    deduplicated = materialize(
        observations.groupBy(*_ROOM_KEY, "timestamp").agg(
            F.max_by("price", "record_id").alias("price")
        )
    )
    skewed_keys = CrowdedKeys.measure(deduplicated, _ROOM_KEY)
    latest_first = [F.desc("timestamp")]
    with_next = with_running_aggregates(
        deduplicated,
        _ROOM_KEY,
        latest_first,
        {"next": preceding_last(F.struct("timestamp", "price"))},
        skewed_keys,
    )
    change_count_agg = {
        "later_changes": running_count(F.col("price") != F.col("next.price"))
    }
    return (
        with_running_aggregates(
            with_next, _ROOM_KEY, latest_first, change_count_agg, skewed_keys
        )
        .groupBy(*_ROOM_KEY, "price", "later_changes")
        .agg(
            F.min("timestamp").alias("valid_from"),
            F.max_by("next.timestamp", "timestamp").alias("valid_to"),
            F.count("*").alias("observations"),
        )
        .drop("later_changes")
    )


def _filter_latest_run(versions: DataFrame) -> DataFrame:
    return salted_join(
        versions,
        versions.groupBy(*_ROOM_KEY).agg(F.max("run").alias("run")),
        [*_ROOM_KEY, "run"],
    )


def hotel_rate_history(
    spark: SparkSession, data_dir: str, runs: int = 3, folder: str | None = None
) -> DataFrame:
    """Return each room's nightly rates and validity periods, built from the raw store in incremental runs."""
    history = RateHistory(spark, folder or new_work_folder(spark, "rate-history"))
    catch_up_in_runs(history.update, tables.raw_events(spark, data_dir), runs)
    return history.read()
