"""Session flow classification and booking funnel analysis."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import count_events_of_type, is_event_type
from staylens.functions.times import seconds_between
from staylens.operators.skew import CrowdedKeys, salted_join
from staylens.plans.sessions.timeline import (
    SESSION_KEY,
    event_sort_key,
    filter_session_events,
)
from staylens.schema import (
    BOOKING,
    CART_ADD,
    CART_VIEW,
    CHECKOUT,
    HOTEL_VIEW,
    PAGE_VIEW,
    PAYMENT,
    SEARCH,
)
from staylens.sources import tables
from staylens.workspace import materialize

log = logging.getLogger(__name__)

FLOWS = BROWSE_AND_BOOK, BROWSE_AND_LEAVE, QUICK_EXIT = (
    "browse_and_book",
    "browse_and_leave",
    "quick_exit",
)
BOOKING_STEPS = (PAGE_VIEW, SEARCH, CART_ADD, CART_VIEW, CHECKOUT, PAYMENT, BOOKING)


def label_flows(events: DataFrame) -> DataFrame:
    """Return one summary row per session, with a ``flow`` of browse_and_book, browse_and_leave or quick_exit."""
    flow = (
        F.when(count_events_of_type(BOOKING) > 0, BROWSE_AND_BOOK)
        .when(count_events_of_type(SEARCH) > 0, BROWSE_AND_LEAVE)
        .otherwise(QUICK_EXIT)
    )
    return (
        events.where(all_not_null("session_id"))
        .groupBy("session_id")
        .agg(
            flow.alias("flow"),
            F.count("*").alias("events"),
            count_events_of_type(SEARCH).alias("searches"),
            count_events_of_type(HOTEL_VIEW).alias("hotel_views"),
            count_events_of_type(BOOKING).alias("bookings"),
            F.min("timestamp").alias("started_at"),
            seconds_between(F.min("timestamp"), F.max("timestamp")).alias(
                "duration_seconds"
            ),
        )
    )


def count_flows(labeled_sessions: DataFrame) -> DataFrame:
    """Return the count and share of labeled sessions in each flow."""
    counts = labeled_sessions.groupBy("flow").agg(F.count("*").alias("sessions"))
    return counts.withColumn(
        "share", F.col("sessions") / F.sum("sessions").over(Window.partitionBy())
    )


def compute_funnel(
    events: DataFrame, steps: Sequence[str] = BOOKING_STEPS
) -> DataFrame:
    """Count the sessions that reach each funnel step after completing all earlier steps in order.

    ``steps`` must be distinct event types.
    """
    step = (
        F.array_position(F.lit(list(steps)), F.col("event_type"))
        .cast("int")
        .alias("step")
    )
    step_events = (
        filter_session_events(events)
        .where(is_event_type(*steps))
        .select("session_id", event_sort_key(step).alias("event"))
    )
    hot_keys = CrowdedKeys.measure(step_events, SESSION_KEY)
    if hot_keys:
        regular_events, skewed_events = hot_keys.separate(step_events)
        progress = _compute_funnel_progress(regular_events).unionByName(
            _compute_skewed_funnel_progress(
                materialize(skewed_events), hot_keys, len(steps)
            )
        )
    else:
        progress = _compute_funnel_progress(step_events)

    session_counts = [
        F.count_if(F.col("reached") > index) for index in range(len(steps))
    ]
    rows = (
        F.struct(
            F.lit(index + 1).alias("step_no"),
            F.lit(name).alias("step_name"),
            session_counts[index].alias("sessions"),
            F.try_divide(
                session_counts[index], session_counts[index - 1] if index else F.lit(0)
            ).alias("share_of_previous"),
        )
        for index, name in enumerate(steps)
    )
    return progress.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def _compute_funnel_progress(step_events: DataFrame) -> DataFrame:
    """Return the last step each non-skewed session reaches, using a single pass over its sorted events."""
    ordered_steps = F.sort_array(F.collect_list("event"))["step"]
    last_step = F.aggregate(
        ordered_steps,
        F.lit(0),
        lambda acc, step: F.when(step == acc + 1, step).otherwise(acc),
    )
    return step_events.groupBy("session_id").agg(last_step.alias("reached"))


def _compute_skewed_funnel_progress(
    step_events: DataFrame, hot_keys: CrowdedKeys, step_count: int
) -> DataFrame:
    """Return the last step reached by each session that is too large for one task.

    Each iteration finds a step's earliest event after the event matched for the previous step.
    """
    step_matches = []
    for step in range(1, step_count + 1):
        candidates = step_events.where(F.col("event.step") == step)
        if step_matches:
            previous = step_matches[-1].withColumnRenamed("event", "previous")
            candidates = salted_join(
                candidates, previous, SESSION_KEY, crowded=hot_keys
            ).where("event > previous")
        step_matches.append(
            materialize(
                candidates.groupBy("session_id").agg(F.min("event").alias("event"))
            )
        )
    return (
        reduce(DataFrame.unionByName, step_matches)
        .groupBy("session_id")
        .agg(F.max("event.step").alias("reached"))
    )


def session_flow_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session and label it as a booking, browse-only or quick-exit flow.

    Also logs the session count for each flow.
    """
    labeled_sessions = materialize(label_flows(tables.raw_events(spark, data_dir)))
    session_counts = labeled_sessions.agg(
        *(F.count_if(F.col("flow") == flow).alias(flow) for flow in FLOWS)
    ).first()
    log.info("Sessions per flow: %s", session_counts.asDict())
    return labeled_sessions


def session_flow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count booking, browse-only and quick-exit sessions."""
    return count_flows(label_flows(tables.raw_events(spark, data_dir)))


def booking_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that complete each step of the booking funnel in order."""
    return compute_funnel(tables.raw_events(spark, data_dir))
