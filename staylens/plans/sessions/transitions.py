"""Event transition statistics and Markov chain booking probabilities."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.times import seconds_between
from staylens.operators.fixed_point import solve_fixed_point
from staylens.operators.quantiles import exact_quantiles
from staylens.operators.running import preceding_last, preceding_max
from staylens.operators.skew import salted_join
from staylens.plans.sessions.timeline import (
    EVENT_ORDER,
    SESSION_KEY,
    accumulate_over_sessions,
)
from staylens.schema import BOOKING
from staylens.sources import tables
from staylens.workspace import materialize


def compute_transitions(events: DataFrame) -> DataFrame:
    """Compute the transition count, probability and duration for each pair of consecutive event types."""
    transitions = (
        accumulate_over_sessions(
            _select_events_with_type(events),
            previous=preceding_last(F.struct("event_type", "timestamp")),
        )
        .select(
            F.col("previous.event_type").alias("from_type"),
            F.col("event_type").alias("to_type"),
            seconds_between("previous.timestamp", "timestamp").alias("seconds"),
        )
        .where(all_not_null("from_type"))
    )
    return exact_quantiles(
        transitions, ["from_type", "to_type"], "seconds", {"median_seconds": 0.5}
    ).select(
        "from_type",
        "to_type",
        F.col("count").alias("moves"),
        (F.col("count") / F.sum("count").over(Window.partitionBy("from_type"))).alias(
            "share"
        ),
        F.col("mean").alias("avg_seconds"),
        "median_seconds",
    )


def compute_booking_probabilities(events: DataFrame) -> DataFrame:
    """Model sessions as an absorbing Markov chain that ends at the first booking or on exit.

    Returns each event type's outgoing transition count (``moves``), probability of reaching a booking
    (``booking_chance``) and expected number of transitions until absorption (``expected_moves``).
    """
    incoming_counts = materialize(
        accumulate_over_sessions(
            _select_events_with_type(events),
            from_type=preceding_last(F.col("event_type")),
            booked=preceding_max(is_event_type(BOOKING)),
        )
        .where(~F.col("booked").eqNullSafe(True))
        .groupBy("from_type", "event_type")
        .count()
    )
    # Every non-booking event has one outgoing transition; those missing from incoming_counts are session exits.
    state_counts = (
        incoming_counts.where(~is_event_type(BOOKING))
        .groupBy("event_type")
        .agg(F.sum("count").alias("moves"))
    )
    transitions = incoming_counts.where(all_not_null("from_type")).select(
        "from_type", F.col("event_type").alias("to_type"), "count"
    )
    return _solve_markov_chain(state_counts, transitions)


def _select_events_with_type(events: DataFrame) -> DataFrame:
    return events.where(all_not_null("event_type")).select(
        *SESSION_KEY, *EVENT_ORDER, "event_type"
    )


def _solve_markov_chain(state_counts: DataFrame, transitions: DataFrame) -> DataFrame:
    # Eliminate self-loops up front, since long runs of the same event type would slow convergence.
    def count_transitions_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")))

    is_self_loop = F.col("to_type") == F.col("from_type")
    is_booking = F.col("to_type") == BOOKING
    loop_and_booking_counts = transitions.groupBy(
        F.col("from_type").alias("event_type")
    ).agg(
        count_transitions_where(is_self_loop).alias("repeats"),
        count_transitions_where(is_booking).alias("bookings"),
    )
    states = (
        state_counts.join(loop_and_booking_counts, "event_type", "left")
        .fillna(0)
        .withColumn("onward", F.col("moves") - F.col("repeats"))
    )
    outgoing_counts = states.select(F.col("event_type").alias("from_type"), "onward")
    # Both unknowns satisfy the same equations with different constant terms, so solve one system with a copy for each.
    constant_columns = {"booking_chance": "bookings", "expected_moves": "moves"}
    unknown = F.explode(F.lit(list(constant_columns)))

    def build_node_key(type_column: str) -> Column:
        return F.struct(F.col(type_column).alias("event_type"), "unknown")

    transient_transitions = salted_join(
        transitions.where(~is_self_loop & ~is_booking), outgoing_counts, ["from_type"]
    ).withColumn("unknown", unknown)
    weight = (F.col("count") / F.col("onward")).alias("weight")
    edges = transient_transitions.select(
        build_node_key("to_type").alias("source"),
        build_node_key("from_type").alias("target"),
        weight,
    )
    constant = F.coalesce(
        *(
            F.when(F.col("unknown") == name, F.col(column))
            for name, column in constant_columns.items()
        )
    )
    nodes = states.withColumn("unknown", unknown).select(
        build_node_key("event_type").alias("node"),
        (constant / F.col("onward")).alias("base"),
    )
    # Every session ends, so the chain is absorbing and the iteration is guaranteed to converge.
    values = solve_fixed_point(nodes, edges, tolerance=1e-11, max_sweeps=None).select(
        "node.*", "value"
    )
    solution = (
        values.groupBy("event_type")
        .pivot("unknown", list(constant_columns))
        .agg(F.max("value"))
    )
    clamped_probability = F.least(F.greatest("booking_chance", F.lit(0.0)), F.lit(1.0))
    return state_counts.join(
        solution.withColumn("booking_chance", clamped_probability), "event_type"
    )


def event_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of event transitions within sessions."""
    return compute_transitions(tables.raw_events(spark, data_dir))


def booking_chance_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the probability of reaching a booking from each event type."""
    return compute_booking_probabilities(tables.raw_events(spark, data_dir))
