"""Session navigation path analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.numbers import floor_div
from staylens.operators.ranking import top_n_rows
from staylens.operators.running import (
    preceding_last,
    running_sum,
    with_running_aggregates,
)
from staylens.operators.skew import CrowdedKeys
from staylens.plans.sessions.timeline import (
    EVENT_ORDER,
    SESSION_KEY,
    event_sort_key,
    filter_session_events,
)
from staylens.sources import tables
from staylens.workspace import materialize

_PIECE_CHARACTERS = 2**16


def find_most_common_paths(events: DataFrame, count: int = 50) -> DataFrame:
    """Return the most common full session paths: event types joined by ``>``, with consecutive duplicates collapsed."""
    session_events = (
        filter_session_events(events)
        .where(all_not_null("event_type"))
        .select(*SESSION_KEY, *EVENT_ORDER, "event_type")
    )
    crowded = CrowdedKeys.measure(session_events, SESSION_KEY)
    if crowded:
        regular_events, skewed_events = crowded.separate(session_events)
        regular_paths = materialize(_count_paths(regular_events))
        skewed_paths = _count_skewed_paths(skewed_events, crowded, regular_paths, count)
        paths = (
            regular_paths.unionByName(skewed_paths)
            .groupBy("path")
            .agg(F.sum("sessions").alias("sessions"))
        )
    else:
        paths = _count_paths(session_events)
    share = F.col("sessions") / paths.agg(F.sum("sessions")).scalar()
    top_paths = top_n_rows(
        paths, [F.col("path").isNull(), F.desc("sessions"), "path"], count
    )
    return top_paths.select("position", "path", "sessions", share.alias("share"))


def _count_paths(events: DataFrame) -> DataFrame:
    event_types = F.col("types")
    steps = F.filter(
        event_types,
        lambda event_type, index: ~event_type.eqNullSafe(F.get(event_types, index - 1)),
    )
    return (
        events.groupBy("session_id")
        .agg(
            F.sort_array(F.collect_list(event_sort_key("event_type")))[
                "event_type"
            ].alias("types")
        )
        .groupBy(F.array_join(steps, ">").alias("path"))
        .agg(F.count("*").alias("sessions"))
    )


def _count_skewed_paths(
    events: DataFrame, crowded: CrowdedKeys, regular_paths: DataFrame, count: int
) -> DataFrame:
    """Count the paths of sessions that are too large for one task.

    Paths are compared by a 128-bit digest of their chunks. A path is reassembled, from one representative session,
    only if it is no longer than the longest regular path or if its session count and first chunk could rank it in
    the top ``count``. The remaining paths cannot rank that high and are counted under a null path.
    """
    chunks = materialize(_split_paths_into_chunks(events, crowded))
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "number", "text")) for seed in range(2))
    )
    session_digests = chunks.groupBy("session_id").agg(
        digest.alias("digest"), F.sum(F.length("text")).alias("length")
    )
    distinct_paths = session_digests.groupBy("digest", "length").agg(
        F.count("*").alias("sessions"), F.min("session_id").alias("session_id")
    )
    top_counts = [
        row.sessions
        for row in regular_paths.select("sessions")
        .orderBy(F.desc("sessions"))
        .take(count)
    ]
    min_sessions = top_counts[-1] if len(top_counts) == count else 0
    is_short = F.col("length") <= (
        regular_paths.agg(F.max(F.length("path"))).first()[0] or 0
    )

    candidates = distinct_paths.where(
        ~is_short & (F.col("sessions") >= min_sessions)
    ).join(chunks.where("number = 0"), "session_id")
    ranked = candidates.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc("sessions"), "text"))
    )
    selected_sessions = (
        ranked.where(F.col("rank") <= count)
        .select("session_id")
        .union(distinct_paths.where(is_short).select("session_id"))
    )
    full_paths = (
        chunks.join(selected_sessions, "session_id")
        .groupBy("session_id")
        .agg(_concat_in_order("number").alias("path"))
    )
    return materialize(
        distinct_paths.join(full_paths, "session_id", "left").select("path", "sessions")
    )


def _split_paths_into_chunks(events: DataFrame, crowded: CrowdedKeys) -> DataFrame:
    """Split each session's path at fixed character offsets and return each chunk's ``number`` and ``text``."""
    steps = with_running_aggregates(
        events,
        SESSION_KEY,
        EVENT_ORDER,
        {"previous": preceding_last(F.col("event_type"))},
        crowded,
    )
    text = F.concat(F.when(all_not_null("previous"), ">").otherwise(""), "event_type")
    steps = steps.where(~F.col("event_type").eqNullSafe(F.col("previous"))).withColumn(
        "text", text
    )
    steps_with_offsets = with_running_aggregates(
        steps, SESSION_KEY, EVENT_ORDER, {"end": running_sum(F.length("text"))}, crowded
    )

    first_offset = F.col("end") - F.length("text")
    last_offset = F.greatest(first_offset, F.col("end") - 1)
    chunk_numbers = F.sequence(
        floor_div(first_offset, _PIECE_CHARACTERS),
        floor_div(last_offset, _PIECE_CHARACTERS),
    )
    chunk_start = F.col("number") * _PIECE_CHARACTERS - first_offset
    fragment_start = F.greatest(chunk_start, F.lit(0))
    fragment_text = F.substr(
        "text",
        (fragment_start + 1).cast("int"),
        (chunk_start + _PIECE_CHARACTERS - fragment_start).cast("int"),
    )
    fragments = steps_with_offsets.withColumn(
        "number", F.explode(chunk_numbers)
    ).withColumn("text", fragment_text)
    return fragments.groupBy("session_id", "number").agg(
        _concat_in_order("end").alias("text")
    )


def _concat_in_order(order: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, "text")))["text"], ""
    )


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most common session paths."""
    return find_most_common_paths(tables.raw_events(spark, data_dir))
