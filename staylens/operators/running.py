"""Running aggregates over ordered groups of any size.

A plain window function processes each group in a single task, which stalls a job when one session or
account holds a third of the traffic. Non-skewed groups still use that single-shuffle path. Skewed groups
are range-partitioned into blocks that are processed in parallel, and each block is then combined with a
one-row aggregate of the preceding blocks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from staylens.operators.skew import CrowdedKeys, get_max_splits
from staylens.session import get_shuffle_partitions
from staylens.workspace import materialize

_BLOCK_COLUMN = "_block"
_SEQUENCE_COLUMN = "_sequence"


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate over an ordered group. Create one with the factory functions below."""

    value: Column
    includes_row: bool
    fold: Callable[[Column], Column]
    join: Callable[[Column, Column], Column]
    summary: Column

    def over(self, window: WindowSpec) -> Column:
        """Return the aggregate as a window expression."""
        frame_end = Window.currentRow if self.includes_row else -1
        return self.fold(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def running_sum(value: Column) -> RunningAggregate:
    """Sum a non-null value up to and including the current row."""
    return RunningAggregate(
        value,
        True,
        F.sum,
        lambda previous, current: F.coalesce(previous + current, current),
        F.sum(value),
    )


def running_count(condition: Column) -> RunningAggregate:
    """Count the rows that match the condition, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def preceding_max(value: Column) -> RunningAggregate:
    """Compute the maximum value over the preceding rows, or null if there is none."""
    return RunningAggregate(value, False, F.max, F.greatest, F.max(value))


def preceding_min(value: Column) -> RunningAggregate:
    """Compute the minimum value over the preceding rows, or null if there is none."""
    return RunningAggregate(value, False, F.min, F.least, F.min(value))


def preceding_last(value: Column) -> RunningAggregate:
    """Get the last non-null value in the preceding rows. Wrap the value in a struct to preserve nulls."""
    return RunningAggregate(
        value,
        False,
        lambda column: F.last(column, ignorenulls=True),
        lambda previous, current: F.coalesce(current, previous),
        F.max_by(value, F.when(value.isNotNull(), F.col(_SEQUENCE_COLUMN))),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    crowded: CrowdedKeys | None = None,
) -> DataFrame:
    """Add a column for each running aggregate, partitioned by ``keys`` and ordered by ``order_by``.

    Without keys, the whole table is one group. Rows that tie on ``order_by`` stay in the same block, so the
    last sort column should be unique. Pass ``crowded`` if the skewed keys are already known.

    If any keys are skewed, ``df`` is materialized first, so select only the required columns.
    """
    spark = df.sparkSession
    if not keys:
        return _accumulate_in_blocks(
            df, keys, order_by, aggregates, get_shuffle_partitions(spark)
        )
    if crowded is None:
        crowded = CrowdedKeys.measure(df, keys)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    window_exprs = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    if not crowded:
        return df.withColumns(window_exprs)
    # Scanned three times below: for the range boundaries, the blocks and the non-skewed groups.
    df = materialize(df)
    num_blocks = min(
        max(sum(crowded.pieces.values()), get_shuffle_partitions(spark)),
        get_max_splits(spark),
    )
    skewed_groups = _accumulate_in_blocks(
        df.where(crowded.holds_row()), keys, order_by, aggregates, num_blocks
    )
    return (
        df.where(~crowded.holds_row())
        .withColumns(window_exprs)
        .unionByName(skewed_groups)
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort the whole table and add ``position``, a consecutive 1-based row number. The output stays sorted."""
    partitioned = _partition_into_blocks(
        df, order_by, get_shuffle_partitions(df.sparkSession)
    )
    block_stats = partitioned.groupBy(_BLOCK_COLUMN).agg(
        F.count("*").alias("_rows"), F.max(_SEQUENCE_COLUMN).alias("_last")
    )
    offsets = block_stats.select(
        _BLOCK_COLUMN,
        (F.sum("_rows").over(Window.orderBy(_BLOCK_COLUMN)) - F.col("_last")).alias(
            "_shift"
        ),
    )
    # Safe to broadcast: one row per block, regardless of table size.
    with_offsets = partitioned.join(F.broadcast(offsets), _BLOCK_COLUMN)
    return with_offsets.select(
        *df.columns, (F.col(_SEQUENCE_COLUMN) + F.col("_shift")).alias("position")
    )


def _partition_into_blocks(
    df: DataFrame, order_by: Sequence[Column | str], num_blocks: int
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks to keep them stable across reads and retries.
    ordered = df.repartitionByRange(num_blocks, *order_by).sortWithinPartitions(
        *order_by
    )
    numbered = ordered.withColumns(
        {
            _BLOCK_COLUMN: F.spark_partition_id(),
            _SEQUENCE_COLUMN: F.monotonically_increasing_id(),
        }
    )
    return materialize(numbered)


def _accumulate_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: Mapping[str, RunningAggregate],
    num_blocks: int,
) -> DataFrame:
    partitioned = _partition_into_blocks(df, [*keys, *order_by], num_blocks)
    block_summaries = partitioned.groupBy(*keys, _BLOCK_COLUMN).agg(
        *(aggregate.summary.alias(name) for name, aggregate in aggregates.items())
    )
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates = block_summaries.select(
        F.struct(*keys, _BLOCK_COLUMN).alias("_to"),
        F.count("*").over(preceding_blocks).alias("_earlier_blocks"),
        F.struct(
            *(
                aggregate.fold(F.col(name)).over(preceding_blocks).alias(name)
                for name, aggregate in aggregates.items()
            )
        ).alias("_earlier"),
    )
    # Safe to broadcast: only a block's first key can have preceding blocks, leaving at most one row per block.
    prefix_aggregates = F.broadcast(
        prefix_aggregates.where(F.col("_earlier_blocks") > 0)
    )

    block_window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(_SEQUENCE_COLUMN)
    # Force one task per block. Spark coalesces by compressed size and would merge duplicate-heavy blocks into one task.
    return (
        partitioned.repartitionById(num_blocks, _BLOCK_COLUMN)
        .withColumns(
            {
                name: aggregate.over(block_window)
                for name, aggregate in aggregates.items()
            }
        )
        .join(prefix_aggregates, F.struct(*keys, _BLOCK_COLUMN) == F.col("_to"), "left")
        .withColumns(
            {
                name: aggregate.join(F.col("_earlier")[name], F.col(name))
                for name, aggregate in aggregates.items()
            }
        )
        .drop(_BLOCK_COLUMN, _SEQUENCE_COLUMN, *prefix_aggregates.columns)
    )
