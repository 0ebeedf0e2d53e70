"""Exact quantiles without sorting or collecting a whole group.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module uses a histogram
to locate the narrow bins that contain the target ranks, and sorts only the values in those bins.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bins have a relative width of about 0.1%, so even the full range of doubles needs only 1.5 million.
_BINS_PER_LOG_UNIT = 1024


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``count``, ``mean`` and one column per named quantile over each group's non-null values.

    The quantile q lies at position q * (count - 1) of the ascending values and is interpolated linearly
    between neighbours, so 0 is the minimum and 1 the maximum. Keys must not be null.
    """
    value = F.col("_value")
    # A non-nullable bin lets Spark reuse one shuffle for both consumers of value_counts.
    bin_index = F.coalesce(
        F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT), F.lit(0)
    )
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*keys, F.col(value_col).cast("double").alias("_value"))
        .agg(F.count("*").alias("_rows"))
        .withColumn("_bin", bin_index)
    )

    group_window = Window.partitionBy(*keys)
    bins = (
        value_counts.groupBy(*keys, "_bin")
        .agg(
            F.sum("_rows").alias("_bin_rows"),
            F.sum(value * F.col("_rows")).alias("_bin_sum"),
        )
        .withColumns(
            {
                "count": F.sum("_bin_rows").over(group_window),
                "_sum": F.sum("_bin_sum").over(group_window),
                "_below": F.sum("_bin_rows").over(group_window.orderBy("_bin"))
                - F.col("_bin_rows"),
            }
        )
    )
    positions = {
        name: (F.col("count") - 1) * float(quantile)
        for name, quantile in quantiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (F.floor, F.ceil)
    ]
    target_bins = bins.where(
        reduce(
            or_,
            (
                (rank - F.col("_below")).between(0, F.col("_bin_rows") - 1)
                for rank in ranks
            ),
        )
    )

    cumulative_count = F.col("_below") + F.sum("_rows").over(
        Window.partitionBy(*keys, "_bin").orderBy(value)
    )
    return (
        value_counts.join(target_bins, [*keys, "_bin"])
        .withColumn("_through", cumulative_count)
        .groupBy(*keys, "count")
        .agg(
            (F.max("_sum") / F.col("count")).alias("mean"),
            *(
                _interpolate_quantile(position).alias(name)
                for name, position in positions.items()
            ),
        )
    )


def _interpolate_quantile(position: Column) -> Column:
    lower = F.min(F.when(F.col("_through") > F.floor(position), F.col("_value")))
    upper = F.min(F.when(F.col("_through") > F.ceil(position), F.col("_value")))
    return F.when(lower == upper, lower).otherwise(
        lower + (upper - lower) * (position - F.floor(position))
    )
