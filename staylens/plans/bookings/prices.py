"""Distributions of nightly rates and booking amounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.numbers import is_finite, plain_number
from staylens.operators.quantiles import exact_quantiles
from staylens.schema import BOOKING, CART_ADD
from staylens.sources import tables

_QUARTILES = {"min_price": 0, "p25": 0.25, "p50": 0.5, "p75": 0.75, "max_price": 1}

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000


def compute_nightly_rate_stats(events: DataFrame) -> DataFrame:
    """Compute exact quartiles and the mean of positive nightly rates in cart additions, per city and room type."""
    keys = ["location", "room_type"]
    rates = (
        events.where(is_event_type(CART_ADD) & all_not_null(*keys))
        .select(*keys, plain_number(F.col("price")).alias("rate"))
        .where(F.col("rate") > 0)
    )
    rate_stats = exact_quantiles(rates, keys, "rate", _QUARTILES)
    return rate_stats.select(
        *keys,
        F.col("count").alias("prices"),
        *_QUARTILES,
        F.col("mean").alias("avg_price")
    )


def compute_amount_percentiles(
    events: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Approximate percentiles of finite booking amounts per city in a single pass, using a mergeable sketch."""
    amounts = F.percentile_approx(
        "total_price",
        [percentile / 100 for percentile in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        events.where(
            is_event_type(BOOKING)
            & all_not_null("location")
            & is_finite(F.col("total_price"))
        )
        .groupBy("location")
        .agg(F.count("*").alias("bookings"), amounts.alias("amounts"))
        .select(
            "location", "bookings", F.posexplode("amounts").alias("index", "amount")
        )
        .select(
            "location",
            F.lit(list(percentiles))[F.col("index")].alias("percent"),
            "bookings",
            "amount",
        )
    )


def room_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of nightly rates in cart additions, per city and room type."""
    return compute_nightly_rate_stats(tables.raw_events(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of booking amounts per city."""
    return compute_amount_percentiles(tables.raw_events(spark, data_dir))
