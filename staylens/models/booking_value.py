"""Impute missing booking amounts from the city, hotel and length of stay.

The amount is nights times a nightly rate. Rates are averaged in log space to limit the effect of outliers. A hotel
with few bookings is shrunk towards its city's mean, and a city with few towards the global mean. The effect of stay
length on the rate is a piecewise linear curve through medians, which handles both discounts and years-long stays from
mistyped dates. The model is thus a few aggregate tables, with no limit on the number of hotels.
"""

import math
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type, parse_stay_date
from staylens.functions.numbers import is_finite
from staylens.functions.times import timestamp_literal
from staylens.models import DEFAULT_CUTOFF
from staylens.operators.skew import salted_join
from staylens.schema import BOOKING
from staylens.sources import tables
from staylens.workspace import materialize

# Smoothing strength: the parent level's mean counts as this many bookings.
_PRIOR_BOOKINGS = 3

# The curve has one knot for each doubling of stay length present in the data.
_LOG_NIGHTS_PER_POINT = math.log(2)

# Caps log estimates so that exp() cannot overflow.
_MAX_LOG_AMOUNT = 700.0


def estimate_amounts(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on priced bookings before ``cutoff`` and return ``predicted`` and ``actual`` amounts for all others."""
    price = F.col("total_price")
    nights = F.col("nights")
    bookings = materialize(
        events.where(is_event_type(BOOKING) & all_not_null("timestamp"))
        .withColumn(
            "nights",
            F.datediff(
                parse_stay_date("check_out_date"), parse_stay_date("check_in_date")
            ),
        )
        .select(
            "record_id",
            "hotel_id",
            F.lower(F.trim("location")).alias("city"),
            F.when(nights > 0, F.log(nights)).alias("log_nights"),
            F.when(is_finite(price) & (price > 0), price).alias("actual"),
            (F.col("timestamp") < timestamp_literal(cutoff)).alias("is_past"),
        )
    )
    is_train = F.col("is_past") & all_not_null("actual")
    bookings = bookings.withColumn(
        "log_nights", _effective_log_nights(bookings.where(is_train))
    )
    train = bookings.where(is_train).withColumn(
        "log_rate", F.log("actual") - F.col("log_nights")
    )
    log_amount, log_nights = (
        mean or 0.0
        for mean in train.agg(F.avg(F.log("actual")), F.avg("log_nights")).first()
    )

    to_predict = bookings.where(~is_train)
    log_rate = F.lit(log_amount - log_nights)
    for level in ("city", "hotel_id"):
        stats = F.struct(
            F.sum("log_rate").alias("total"), F.count("log_rate").alias("count")
        )
        to_predict = salted_join(
            to_predict,
            train.groupBy(level).agg(stats.alias(f"by_{level}")),
            [level],
            "left",
        )
        total, count = (
            F.coalesce(F.col(f"by_{level}")[field], F.lit(0))
            for field in ("total", "count")
        )
        log_rate = (total + log_rate * _PRIOR_BOOKINGS) / (count + _PRIOR_BOOKINGS)

    predicted = F.exp(
        F.least(
            log_rate + F.coalesce("log_nights", F.lit(log_nights)),
            F.lit(_MAX_LOG_AMOUNT),
        )
    )
    return to_predict.select("record_id", "actual", predicted.alias("predicted"))


def _effective_log_nights(train: DataFrame) -> Column:
    """Return the log of the effective number of nights charged, at the nightly rate of the shortest stays."""
    log_nights = F.col("log_nights")
    medians = (
        F.percentile_approx(value, 0.5)
        for value in (log_nights, F.log("actual") - log_nights)
    )
    # Safe to collect: the range of valid dates allows at most 22 doublings.
    knots = (
        train.where(all_not_null("log_nights"))
        .groupBy(F.floor(log_nights / _LOG_NIGHTS_PER_POINT))
        .agg(*medians)
    )
    adjusted = log_nights
    for (_, lower, rate), (_, upper, next_rate) in pairwise(sorted(knots.collect())):
        fraction = F.least(
            F.greatest((log_nights - lower) / (upper - lower), F.lit(0.0)), F.lit(1.0)
        )
        adjusted += fraction * (next_rate - rate)
    return adjusted


def booking_value_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Estimate amounts for unpriced bookings, and for priced bookings after the cutoff to evaluate the error."""
    return estimate_amounts(tables.raw_events(spark, data_dir), cutoff)
