"""Forecast one day of hourly search volume for each city.

The forecast is the city's daily level multiplied by its hourly share. Both are weighted averages over previous days,
favouring recent days and the same weekday. Hourly shares are noisy for small cities, so they are smoothed towards the
site-wide profile. Outlier days are down-weighted rather than dropped, so a spike dominates neither level nor profile.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type
from staylens.functions.numbers import floor_div, sum_or_zero
from staylens.functions.times import EPOCH, HOUR, time_bucket_index, time_bucket_start
from staylens.schema import SEARCH
from staylens.sources import tables
from staylens.workspace import materialize

DEFAULT_DAY = date(2025, 6, 18)

_HOURS_PER_DAY = 24
_HALF_LIFE_DAYS = 10
_SAME_WEEKDAY_WEIGHT = 2.0

# Weight of the site-wide hourly profile, as a pseudo-count of searches per city.
_PRIOR_SEARCHES = 5000.0

# Soft cap on daily volume, as a multiple of the city's average on other days. Normal days are barely affected.
_BURST_DAYS = 4.0


def forecast_searches(events: DataFrame, day: date) -> DataFrame:
    """Return hourly ``forecast`` and ``actual`` search counts on the UTC ``day`` for each city searched before it."""
    first_hour = (day - EPOCH.date()).days * _HOURS_PER_DAY
    hour_offset = time_bucket_index("timestamp", HOUR) - first_hour
    hourly_counts = materialize(
        events.where(is_event_type(SEARCH) & all_not_null("location"))
        .where(
            F.col("timestamp")
            < time_bucket_start(F.lit(first_hour + _HOURS_PER_DAY), HOUR)
        )
        .groupBy(
            "location",
            (-floor_div(hour_offset, _HOURS_PER_DAY)).alias("age"),
            F.pmod(hour_offset, F.lit(_HOURS_PER_DAY)).alias("hour"),
        )
        .count()
    )
    # Safe to collect: at most one value per calendar day.
    weights = _compute_day_weights(
        hourly_counts.where(F.col("age") > 0).agg(F.collect_set("age")).first()[0]
    )
    weighted_counts = materialize(_add_weighted_counts(hourly_counts, weights))
    site_totals = dict(
        weighted_counts.groupBy("hour").agg(sum_or_zero("weighted")).collect()
    )
    site_share = F.lit(
        [
            site_totals.get(hour, 0.0) / (sum(site_totals.values()) or 1.0)
            for hour in range(_HOURS_PER_DAY)
        ]
    )[F.col("hour")]

    count = F.col("count")
    hourly_aggs = (
        F.struct(
            sum_or_zero(F.when(F.col("hour") == hour, F.col("weighted"))).alias("past"),
            F.sum(
                F.when((F.col("hour") == hour) & (F.col("age") == 0), count).otherwise(
                    0
                )
            ).alias("actual"),
        )
        for hour in range(_HOURS_PER_DAY)
    )
    daily_level = F.col("past") / (sum(weights.values()) or 1.0)
    hourly_share = (F.col("own.past") + _PRIOR_SEARCHES * site_share) / (
        F.col("past") + _PRIOR_SEARCHES
    )
    return (
        weighted_counts.groupBy("location")
        .agg(
            F.max("age").alias("oldest"),
            sum_or_zero("weighted").alias("past"),
            F.array(*hourly_aggs).alias("hours"),
        )
        .where(F.col("oldest") > 0)
        .select("location", "past", F.posexplode("hours").alias("hour", "own"))
        .select(
            "location",
            time_bucket_start(F.col("hour") + first_hour, HOUR).alias("hour_start"),
            "own.actual",
            (daily_level * hourly_share).alias("forecast"),
        )
    )


def _add_weighted_counts(
    hourly_counts: DataFrame, weights: dict[int, float]
) -> DataFrame:
    """Add a ``weighted`` column: each historical count times its day weight, damped on the city's outlier days."""
    weight_by_age = F.map_from_arrays(
        F.lit(list(weights)), F.lit(list(weights.values()))
    ).cast("map<long,double>")
    count = F.col("count")
    weight = F.try_element_at(weight_by_age, "age")
    city_window = Window.partitionBy("location")
    day_total = F.sum(count).over(city_window.orderBy("age").rangeBetween(0, 0))
    other_days_avg = F.try_divide(
        F.sum(count * weight).over(city_window) - day_total * weight,
        sum(weights.values()) - weight,
    )
    ratio_to_cap = F.coalesce(
        day_total / (_BURST_DAYS * (F.abs(other_days_avg) + 1)), F.lit(0.0)
    )
    return hourly_counts.withColumn(
        "weighted", count * weight / (1 + ratio_to_cap**4) ** 0.25
    )


def _compute_day_weights(ages: list[int]) -> dict[int, float]:
    """Return the weight of each historical day, keyed by the number of days before the forecast day."""
    min_age = min(ages, default=0)
    return {
        age: 0.5 ** ((age - min_age) / _HALF_LIFE_DAYS)
        * (1.0 if age % 7 else _SAME_WEEKDAY_WEIGHT)
        for age in ages
    }


def city_demand_forecast(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Forecast each city's hourly searches for one day from the preceding days."""
    return forecast_searches(tables.raw_events(spark, data_dir), day)
