"""Predict from a session's first search whether the session will convert to a booking."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.columns import all_not_null
from staylens.functions.events import is_event_type, lead_days, stay_days
from staylens.functions.times import timestamp_literal
from staylens.models import DEFAULT_CUTOFF
from staylens.plans.sessions.timeline import event_sort_key, filter_session_events
from staylens.schema import BOOKING, SEARCH
from staylens.sources import tables
from staylens.workspace import materialize, new_work_folder

# Feature hashing fixes the model size regardless of city cardinality and gives unseen cities a neutral weight.
_NUM_HASHED_FEATURES = 2**14

# L2 regularisation: shrinks each coefficient towards 0 with a strength equivalent to about 100 sessions.
_PRIOR_STRENGTH = 25.0


def get_first_searches(events: DataFrame) -> DataFrame:
    """Return the first search and a ``booked`` flag for each session that has a search."""
    search_struct = event_sort_key(
        "location", "check_in_date", "check_out_date", "num_guests"
    )
    return (
        filter_session_events(events)
        .where(is_event_type(SEARCH, BOOKING))
        .groupBy("session_id")
        .agg(
            F.min(F.when(is_event_type(SEARCH), search_struct)).alias("search"),
            F.bool_or(is_event_type(BOOKING)).alias("booked"),
        )
        .where(all_not_null("search"))
        .select("session_id", "booked", "search.*")
    )


def predict_bookings(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict booking ``probability`` by logistic regression for sessions that first search at or after ``cutoff``."""
    features = _build_features()
    examples = materialize(
        get_first_searches(events)
        .withColumns({"lead": lead_days(), "stay": stay_days()})
        .select(
            "session_id",
            "booked",
            (F.col("timestamp") < timestamp_literal(cutoff)).alias("is_past"),
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES, inputCols=list(features), outputCol="features"
    )
    examples = hasher.transform(examples)
    train_df = examples.where("is_past")
    test_df = examples.where(~F.col("is_past"))

    num_sessions, num_booked = train_df.agg(F.count("*"), F.count_if("booked")).first()
    if num_booked in (0, num_sessions):
        return test_df.select(
            "session_id",
            "booked",
            F.lit((num_booked + 1) / (num_sessions + 2)).alias("probability"),
        )
    estimator = LogisticRegression(
        regParam=_PRIOR_STRENGTH / num_sessions, standardization=False, tol=1e-5
    )
    # Save and reload: a freshly fitted model references its SparkSession, which can't be serialised after observing a metric.
    model_dir = new_work_folder(events.sparkSession, "propensity")
    estimator.fit(train_df.withColumn("label", F.col("booked").cast("double"))).save(
        model_dir
    )
    model = LogisticRegressionModel.load(model_dir)
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(test_df).select(
        "session_id", "booked", probability.alias("probability")
    )


def _build_features() -> dict[str, Column]:
    """Build feature columns from the search attributes. Durations are log-scaled to limit the effect of outliers."""

    def log_scale(column: str, typical_days: int) -> Column:
        return F.when(
            F.col(column) >= 0, F.log2((F.col(column) + 1) / (typical_days + 1))
        ).otherwise(0.0)

    log_lead = log_scale("lead", 60)
    log_stay = log_scale("stay", 4)
    return {
        "lead_magnitude": log_lead,
        "lead_near_typical": 2 * F.tanh(log_lead),
        "stay_magnitude": log_stay,
        "stay_near_typical": 2 * F.tanh(log_stay),
        "has_usable_dates": ((F.col("lead") >= 0) & (F.col("stay") > 0)).eqNullSafe(
            True
        ),
        "city": F.lower(F.trim("location")),
        "party": F.col("num_guests"),
    }


def booking_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the booking probability at first search and the actual outcome for each session after the cutoff."""
    return predict_bookings(tables.raw_events(spark, data_dir), cutoff)
