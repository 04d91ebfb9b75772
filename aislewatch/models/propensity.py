"""Predict next-week purchase propensity with logistic regression on recent activity.

The model is trained on snapshots at earlier cutoffs, whose label windows all precede the prediction cutoff.
"""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewatch.functions.time import DAY_MS, event_ms, to_epoch_ms, period_number
from aislewatch.operators.feeds import is_purchase, is_view, filter_user_events
from aislewatch.workspace import materialize

HORIZON_DAYS = 7
NUM_TRAINING_CUTOFFS = 2

# Activity decays exponentially with this half-life, which also makes histories of different lengths comparable.
HALF_LIFE_DAYS = 14
MAX_IDLE_DAYS = 28


def _build_feature_snapshots(
    events: DataFrame, cutoff: datetime, num_training_cutoffs: int
) -> DataFrame:
    """Build each known user's ``features`` and label at the cutoff (``rehearsal`` 0) and at each training cutoff."""
    daily_activity = (
        filter_user_events(events)
        .groupBy(
            "user_id",
            period_number(event_ms() - to_epoch_ms(cutoff), DAY_MS).alias("day"),
        )
        .agg(
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("purchases"),
        )
    )
    day_offset = F.col("day") + HORIZON_DAYS * F.col("rehearsal")
    is_past = day_offset < 0
    has_purchase = F.col("purchases") > 0

    def log_decayed_sum(metric: Column) -> Column:
        return F.log1p(
            F.sum(F.when(is_past, metric * F.pow(2.0, day_offset / HALF_LIFE_DAYS)))
        )

    idle_days = F.least(F.min(F.when(is_past, -day_offset)), F.lit(MAX_IDLE_DAYS))
    metrics = [F.lit(1), has_purchase.cast("int"), F.col("views"), F.col("purchases")]
    return (
        daily_activity.withColumn(
            "rehearsal", F.explode(F.sequence(F.lit(0), F.lit(num_training_cutoffs)))
        )
        .groupBy("user_id", "rehearsal")
        .agg(
            F.sum(F.when(is_past, F.col("purchases"))).alias("past_purchases"),
            F.bool_or(has_purchase & day_offset.between(0, HORIZON_DAYS - 1)).alias(
                "purchased"
            ),
            F.array(*map(log_decayed_sum, metrics), F.log(idle_days)).alias("features"),
        )
        .filter(F.col("past_purchases").isNotNull())
    )


def _fit_propensity_model(training_data: DataFrame) -> Column:
    """Fit the model and return the probability as an expression of ``features``.

    Falls back to a Laplace-smoothed constant unless the training data contains both classes.
    """
    total, positives = training_data.agg(F.count("*"), F.count_if("purchased")).first()
    if positives in (0, total):
        return F.lit((positives + 1) / (total + 2))
    labelled = training_data.select(
        array_to_vector("features"), F.col("purchased").cast("int")
    ).toDF("features", "label")
    model = LogisticRegression(regParam=0.005, tol=1e-4).fit(labelled)
    margin = sum(
        float(weight) * F.col("features")[i]
        for i, weight in enumerate(model.coefficients.toArray())
    )
    return 1 / (1 + F.exp(-margin - model.intercept))


def purchase_propensity(
    events: DataFrame,
    cutoff: datetime,
    num_training_cutoffs: int = NUM_TRAINING_CUTOFFS,
) -> DataFrame:
    """Return the next-week purchase ``probability`` and actual outcome for each user seen before the cutoff.

    The model is fitted on labels from the last ``num_training_cutoffs`` weeks. The features always cover all history.
    """
    if num_training_cutoffs < 1:
        raise ValueError(
            f"The model needs at least one week to learn from, not {num_training_cutoffs}"
        )
    snapshots = materialize(
        _build_feature_snapshots(events, cutoff, num_training_cutoffs)
    )
    probability = _fit_propensity_model(snapshots.filter(F.col("rehearsal") > 0))
    current = snapshots.filter(F.col("rehearsal") == 0)
    return current.select(
        "user_id", "past_purchases", "purchased", probability.alias("probability")
    )
