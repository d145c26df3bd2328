"""Trip duration prediction from features available at pickup."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS
from flagfall.functions.rules import MAX_SECONDS, MIN_SECONDS, duration_seconds
from flagfall.models.features import (
    category_hasher,
    repartition_deterministically,
    is_weekend,
    build_interaction_terms,
    filter_plausible_trips,
)
from flagfall.sources.workspace import materialize

_CATEGORIES = ("taxi_type", *ROUTE_COLUMNS, "_time_slot", "_distance_band")
_PRIOR_SECONDS_PER_MILE = 300


def _with_features(trips: DataFrame) -> DataFrame:
    log_miles = F.log(F.greatest("trip_distance", F.lit(0.01)))
    return trips.withColumns(
        {
            "_time_slot": F.hour("pickup_ts")
            + 24 * is_weekend("pickup_ts").cast("int"),
            "_log_miles": log_miles,
            "_distance_band": F.floor(log_miles * 2),
        }
    )


def _deterministic_mean(value: Column) -> Column:
    """Compute the mean in fixed point (six decimal places) so that it does not depend on summation order."""
    return F.avg(F.rint(value * 1e6)) / 1e6


def fit_duration_model(trips: DataFrame, ridge: float = 10.0) -> PipelineModel:
    """Fit a ridge regression of log duration on log distance, fleet, zones and time of day to the plausible trips.

    Trips are pre-aggregated into one mean per category combination, weighted by trip count. That table grows
    sublinearly, is bounded by the number of combinations, and is summed in parallel. `ridge` is roughly the trip
    count at which a category's effect is shrunk by half.
    """
    averages = materialize(
        _with_features(filter_plausible_trips(trips))
        .groupBy(*_CATEGORIES)
        .agg(
            _deterministic_mean(F.col("_log_miles")).alias("_log_miles"),
            _deterministic_mean(F.log(duration_seconds())).alias("label"),
            F.count("*").alias("weight"),
        )
    )
    # A weak prior at a typical city speed keeps the model well defined with little or no training data.
    prior = trips.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS _log_miles",
        f"id + ln({_PRIOR_SECONDS_PER_MILE}) AS label",
        "1D AS weight",
    )
    training_data = averages.unionByName(prior, allowMissingColumns=True)
    row_count, total_weight = training_data.selectExpr(
        "count(*)", "sum(cast(weight AS decimal(28, 6)))"
    ).first()
    interaction_stage, interaction_cols = build_interaction_terms(averages, _CATEGORIES)
    stages = [
        interaction_stage,
        category_hasher(_CATEGORIES, "_categories", size=1024),
        VectorAssembler(
            inputCols=["_log_miles", "_categories", *interaction_cols],
            outputCol="_features",
        ),
        LinearRegression(
            featuresCol="_features",
            predictionCol="_log_seconds",
            weightCol="weight",
            solver="normal",
            regParam=ridge / float(total_weight),
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(
        repartition_deterministically(training_data, row_count)
    )


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add `predicted_seconds`, clipped to the range of plausible durations."""
    log_seconds = F.least(
        F.greatest("_log_seconds", F.lit(math.log(MIN_SECONDS))),
        F.lit(math.log(MAX_SECONDS)),
    )
    return model.transform(_with_features(trips)).select(
        *trips.columns, F.exp(log_seconds).alias("predicted_seconds")
    )
