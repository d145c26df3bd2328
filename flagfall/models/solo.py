"""Estimate the probability of a solo trip when the passenger count was not recorded."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rules import party_type
from flagfall.models.features import (
    category_hasher,
    repartition_deterministically,
    is_weekend,
    build_interaction_terms,
)
from flagfall.sources.workspace import materialize

_CATEGORIES = ("taxi_type", "pu_location_id", "_hour", "_is_weekend")


def is_solo() -> Column:
    """Return true for one passenger, false for more, and null if the count is missing or invalid."""
    party = party_type()
    return F.when(party.isin("solo", "group"), party == "solo")


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.withColumns(
        {"_hour": F.hour("pickup_ts"), "_is_weekend": is_weekend("pickup_ts")}
    )


def fit_solo_model(trips: DataFrame, l2_penalty: float = 4.0) -> PipelineModel:
    """Fit a logistic regression on fleet, pickup zone, hour and weekend, using trips with a known passenger count.

    Training runs on aggregated counts per feature combination, so every trip has equal weight at any data volume.
    `l2_penalty` does not scale with the data: it regularizes sparse zones and has little effect on busy ones.
    """
    counts = materialize(
        _with_features(trips.filter(is_solo().isNotNull()))
        .groupBy(*_CATEGORIES)
        .agg(F.count_if(is_solo()).alias("solos"), F.count("*").alias("weight"))
    )
    examples = counts.selectExpr(
        *_CATEGORIES, "stack(2, 1D, solos, 0D, weight - solos) AS (label, weight)"
    )
    # Laplace smoothing: one example per class keeps the model defined when a class is missing or the input is empty.
    prior = trips.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "1D AS weight"
    )
    training_data = examples.unionByName(prior, allowMissingColumns=True)
    row_count, total_weight = training_data.selectExpr(
        "count(*)", "sum(cast(weight AS decimal(28, 6)))"
    ).first()
    classifier = LogisticRegression(
        featuresCol="_features",
        probabilityCol="_chances",
        predictionCol="",
        rawPredictionCol="",
        weightCol="weight",
        family="binomial",
        regParam=l2_penalty / float(total_weight),
        standardization=False,
    )
    interaction_stage, interaction_columns = build_interaction_terms(
        counts, _CATEGORIES
    )
    assembler = VectorAssembler(
        inputCols=["_categories", *interaction_columns], outputCol="_features"
    )
    stages = [
        interaction_stage,
        category_hasher(_CATEGORIES, "_categories", size=4096),
        assembler,
        classifier,
    ]
    return Pipeline(stages=stages).fit(
        repartition_deterministically(training_data, row_count)
    )


def predict_solo(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Add `solo_probability`. Recorded passenger counts are ignored."""
    probability = vector_to_array(F.col("_chances"))[1]
    return model.transform(_with_features(trips)).select(
        *trips.columns, probability.alias("solo_probability")
    )


def imputed_solo_share(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Return each fleet's recorded and imputed solo share, using predicted probabilities for unknown passenger counts.

    `margin_pct` is the 95% margin of error of the imputed share, in percentage points, assuming that missingness is
    independent of party size. It covers the sampling variance of both the imputed trips and the training data.
    """
    totals = trips.groupBy("taxi_type").agg(
        F.count("*").alias("total_trips"), F.count_if(is_solo()).alias("solo_trips")
    )
    imputed_totals = (
        predict_solo(model, trips.filter(is_solo().isNull()))
        .groupBy("taxi_type")
        .agg(
            F.count("*").alias("unknown_trips"),
            F.sum("solo_probability").alias("expected_solo"),
            F.expr("sum(solo_probability * (1 - solo_probability)) AS variance"),
        )
    )
    return totals.join(imputed_totals, "taxi_type", "left").selectExpr(
        "taxi_type",
        "total_trips",
        "solo_trips",
        "zeroifnull(unknown_trips) AS unknown_trips",
        "100 * solo_trips / total_trips AS recorded_pct",
        "100 * (solo_trips + zeroifnull(expected_solo)) / total_trips AS imputed_pct",
        "zeroifnull(196 * sqrt(variance / total_trips / greatest(total_trips - unknown_trips, 1))) AS margin_pct",
    )
