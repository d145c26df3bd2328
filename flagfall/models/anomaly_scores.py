"""Trip anomaly scores, based on deviation from a baseline of comparable trips."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.fleets import ROUTE_COLUMNS
from flagfall.functions.numbers import signed_log
from flagfall.functions.rules import duration_seconds
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.quantiles import quantiles_of_counts
from flagfall.sources.workspace import materialize

# Numeric features are bucketed on a log scale, in steps of 2%.
_STEPS_PER_UNIT = 50
# Lower bound on the spread, in buckets, because flat fares have zero spread.
_MIN_SPREAD = 4
_NORMAL_IQR = 1.349

_NUMERIC_FEATURES = ("distance", "duration", "fare")
_CATEGORICAL_FEATURES = ("route", "hour")


def _with_features(trips: DataFrame) -> DataFrame:
    """Add an integer `<feature>_value` for each feature, and a `<feature>_context` key for its comparison group."""

    def to_log_bucket(value: Column) -> Column:
        return F.floor(signed_log(value) * _STEPS_PER_UNIT)

    values = {
        "distance_value": to_log_bucket(F.col("trip_distance") * 10),
        "duration_value": to_log_bucket(duration_seconds() / 60),
        "fare_value": to_log_bucket(F.col("fare_amount")),
        "route_value": F.xxhash64("do_location_id"),
        "hour_value": F.hour("pickup_ts").cast("bigint"),
    }
    contexts = {
        "distance_context": F.xxhash64(*ROUTE_COLUMNS, F.isnull("pu_location_id")),
        "duration_context": F.expr("xxhash64(distance_value DIV 10, hour_value DIV 3)"),
        "fare_context": F.expr("xxhash64(taxi_type, distance_value DIV 10)"),
        "route_context": F.xxhash64("pu_location_id"),
        "hour_context": F.xxhash64("pu_location_id"),
    }
    return trips.withColumns(values).withColumns(contexts)


@dataclass(frozen=True)
class TripBaseline:
    """Baseline feature statistics by context.

    `amounts` holds the `median` and `spread` of each numeric feature; its rows with a null context cover all trips.
    `choices` holds the `rarity` of categorical values.
    """

    amounts: DataFrame
    choices: DataFrame


def fit_trip_baseline(trips: DataFrame, min_trips: int = 10) -> TripBaseline:
    """Fit the following baselines in one pass, using medians for robustness to outliers:

    - distance by route,
    - duration by distance and time of day,
    - fare by fleet and distance,
    - destination and pickup hour frequencies by pickup zone.
    """
    stack_args = ", ".join(
        f"'{name}', {name}_context, {name}_value"
        for name in (*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES)
    )
    unpivoted = _with_features(trips).selectExpr(
        f"stack(5, {stack_args}) AS (aspect, context, value)"
    )
    counts = materialize(unpivoted.groupBy("aspect", "context", "value").count())

    numeric_counts = (
        counts.filter(F.col("aspect").isin(*_NUMERIC_FEATURES))
        .withColumn("context", F.expr("explode(array(context, NULL))"))
        .groupBy("aspect", "context", "value")
        .agg(F.sum("count").alias("count"))
    )
    numeric_stats = (
        quantiles_of_counts(
            numeric_counts,
            "value",
            {"q1": 0.25, "median": 0.5, "q3": 0.75},
            ["aspect", "context"],
        )
        .filter(f"count >= {min_trips:d} OR context IS NULL")
        .selectExpr(
            "aspect",
            "context",
            "median",
            f"greatest((q3 - q1) / {_NORMAL_IQR}D, {_MIN_SPREAD}) AS spread",
        )
    )

    categorical_counts = counts.filter(F.col("aspect").isin(*_CATEGORICAL_FEATURES))
    mean_counts = categorical_counts.groupBy("aspect", "context").agg(
        F.avg("count").alias("typical")
    )
    # Express rarity as the z-score at which a normal density drops by typical / count, to match the numeric features.
    categorical_stats = (
        categorical_counts.join(mean_counts, ["aspect", "context"])
        .filter("count < typical")
        .selectExpr(
            "aspect", "context", "value", "sqrt(2 * ln(typical / count)) AS rarity"
        )
    )
    return TripBaseline(materialize(numeric_stats), materialize(categorical_stats))


def score_trips(baseline: TripBaseline, trips: DataFrame) -> DataFrame:
    """Score the trips that `baseline` was fitted on.

    Adds a `<feature>_deviation` per feature in robust standard deviations, their Euclidean norm as `anomaly_score`,
    and the feature with the largest deviation as `main_reason`. Numeric features fall back to the global baseline
    when their context has too few trips.
    """
    global_stats = {
        row.aspect: row for row in baseline.amounts.filter("context IS NULL").collect()
    }
    scored, deviations = _with_features(trips), {}
    for feature in _NUMERIC_FEATURES:
        scored = _join_baseline(scored, baseline.amounts, feature, ["context"])
        median, spread = (
            (global_stats[feature].median, global_stats[feature].spread)
            if global_stats
            else (0, 1)
        )
        deviations[feature] = (
            f"abs({feature}_value - coalesce({feature}_median, {median})) / coalesce({feature}_spread, {spread!r}D)"
        )
    for feature in _CATEGORICAL_FEATURES:
        scored = _join_baseline(scored, baseline.choices, feature, ["context", "value"])
        deviations[feature] = f"zeroifnull({feature}_rarity)"
    sum_of_squares = " + ".join(
        f"pow({feature}_deviation, 2)" for feature in deviations
    )
    candidates = ", ".join(
        f"struct({feature}_deviation AS size, '{feature}' AS aspect)"
        for feature in deviations
    )
    return scored.selectExpr(
        *trips.columns,
        *(
            f"{deviation} AS {feature}_deviation"
            for feature, deviation in deviations.items()
        ),
    ).selectExpr(
        "*",
        f"sqrt({sum_of_squares}) AS anomaly_score",
        f"greatest({candidates}).aspect AS main_reason",
    )


def _join_baseline(
    trips: DataFrame, stats: DataFrame, feature: str, join_keys: list[str]
) -> DataFrame:
    feature_stats = stats.filter(F.col("aspect") == feature).drop("aspect")
    prefixed = feature_stats.toDF(
        *(f"{feature}_{name}" for name in feature_stats.columns)
    )
    return trips.join(
        broadcast_if_small(prefixed), [f"{feature}_{key}" for key in join_keys], "left"
    )
