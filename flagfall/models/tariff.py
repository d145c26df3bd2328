"""Estimate each fleet's effective tariff with ordinary least squares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rules import duration_seconds
from flagfall.models.features import filter_plausible_trips

# Above this squared correlation, distance and time are collinear up to rounding error, so there is no unique fit.
_COLLINEARITY_THRESHOLD = 1 - 1e-11


def fare_regression(trips: DataFrame, max_fare: float = 500.0) -> DataFrame:
    """Fit `fare = intercept + per_mile * miles + per_minute * minutes` to each fleet's plausible trips.

    With two predictors the normal equations have a closed form, so one aggregation fits all fleets. The
    coefficients and `rmse` are null when there is no unique solution.
    """
    observations = filter_plausible_trips(
        trips.filter(F.col("fare_amount") <= max_fare)
    ).select(
        "taxi_type",
        F.col("trip_distance").alias("x"),
        (duration_seconds() / 60).alias("t"),
        F.col("fare_amount").alias("y"),
    )
    moments = observations.groupBy("taxi_type").agg(
        F.count("*").alias("trip_count"),
        *(F.avg(name).alias(f"mean_{name}") for name in "xty"),
        *(
            F.covar_pop(*pair).alias(pair)
            for pair in ("xx", "tt", "yy", "xt", "xy", "ty")
        ),
    )
    return (
        moments.withColumn(
            "determinant",
            F.expr(
                f"if(xt * xt < {_COLLINEARITY_THRESHOLD!r}D * xx * tt, xx * tt - xt * xt, NULL)"
            ),
        )
        .withColumn("per_mile", F.expr("(xy * tt - ty * xt) / determinant"))
        .withColumn("per_minute", F.expr("(ty * xx - xy * xt) / determinant"))
        .withColumn("unexplained", F.expr("yy - per_mile * xy - per_minute * ty"))
        .selectExpr(
            "taxi_type",
            "trip_count",
            "mean_y - per_mile * mean_x - per_minute * mean_t AS intercept",
            "per_mile",
            "per_minute",
            "sqrt(if(unexplained < 0, 0, unexplained)) AS rmse",
        )
    )
