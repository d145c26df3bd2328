"""Passenger count aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.rules import has_passenger_count, party_type
from flagfall.operators.totals import count_trips, share_of_group, row_weight
from flagfall.operators.zones import with_pickup_borough


def solo_trip_share(
    trips: DataFrame,
    passenger_count: int = 1,
    truncate: bool = False,
    weight: str | None = None,
) -> DataFrame:
    """Compute each fleet's percentage of solo trips to two decimals. The total includes null passenger counts."""
    counts = trips.groupBy("taxi_type").agg(
        F.sum(
            F.when(
                has_passenger_count(passenger_count, truncate), row_weight(weight)
            ).otherwise(0)
        ).alias("solo_trips"),
        F.sum(row_weight(weight)).alias("total_trips"),
    )
    # Use integer arithmetic to round half up without floating-point error.
    return counts.withColumn(
        "solo_pct",
        F.expr("((20000 * solo_trips + total_trips) DIV (2 * total_trips)) / 100"),
    )


def passenger_mix_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the trip count and percentage of each party type within each fleet and pickup borough."""
    counts = count_trips(
        with_pickup_borough(trips, zones),
        "taxi_type",
        "borough",
        party_type().alias("party"),
    )
    return counts.withColumn("pct", share_of_group("taxi_type", "borough") * 100)
