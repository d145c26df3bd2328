"""Detect anomalies in daily trip volume. Inputs are daily counts, so a month has at most 31 rows at any volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.fences import NARROW_FENCES, FenceRule, anomaly_label
from flagfall.functions.times import month_start
from flagfall.operators.joins import join_null_safe
from flagfall.operators.totals import count_trips


def daily_anomalies(
    daily_counts: DataFrame, by: Sequence[str] = (), rule: FenceRule = NARROW_FENCES
) -> DataFrame:
    """Label each (pickup_date, trip_count) row using the outlier bounds of its group and calendar month."""
    month_window = Window.partitionBy(*by, month_start("pickup_date"))
    return _label_anomalies(
        daily_counts.withColumn(
            "_counts", F.sort_array(F.collect_list("trip_count").over(month_window))
        ),
        rule,
    )


def anomalies_against_previous_month(
    daily_counts: DataFrame, by: Sequence[str] = (), rule: FenceRule = NARROW_FENCES
) -> DataFrame:
    """Label each day using the previous month's outlier bounds, so that incomplete months can be labelled.

    The bounds and label are null if the previous month had no trips.
    """
    with_month = daily_counts.withColumn("_month", month_start("pickup_date"))
    previous_counts = with_month.groupBy(
        *by, F.add_months("_month", 1).alias("_month")
    ).agg(F.sort_array(F.collect_list("trip_count")).alias("_counts"))
    return _label_anomalies(
        join_null_safe(with_month, previous_counts, [*by, "_month"], "left"), rule
    ).drop("_month")


def _label_anomalies(daily_counts: DataFrame, rule: FenceRule) -> DataFrame:
    with_bounds = daily_counts.withColumns(rule.bounds_of_sorted("_counts"))
    return with_bounds.withColumn("anomaly", anomaly_label("trip_count")).drop(
        "_counts"
    )


def anomaly_streaks(
    labelled_days: DataFrame, by: Sequence[str], min_days: int = 2
) -> DataFrame:
    """Find runs of consecutive dates that are all `High` or all `Low`. A run may span months; a missing day ends it."""
    row_number = F.row_number().over(
        Window.partitionBy(*by, "anomaly").orderBy("pickup_date")
    )
    return (
        labelled_days.filter("anomaly != 'Normal'")
        # Gaps and islands: date minus row number is constant across consecutive days.
        .withColumn("_streak", F.date_sub("pickup_date", row_number))
        .groupBy(*by, "anomaly", "_streak")
        .agg(
            F.min("pickup_date").alias("start_date"),
            F.max("pickup_date").alias("end_date"),
            F.count("*").cast("int").alias("n_days"),
            F.sum("trip_count").alias("trip_count"),
        )
        .filter(F.col("n_days") >= min_days)
        .select(*by, "start_date", "end_date", "n_days", "anomaly", "trip_count")
    )


def anomaly_shares(
    counts: DataFrame,
    by: Sequence[str],
    dimension: str,
    rule: FenceRule = NARROW_FENCES,
) -> DataFrame:
    """Break down each group's anomalous days by `dimension`, such as zone, using materialized daily counts.

    Every dimension value with trips that month gets a row with its mean on the month's normal days (`usual_trips`),
    the day's deviation from that mean (`excess_trips`), and its share of the group's deviation (`excess_share`).
    """
    month_keys = [*by, "_month"]
    with_month = counts.withColumn("_month", month_start("pickup_date"))
    labelled_days = daily_anomalies(
        count_trips(with_month, *month_keys, "pickup_date", weight="trip_count"),
        by,
        rule,
    )
    spine = join_null_safe(
        labelled_days.select(*month_keys, "pickup_date", "anomaly"),
        with_month.select(*month_keys, dimension).distinct(),
        month_keys,
    )
    baseline = F.avg(F.expr("if(anomaly = 'Normal', trip_count, NULL)")).over(
        Window.partitionBy(*month_keys, dimension)
    )
    excess_share = F.col("excess_trips") / F.sum("excess_trips").over(
        Window.partitionBy(*by, "pickup_date")
    )
    return (
        join_null_safe(spine, counts, [*by, "pickup_date", dimension], "left")
        .select(
            *month_keys,
            "pickup_date",
            dimension,
            "anomaly",
            F.zeroifnull("trip_count").alias("trip_count")
        )
        .withColumn("usual_trips", baseline)
        .filter("anomaly != 'Normal'")
        .withColumn("excess_trips", F.expr("trip_count - usual_trips"))
        .withColumn("excess_share", excess_share)
        .drop("_month")
    )
