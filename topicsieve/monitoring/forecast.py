"""Hourly traffic forecasts per topic, based on daily and weekly seasonality.

The forecast for an hour is the topic's baseline volume for that weekday, times the growth since
the training period, times that hour's share of daily traffic. Records are aggregated to hourly
counts up front, so the model's size depends only on the number of topics and hours.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    try_divide,
    when,
    zeroifnull,
)

from topicsieve.functions.times import DAY, HOUR, period_index, period_start
from topicsieve.workspace import materialize

# Weight, in days, of the prior that shrinks a topic's weekday factor towards the global factor.
# The prior also covers weekdays for which a new topic has no history yet.
SHARED_WEEKDAY_WEIGHT = 2

# Record count at which a three-hour moving average contributes half of an hour's share. Sparser
# topics are smoothed more, busier ones less.
SMOOTHING_RECORDS = 2_000

# Pseudocount added to both weeks to stabilize the weekly growth ratio.
STEADY_RECORDS = 1_000


def forecast_traffic(
    records: DataFrame,
    training_start: datetime,
    learn_days: int,
    forecast_days: int,
    max_weekly_growth: float = 1.5,
) -> DataFrame:
    """Return `predicted_count` and `actual_count` per topic and hour after the training period.

    `training_start` must be on the hour. Only records in the training period affect the
    prediction, and only topics with such records are forecast. Weekly growth or decline is capped
    at a factor of `max_weekly_growth`, so that an outlier week is not extrapolated.
    """
    first_hour = period_index(lit(training_start), HOUR)
    forecast_end = training_start + (learn_days + forecast_days) * DAY
    hourly_counts = materialize(
        records.filter(
            (col("appended_at") >= training_start) & (col("appended_at") < forecast_end)
        )
        .groupBy(
            "topic", (period_index("appended_at", HOUR) - first_hour).alias("hour_no")
        )
        .agg(count("*").alias("records"))
    )
    history = hourly_counts.filter(col("hour_no") < 24 * learn_days)

    day_no = explode(sequence(lit(learn_days), lit(learn_days + forecast_days - 1)))
    predicted = (
        _weekday_volumes(history, learn_days)
        .withColumn("day_no", day_no)
        .filter(_weekday() == col("weekday"))
        .join(_hour_shares(history), "topic")
        .withColumn("hour_no", 24 * col("day_no") + col("hour_of_day"))
    )
    weeks_ahead = (col("day_no") - col("middle_day")) / 7
    growth = _weekly_growth(history, learn_days, max_weekly_growth)
    volume = col("volume") * F.pow(growth, weeks_ahead)
    return predicted.join(hourly_counts, ["topic", "hour_no"], "left").select(
        "topic",
        period_start(first_hour + col("hour_no"), HOUR).alias("hour_start"),
        (volume * col("share")).alias("predicted_count"),
        zeroifnull("records").alias("actual_count"),
    )


def _weekday() -> Column:
    return pmod("day_no", lit(7))


def _weekly_growth(history: DataFrame, learn_days: int, max_growth: float) -> Column:
    """Estimate week-over-week growth across all topics, from pairs of days one week apart."""
    day_no = floor(col("hour_no") / 24)
    with_age = history.withColumn(
        "age", day_no - F.min(day_no).over(Window.partitionBy("topic"))
    )
    later_count, earlier_count = (
        F.sum(when(condition, col("records")).otherwise(0)) + STEADY_RECORDS
        for condition in (col("age") >= 7, day_no < learn_days - 7)
    )
    growth = least(later_count / earlier_count, lit(max_growth))
    return with_age.agg(greatest(growth, lit(1 / max_growth))).scalar()


def _weekday_volumes(history: DataFrame, learn_days: int) -> DataFrame:
    """Estimate each topic's `volume` per `weekday`, as of its `middle_day`.

    Days before a topic's first record are excluded rather than counted as zero.
    """
    with_day = history.withColumn("day_no", floor(col("hour_no") / 24))
    totals = (
        F.sum(when(_weekday() == day, col("records")).otherwise(0)) for day in range(7)
    )
    topic_totals = with_day.groupBy("topic").agg(
        sequence(F.min("day_no"), lit(learn_days - 1)).alias("active_days"),
        F.sum("records").alias("all_records"),
        array(*totals).alias("totals"),
    )
    weekday_totals = topic_totals.select(
        "*", posexplode("totals").alias("weekday", "records")
    )

    daily_mean = col("all_records") / size("active_days")
    day_count = size(
        F.filter("active_days", lambda day: pmod(day, lit(7)) == col("weekday"))
    )
    weekday_window = Window.partitionBy("weekday")
    global_factor = try_divide(
        F.sum("records").over(weekday_window),
        F.sum(day_count * daily_mean).over(weekday_window),
    )
    prior = SHARED_WEEKDAY_WEIGHT * daily_mean * coalesce(global_factor, lit(1.0))
    volume = (col("records") + prior) / (day_count + SHARED_WEEKDAY_WEIGHT)
    middle_day = ((array_min("active_days") + learn_days - 1) / 2).alias("middle_day")
    return weekday_totals.select("topic", "weekday", volume.alias("volume"), middle_day)


def _hour_shares(history: DataFrame) -> DataFrame:
    """Compute the smoothed `share` of a topic's daily traffic for each `hour_of_day`."""
    hour_of_day = pmod("hour_no", lit(24))
    totals = (
        F.sum(when(hour_of_day == h, col("records")).otherwise(0)) for h in range(24)
    )
    hourly_totals = (
        history.groupBy("topic")
        .agg(array(*totals).alias("totals"), F.sum("records").alias("all_records"))
        .select("*", posexplode("totals").alias("hour_of_day", "records"))
    )
    moving_sum = sum(
        get("totals", pmod(col("hour_of_day") + h, lit(24))) for h in (-1, 0, 1)
    )
    smoothing = SMOOTHING_RECORDS / (col("all_records") + SMOOTHING_RECORDS)
    smoothed = (1 - smoothing) * col("records") + smoothing * moving_sum / 3
    return hourly_totals.select(
        "topic", "hour_of_day", (smoothed / col("all_records")).alias("share")
    )
