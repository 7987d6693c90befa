"""Tests for the forecast, key classifier and clustering on synthetic data with known results."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tests.compare import assert_same, bag, collect_dicts
from tests.support import make_df, make_keys_df
from topicsieve.functions.times import DAY, HOUR
from topicsieve.misses import likeness
from topicsieve.misses.clusters import cluster_by_format
from topicsieve.monitoring.forecast import forecast_traffic
from topicsieve.plans.dataset import PERIOD_START, Dataset

LABELLED_SCHEMA = "message string, is_key boolean"


@pytest.mark.parametrize("weekly_growth", [1, 1.1])
def test_forecast_captures_seasonality_and_trend(spark, weekly_growth):
    def expected_count(hour_index):
        day, hour = divmod(hour_index, 24)
        baseline = (400 if 8 <= hour < 18 else 100) // (2 if day % 7 >= 5 else 1)
        return int(baseline * weekly_growth ** (day / 7))

    hourly_counts = [
        ("input", PERIOD_START + i * HOUR, expected_count(i)) for i in range(14 * 24)
    ]
    records_df = make_df(
        spark, "topic string, appended_at timestamp, n bigint", hourly_counts
    ).withColumn("copy", explode(sequence(lit(1), "n")))
    rows = collect_dicts(
        forecast_traffic(records_df, PERIOD_START, learn_days=11, forecast_days=3)
    )

    error = sum(abs(row["predicted_count"] - row["actual_count"]) for row in rows)
    assert error < 0.02 * sum(row["actual_count"] for row in rows)


def test_forecast_caps_extrapolated_growth(spark):
    daily_counts = [
        ("input", PERIOD_START + i * DAY, 1000 if i < 7 else 9000) for i in range(14)
    ]
    records_df = make_df(
        spark, "topic string, appended_at timestamp, n bigint", daily_counts
    ).withColumn("copy", explode(sequence(lit(1), "n")))

    def forecast_next_day(max_growth):
        forecast_df = forecast_traffic(
            records_df, PERIOD_START, 14, 1, max_weekly_growth=max_growth
        )
        return forecast_df.agg(F.sum("predicted_count")).first()[0]

    # The forecast day is 7.5 days after the midpoint of the training window.
    assert forecast_next_day(3) == pytest.approx(forecast_next_day(1) * 3 ** (7.5 / 7))


def test_forecast_does_not_leak_future_data(spark, awkward_dir):
    def get_predictions(df):
        return bag(forecast_traffic(df, PERIOD_START, 11, 3).drop("actual_count"))

    records_df = Dataset(spark, awkward_dir).table("topic_records")
    appended_at = col("appended_at")
    training_df = records_df.filter(
        (appended_at >= PERIOD_START) & (appended_at < PERIOD_START + 11 * DAY)
    )
    assert_same(get_predictions(training_df), get_predictions(records_df))


def test_saved_model_scores_unseen_messages_by_format(spark, run):
    positives = [(f"itm-part-{i:04}", True) for i in range(200)]
    negatives = [(f"{{error: {i}}}\r", False) for i in range(200)]
    likeness.train_key_classifier(
        make_df(spark, LABELLED_SCHEMA, positives + negatives), run.path("model")
    )

    unseen_df = make_keys_df(
        spark, "itm-other-9999", "{failure: 7x}\r", "", "\N{PACKAGE}" * 50_000
    )
    scores = dict(likeness.predict_key_scores(unseen_df, run.path("model")).collect())
    assert scores["itm-other-9999"] > 0.9
    assert scores["{failure: 7x}\r"] < 0.1
    assert all(0 <= score <= 1 for score in scores.values())


@pytest.mark.parametrize("past", [[], [("a", True)], [("a", False)]])
def test_classifier_handles_empty_or_single_class_training_data(spark, run, past):
    likeness.train_key_classifier(
        make_df(spark, LABELLED_SCHEMA, past), run.path("model")
    )
    assert (
        0
        < likeness.predict_key_scores(make_keys_df(spark, "b"), run.path("model"))
        .first()
        .key_score
        < 1
    )


def test_messages_and_malformed_variants_cluster_by_producer(spark):
    rng = random.Random(2)
    templates = [
        '{{"kind":"{}","ref":"{}"}}',
        "https://{}.invalid/item/{}",
        "itm-{}-{}",
    ]
    words = ["kobe", "lusa"]
    suffixes = ["", "", "\r", " "]
    rows = [
        (template.format(rng.choice(words), i) + rng.choice(suffixes), producer)
        for producer, template in enumerate(templates)
        for i in range(100)
    ]
    clustered_df = cluster_by_format(
        make_df(spark, "message string, producer bigint", rows), clusters=3
    )

    pair_counts = bag(clustered_df, "producer", "cluster_no")
    assert sorted(pair_counts.values()) == [100, 100, 100]
    assert len({cluster for _, cluster in pair_counts}) == 3
    assert ("a-a-9",) in bag(clustered_df, "cluster_format")
