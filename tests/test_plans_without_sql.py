"""Tests for plans with no SQL equivalent, using brute force, error bounds or held-out data."""

import itertools
import math
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from tests import brute_force
from tests.compare import (
    assert_matches_sql,
    assert_same,
    bag,
    collect_dicts,
    read_table_rows,
)
from tests.support import parametrize_functions, run_concurrently
from topicsieve.functions.times import DAY, HOUR
from topicsieve.plans import lookups, misses, monitoring, relays, steps, upkeep
from topicsieve.plans.dataset import PERIOD_START

PLANS = [
    lookups.publish_by_message_key,
    misses.cluster_unmatched_messages,
    misses.explain_near_misses,
    misses.score_key_likeness,
    misses.suggest_keys_for_misses,
    monitoring.approx_delivery_latency,
    monitoring.approx_distinct_messages,
    monitoring.approx_hot_messages,
    monitoring.forecast_topic_traffic,
    relays.publish_text_messages,
    relays.rebalance_records,
    steps.task_loads,
    upkeep.approx_key_lookup,
    upkeep.group_similar_keys,
]


@pytest.fixture(scope="module")
def result_of(spark, traffic_dir, awkward_dir, empty_dir):
    cases = itertools.product(PLANS, [traffic_dir, awkward_dir, empty_dir])
    futures = run_concurrently(lambda plan, data_dir: plan(spark, data_dir), cases)
    return lambda plan, data_dir: futures[plan, data_dir].result()


@parametrize_functions("plan", PLANS)
def test_empty_tables_return_no_rows(result_of, plan, empty_dir):
    assert result_of(plan, empty_dir).collect() == []


@parametrize_functions(
    "plan",
    [misses.explain_near_misses, upkeep.approx_key_lookup, upkeep.group_similar_keys],
)
def test_result_is_unchanged_for_large_tables(
    spark, result_of, plan, awkward_dir, request
):
    small_table_result = bag(result_of(plan, awkward_dir))
    request.getfixturevalue("large_tables")
    assert_same(bag(plan(spark, awkward_dir)), small_table_result)


def test_near_misses(result_of, data_dir):
    def normalized_forms(text):
        stripped = text.strip(" \t\r\n\N{NO-BREAK SPACE}\N{BYTE ORDER MARK}")
        yield "white_space", stripped
        yield "letter_case", stripped.lower()
        yield "unicode_form", unicodedata.normalize("NFC", stripped.lower())

    keys = sorted(brute_force.read_keys(data_dir), reverse=True)
    min_key_by_form = {form: key for key in keys for form in normalized_forms(key)}
    expected = Counter()
    for text, count in brute_force.miss_counts(data_dir).items():
        matches = (
            (form[0], min_key_by_form[form])
            for form in normalized_forms(text)
            if form in min_key_by_form
        )
        expected[text, count, *next(matches, ("unknown", None))] += 1

    assert len({cause for _, _, cause, _ in expected}) == 4
    assert_same(bag(result_of(misses.explain_near_misses, data_dir)), expected)


def test_key_suggestions(result_of, data_dir):
    miss_counts = brute_force.miss_counts(data_dir)
    pairs = brute_force.one_edit_pairs(miss_counts, brute_force.read_keys(data_dir))
    expected = Counter((text, key, miss_counts[text]) for text, key in pairs)

    assert expected
    assert_same(bag(result_of(misses.suggest_keys_for_misses, data_dir)), expected)


def test_similar_key_groups(result_of, data_dir):
    keys = brute_force.read_keys(data_dir)
    group_by_key = brute_force.components(brute_force.one_edit_pairs(keys, keys))
    group_sizes = Counter(group_by_key.values())
    expected = Counter(
        (key, group, group_sizes[group]) for key, group in group_by_key.items()
    )

    assert expected
    assert_same(bag(result_of(upkeep.group_similar_keys, data_dir)), expected)


def test_published_texts_round_trip_with_sequential_offsets(result_of, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(data_dir, "documents")
    }
    records = collect_dicts(
        result_of(relays.publish_text_messages, data_dir).orderBy("doc_id")
    )

    assert [record["doc_id"] for record in records] == sorted(texts)
    partition_sizes = Counter()
    for record in records:
        text = texts[record["doc_id"]]
        assert record["payload_hex"] == (
            None if text is None else text.encode().hex().upper()
        )
        assert record["key_hex"] is None
        assert record["record_offset"] == partition_sizes[record["partition_id"]]
        partition_sizes[record["partition_id"]] += 1
    assert sorted(partition_sizes) == list(range(8))
    assert max(partition_sizes.values()) <= len(texts) / 4


def test_partitioning_by_message_distributes_keys_evenly(result_of, traffic_dir):
    result_df = result_of(lookups.publish_by_message_key, traffic_dir)
    ignored_columns = ["out_partition", "out_offset"]
    assert_matches_sql(
        result_df, lookups.ROW_VERDICTS_SQL, traffic_dir, ignored_columns
    )

    key_partitions = list(
        bag(result_df.dropna(subset="out_key"), "out_key", "out_partition")
    )
    assert len(dict(key_partitions)) == len(key_partitions)
    assert (
        max(Counter(dict(key_partitions).values()).values()) < len(key_partitions) / 6
    )


def test_rebalancing_distributes_records_and_hottest_message_evenly(
    result_of, data_dir
):
    result_df = result_of(relays.rebalance_records, data_dir)
    assert_matches_sql(result_df, steps.DECODED_MESSAGES_SQL, data_dir, ["task_no"])

    rows = collect_dicts(result_df)
    [(hottest_message, _)] = brute_force.message_counts(data_dir).most_common(1)
    for subset, tolerance in (
        (rows, 2),
        ([row for row in rows if row["message"] == hottest_message], 50),
    ):
        rows_per_task = Counter(row["task_no"] for row in subset)
        assert all(
            abs(rows_per_task[task] - len(subset) / 16) <= tolerance
            for task in range(16)
        )
    assert len(result_df.inputFiles()) == 16


def test_task_loads_are_balanced(result_of, data_dir):
    rows_per_task = [
        row["record_count"]
        for row in collect_dicts(result_of(steps.task_loads, data_dir))
    ]
    assert sum(rows_per_task) == len(read_table_rows(data_dir, "topic_records"))
    assert len(rows_per_task) == 16
    assert max(rows_per_task) - min(rows_per_task) <= 2


def test_approx_lookup_has_no_false_negatives_and_few_false_positives(
    result_of, data_dir
):
    keys = brute_force.read_keys(data_dir)
    rows = collect_dicts(result_of(upkeep.approx_key_lookup, data_dir))

    counts = [(row["message"], row["record_count"]) for row in rows]
    assert sorted(counts) == sorted(brute_force.message_counts(data_dir).items())
    assert all(row["maybe_match"] for row in rows if row["message"] in keys)
    false_positive_flags = [
        row["maybe_match"] for row in rows if row["message"] not in keys
    ]
    assert sum(false_positive_flags) <= 0.005 * len(false_positive_flags) + 2


def test_approx_distinct_counts_are_within_error_bounds(result_of, data_dir):
    daily_messages = defaultdict(list)
    for record in brute_force.read_messages(data_dir):
        daily_messages[record["topic"], record["appended_at"].date()].append(
            record["message"]
        )
    rows = collect_dicts(
        result_of(monitoring.approx_distinct_messages, data_dir).orderBy("append_date")
    )

    assert len(rows) == len(daily_messages)
    cumulative_distinct = defaultdict(set)
    for row in rows:
        messages = daily_messages[row["topic"], row["append_date"]]
        daily_distinct = set(messages) - {None}
        cumulative_distinct[row["topic"]] |= daily_distinct
        assert row["record_count"] == len(messages)
        assert row["distinct_on_date"] == pytest.approx(len(daily_distinct), rel=0.02)
        assert row["distinct_to_date"] == pytest.approx(
            len(cumulative_distinct[row["topic"]]), rel=0.02
        )


def test_hot_message_counts_are_within_error_bounds(result_of, data_dir):
    counts = brute_force.message_counts(data_dir)
    total = counts.total()
    rows = collect_dicts(result_of(monitoring.approx_hot_messages, data_dir))

    assert {row["message"] for row in rows} >= {
        m for m, n in counts.items() if n >= 0.005 * total
    }
    for row in rows:
        assert counts[row["message"]] >= 0.004 * total
        assert abs(row["estimated_count"] - counts[row["message"]]) <= 0.00035 * total
        assert row["total_count"] == total


def test_latency_quantiles_are_within_error_bounds(result_of, data_dir):
    def get_position(row):
        return row["topic"], row["partition_id"], row["record_offset"]

    append_times = {
        get_position(row): row["appended_at"]
        for row in read_table_rows(data_dir, "topic_records")
    }
    acks = defaultdict(list)
    daily_latencies = defaultdict(list)
    for row in read_table_rows(data_dir, "delivery_log"):
        if row["acked_at"] and get_position(row) in append_times:
            acks[row["consumer_id"], get_position(row)].append(row["acked_at"])
    for (consumer, position), ack_times in acks.items():
        latency_ms = (min(ack_times) - append_times[position]) / timedelta(
            milliseconds=1
        )
        daily_latencies[consumer, append_times[position].date()].append(latency_ms)
    rows = collect_dicts(result_of(monitoring.approx_delivery_latency, data_dir))

    assert len(rows) == len(daily_latencies)
    for row in rows:
        latencies = sorted(daily_latencies[row["consumer_id"], row["append_date"]])
        count = len(latencies)
        assert (row["record_count"], row["max_ms"]) == (count, latencies[-1])
        for column, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            min_rank = max(1, math.floor((quantile - 0.002) * count))
            max_rank = min(count, math.ceil((quantile + 0.002) * count))
            assert latencies[min_rank - 1] <= row[column] <= latencies[max_rank - 1]


def test_forecast_covers_every_hour_of_every_known_topic(result_of, data_dir):
    counts, training_counts = hourly_counts(data_dir)
    rows = collect_dicts(result_of(monitoring.forecast_topic_traffic, data_dir))

    hours = [PERIOD_START + 11 * DAY + i * HOUR for i in range(72)]
    expected = [
        (topic, hour, counts[topic, hour])
        for topic in training_counts
        for hour in hours
    ]
    actual = [(row["topic"], row["hour_start"], row["actual_count"]) for row in rows]
    assert sorted(actual) == sorted(expected)
    assert all(0 <= row["predicted_count"] < math.inf for row in rows)


def test_forecast_beats_mean_baseline_on_held_out_days(result_of, traffic_dir):
    _, training_counts = hourly_counts(traffic_dir)
    rows = collect_dicts(result_of(monitoring.forecast_topic_traffic, traffic_dir))

    error = sum(abs(row["predicted_count"] - row["actual_count"]) for row in rows)
    baseline_error = sum(
        abs(training_counts[row["topic"]] / 264 - row["actual_count"]) for row in rows
    )
    assert error < 0.5 * baseline_error


def test_key_classifier_meets_auc_threshold_on_held_out_messages(
    result_of, traffic_dir
):
    first_seen = {}
    for record in sorted(
        brute_force.read_messages(traffic_dir), key=lambda row: row["appended_at"]
    ):
        first_seen.setdefault(record["message"], record["appended_at"])
    keys = brute_force.read_keys(traffic_dir)
    held_out = [
        text for text, seen_at in first_seen.items() if seen_at >= misses.SCORING_START
    ]
    scored_pdf = pd.DataFrame(
        collect_dicts(result_of(misses.score_key_likeness, traffic_dir))
    )

    labels = zip(scored_pdf.message, scored_pdf.is_key, strict=True)
    assert sorted(labels) == sorted((text, text in keys) for text in held_out)
    assert scored_pdf.key_score.between(0, 1).all()
    num_positives = scored_pdf.is_key.sum()
    num_negatives = (~scored_pdf.is_key).sum()
    u_statistic = (
        scored_pdf.key_score.rank()[scored_pdf.is_key].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert u_statistic / (num_positives * num_negatives) >= 0.75


def test_every_miss_is_in_one_cluster(result_of, data_dir):
    rows = collect_dicts(result_of(misses.cluster_unmatched_messages, data_dir))

    counts = [(row["message"], row["miss_count"]) for row in rows]
    assert sorted(counts) == sorted(brute_force.miss_counts(data_dir).items())
    cluster_sizes = Counter(row["cluster_no"] for row in rows)
    assert len(cluster_sizes) > 1
    assert all(row["cluster_size"] == cluster_sizes[row["cluster_no"]] for row in rows)


def hourly_counts(data_dir):
    """Return record counts per topic and hour, and per-topic totals for the training window."""
    counts, training_counts = Counter(), Counter()
    for row in read_table_rows(data_dir, "topic_records"):
        counts[
            row["topic"], row["appended_at"].replace(minute=0, second=0, microsecond=0)
        ] += 1
        if PERIOD_START <= row["appended_at"] < PERIOD_START + 11 * DAY:
            training_counts[row["topic"]] += 1
    return counts, training_counts
