"""Tests for the physical plan properties that batch plans need to scale to large tables."""

import re

import pytest

from tests.support import parametrize_functions, physical_plan
from topicsieve.jobs.fixture import sample_records
from topicsieve.plans import misses, monitoring, steps, upkeep
from topicsieve.plans.dataset import Dataset

pytestmark = pytest.mark.usefixtures("large_tables")

PLANS_WITH_JOINS = [
    steps.found_by_key,
    steps.found_by_row_key,
    upkeep.compare_store_verdicts,
    upkeep.key_lookup_as_of,
    upkeep.key_usage,
    misses.top_missing_messages,
    monitoring.approx_delivery_latency,
    monitoring.audit_deliveries,
    monitoring.consumer_lag_by_hour,
    monitoring.mismatch_rate_alerts,
]
POSITION_PLANS = [
    monitoring.approx_delivery_latency,
    monitoring.audit_deliveries,
    monitoring.consumer_lag_by_hour,
    monitoring.offset_gaps,
]


@parametrize_functions("plan", PLANS_WITH_JOINS)
def test_plans_use_equi_joins_and_no_python_udfs(spark, awkward_dir, plan):
    assert not re.search(
        "Cartesian|NestedLoop|Python", physical_plan(plan(spark, awkward_dir))
    )


@parametrize_functions("plan", POSITION_PLANS)
def test_offset_reports_do_not_read_payloads(spark, awkward_dir, plan):
    assert "payload" not in physical_plan(plan(spark, awkward_dir))


def test_row_lookup_reads_only_row_keys(spark, traffic_dir):
    plan = physical_plan(steps.found_by_row_key(spark, traffic_dir))
    assert "ReadSchema: struct<row_key:binary>" in plan
    assert "_salt" in plan
    assert "Broadcast" not in plan


def test_topic_filter_is_pushed_down(spark, awkward_dir):
    assert "EqualTo(topic,input)" in physical_plan(
        Dataset(spark, awkward_dir).topics.read("input")
    )


def test_rankings_apply_partial_limit_before_shuffle(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    ranked_dfs = [
        misses.top_missing_messages(spark, awkward_dir),
        sample_records(dataset.topics.read(), dataset.keyed_store, size=50),
    ]
    for ranked_df in ranked_dfs:
        assert re.search("WindowGroupLimit .* Partial", physical_plan(ranked_df))


@parametrize_functions("plan", [upkeep.key_lookup_as_of, upkeep.row_lookup_as_of])
def test_as_of_lookups_use_materialized_timeline(spark, awkward_dir, plan):
    assert "payload" not in physical_plan(plan(spark, awkward_dir))
