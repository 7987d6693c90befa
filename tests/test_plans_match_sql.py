"""Tests that every plan expressible in SQL matches its reference query."""

import re

import pytest

from tests.compare import assert_matches_sql, sql_result
from tests.support import (
    UUID_V4,
    parametrize_functions,
    large_table_plans,
    selected_cases,
    run_concurrently,
)
from topicsieve.plans import lookups, misses, monitoring, relays, steps, upkeep

REFERENCE_SQL = {
    steps.scanned_records: steps.SCANNED_RECORDS_SQL,
    steps.records_after_start: steps.RECORDS_AFTER_START_SQL,
    steps.mirrored_records: steps.MIRRORED_RECORDS_SQL,
    steps.table_keys: steps.TABLE_KEYS_SQL,
    steps.table_cells: steps.TABLE_CELLS_SQL,
    steps.decoded_messages: steps.DECODED_MESSAGES_SQL,
    steps.uuid_keyed_messages: steps.DECODED_MESSAGES_SQL,
    steps.self_keyed_messages: steps.SELF_KEYED_MESSAGES_SQL,
    steps.encoded_records: steps.ENCODED_RECORDS_SQL,
    steps.found_by_key: steps.FOUND_BY_KEY_SQL,
    steps.found_by_row_key: steps.FOUND_BY_ROW_KEY_SQL,
    steps.labelled_verdicts: steps.LABELLED_VERDICTS_SQL,
    steps.export_verdicts: steps.EXPORT_VERDICTS_SQL,
    steps.read_positions: steps.READ_POSITIONS_SQL,
    steps.stored_deliveries: steps.STORED_DELIVERIES_SQL,
    steps.observed_counts: steps.OBSERVED_COUNTS_SQL,
    relays.relay_new_messages: relays.RELAYED_MESSAGES_SQL,
    relays.relay_with_stable_keys: relays.STABLY_KEYED_MESSAGES_SQL,
    relays.resume_from_stored_offsets: relays.TAKEN_OVER_MESSAGES_SQL,
    relays.archive_topics: relays.ARCHIVED_RECORDS_SQL,
    relays.quarantine_unusable_payloads: relays.UNUSABLE_PAYLOADS_SQL,
    relays.drop_producer_retries: relays.FIRST_SENDS_SQL,
    lookups.key_lookup_new_messages: lookups.NEW_KEY_VERDICTS_SQL,
    lookups.row_lookup_new_messages: lookups.NEW_ROW_VERDICTS_SQL,
    lookups.run_configured_jobs: lookups.JOB_TOTALS_SQL,
    lookups.redeliver_unfinished_records: lookups.REDELIVERED_SQL,
    lookups.relay_then_lookup: lookups.ROW_VERDICTS_SQL,
    lookups.publish_verdicts_in_order: lookups.ORDERED_VERDICTS_SQL,
    lookups.trace_row_lookups: lookups.LOOKUP_TRAIL_SQL,
    lookups.enrich_with_row_id: lookups.ROW_IDS_SQL,
    lookups.route_by_verdict: lookups.ROUTED_MESSAGES_SQL,
    lookups.register_unknown_messages: lookups.REGISTRATIONS_SQL,
    lookups.backfill_key_verdicts: lookups.DAILY_VERDICTS_SQL,
    lookups.compact_verdict_topic: lookups.LATEST_VERDICTS_SQL,
    lookups.sample_test_fixture: lookups.FIXTURE_VERDICTS_SQL,
    upkeep.load_keys_from_scripts: upkeep.SCRIPT_KEYS_SQL,
    upkeep.load_numbered_cells: upkeep.NUMBERED_CELLS_SQL,
    upkeep.unpivot_rows_to_cells: upkeep.UNPIVOTED_CELLS_SQL,
    upkeep.pivot_cells_to_rows: upkeep.EXPORTED_ROWS_SQL,
    upkeep.merge_key_changes: upkeep.MERGED_KEYS_SQL,
    upkeep.merge_cell_changes: upkeep.MERGED_CELLS_SQL,
    upkeep.key_presence_history: upkeep.PRESENCE_INTERVALS_SQL,
    upkeep.key_lookup_as_of: upkeep.KEY_VERDICTS_AS_OF_SQL,
    upkeep.row_lookup_as_of: upkeep.ROW_VERDICTS_AS_OF_SQL,
    upkeep.correct_stale_verdicts: upkeep.VERDICT_CORRECTIONS_SQL,
    upkeep.reconcile_stores: upkeep.STORE_DIFFERENCES_SQL,
    upkeep.compare_store_verdicts: upkeep.VERDICT_AGREEMENT_SQL,
    upkeep.key_usage: upkeep.KEY_USAGE_SQL,
    misses.top_missing_messages: misses.TOP_MISSES_SQL,
    misses.misses_resolved_by_insert: misses.OVERTAKING_MISSES_SQL,
    misses.miss_bursts: misses.MISS_BURSTS_SQL,
    monitoring.hourly_verdict_counts: monitoring.HOURLY_VERDICTS_SQL,
    monitoring.mismatch_rate_alerts: monitoring.MISMATCH_JUMPS_SQL,
    monitoring.audit_deliveries: monitoring.DELIVERY_FINDINGS_SQL,
    monitoring.collapse_replayed_deliveries: monitoring.FIRST_ACKNOWLEDGEMENTS_SQL,
    monitoring.delivery_order_check: monitoring.ORDER_VIOLATIONS_SQL,
    monitoring.consumer_lag_by_hour: monitoring.HOURLY_LAG_SQL,
    monitoring.offset_rewinds: monitoring.REWINDS_SQL,
    monitoring.offset_gaps: monitoring.MISSING_OFFSETS_SQL,
    monitoring.partition_load: monitoring.PARTITION_LOAD_SQL,
}

RANDOM_KEYS = {
    steps.uuid_keyed_messages: "key",
    relays.relay_new_messages: "out_key",
    lookups.key_lookup_new_messages: "out_key",
    lookups.relay_then_lookup: "relay_key",
}

# Only some of these keys are random. They are covered by the tests for the job that generates them.
PARTLY_RANDOM_KEYS = {lookups.redeliver_unfinished_records: ["out_key"]}

# These plans switch to salted joins or range-partitioned windows for large tables.
SIZE_DEPENDENT = [
    lookups.publish_verdicts_in_order,
    lookups.enrich_with_row_id,
    lookups.route_by_verdict,
    lookups.register_unknown_messages,
    upkeep.load_numbered_cells,
    upkeep.merge_cell_changes,
    upkeep.key_presence_history,
    upkeep.key_lookup_as_of,
    upkeep.row_lookup_as_of,
    upkeep.correct_stale_verdicts,
    misses.misses_resolved_by_insert,
    monitoring.delivery_order_check,
    monitoring.offset_rewinds,
    monitoring.offset_gaps,
]


def assert_plan_matches_sql(spark, plan, data_dir):
    result_df = plan(spark, data_dir)
    random_columns = [RANDOM_KEYS[plan]] if plan in RANDOM_KEYS else []
    ignored_columns = PARTLY_RANDOM_KEYS.get(plan, random_columns)
    assert_matches_sql(result_df, REFERENCE_SQL[plan], data_dir, ignored_columns)
    for column in random_columns:
        keys = result_df.toArrow()[column].to_pylist()
        assert len(set(keys)) == len(keys)
        assert all(re.fullmatch(UUID_V4, key) for key in keys)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    cases = selected_cases(request, "plan", "dataset")
    data_dirs = {dataset: request.getfixturevalue(dataset) for _, dataset in cases}
    return run_concurrently(
        lambda plan, dataset: assert_plan_matches_sql(spark, plan, data_dirs[dataset]),
        cases,
    )


@pytest.fixture(scope="module")
def large_outcomes(request, spark, awkward_dir):
    cases = selected_cases(request, "plan")
    with large_table_plans(spark):
        return run_concurrently(
            lambda plan: assert_plan_matches_sql(spark, plan, awkward_dir), cases
        )


@parametrize_functions("plan", REFERENCE_SQL)
@pytest.mark.parametrize("dataset", ["traffic_dir", "awkward_dir", "empty_dir"])
def test_result_matches_reference_sql(outcomes, plan, dataset):
    outcomes[plan, dataset].result()


@parametrize_functions("plan", REFERENCE_SQL)
def test_reference_sql_returns_rows(plan, data_dir):
    assert sql_result(REFERENCE_SQL[plan], data_dir).num_rows


@parametrize_functions("plan", SIZE_DEPENDENT)
def test_result_is_unchanged_for_large_tables(large_outcomes, plan):
    large_outcomes[(plan,)].result()
