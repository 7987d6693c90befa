"""Stateful jobs produce the same result regardless of batch boundaries and failure points."""

import itertools
import re
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql.functions import desc

from tests.compare import (
    assert_matches_sql,
    assert_same,
    bag,
    collect_dicts,
    sql_result,
)
from tests.support import (
    NOON,
    UUID_V4,
    Producer,
    make_cells_df,
    parametrize_functions,
    make_df,
    make_keys_df,
    large_table_plans,
    physical_plan,
    split_into_batches,
    read_key_values,
    selected_cases,
    run_concurrently,
    read_values,
)
from topicsieve import (
    ALL_TOPICS,
    FolderTopics,
    KeyedStore,
    RecordTable,
    Trace,
    WideColumnStore,
)
from topicsieve.functions.text import decode_utf8
from topicsieve.functions.verdicts import verdict_counts
from topicsieve.jobs import archive, ordered, quarantine, registration, retries, tracing
from topicsieve.jobs import verdict_tables as verdicts
from topicsieve.jobs.lookups import start_key_lookup, start_routing
from topicsieve.jobs.redelivery import redeliver
from topicsieve.jobs.relay import start_relay
from topicsieve.misses import bursts, overtaking
from topicsieve.monitoring import deliveries, traffic, verdict_rates
from topicsieve.operators.records import decode_messages
from topicsieve.plans import lookups, misses, monitoring, relays, steps, upkeep
from topicsieve.plans.dataset import Dataset, Run, as_hex, decode_published_columns
from topicsieve.sources import filesystem, schemas
from topicsieve.sources.schemas import POSITION_COLUMNS
from topicsieve.sources.tables import drop_repeats, generate_batch_id
from topicsieve.upkeep import cell_table
from topicsieve.upkeep.key_table import KeyTable, start_key_upserts

ANY_ORDER = []
OFFSET_ORDER = ["record_offset"]
APPEND_ORDER = ["appended_at", *POSITION_COLUMNS]


class ReplayHarness:
    """Feeds the edge-case dataset to a job in micro-batches and injects failures."""

    def __init__(self, run, disk, data_dir):
        self.run = run
        self.disk = disk
        self.data_dir = data_dir
        self.data = Dataset(run.spark, data_dir)
        self.source = FolderTopics(run.spark, run.path("feed"))
        self.consumer = run.consumer("job", "topic_records")

    def log(self, table_name):
        """Return a streaming DataFrame for a non-topic table."""
        folder = f"{self.source.root}/{table_name}"
        filesystem.make_folder(self.run.spark, folder)
        schema = self.data.table(table_name).schema
        return filesystem.stream_parquet(
            self.run.spark, folder, schema, recursiveFileLookup="true"
        )

    def play(self, start_job, order=ANY_ORDER, writes=1, tables=("topic_records",)):
        """Run one successful batch, then crash and replay `writes` more, the n-th after its n-th write."""
        table_batches = {
            name: split_into_batches(self.data.table(name), order, writes + 1)
            for name in tables
        }
        for write_no in range(writes + 1):
            for name, batches in table_batches.items():
                self.source.publish(batches[write_no], name, generate_batch_id())
            if write_no:
                self.disk.crash(self.run, start_job, after_write=write_no)
            start_job().awaitTermination()

    def expect(self, result_df, sql):
        assert_matches_sql(result_df, sql, self.data_dir)


def rehearse_verdict_log(run, job):
    table = run.append_table("verdicts", verdicts.VERDICTS_SCHEMA)
    store = job.data.keyed_store
    job.play(lambda: verdicts.start_verdict_log(job.source, store, table, job.consumer))
    job.expect(table.read(), steps.LABELLED_VERDICTS_SQL)


def rehearse_compaction(run, job):
    table = run.upsert_table(
        "latest", verdicts.LATEST_VERDICTS_SCHEMA, verdicts.merge_latest_verdicts
    )
    store = job.data.wide_store
    job.play(lambda: verdicts.start_compaction(job.source, store, table, job.consumer))
    job.expect(table.read(), lookups.LATEST_VERDICTS_SQL)


def rehearse_hourly_counts(run, job):
    table = run.upsert_table(
        "n", verdict_rates.HOURLY_COUNTS_SCHEMA, verdict_rates.merge_hourly_counts
    )
    store = job.data.keyed_store
    job.play(
        lambda: verdict_rates.start_hourly_counts(
            job.source, store, table, job.consumer
        )
    )
    job.expect(
        verdict_rates.with_match_rate(table.read()), monitoring.HOURLY_VERDICTS_SQL
    )


def rehearse_bursts(run, job):
    table = run.upsert_table("bursts", bursts.BURSTS_SCHEMA, bursts.merge_bursts)
    store = job.data.keyed_store
    job.play(
        lambda: bursts.start_burst_detection(job.source, store, table, job.consumer)
    )
    job.expect(bursts.filter_reportable_bursts(table.read()), misses.MISS_BURSTS_SQL)


def rehearse_overtaking_misses(run, job):
    state = overtaking.EarlyMissState(run.spark, run.path("state"))
    store = job.data.keyed_store
    changes_df = job.log("key_changes")
    job.play(
        lambda: overtaking.start_early_miss_detection(
            job.source, changes_df, store, state, job.consumer
        ),
        writes=3,
        tables=["topic_records", "key_changes"],
    )
    job.expect(state.read(), misses.OVERTAKING_MISSES_SQL)


def rehearse_key_upserts(run, job):
    table = KeyTable(run.spark, run.path("lookup"))
    table.load(job.data.table("lookup_keys"))
    changes_df = job.log("key_changes")
    job.play(
        lambda: start_key_upserts(changes_df, table, job.consumer),
        tables=["key_changes"],
    )

    job.expect(
        table.read().filter("is_present").drop("is_present"), upkeep.MERGED_KEYS_SQL
    )
    expected_keys = bag(sql_result(upkeep.MERGED_KEYS_SQL, job.data_dir), "message")
    assert_same(bag(table.store().keys()), expected_keys)


def rehearse_cell_upserts(run, job):
    cells_df = job.data.table("lookup_cells")
    changes_df = job.data.table("cell_changes")
    table = cell_table.CellTable(run.spark, run.path("lookup"))
    table.load(cells_df)
    invalid_puts = run.upsert_table("broken", schemas.CELL_CHANGES_SCHEMA, drop_repeats)
    job_args = (job.log("cell_changes"), table, invalid_puts, job.consumer)
    job.play(
        lambda: cell_table.start_cell_upserts(*job_args),
        writes=2,
        tables=["cell_changes"],
    )

    row_key = as_hex("row_key", "row_key_hex")
    value = as_hex("cell_value", "value_hex")
    result_df = (
        table.store()
        .cells()
        .select(row_key, "col_family", "qualifier", "written_at", value)
    )
    job.expect(result_df, upkeep.MERGED_CELLS_SQL)
    assert_same(
        bag(invalid_puts.read()),
        bag(cell_table.get_invalid_puts(changes_df).distinct()),
    )


def rehearse_delivery_collapse(run, job):
    table = run.upsert_table(
        "first", schemas.DELIVERIES_SCHEMA, deliveries.first_acknowledgements
    )
    log_df = job.log("delivery_log")
    job.play(
        lambda: deliveries.start_delivery_deduplication(log_df, table, job.consumer),
        tables=["delivery_log"],
    )
    job.expect(table.read(), monitoring.FIRST_ACKNOWLEDGEMENTS_SQL)


def rehearse_retry_filter(run, job):
    state = retries.RetryFilter(run.spark, run.path("retries"), run.topics)
    reverse_tiebreak_order = [
        "appended_at",
        desc("partition_id"),
        desc("record_offset"),
    ]
    job.play(
        lambda: retries.start_retry_filter(job.source, state, job.consumer),
        reverse_tiebreak_order,
        writes=3,
    )
    state.flush()
    deduplicated_df = decode_messages(run.topics.read("output"))
    job.expect(
        deduplicated_df.select(*POSITION_COLUMNS, "created_at", "message"),
        relays.FIRST_SENDS_SQL,
    )


def rehearse_registration(run, job):
    registry = registration.open_registry(run.spark, run.path("lookup"))
    registration.seed_registry(registry, job.data.table("lookup_keys"))
    job_args = (job.source, run.topics, registry, job.consumer)
    job.play(
        lambda: registration.start_registration(*job_args, "v"), APPEND_ORDER, writes=2
    )

    published_df = run.topics.read("v", extra="registered boolean")
    verdict = decode_utf8("payload").alias("verdict")
    job.expect(
        published_df.select(*POSITION_COLUMNS, verdict, "registered"),
        lookups.REGISTRATIONS_SQL,
    )
    all_keys_df = (
        job.data.messages().select("message").union(job.data.table("lookup_keys"))
    )
    assert_same(bag(registry.read(), "message"), bag(all_keys_df.dropna().distinct()))


def rehearse_ordered_verdicts(run, job):
    store = job.data.keyed_store
    job.play(
        lambda: ordered.start_ordered_key_lookup(
            job.source, run.topics, store, job.consumer
        ),
        OFFSET_ORDER,
        writes=2,
    )

    published_df = run.topics.read(ALL_TOPICS, extra=ordered.SOURCE_POSITION_FIELDS)
    result_df = published_df.select(
        *ordered.SOURCE_POSITION_COLUMNS, "record_offset", decode_utf8("payload")
    )
    job.expect(
        result_df.toDF(*POSITION_COLUMNS, "out_offset", "out_value"),
        lookups.ORDERED_VERDICTS_SQL,
    )
    for topic in ("input", "a/b c%2F*", ""):
        partition_counts = bag(run.topics.read(f"{topic}_verdicts"), "partition_id")
        assert_same(partition_counts, bag(job.data.topics.read(topic), "partition_id"))


def rehearse_verdicts_partitioned_by_message(run, job):
    job_args = (job.source, run.topics, job.data.wide_store, job.consumer)
    job.play(
        lambda: ordered.start_partitioned_row_lookup(*job_args, "v", 8),
        OFFSET_ORDER,
        writes=2,
    )

    published_df = run.topics.read("v", extra=ordered.SOURCE_POSITION_FIELDS)
    result_df = published_df.select(
        *ordered.SOURCE_POSITION_COLUMNS, *decode_published_columns()
    )
    job.expect(
        result_df.toDF(*POSITION_COLUMNS, "out_key", "out_value"),
        lookups.ROW_VERDICTS_SQL,
    )
    partition_by_key = {}
    last_source_offsets = {}
    next_offsets = defaultdict(itertools.count)
    for row in collect_dicts(published_df.orderBy("record_offset")):
        partition = row["partition_id"]
        group_key = (partition, row["source_topic"], row["source_partition_id"])
        assert row["record_offset"] == next(next_offsets[partition])
        assert row["source_offset"] > last_source_offsets.get(group_key, -1)
        last_source_offsets[group_key] = row["source_offset"]
        if row["record_key"] is not None:
            assert (
                partition_by_key.setdefault(row["record_key"], partition) == partition
            )
    assert sorted(next_offsets) == list(range(8))


def rehearse_tracing(run, job):
    audit_trail = run.append_table("trail", tracing.AUDIT_TRAIL_SCHEMA)
    counts = run.append_table("counts", tracing.BATCH_COUNTS_SCHEMA)
    job_args = (job.source, run.topics, job.data.wide_store, job.consumer)
    job.play(
        lambda: tracing.start_traced_row_lookup(*job_args, "v", audit_trail, counts),
        writes=3,
    )

    job.expect(audit_trail.read(), lookups.LOOKUP_TRAIL_SQL)
    job.expect(
        run.topics.read("v").select(*POSITION_COLUMNS, *decode_published_columns()),
        lookups.ROW_VERDICTS_SQL,
    )
    assert counts.read().count() == 4
    assert bag(counts.read().groupBy().sum()) == bag(
        audit_trail.read().agg(*verdict_counts())
    )


def rehearse_traced_key_lookup(run, job):
    trace = Trace(run.spark, run.path("trace"))
    job_args = (job.source, run.topics, job.data.keyed_store, job.consumer)
    job.play(lambda: start_key_lookup(*job_args, "v", trace), writes=3)

    audit_df = trace.trail.read()
    published_df = run.topics.read("v").select(*decode_published_columns())
    job.expect(
        audit_df.select(*POSITION_COLUMNS, "message", "verdict"),
        steps.LABELLED_VERDICTS_SQL,
    )
    assert_same(bag(published_df), bag(audit_df, "key", "verdict"))
    totals_df = trace.counts.read().groupBy().sum("seen", "matches", "mismatches")
    assert bag(totals_df) == bag(audit_df.agg(*verdict_counts()))


def rehearse_quarantine(run, job):
    table = run.append_table("quarantine", quarantine.QUARANTINE_SCHEMA)
    job.play(
        lambda: quarantine.start_quarantine(
            job.source, run.topics, table, job.consumer, "clean"
        ),
        writes=2,
    )
    combined_df = run.topics.read("clean").union(table.read().drop("reason"))
    assert_same(bag(combined_df), bag(job.data.topics.read()))


def rehearse_hot_message_counts(run, job):
    sketches = run.snapshot_table("sketch", traffic.MESSAGE_SKETCH_SCHEMA)
    job.play(
        lambda: traffic.start_hot_message_tracking(job.source, sketches, job.consumer)
    )

    counts = bag(job.data.messages().select("message").dropna())
    total = counts.total()
    expected = Counter(
        (*message, n, total) for message, n in counts.items() if n >= 0.01 * total
    )
    assert_same(bag(traffic.get_hot_messages(sketches, share=0.01)), expected)


def rehearse_archive(run, job):
    path = run.path("archive")
    for batch_df in split_into_batches(job.data.topics.read(), ANY_ORDER, 2):
        job.source.publish(batch_df, "topic_records", generate_batch_id())
        archive.start_archive(job.source, path, job.consumer).awaitTermination()
        start_relay(
            RecordTable(run.spark, path),
            run.topics,
            run.consumer("relay"),
            stable_keys=True,
        ).awaitTermination()

    assert "append_date=2025-09-03" in filesystem.children(
        run.spark, f"{path}/topic=input"
    )
    for topic in (ALL_TOPICS, "", "007"):
        assert_same(
            bag(RecordTable(run.spark, path).read(topic)),
            bag(job.data.topics.read(topic)),
        )
    pruned_plan = physical_plan(RecordTable(run.spark, path).read("input"))
    assert re.search(r"PartitionFilters: \[\(+topic#\d+ = input", pruned_plan)
    relayed_df = run.topics.read("output").select(
        *POSITION_COLUMNS, *decode_published_columns()
    )
    job.expect(relayed_df, relays.STABLY_KEYED_MESSAGES_SQL)


REPLAY_SCENARIOS = [
    rehearse_verdict_log,
    rehearse_compaction,
    rehearse_hourly_counts,
    rehearse_bursts,
    rehearse_overtaking_misses,
    rehearse_key_upserts,
    rehearse_cell_upserts,
    rehearse_delivery_collapse,
    rehearse_retry_filter,
    rehearse_registration,
    rehearse_ordered_verdicts,
    rehearse_verdicts_partitioned_by_message,
    rehearse_tracing,
    rehearse_traced_key_lookup,
    rehearse_quarantine,
    rehearse_hot_message_counts,
    rehearse_archive,
]
SIZE_DEPENDENT = [
    rehearse_overtaking_misses,
    rehearse_retry_filter,
    rehearse_verdicts_partitioned_by_message,
]


def run_selected_scenarios(request, spark, disk, data_dir):
    def run_scenario(scenario):
        run = Run(spark, "rehearsal")
        scenario(run, ReplayHarness(run, disk, data_dir))

    return run_concurrently(run_scenario, selected_cases(request, "rehearse"))


@pytest.fixture(scope="module")
def outcomes(request, spark, disk, awkward_dir):
    return run_selected_scenarios(request, spark, disk, awkward_dir)


@pytest.fixture(scope="module")
def large_outcomes(request, spark, disk, awkward_dir):
    with large_table_plans(spark):
        return run_selected_scenarios(request, spark, disk, awkward_dir)


@parametrize_functions("rehearse", REPLAY_SCENARIOS)
def test_result_is_unaffected_by_batching_and_crashes(outcomes, rehearse):
    outcomes[(rehearse,)].result()


@parametrize_functions("rehearse", SIZE_DEPENDENT)
def test_large_table_result_is_unaffected_by_batching_and_crashes(
    large_outcomes, rehearse
):
    large_outcomes[(rehearse,)].result()


def test_routing_is_unchanged_when_lookup_table_changes_before_replay(spark, run, disk):
    def start_job(*keys):
        keyed_store = KeyedStore(lambda: make_keys_df(spark, *keys))
        wide_store = WideColumnStore(lambda: make_cells_df(spark))
        return start_routing(
            run.topics,
            run.topics,
            keyed_store,
            wide_store,
            run.consumer("route", "input"),
        )

    Producer(run).send("a", "b")
    disk.crash(run, lambda: start_job("a"))
    start_job("b").awaitTermination()

    assert read_values(run.topics, "matched") == ["a"]
    assert read_values(run.topics, "unmatched") == ["b"]


def test_retry_filter_breaks_ties_by_lowest_position_across_batches(spark, run):
    state = retries.RetryFilter(spark, run.path("retries"), run.topics)
    for partition, offset in ((1, 5), (0, 9)):
        record = ("input", partition, offset, None, b"sent twice", NOON, NOON)
        state.relay(
            make_df(spark, schemas.RECORDS_SCHEMA, [record]), generate_batch_id()
        )
    assert read_values(run.topics) == []

    for _ in range(2):
        state.flush()
    assert bag(run.topics.read("output"), "partition_id", "record_offset") == {
        (0, 9): 1
    }


def test_missing_registry_fails_batch(spark, run):
    Producer(run).send("a")
    job_args = (
        run.topics,
        run.topics,
        registration.open_registry(spark, run.path("missing")),
    )
    with pytest.raises(StreamingQueryException, match="has no version"):
        registration.start_registration(
            *job_args, run.consumer("job"), "output"
        ).awaitTermination()
    assert read_values(run.topics) == []


def test_redelivery_is_idempotent_and_publishes_nothing_during_outage(spark, run):
    Producer(run).send("done", "failed", "lost")
    kinds = ["relay", "key_lookup", "row_lookup", "misspelt"]
    jobs = [(kind, kind, "input", kind, NOON, True) for kind in kinds]
    log = [
        (kind, "input", 0, offset, NOON, acked_at)
        for kind in kinds
        for offset, acked_at in enumerate([NOON, None])
    ]
    configs_df = make_df(spark, schemas.JOB_CONFIGS_SCHEMA, jobs)
    log = make_df(spark, schemas.DELIVERIES_SCHEMA, log)
    redeliveries = run.append_table("repairs", schemas.DELIVERIES_SCHEMA)
    keyed_store = KeyedStore(lambda: spark.read.parquet(run.path("keys")))
    wide_store = WideColumnStore(lambda: make_cells_df(spark, "lost"))
    job_args = (
        configs_df,
        run.topics.read("input"),
        log,
        run.topics,
        keyed_store,
        wide_store,
        redeliveries,
    )
    with pytest.raises(AnalysisException):
        redeliver(*job_args)
    assert filesystem.children(spark, run.topics.root) == ["input"]

    make_keys_df(spark, "failed").write.parquet(run.path("keys"))
    for _ in range(2):
        redeliver(*job_args)
    relayed, key_verdicts, row_verdicts, invalid = (
        read_key_values(run.topics, kind) for kind in kinds
    )
    keys, values = zip(*relayed, *key_verdicts, strict=True)
    assert values == ("failed", "lost", "MATCH", "MISMATCH")
    assert len({key for key in keys if re.fullmatch(UUID_V4, key)}) == 4
    assert (row_verdicts, invalid) == ([("failed", "MISMATCH"), ("lost", "MATCH")], [])
