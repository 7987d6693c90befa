"""CLI tests using folder-backed topics and Parquet stores."""

import pytest

from tests.compare import assert_matches_sql
from tests.support import (
    NOON,
    Producer,
    make_cells_df,
    make_df,
    make_keys_df,
    read_key_values,
    read_values,
)
from topicsieve import Trace
from topicsieve.cli import main
from topicsieve.plans.monitoring import MISSING_OFFSETS_SQL
from topicsieve.sources import filesystem, schemas


@pytest.fixture
def places(spark, run):
    """Create the lookup stores and return CLI arguments for the topic, checkpoint and store paths."""
    make_keys_df(spark, "a").write.parquet(run.path("keys/lookup"))
    make_cells_df(spark, "b").write.parquet(run.path("rows/lookup"))
    root = run.topics.root
    return {
        "topics": [
            "--source",
            root,
            "--sink",
            root,
            "--positions",
            run.positions,
            "--once",
        ],
        "relay": [],
        "key-lookup": ["--key-store", run.path("keys")],
        "row-lookup": ["--row-store", run.path("rows")],
    }


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("relay", ["a", "b"]),
        ("key-lookup", ["MATCH", "MISMATCH"]),
        ("row-lookup", ["MISMATCH", "MATCH"]),
    ],
)
def test_job_skips_backlog_and_resumes_from_checkpoint(run, places, command, expected):
    producer = Producer(run)
    for messages in (["backlog"], ["a", "b"]):
        producer.send(*messages)
        main([command, "--consumer-id", "job", *places["topics"], *places[command]])

    assert read_values(run.topics) == expected


@pytest.mark.parametrize("command", ["relay", "key-lookup", "row-lookup"])
def test_every_job_supports_tracing(spark, run, places, command):
    Producer(run).send("a", "b", "b", None)
    options = [
        "--consumer-id",
        "job",
        "--from-beginning",
        "--trace",
        run.path("traces"),
    ]
    main([command, *options, *places["topics"], *places[command]])

    trace = Trace(spark, run.path("traces/job"))
    audit_rows = trace.trail.read().orderBy("record_offset").collect()
    assert [row.message for row in audit_rows] == ["a", "b", "b", None]
    assert [
        (row.key, row.verdict or row.message) for row in audit_rows
    ] == read_key_values(run.topics)
    assert trace.counts.read().select("seen", "keys").collect() == [(4, 2)]


def test_job_requires_persistent_checkpoint_directory(spark, run, monkeypatch):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, key, default=None: default
    )
    root = run.topics.root
    with pytest.raises(SystemExit, match="--positions"):
        main(
            [
                "relay",
                "--consumer-id",
                "job",
                "--source",
                root,
                "--sink",
                root,
                "--once",
            ]
        )


def test_plan_accepts_only_supported_date_options(spark, run, awkward_dir):
    late_start_args = ["--first-start", "2030-01-01"]
    main(
        [
            "plan",
            "relay_new_messages",
            awkward_dir,
            *late_start_args,
            "--output",
            run.path("relayed"),
        ]
    )
    assert spark.read.parquet(run.path("relayed")).isEmpty()
    with pytest.raises(SystemExit, match="does not depend on first_start"):
        main(["plan", "offset_gaps", awkward_dir, *late_start_args])


def test_max_files_per_trigger_splits_backlog_into_batches(spark, run, places):
    producer = Producer(run)
    for message in "abc":
        producer.send(message)
    rate_limit_args = ["--from-beginning", "--option", "maxFilesPerTrigger", "1"]
    main(["relay", "--consumer-id", "job", *places["topics"], *rate_limit_args])

    assert read_values(run.topics) == ["a", "b", "c"]
    assert len(filesystem.children(spark, f"{run.topics.root}/output")) == 3


def test_configured_jobs(spark, run, places):
    jobs = [("job", "row_lookup", "input", "verdicts", NOON, None)]
    make_df(spark, schemas.JOB_CONFIGS_SCHEMA, jobs).write.parquet(run.path("jobs"))
    Producer(run).send("a", "b")
    store_args = [*places["key-lookup"], *places["row-lookup"]]
    main(["configured", "--configs", run.path("jobs"), *places["topics"], *store_args])

    assert read_values(run.topics, "verdicts") == ["MISMATCH", "MATCH"]


def test_plan_writes_result_to_output_path(spark, run, awkward_dir):
    main(["plan", "offset_gaps", awkward_dir, "--output", run.path("gaps")])
    assert_matches_sql(
        spark.read.parquet(run.path("gaps")), MISSING_OFFSETS_SQL, awkward_dir
    )


def test_lookup_requires_store_option(capsys):
    with pytest.raises(SystemExit):
        main(["key-lookup", "--consumer-id", "job", "--source", "in", "--sink", "out"])
    assert "--key-store" in capsys.readouterr().err
