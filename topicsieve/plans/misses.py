"""Plans that analyze lookup misses: messages with no match in the keyed table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicsieve.misses import bursts, causes, likeness
from topicsieve.misses.clusters import cluster_by_format
from topicsieve.misses.overtaking import EarlyMissState, start_early_miss_detection
from topicsieve.plans import sql_terms as sql
from topicsieve.plans.dataset import Dataset, Run

# The key classifier is trained on messages first seen before this cutoff and scores the rest.
SCORING_START = datetime(2025, 9, 11, tzinfo=UTC)

TOP_MISSES_SQL = f"""
WITH {sql.MISSES}
SELECT topic,
    CAST(row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, message) AS INT)
        AS miss_rank,
    message, count(*) AS miss_count,
    min(appended_at) AS first_seen_at, max(appended_at) AS last_seen_at
FROM misses GROUP BY topic, message QUALIFY miss_rank <= 100"""


def top_missing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent unmatched messages per topic."""
    dataset = Dataset(spark, data_dir)
    return causes.top_misses(dataset.messages(), dataset.table("lookup_keys"), size=100)


def explain_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether whitespace, case or Unicode normalization explains each unmatched message."""
    dataset = Dataset(spark, data_dir)
    return causes.find_near_misses(
        _load_missed_messages(dataset), dataset.table("lookup_keys")
    )


def suggest_keys_for_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each unmatched message with the keys at an edit distance of 1."""
    dataset = Dataset(spark, data_dir)
    return causes.suggest_keys(
        _load_missed_messages(dataset), dataset.table("lookup_keys")
    )


def cluster_unmatched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unmatched messages by format similarity."""
    return cluster_by_format(_load_missed_messages(Dataset(spark, data_dir)))


def score_key_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a key classifier on messages first seen before `SCORING_START` and score the rest."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "likeness")
    labeled_df = likeness.label_messages(
        dataset.messages(), dataset.table("lookup_keys")
    )
    labeled_df = run.save("labelled", labeled_df)
    is_training = col("first_seen_at") < SCORING_START
    likeness.train_key_classifier(labeled_df.filter(is_training), run.path("model"))
    scoring_df = labeled_df.filter(~is_training).select("message", "is_key")
    return likeness.predict_key_scores(scoring_df, run.path("model"))


OVERTAKING_MISSES_SQL = f"""
WITH {sql.MISSES},
inserts AS (
    SELECT message, min(changed_at) AS inserted_at FROM key_changes
    WHERE NOT is_delete GROUP BY message)
SELECT topic, partition_id, record_offset, message, inserted_at,
    epoch_us(inserted_at) - epoch_us(appended_at) AS wait_micros
FROM misses JOIN inserts USING (message) WHERE wait_micros BETWEEN 1 AND 3600000000"""


def misses_resolved_by_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream topics and key changes to find misses whose key was inserted up to an hour later."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "overtaking")
    state = EarlyMissState(spark, run.path("misses"))
    start_early_miss_detection(
        dataset.topics,
        dataset.stream("key_changes"),
        dataset.keyed_store,
        state,
        run.consumer("overtaking"),
    ).awaitTermination()
    return state.read()


MISS_BURSTS_SQL = f"""
WITH {sql.MISSES},
instants AS (
    SELECT topic, message, appended_at, count(*) AS records,
        epoch_us(appended_at) - lag(epoch_us(appended_at))
            OVER (PARTITION BY topic, message ORDER BY appended_at) AS pause
    FROM misses GROUP BY topic, message, appended_at),
numbered AS (
    SELECT *, count(*) FILTER (pause > 300000000)
        OVER (PARTITION BY topic, message ORDER BY appended_at) AS burst_no
    FROM instants)
SELECT topic, message, min(appended_at) AS first_at, max(appended_at) AS last_at,
    CAST(sum(records) AS BIGINT) AS miss_count
FROM numbered GROUP BY topic, message, burst_no HAVING miss_count >= 3"""


def miss_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all topics and return bursts of three or more misses for the same message."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "bursts")
    bursts_table = run.upsert_table("bursts", bursts.BURSTS_SCHEMA, bursts.merge_bursts)
    bursts.start_burst_detection(
        dataset.topics, dataset.keyed_store, bursts_table, run.consumer("bursts")
    ).awaitTermination()
    return bursts.filter_reportable_bursts(bursts_table.read())


def _load_missed_messages(dataset: Dataset) -> DataFrame:
    return causes.count_missed_messages(
        dataset.messages(), dataset.table("lookup_keys")
    )
