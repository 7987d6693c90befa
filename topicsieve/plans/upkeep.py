"""Plans that load, update and inspect the lookup stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from topicsieve.functions.text import decode_utf8
from topicsieve.plans import sql_terms as sql
from topicsieve.plans.dataset import Dataset, Run, as_hex
from topicsieve.sources import schemas
from topicsieve.sources.defaults import LOOKUP_TABLE
from topicsieve.sources.stores import ROW_COLUMNS, scan_wide_column_table
from topicsieve.sources.tables import drop_repeats
from topicsieve.upkeep import corrections, history, inspection, key_summary, loading
from topicsieve.upkeep.cell_table import merge_cells_into
from topicsieve.upkeep.key_table import apply_key_changes

SCRIPT_KEYS_SQL = r"""
WITH parts AS (
    SELECT unnest(regexp_extract(trim(line_text, ' ' || chr(9) || chr(13)),
        '(?s)^([\t -&(-~]*)''((?:[^'']|'''')*)''[ \t]*\)[ \t]*;$', ['opening', 'quoted']))
    FROM script_lines)
SELECT replace(quoted, '''''', '''') AS message, count(*) AS insert_lines FROM parts
WHERE regexp_full_match(lower(replace(opening, chr(9), ' ')),
    'insert +into +lookup *\( *message *\) *values *\( *')
GROUP BY message"""


def load_keys_from_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new keyed table from the INSERT scripts and return its contents."""
    run = Run(spark, "load-keys")
    keys_table = run.upsert_table(
        LOOKUP_TABLE, loading.LOADED_KEYS_SCHEMA, loading.merge_loaded_keys
    )
    rejected_table = run.upsert_table(
        "rejected", schemas.SCRIPT_LINES_SCHEMA, drop_repeats
    )
    loading.load_scripts(
        Dataset(spark, data_dir).table("script_lines"), keys_table, rejected_table
    )
    return keys_table.read()


NUMBERED_CELLS_SQL = """
SELECT hex(encode(message)) AS row_key_hex, 'lookup' AS col_family, 'dkkey' AS qualifier,
    CAST(row_number() OVER (ORDER BY encode(message)) - 1 AS VARCHAR) AS cell_text
FROM lookup_keys"""


def load_numbered_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new wide-column table with one numbered row per key and return its cells."""
    cells = loading.build_id_cells(Dataset(spark, data_dir).table("lookup_keys"))
    saved_cells = Run(spark, "load-cells").save(LOOKUP_TABLE, cells)
    cell_text = decode_utf8("cell_value").alias("cell_text")
    return saved_cells.select(
        as_hex("row_key", "row_key_hex"), "col_family", "qualifier", cell_text
    )


UNPIVOTED_CELLS_SQL = """
SELECT hex(row_key) AS row_key_hex, if(qualifier = 'dkkey', 'lookup', 'meta') AS col_family,
    qualifier, hex(cell_value) AS value_hex
FROM lookup_rows UNPIVOT (cell_value FOR qualifier IN (dkkey, origin, quota, note))"""


def unpivot_rows_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the column-per-qualifier table and save it with one row per cell."""
    cells = scan_wide_column_table(
        Dataset(spark, data_dir).table("lookup_rows"), ROW_COLUMNS
    )
    saved_cells = Run(spark, "unpivot").save(LOOKUP_TABLE, cells)
    value_hex = as_hex("cell_value", "value_hex")
    return saved_cells.select(
        as_hex("row_key", "row_key_hex"), "col_family", "qualifier", value_hex
    )


EXPORTED_ROWS_SQL = """
WITH named AS (SELECT *, [col_family, qualifier] AS name, hex(cell_value) AS v FROM lookup_cells)
SELECT hex(row_key) AS row_key_hex,
    arg_max(v, written_at) FILTER (name = ['lookup', 'dkkey']) AS dkkey_hex,
    arg_max(v, written_at) FILTER (name = ['meta', 'origin']) AS origin_hex,
    arg_max(v, written_at) FILTER (name = ['meta', 'quota']) AS quota_hex,
    arg_max(v, written_at) FILTER (name = ['meta', 'note']) AS note_hex,
    count(DISTINCT name) AS cell_count, count(*) AS version_count,
    max(written_at) AS last_written_at
FROM named GROUP BY row_key"""


def pivot_cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the wide-column table as one row per key with the latest value of each known column."""
    rows = inspection.export_rows(Dataset(spark, data_dir).table("lookup_cells"))
    saved_rows = Run(spark, "pivot").save("rows", rows)
    hex_columns = (as_hex(name, f"{name}_hex") for name in ["row_key", *ROW_COLUMNS])
    return saved_rows.select(
        *hex_columns, "cell_count", "version_count", "last_written_at"
    )


MERGED_KEYS_SQL = f"""
WITH {sql.LAST_KEY_CHANGES}
SELECT message, changed_at AS last_changed_at
FROM lookup_keys FULL JOIN last_changes USING (message) WHERE is_delete IS NOT TRUE"""


def merge_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed table with all logged inserts and deletes applied."""
    dataset = Dataset(spark, data_dir)
    merged_keys = apply_key_changes(
        dataset.table("lookup_keys"), dataset.table("key_changes")
    )
    return Run(spark, "merge-keys").save(LOOKUP_TABLE, merged_keys)


MERGED_CELLS_SQL = f"""
WITH {sql.CELL_VERSIONS}
SELECT hex(row_key) AS row_key_hex, col_family, qualifier, written_at, hex(cell_value) AS value_hex
FROM versions v WHERE NOT EXISTS (SELECT 1 FROM cell_changes d WHERE {sql.delete_covers_version("d", "v")})
QUALIFY row_number() OVER (PARTITION BY row_key, col_family, qualifier
    ORDER BY written_at DESC, cell_value DESC) = 1"""


def merge_cell_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide-column table with all logged puts and deletes applied."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "merge-cells")
    table = run.snapshot_table(LOOKUP_TABLE, schemas.CELLS_SCHEMA)
    quarantine_table = run.upsert_table(
        "broken_puts", schemas.CELL_CHANGES_SCHEMA, drop_repeats
    )
    merge_cells_into(
        table,
        quarantine_table,
        dataset.table("lookup_cells"),
        dataset.table("cell_changes"),
    )
    return table.read().select(
        as_hex("row_key", "row_key_hex"),
        "col_family",
        "qualifier",
        "written_at",
        as_hex("cell_value", "value_hex"),
    )


PRESENCE_INTERVALS_SQL = """
WITH states AS (
    SELECT message, NULL::TIMESTAMPTZ AS since, true AS present FROM lookup_keys
    UNION ALL
    SELECT message, changed_at, NOT bool_or(is_delete) FROM key_changes GROUP BY ALL),
flips AS (
    SELECT * FROM states QUALIFY present <>
        lag(present, 1, false) OVER (PARTITION BY message ORDER BY since NULLS FIRST))
SELECT message, CAST(count(*) FILTER (present) OVER in_order AS INT) AS interval_no,
    since AS valid_from, lead(since) OVER in_order AS valid_to
FROM flips WINDOW in_order AS (PARTITION BY message ORDER BY since NULLS FIRST) QUALIFY present"""


def key_presence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity intervals of each key in the keyed table."""
    dataset = Dataset(spark, data_dir)
    intervals = history.build_presence_intervals(
        dataset.table("lookup_keys"), dataset.table("key_changes")
    )
    return Run(spark, "history").save("history", intervals)


KEY_VERDICTS_AS_OF_SQL = f"""
WITH {sql.MESSAGES},
states AS (
    SELECT message, changed_at, {sql.verdict("NOT bool_or(is_delete)")} AS decided
    FROM key_changes GROUP BY message, changed_at)
SELECT topic, partition_id, record_offset, coalesce(decided, key_verdict) AS verdict,
    changed_at AS decided_at
FROM messages m ASOF LEFT JOIN states s ON m.message = s.message AND appended_at >= changed_at"""


def key_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's verdict against the keyed table as of the record's append time."""
    dataset = Dataset(spark, data_dir)
    keys = dataset.table("lookup_keys")
    changes = dataset.table("key_changes")
    return history.get_key_verdicts_as_of(dataset.messages(), keys, changes)


ROW_VERDICTS_AS_OF_SQL = f"""
WITH {sql.MESSAGES}, {sql.CELL_VERSIONS},
lives AS (
    SELECT row_key, min(written_at) AS shown_at, hidden_at
    FROM (SELECT *, (SELECT min(d.written_at) FROM cell_changes d WHERE {sql.delete_covers_version("d", "v")})
        AS hidden_at FROM versions v)
    GROUP BY row_key, hidden_at)
SELECT topic, partition_id, record_offset,
    CASE WHEN EXISTS (
        SELECT 1 FROM lives WHERE row_key = encode(message) AND shown_at <= appended_at
            AND coalesce(hidden_at > appended_at, true)) THEN 'MATCH' ELSE 'MISMATCH' END AS verdict
FROM messages"""


def row_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's verdict against the wide-column table as of the record's append time."""
    dataset = Dataset(spark, data_dir)
    cells = dataset.table("lookup_cells")
    changes = dataset.table("cell_changes")
    return history.get_row_verdicts_as_of(dataset.messages(), cells, changes)


VERDICT_CORRECTIONS_SQL = f"""
WITH {sql.MESSAGES}, {sql.LAST_KEY_CHANGES}
SELECT topic, partition_id, record_offset, message, key_verdict AS old_verdict,
    {sql.verdict("NOT is_delete")} AS new_verdict, changed_at
FROM messages JOIN last_changes USING (message) WHERE old_verdict <> new_verdict"""


def correct_stale_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store verdicts from the initial keyed table, then correct those invalidated by key changes."""
    dataset = Dataset(spark, data_dir)
    verdicts_table = Run(spark, "correct").upsert_table(
        "verdicts",
        corrections.STORED_VERDICTS_SCHEMA,
        corrections.merge_stored_verdicts,
    )
    verdicts_table.upsert(
        dataset.keyed_store.judge(dataset.messages()), distinct_keys=True
    )
    return corrections.correct_verdicts(verdicts_table, dataset.table("key_changes"))


STORE_DIFFERENCES_SQL = """
WITH key_bytes AS (SELECT encode(message) AS row_key FROM lookup_keys),
one_sided AS (
    SELECT row_key, 'keys' AS only_in FROM (FROM key_bytes EXCEPT SELECT row_key FROM lookup_cells)
    UNION ALL
    SELECT row_key, 'cells' FROM (SELECT row_key FROM lookup_cells EXCEPT FROM key_bytes))
SELECT hex(row_key) AS key_hex, only_in, try(decode(row_key)) AS message FROM one_sided"""


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys present in only one store and write a table of missing keys for each store."""
    dataset = Dataset(spark, data_dir)
    run = Run(spark, "reconcile")
    differences = inspection.reconcile(
        dataset.table("lookup_keys"),
        dataset.table("lookup_cells"),
        keys_lack=run.snapshot_table("missing_from_keys", schemas.KEYS_SCHEMA),
        cells_lack=run.snapshot_table("missing_from_cells", schemas.KEYS_SCHEMA),
    )
    return differences.select(as_hex("row_key", "key_hex"), "only_in", "message")


VERDICT_AGREEMENT_SQL = f"""
WITH {sql.MESSAGES}
SELECT topic, {sql.utc_date("appended_at")} AS append_date, key_verdict, row_verdict,
    count(*) AS record_count, count(DISTINCT message) AS message_count
FROM messages GROUP BY ALL"""


def compare_store_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count verdict agreements and disagreements between the two stores by topic and date."""
    dataset = Dataset(spark, data_dir)
    keys = dataset.table("lookup_keys")
    cells = dataset.table("lookup_cells")
    return inspection.summarize_verdict_agreement(dataset.messages(), keys, cells)


KEY_USAGE_SQL = f"""
WITH {sql.MESSAGES}
SELECT message, count(topic) AS hit_count, count(DISTINCT topic) AS topic_count,
    min(appended_at) AS first_hit_at, max(appended_at) AS last_hit_at
FROM lookup_keys LEFT JOIN messages USING (message) GROUP BY message"""


def key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup hits per key, including keys with no hits."""
    dataset = Dataset(spark, data_dir)
    return inspection.aggregate_usage_by_key(
        dataset.table("lookup_keys"), dataset.messages()
    )


def approx_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the keyed table and check distinct messages using only that filter."""
    dataset = Dataset(spark, data_dir)
    bloom_filter = key_summary.summarize_keys(dataset.table("lookup_keys"))
    by_message = dataset.messages().filter(isnotnull("message")).groupBy("message")
    return key_summary.prefilter_messages(
        by_message.agg(count("*").alias("record_count")),
        Run(spark, "screen").save("summary", bloom_filter),
    )


def group_similar_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group keys into connected components, linking keys that differ by a single edit."""
    return inspection.similar_key_groups(Dataset(spark, data_dir).table("lookup_keys"))
