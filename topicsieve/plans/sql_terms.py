"""DuckDB SQL fragments shared by the plans' SQL definitions."""

from datetime import datetime

# Matches one hex-encoded UTF-8 sequence, falling back to its longest valid prefix, then one byte.
_UTF8_UNIT = (
    "(?:C[2-9A-F]|D.)(?:[89AB].)?"
    "|(?:E0[AB].|ED[89].|E[1-9A-CEF][89AB].)(?:[89AB].)?"
    "|(?:F0[9AB].|F48.|F[1-3][89AB].)(?:[89AB].){0,2}"
    "|.."
)

POSITION_DIGEST = "md5(topic || ':' || partition_id || ':' || record_offset)"


def timestamp_literal(timestamp: datetime) -> str:
    """Format a datetime as a TIMESTAMPTZ literal."""
    return f"TIMESTAMPTZ '{timestamp.isoformat()}'"


def utc_date(column: str) -> str:
    """Return SQL that extracts the UTC date from a timestamp column."""
    return f"CAST(make_timestamp(epoch_us({column})) AS DATE)"


def hour_start(column: str) -> str:
    """Return SQL that truncates a timestamp column to the hour in UTC."""
    return f"to_timestamp(floor(epoch_us({column}) / 3600000000) * 3600)"


def decoded(column: str) -> str:
    """Return SQL that decodes bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return f"""coalesce(try(decode({column})), array_to_string(list_transform(
        regexp_extract_all(hex({column}), '{_UTF8_UNIT}'),
        lambda unit: coalesce(try(decode(unhex(unit))), chr(65533))), ''))"""


def verdict(condition: str) -> str:
    """Return SQL that evaluates to MATCH if `condition` is true and MISMATCH otherwise."""
    return f"CASE WHEN {condition} THEN 'MATCH' ELSE 'MISMATCH' END"


def above_end_offset(cutoff: str, record_alias: str = "m") -> str:
    """Return a predicate for offsets above all those appended to their partition before `cutoff`."""
    return f"""coalesce({record_alias}.record_offset > (
        SELECT max(old.record_offset) FROM topic_records old
        WHERE old.topic = {record_alias}.topic AND old.partition_id = {record_alias}.partition_id
          AND old.appended_at < {cutoff}), true)"""


def delete_covers_version(delete_alias: str, version_alias: str) -> str:
    """Return a predicate for a `cell_changes` tombstone that masks a cell version."""
    return f"""{delete_alias}.is_delete AND {delete_alias}.row_key = {version_alias}.row_key
        AND {delete_alias}.written_at >= {version_alias}.written_at
        AND coalesce({delete_alias}.col_family, {version_alias}.col_family) = {version_alias}.col_family
        AND coalesce({delete_alias}.qualifier, {version_alias}.qualifier) = {version_alias}.qualifier"""


# Every record with its decoded `message` and its verdicts against both stores' initial snapshots.
MESSAGES = f"""messages AS (
    SELECT *,
        {verdict("message IN (SELECT message FROM lookup_keys)")} AS key_verdict,
        {verdict("encode(message) IN (SELECT row_key FROM lookup_cells)")} AS row_verdict
    FROM (SELECT *, {decoded("payload")} AS message FROM topic_records))"""

MISSES = f"""{MESSAGES},
misses AS (SELECT * FROM messages WHERE message IS NOT NULL AND key_verdict = 'MISMATCH')"""

# The latest change for each key. Deletes take precedence on timestamp ties.
LAST_KEY_CHANGES = """last_changes AS (
    SELECT message, is_delete, changed_at FROM key_changes
    QUALIFY row_number() OVER (PARTITION BY message
        ORDER BY changed_at DESC, is_delete DESC) = 1)"""

# Cell versions from the initial snapshot and from valid puts.
CELL_VERSIONS = """versions AS (
    SELECT row_key, col_family, qualifier, written_at, cell_value FROM lookup_cells
    UNION ALL
    SELECT row_key, col_family, qualifier, written_at, coalesce(cell_value, ''::BLOB)
    FROM cell_changes WHERE NOT is_delete AND col_family IS NOT NULL AND qualifier IS NOT NULL)"""

# The messages each traced job is expected to receive.
EXPECTED_MESSAGES = f"""{MESSAGES},
due AS (
    SELECT j.consumer_id, m.*
    FROM job_configs j JOIN messages m ON m.topic = coalesce(j.topic_in, 'input')
    WHERE j.traced AND {above_end_offset("j.started_at")})"""
