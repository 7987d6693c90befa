"""Schema definitions for topics, stores and logs."""

PARTITION_COLUMNS = ["topic", "partition_id"]
POSITION_COLUMNS = [*PARTITION_COLUMNS, "record_offset"]

POSITION_FIELDS = "topic string, partition_id bigint, record_offset bigint"

RECORDS_SCHEMA = (
    f"{POSITION_FIELDS}, record_key binary, payload binary, "
    "created_at timestamp, appended_at timestamp"
)
RECORD_COLUMNS = [
    *POSITION_COLUMNS,
    "record_key",
    "payload",
    "created_at",
    "appended_at",
]

# Archives are partitioned by `topic` and `append_date`, and Spark puts partition columns last. Some
# partition values, such as the empty string, read back as null, so the files also store `topic_name`.
ARCHIVED_RECORDS_SCHEMA = (
    "partition_id bigint, record_offset bigint, record_key binary, payload binary, "
    "created_at timestamp, appended_at timestamp, topic_name string, topic string, append_date date"
)

KEYS_SCHEMA = "message string"
KEY_CHANGES_SCHEMA = (
    "message string, is_delete boolean, changed_at timestamp, logged_at timestamp"
)

CELL_KEY_COLUMNS = ["row_key", "col_family", "qualifier"]
CELLS_SCHEMA = "row_key binary, col_family string, qualifier string, written_at timestamp, cell_value binary"
CELL_CHANGES_SCHEMA = f"{CELLS_SCHEMA}, is_delete boolean, logged_at timestamp"
WIDE_ROWS_SCHEMA = (
    "row_key binary, dkkey binary, origin binary, quota binary, note binary"
)

SCRIPT_LINES_SCHEMA = "script_id bigint, line_no bigint, line_text string"
DOCUMENTS_SCHEMA = "doc_id bigint, text string"

JOB_CONFIGS_SCHEMA = (
    "consumer_id string, job_kind string, topic_in string, topic_out string, "
    "started_at timestamp, traced boolean"
)
OFFSET_COMMITS_SCHEMA = (
    "consumer_id string, topic string, partition_id bigint, next_offset bigint, "
    "committed_at timestamp"
)
DELIVERIES_SCHEMA = (
    f"consumer_id string, {POSITION_FIELDS}, received_at timestamp, acked_at timestamp"
)
