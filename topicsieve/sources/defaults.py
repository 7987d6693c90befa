"""Default topic, table and column names used by jobs."""

# Input and output topics.
TOPIC_IN = "input"
TOPIC_OUT = "output"

# The lookup table name for both stores, and the keyed store's key column.
LOOKUP_TABLE = "lookup"
KEY_COLUMN = "message"

# Column family and qualifier of the cell that stores a wide-column row's ID.
ID_FAMILY = "lookup"
ID_QUALIFIER = "dkkey"
