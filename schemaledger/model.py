"""Type codes, key columns, sort orders and time constants shared across the library."""

from datetime import datetime, timedelta

# Maps the audit trace code of each version-controlled object type to its catalog type.
OBJECT_TYPES = {
    8272: "P",  # procedure
    8277: "U",  # table
    8278: "V",  # view
    17993: "IF",  # inline table function
    18004: "TF",  # table function
    20038: "FN",  # scalar function
    22868: "TT",  # table type
}
TRACKED_TYPES = list(OBJECT_TYPES.values())
TABLE = "U"

# Audit trace event classes for DDL operations, and their event subclasses.
OPERATIONS = {46: "CREATE", 47: "DROP", 164: "ALTER"}
BEGIN, COMMIT, ROLLBACK = 0, 1, 2

DEFAULT_SCHEMA = "dbo"

# Version control identifies an object by name, which is stable across rebuilds. The catalog uses
# its id, which is stable across renames. Both are scoped to a single database.
OBJECT_KEY = ["db_id", "name_key", "object_type"]
OBJECT_ID = ["db_id", "object_id"]
COLUMN_ID = [*OBJECT_ID, "column_no"]
INDEX_ID = [*OBJECT_ID, "index_no"]
TRANSACTION_KEY = ["db_id", "transaction_id"]
# Identifies copies of the same object across databases.
FLEET_OBJECT_KEY = ["name_key", "object_type"]

# Timestamps can tie, so each sort order ends with a unique tiebreaker.
EVENT_ORDER = ["change_time", "event_seq"]
REPORT_ORDER = ["run_time", "run_seq"]
LOG_ORDER = ["update_time", "log_id"]

# Change time for objects with no observed changes, and the initial checkpoint for a new source.
SENTINEL_TIMESTAMP = datetime(1900, 1, 1)
# Fully reload a source with no successful poll for this long, as its trace may have rolled over.
STALE_AFTER_SECONDS = 3600
# A poll that captures no changes sets the checkpoint to the current time minus this interval.
IDLE_LOOKBACK = timedelta(minutes=1)
