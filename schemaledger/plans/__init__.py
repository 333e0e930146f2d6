"""The named queries and jobs: functions of a session and the folder that holds a fleet's tables.

Each subpackage keeps, beside its functions, a `.sql` file for every result that SQL can state.
Those say the same thing in plain DuckDB SQL, and the tests compare the two.

A job writes its tables under `out`. Without `out` it writes to the cluster's scratch folder, which
makes it a dry run. A report that takes `out` sees the state, runs and trace written there.
"""

from datetime import datetime

# The period that is reported on when a caller names no other.
DEFAULT_SINCE = datetime(2024, 1, 15)
DEFAULT_NOW = datetime(2024, 1, 31)


def resolve_now(now: datetime | None, out: str | None) -> datetime:
    """The time given, else the wall clock for tables that last and `DEFAULT_NOW` for a dry run."""
    return now or (datetime.now() if out else DEFAULT_NOW)
