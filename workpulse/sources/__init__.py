"""Reading and writing tables: event feeds, SQL views, versioned tables, suites."""

from workpulse.sources.events import read_events, register_view, run_sql
from workpulse.sources.tables import VersionedTable

__all__ = ["VersionedTable", "read_events", "register_view", "run_sql"]
