"""Sinks: the append-only history table and the current locations, in a table or an outside service."""

from proxiloc.sinks.current import CurrentLocations, CurrentTable, KeyValueClient, KeyValueService
from proxiloc.sinks.history import append_history, read_history
from proxiloc.sinks.workspace import new_workspace, shared_root, written

__all__ = [
    "CurrentLocations",
    "CurrentTable",
    "KeyValueClient",
    "KeyValueService",
    "append_history",
    "new_workspace",
    "read_history",
    "shared_root",
    "written",
]
