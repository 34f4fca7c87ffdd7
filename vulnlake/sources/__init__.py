"""Sources and sinks: raw tables, feed documents, archives and snapshots."""
