"""Raw-table scans, lookups, quality checks and sinks."""
