"""Star-schema preparation, shared intermediate tables and table-maintenance jobs."""
