"""Table schemas: the single source of truth for reads, validation, writes and the catalog."""
