"""DataFrame-to-DataFrame building blocks; each takes its key columns and never collects rows."""
