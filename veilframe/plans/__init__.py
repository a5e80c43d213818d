"""End-to-end batch jobs for service ingestion, reporting and incremental table merges."""
