"""Jobs that read, check, aggregate, write and audit: hourly and daily runs, ingest, merges."""
