"""Readers and writers for tables, hourly CSV batches, stats files and the audit log."""
