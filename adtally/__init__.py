"""Ad-event statistics on Spark: hourly and daily views, clicks and distinct
users per placement or page, delivery checks, data-quality reports, a run
audit table, and streaming statistics reconciled with batch results."""

__all__ = ["schema"]
