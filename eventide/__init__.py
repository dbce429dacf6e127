"""eventide: event-time analytics for card-transaction streams on Spark.

The package turns a topic of JSON transactions into typed tables, summarises
them in event-time windows, tracks watermarks and late records, keeps per-key
running totals, and raises inactivity alerts. Every operator exists as a batch
``DataFrame -> DataFrame`` function; the streaming forms live in
``eventide.streaming``.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
