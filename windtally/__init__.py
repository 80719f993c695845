"""windtally: windowed activity totals for out-of-order data, on Spark.

Clients report ``(city, time, distance)`` entries that reach the system late
and out of order.  windtally binds and validates their JSON, totals distance
per city in tumbling event-time windows within an allowed lateness judged on
the arrival clock, rebuilds the early / on-time / late revisions a live
stream publishes, keeps the latest result per key, and renders the per-city
report.  Every job is a DataFrame plan (batch or Structured Streaming); the
same rules apply to backfills and to live streams.
"""

from windtally.policy import DEFAULT_POLICY, HOURLY_POLICY, WindowPolicy

__all__ = ["DEFAULT_POLICY", "HOURLY_POLICY", "WindowPolicy"]
