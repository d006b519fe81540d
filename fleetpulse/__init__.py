"""fleetpulse: bus-feed telemetry analytics on Spark.

Captured feed responses land in append-only raw tables, are flattened into
typed, deduplicated vehicle positions and a route dimension, turned into
per-reading moving speeds and aggregated into hourly route KPIs, which feed
ranking, trend, heatmap and audit reports. Everything runs as Spark
DataFrame plans, in batch or with Structured Streaming.
"""

__version__ = "0.1.0"
