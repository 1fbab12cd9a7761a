"""Structured Streaming jobs over checkouts as they land.

Each job reads a landing folder of checkout files as a stream, processes
every micro-batch with ``foreachBatch`` into stored tables, and keeps its
progress in a checkpoint folder next to its output, so a stopped job resumes
where it left off.
"""

from mrrkit.streaming.jobs import stream_clean_orders, stream_metadata_anomalies, stream_monthly_bridge
from mrrkit.streaming.quarantine import stream_quarantine_orders

__all__ = ["stream_clean_orders", "stream_metadata_anomalies", "stream_monthly_bridge", "stream_quarantine_orders"]
