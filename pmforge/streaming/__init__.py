"""Structured Streaming versions of the booking and status reports.

Each function here takes a streaming DataFrame of a source table and the
folders of its result table and checkpoint, starts a streaming query and
returns it. Results are exactly-once across restarts and redelivered
files: repeated rows of a booking are dropped by streaming deduplication on
``labtransid`` (state kept in the checkpoint), and every sink is either
Spark's file sink (its commit log makes appends idempotent) or an upserted
table whose batches are idempotent (:mod:`pmforge.sources.sinks`).
"""
from pmforge.streaming.services import missed_service_alerts, missed_services
from pmforge.streaming.status import latest_status

__all__ = [
    "latest_status",
    "missed_service_alerts",
    "missed_services",
]
