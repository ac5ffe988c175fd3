"""Structured Streaming jobs: ingest, stream de-duplication, windowed and per-provider counters,
error monitoring, model-score alerts and the operational-store feed."""
from claimwatch.streaming.monitors import stream_error_monitor, stream_provider_counters, windowed_volume
from claimwatch.streaming.operational import score_stream_alerts, sync_operational_store

__all__ = [ "windowed_volume", "stream_error_monitor",
           "stream_provider_counters", "score_stream_alerts", "sync_operational_store"]
