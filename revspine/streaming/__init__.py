"""Structured Streaming jobs over the lifecycle event feed."""

from revspine.streaming.events import stream_current_state, stream_event_ingest

__all__ = ["stream_current_state", "stream_event_ingest"]
