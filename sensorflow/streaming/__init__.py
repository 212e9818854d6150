"""Structured Streaming jobs: event-time windows with watermarks, running totals,
processing-time windows, fan-out to several sinks, and restart from checkpoints."""
