"""Structured Streaming jobs for live telemetry, scores and quote requests."""
