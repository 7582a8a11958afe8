"""Structured Streaming jobs: the audit log, cabinet index and server log read as streams."""
