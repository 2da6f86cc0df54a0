"""Structured Streaming jobs over landing folders, with checkpointed progress and replay-safe
micro-batch sinks."""
