"""Structured Streaming jobs: the same operators as the batch jobs, run
incrementally with watermarks, checkpoints and restart-safe sinks."""
