"""Structured Streaming jobs: bounded replays that stop by themselves, checkpointed progress and
idempotent per-batch sinks."""
