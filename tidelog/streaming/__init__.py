"""Structured Streaming forms of the jobs: checkpointed state, idempotent sinks and
snapshots that equal the batch results whatever the micro-batch boundaries."""
