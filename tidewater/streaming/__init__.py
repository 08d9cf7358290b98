"""Structured Streaming forms of the jobs: sources, checkpointed runs and upsert sinks."""
