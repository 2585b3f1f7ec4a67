"""Streaming forms: checkpointed queries and keyed state processors."""
