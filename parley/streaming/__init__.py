"""Structured Streaming jobs: routing, de-duplication, traffic, histories,
replies and the article refresh, each restartable from its checkpoint."""
