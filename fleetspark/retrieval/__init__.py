"""Batch retrieval over support tickets and batch answering of chat requests."""
