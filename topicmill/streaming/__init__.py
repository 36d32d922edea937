"""Streaming jobs that consume the article and label feeds and update their outputs incrementally."""
