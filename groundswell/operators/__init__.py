"""Batch DataFrame transformations, also used by the streaming jobs."""
