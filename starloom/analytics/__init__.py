"""Listening analytics over the raw log: audience, session, artist and approximate metrics."""
